"""Finds near-duplicate documents by SimHash, with a meet-in-the-middle search of Hamming space.

Two fingerprints are within the maximum distance if and only if they share a variant, where a variant differs from
its fingerprint in up to half that many bits. Variants are partitioned into buckets by the XOR of their bit groups.
Many variants of one fingerprint share a bucket, so they are shuffled as a single row and expanded afterwards,
which makes the shuffle tens of times smaller.
"""

import math
from collections import defaultdict
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlens.llm import ragged
from packlens.llm.batches import to_byte_strings, apply_sliced_udf
from packlens.llm.components import EDGE_SCHEMA, contract_edges, connected_components
from packlens.llm.corpus import (
    get_shuffle_partitions,
    text_or_empty,
    with_surrogate_key,
)
from packlens.operators.rows import unique_column_name
from packlens.operators.skew import fits_broadcast, salted_join, spread_out
from packlens.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_BITS = 64
_VARIANTS_PER_BUCKET = 500_000
_BUCKETS_PER_TASK = 8


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lower-cased. Repeated shingles count once per occurrence. A text
    shorter than a shingle is treated as a single shingle. Null text and text without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words) for text in to_byte_strings(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return apply_sliced_udf(compute_fingerprints, "long", text)


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    """XOR-fold each value down to ``bits`` bits. Folding is linear: ``fold(a ^ b) == fold(a) ^ fold(b)``."""
    groups = [
        values.view(np.uint64) >> np.uint64(shift) for shift in range(0, _BITS, bits)
    ]
    return np.bitwise_xor.reduce(groups).view(np.int64) & ((1 << bits) - 1)


def _xor_fold_column(value: Column, bits: int) -> Column:
    folded = value
    for shift in range(bits, _BITS, bits):
        folded = folded.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return folded.bitwiseAND((1 << bits) - 1)


def _hamming_ball(radius: int) -> np.ndarray:
    """Return every bit mask with at most ``radius`` bits set."""
    flips = (
        positions
        for count in range(radius + 1)
        for positions in combinations(range(_BITS), count)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in flips], np.uint64
    ).view(np.int64)


def _collision_edges(
    fingerprints: np.ndarray, variants: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return edges that connect fingerprints that share a variant and are verified to be within ``max_distance``.

    Each is linked only to the fingerprint closest to the variant, which gives the same components as all pairs.
    """
    order = np.argsort(variants)
    is_run_start = ragged.flag_run_starts(variants[order])
    collisions = order[~(is_run_start & np.append(is_run_start[1:], True))]
    fingerprints = fingerprints[collisions]
    variants = variants[collisions]
    order = np.lexsort(
        (
            fingerprints,
            np.bitwise_count((fingerprints ^ variants).view(np.uint64)),
            variants,
        )
    )
    fingerprints = fingerprints[order]
    starts, sizes = ragged.runs(ragged.flag_run_starts(variants[order]))
    closest = np.repeat(fingerprints[starts], sizes)
    is_near = np.bitwise_count((fingerprints ^ closest).view(np.uint64)) <= max_distance
    return contract_edges(fingerprints[is_near], closest[is_near])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges that connect any two distinct ``fingerprint`` values within Hamming distance ``max_distance``."""
    ball = _hamming_ball(math.ceil(max_distance / 2))
    num_tasks = get_shuffle_partitions(fingerprints.sparkSession)
    num_buckets = max(
        fingerprints.count() * len(ball) // _VARIANTS_PER_BUCKET,
        num_tasks * _BUCKETS_PER_TASK,
    )
    bits = num_buckets.bit_length()
    masks_by_delta = defaultdict(list)
    for delta, mask in zip(_xor_fold(ball, bits).tolist(), ball.tolist()):
        masks_by_delta[delta].append(mask)
    deltas = np.array(sorted(masks_by_delta))
    masks = np.concatenate([masks_by_delta[delta] for delta in deltas])
    mask_offsets = ragged.sizes_to_offsets(
        [len(masks_by_delta[delta]) for delta in deltas]
    )

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        bucket_fingerprints = bucket["fingerprint"].to_numpy()
        delta_indices = np.searchsorted(
            deltas, _xor_fold(bucket_fingerprints, bits) ^ bucket["bucket"].to_numpy()
        )
        counts = np.diff(mask_offsets)[delta_indices]
        source_fingerprints = np.repeat(bucket_fingerprints, counts)
        variants = (
            source_fingerprints
            ^ masks[ragged.concat_ranges(mask_offsets[delta_indices], counts)]
        )
        return pa.table(_collision_edges(source_fingerprints, variants, max_distance))

    delta_col = F.explode(F.from_json(F.lit(str(deltas.tolist())), "array<long>"))
    exploded = spread_out(
        fingerprints.select("fingerprint").distinct(), ["fingerprint"]
    ).withColumn("move", delta_col)
    bucket = _xor_fold_column(F.col("fingerprint"), bits).bitwiseXOR(F.col("move"))
    by_bucket = spread_out(
        exploded.select(bucket.alias("bucket"), "fingerprint"), ["bucket"]
    )
    return (
        by_bucket.groupBy("bucket")
        .applyInArrow(find_bucket_edges, EDGE_SCHEMA)
        .distinct()
    )


def _with_component_groups(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group``, which identifies the connected component of each row's fingerprint."""
    materialized = materialize(fingerprinted)
    roots = connected_components(
        find_near_duplicate_edges(materialized, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined = salted_join(
        materialized, roots, ["fingerprint"], "left", materialized.columns
    )
    return materialize(
        joined.select(
            *materialized.columns, F.coalesce("parent", "fingerprint").alias("group")
        )
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with
    a null id are clustered too, but ``component_id`` is null only if every id in the component is. Other columns
    are dropped, and empty input returns no rows. Texts are never truncated.
    """
    fingerprinted = documents.select(
        "doc_id", simhash(text_or_empty(), shingle_words).alias("fingerprint")
    )
    grouped = _with_component_groups(fingerprinted, max_distance)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return salted_join(grouped, component_ids, ["group"], "inner", ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group of near duplicates: the one with the smallest id, with all its columns.

    Ids may be of any type, null or duplicated; ``with_surrogate_key`` defines their order. Null and blank texts form
    one group, texts are never truncated, and empty input returns no rows. Rows are selected using only keys and
    fingerprints. Texts are shuffled only if the keys to drop are too large to broadcast, and only rows with
    duplicate keys are ranked.
    """
    key_col = unique_column_name(documents, "_document")
    rank_col = unique_column_name(documents, "_copy")
    keyed, has_duplicate_keys = with_surrogate_key(documents, key_col)
    grouped = _with_component_groups(
        keyed.select(
            key_col, simhash(text_or_empty(), shingle_words).alias("fingerprint")
        ),
        max_distance,
    )
    retained_keys = (
        grouped.groupBy("group").agg(F.min(key_col).alias(key_col)).select(key_col)
    )
    excluded_keys = grouped.select(key_col).subtract(retained_keys)
    if has_duplicate_keys:
        duplicate_keys = materialize(
            grouped.groupBy(key_col)
            .count()
            .filter("count > 1")
            .join(retained_keys, key_col)
            .select(key_col)
        )
        excluded_keys = excluded_keys.union(duplicate_keys)
    exclusions = materialize(excluded_keys)
    deduplicated = keyed.join(
        F.broadcast(exclusions) if fits_broadcast(exclusions) else exclusions,
        key_col,
        "left_anti",
    ).drop(key_col)
    if not has_duplicate_keys:
        return deduplicated
    hashed = keyed.join(duplicate_keys, key_col, "left_semi").withColumn(
        rank_col, F.xxhash64(F.struct("*").cast("string"))
    )
    ranked = hashed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return deduplicated.union(
        ranked.filter(F.col(rank_col) == 1).drop(key_col, rank_col)
    )
