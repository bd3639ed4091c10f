"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from packlens.llm import queries
from packlens.llm.components import EDGE_SCHEMA, connected_components
from packlens.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from packlens.session import ROWS_PER_SALT
from tests.llm.corpora import (
    HASH_COLLISION_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, read_records, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_SALT.key: 50,
}


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def components(fingerprints: dict, max_distance: int) -> dict:
    """Map each key to the smallest key in its connected component, linking fingerprints by Hamming distance."""
    roots = {}
    for root in sorted(fingerprints):
        frontier = [] if root in roots else [root]
        roots.setdefault(root, root)
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbours = [
                k
                for k, v in fingerprints.items()
                if k not in roots
                and ((current ^ v) % 2**64).bit_count() <= max_distance
            ]
            roots.update(dict.fromkeys(neighbours, root))
            frontier += neighbours
    return roots


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_edges_connect_exactly_the_fingerprints_within_hamming_distance(
    spark, distance
):
    rng = random.Random(8)
    fingerprints = [0, 2**64 - 1]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    roots_df = connected_components(
        find_near_duplicate_edges(
            create_df(spark, "fingerprint long", zip(signed)), distance
        )
    )
    expected = components(dict(zip(signed, signed)), distance)
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_components_of_long_chain_and_large_star_across_partitions(spark):
    chain = random.Random(9).sample(range(600), 600)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (9999, leaf) for leaf in range(1000, 1500)
    ]
    with settings(spark, MANY_PARTITIONS_CONF):
        roots_df = connected_components(create_df(spark, EDGE_SCHEMA, edges))
    assert_same_rows(
        roots_df,
        [(n, 0) for n in range(1, 600)]
        + [(n, 1000) for n in [*range(1001, 1500), 9999]],
    )


def test_grouping_handles_edge_case_rows(spark):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "two words", generate_text(random.Random(10), 100_000)]
        )
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in components(fingerprints, 4).items()
    ]
    expected += [
        (4, fingerprints[4], 4),
        (None, fingerprints[4], 4),
        (None, fingerprint("nameless"), None),
    ]
    docs_df = documents(
        spark, [*texts.items(), (4, "one"), (None, "ONE"), (None, "nameless")]
    )
    groups = find_near_duplicate_groups(with_conflicting_columns(docs_df)).collect()
    assert_same_rows(
        [(doc_id, value % 2**64, root) for doc_id, value, root in groups], expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(random.Random(11), 2000)
    other_text = generate_text(random.Random(12), 50)
    duplicates = [(doc_id, f"{text} {doc_id % 3}") for doc_id in range(5, 200)]
    docs_df = documents(
        spark,
        [
            *duplicates,
            *duplicates[:2],
            (None, text),
            (None, other_text),
            (None, other_text),
            (2, None),
            (3, " "),
        ],
    )
    docs_df = with_conflicting_columns(docs_df)
    with settings(spark, MANY_PARTITIONS_CONF):
        deduplicated_df = drop_near_duplicates(docs_df)
        assert deduplicated_df.columns == docs_df.columns
        assert_same_rows(
            deduplicated_df.select("doc_id", "text"),
            [duplicates[0], (None, other_text), (2, None)],
        )


@pytest.mark.parametrize(
    ("kind", "ids"),
    [("long", [None, None, 7, 3]), ("string", ["u-1", "u-1", "u-9", "u-10"])],
)
def test_keeps_distinct_texts_with_same_id_and_checksum(spark, kind, ids):
    rows = list(zip(ids, [*HASH_COLLISION_TEXTS, "the same words", "The same words"]))
    assert_same_rows(
        drop_near_duplicates(create_df(spark, f"doc_id {kind}, text string", rows)),
        [*rows[:2], rows[3]],
    )


def test_components_match_brute_force_on_sample_data(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_records(sample_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in components(fingerprints, 4).items()
    ]
    assert_same_rows(queries.simhash_components(spark, sample_dir), expected)
