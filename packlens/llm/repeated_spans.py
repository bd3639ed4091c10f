"""Exact substring deduplication: removes long spans that occur earlier in the corpus, using a distributed suffix array.

A window is the first ``min_length`` bytes of a suffix. It is a repeat if an identical window starts earlier.

1. Windows are grouped into segments with content-defined keys (see ``anchors``). Keys are counted without shuffling
   the text. A segment with a unique key cannot contain a repeat, which prunes most of the corpus.
2. The bytes of the remaining segments are shuffled by key, and each task sorts their suffixes (see ``suffix_sort``).
   Identical windows are adjacent in that suffix array, and all but the earliest are repeats.
3. Every hot key is salted across tasks, based on its exact count. The earliest occurrences from each salt bucket are
   then compared in a second sort.

Hashes are used only for partitioning. Equality is always checked by comparing bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlens.llm import ragged
from packlens.llm.anchors import (
    ANCHOR_BYTES,
    MAX_WINDOW,
    AnchorSelector,
    Segments,
    Texts,
    merge_periodic_segments,
    sample_hashes,
)
from packlens.llm.batches import (
    SLICE_BYTES,
    PerWorker,
    binary_array,
    list_array,
    apply_sliced_udf,
    value_sizes,
    slice_bounds,
    struct_array,
)
from packlens.llm.corpus import (
    get_shuffle_partitions,
    text_or_empty,
    expand_struct,
    with_surrogate_key,
)
from packlens.llm.suffix_sort import sort_suffixes
from packlens.operators.rows import union_all, unique_column_name
from packlens.operators.skew import spread_out
from packlens.sources.scratch import materialize

MIN_LENGTH = 100
SEGMENTS_PER_KEY = 2048
_SAMPLES_PER_PART = 8
_MIN_SEGMENTS_PER_KEY = 128
# The most frequent strings are salted even during key counting. Any other string is rarer than all of these, so it
# sends at most about 1/5,000 of the keys, without their content, to the task that counts it.
_MAX_FREQUENT_STRINGS = 200_000
_SEGMENT_BYTES_AT_ONCE = 2 << 20

_PLACES = "key long, id long, place long, is_split boolean"
# A row with null ``content`` represents confirmed repeats.
_SEGMENTS = f"{_PLACES}, content binary"
# Sentinel anchor in a packed position, marking periodic repeats: windows known to repeat those just before them.
_ECHO = 0xFFFF


def _pack_position(
    start: np.ndarray, windows: np.ndarray | int, anchor: np.ndarray | int = 0
) -> np.ndarray:
    """Bit-pack a segment's start offset, window count and anchor into one integer that sorts by start offset."""
    return start << 32 | windows << 16 | anchor


def _unpack_positions(rows: np.ndarray, places: np.ndarray) -> Segments:
    return Segments(rows, places >> 32, places >> 16 & 0xFFFF, places & 0xFFFF)


def _iter_document_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts, np.ndarray]]:
    """Yield slices of each document batch, with their texts and per-document seeds that differ between duplicates."""
    for batch in batches:
        for start, count in slice_bounds(
            value_sizes(batch["content"]), 4 * SLICE_BYTES
        ):
            batch_slice = batch.slice(start, count)
            yield batch_slice, Texts.of(batch_slice["content"]), batch_slice[
                "id"
            ].to_numpy()


def _build_segment_batch(
    source: pa.RecordBatch,
    rows: np.ndarray,
    keys: np.ndarray,
    places: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": keys, "id": source["id"].take(rows), "place": places, **extra_columns}
    )


def _build_anchor_selector(
    texts: DataFrame, min_length: int, segments_per_key: int
) -> PerWorker[AnchorSelector]:
    """Build an anchor selector from sampled string frequencies. Sampling affects load balancing, never the result."""
    sample_interval = max(segments_per_key // _SAMPLES_PER_PART, 1)

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, contents, seeds in _iter_document_slices(batches):
            yield pa.record_batch(
                {"hash": sample_hashes(contents, seeds, sample_interval)}
            )

    salt_counts = F.ceil(F.count("*") * sample_interval / segments_per_key).alias(
        "parts"
    )
    frequent_hashes = (
        texts.mapInArrow(sample_batches, "hash long")
        .groupBy("hash")
        .agg(salt_counts)
        .filter("parts > 1")
    )
    hashes, salt_counts = (
        frequent_hashes.orderBy(F.desc("parts"), "hash")
        .limit(_MAX_FREQUENT_STRINGS)
        .toArrow()
        .columns
    )
    return PerWorker(
        texts.sparkSession,
        AnchorSelector,
        min_length,
        hashes.to_numpy(),
        salt_counts.to_numpy(),
    )


def _find_candidate_positions(
    texts: DataFrame, anchor_selector: PerWorker[AnchorSelector]
) -> DataFrame:
    """Return each document's candidate segment positions (``places``) and the frequencies of their keys (``sharing``)."""

    def segment_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice, contents, seeds in _iter_document_slices(batches):
            for block in anchor_selector.get().segments(contents):
                segments, is_periodic_repeat = merge_periodic_segments(
                    contents, block, anchor_selector.get().window
                )
                keys, is_split = anchor_selector.get().keys(contents, segments, seeds)
                positions = _pack_position(
                    segments.start,
                    segments.windows,
                    np.where(is_periodic_repeat, _ECHO, segments.anchor),
                )
                yield _build_segment_batch(
                    batch_slice,
                    segments.row,
                    keys,
                    positions,
                    is_split=is_split | is_periodic_repeat,
                )

    segments = spread_out(texts.mapInArrow(segment_documents, _PLACES), ["key"])
    key_counts_df = segments.withColumn(
        "sharing", F.count("*").over(Window.partitionBy("key"))
    )
    candidates = _group_positions_by_document(
        key_counts_df.filter("is_split OR sharing > 1"), F.struct("place", "sharing")
    )
    return candidates.select(
        "id", F.col("places.place").alias("places"), "places.sharing"
    )


def _group_positions_by_document(segments: DataFrame, place: Column) -> DataFrame:
    partitioned_df = spread_out(segments.select("id", place.alias("place")), ["id"])
    return partitioned_df.groupBy("id").agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )


def _max_segments_per_key(candidates: DataFrame, segments_per_key: int) -> int:
    """Return the salt bucket size: ``segments_per_key``, capped at a quarter of a task's segments (with a floor)."""
    n_segments = candidates.agg(F.sum(F.size("places"))).first()[0] or 0
    segments_per_task = n_segments // get_shuffle_partitions(candidates.sparkSession)
    return min(segments_per_key, max(segments_per_task // 4, _MIN_SEGMENTS_PER_KEY))


def _extract_segment_content(
    texts: DataFrame, anchor_selector: PerWorker[AnchorSelector], salt_bucket_size: int
) -> DataFrame:
    """Return one row with the key and bytes of each segment in a document's ``places``. Hot keys are salted."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice, contents, seeds in _iter_document_slices(batches):
            all_segments = _unpack_positions(
                ragged.owners(value_sizes(batch_slice["places"])),
                batch_slice["places"].flatten().to_numpy(),
            )
            all_sizes = all_segments.windows + anchor_selector.get().window - 1
            key_counts = batch_slice["sharing"].flatten().to_numpy()
            # Cap salts at sqrt(key count). Beyond that, the second sort would get more rows per key than the first.
            all_salt_counts = np.ceil(
                np.minimum(key_counts / salt_bucket_size, np.sqrt(key_counts))
            ).astype(np.int64)
            for offset, count in slice_bounds(all_sizes, _SEGMENT_BYTES_AT_ONCE):
                segments = Segments(
                    *(column[offset : offset + count] for column in all_segments)
                )
                sizes = all_sizes[offset : offset + count]
                data = contents.data[
                    ragged.concat_ranges(
                        contents.bounds[segments.row] + segments.start, sizes
                    )
                ]
                keys, is_split = anchor_selector.get().keys(contents, segments, seeds)
                positions = _pack_position(*segments[1:])
                salt_counts = all_salt_counts[offset : offset + count]
                salt_hashes = ragged.mix64(
                    ragged.mix64(seeds.view(np.uint64))[segments.row]
                    ^ positions.view(np.uint64)
                )
                keys = keys + (salt_hashes.view(np.int64) % salt_counts << 32)
                is_split = is_split | (salt_counts > 1)
                yield _build_segment_batch(
                    batch_slice,
                    segments.row,
                    keys,
                    positions,
                    is_split=is_split,
                    content=binary_array(data, sizes),
                )

    return texts.mapInArrow(extract_segments, _SEGMENTS)


def _sort_segments(
    batch: pa.RecordBatch, is_partial_key: np.ndarray, length: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the repeats in a batch, and the unresolved windows of the segments flagged by ``is_partial_key``.

    The batch must be sorted by key and position. The first sort compares whole segments, which resolves all
    duplicate segments at once. The second sorts all suffixes of the rest, bucketed by key and offset from the anchor.
    """
    contents = Texts.of(batch["content"])
    segments = _unpack_positions(np.arange(len(batch)), batch["place"].to_numpy())
    key_ids = np.cumsum(ragged.flag_run_starts(batch["key"].to_numpy()))
    segment_buckets = key_ids << 32 | segments.windows << 16 | segments.anchor
    order, is_first = sort_suffixes(
        contents.data, contents.bounds[:-1], np.diff(contents.bounds), segment_buckets
    )
    duplicate_rows = order[~is_first]
    distinct_rows = np.sort(order[is_first])
    distinct_rows = distinct_rows[
        is_partial_key[distinct_rows]
        | (np.bincount(key_ids[distinct_rows])[key_ids[distinct_rows]] > 1)
    ]

    rows = np.repeat(distinct_rows, segments.windows[distinct_rows])
    offsets = ragged.concat_ranges(0, segments.windows[distinct_rows])
    suffixes = contents.bounds[rows] + offsets
    starts = segments.start[rows] + offsets
    window_buckets = key_ids[rows] << 16 | segments.anchor[rows] - offsets
    order, is_first = sort_suffixes(
        contents.data, suffixes, np.full(len(rows), length), window_buckets
    )
    is_repeat = np.ones(len(rows), bool)
    is_repeat[order[is_first]] = False

    run_starts, run_lengths = ragged.runs(ragged.flag_run_starts(rows, is_repeat))
    run_starts, run_lengths = (
        run_starts[is_repeat[run_starts]],
        run_lengths[is_repeat[run_starts]],
    )
    positions = _pack_position(
        np.append(segments.start[duplicate_rows], starts[run_starts]),
        np.append(segments.windows[duplicate_rows], run_lengths),
    )
    unresolved = np.flatnonzero(~is_repeat & is_partial_key[rows])
    windows = sliding_window_view(contents.data, length)[suffixes[unresolved]]
    repeats = _build_repeat_batch(
        batch, np.append(duplicate_rows, rows[run_starts]), positions
    )
    return repeats, _build_window_batch(
        batch, rows[unresolved], starts[unresolved], windows
    )


def _build_repeat_batch(
    batch: pa.RecordBatch, rows: np.ndarray, places: np.ndarray
) -> pa.RecordBatch:
    placeholder_columns = {
        "is_split": np.zeros(len(rows), bool),
        "content": pa.nulls(len(rows), pa.binary()),
    }
    return _build_segment_batch(
        batch, rows, batch["id"].take(rows), places, **placeholder_columns
    )


def _build_window_batch(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, windows: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of single-window segments, each keyed by a hash of all its bytes."""
    keys = np.zeros(len(rows), np.uint64)
    for column in windows.T:
        keys = keys * ragged.GOLDEN_GAMMA + column
    is_split = np.zeros(len(rows), bool)
    content = binary_array(windows.ravel(), np.full(len(rows), windows.shape[1]))
    return _build_segment_batch(
        batch,
        rows,
        keys.view(np.int64),
        _pack_position(starts, 1),
        is_split=is_split,
        content=content,
    )


def _repartition_and_sort_by_key(segments: DataFrame) -> DataFrame:
    return spread_out(segments, ["key"]).sortWithinPartitions("key", "id", "place")


def _limit_batch_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, count in slice_bounds(
            value_sizes(batch["content"]), _SEGMENT_BYTES_AT_ONCE
        ):
            yield batch.slice(start, count)


def _iter_segment_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sorted segments in size-bounded chunks, with a mask of those whose key spans multiple chunks or tasks.

    A chunk is extended with the remaining rows of its last key, unless they fill the entire next chunk.
    """
    chunks = _limit_batch_bytes(batches)
    chunk, spanning_keys = next(chunks, None), []
    while chunk is not None:
        if (next_chunk := next(chunks, None)) is not None:
            last_key = chunk["key"][-1].as_py()
            n_remaining = np.count_nonzero(next_chunk["key"].to_numpy() == last_key)
            if n_remaining < len(next_chunk):
                chunk = pa.concat_batches([chunk, next_chunk.slice(0, n_remaining)])
                next_chunk = next_chunk.slice(n_remaining)
            else:
                spanning_keys = [*spanning_keys[-1:], last_key]
        spans_chunks = np.isin(chunk["key"].to_numpy(), spanning_keys)
        yield chunk, spans_chunks | chunk["is_split"].to_numpy(zero_copy_only=False)
        chunk = next_chunk


def _repeats(segments: DataFrame, min_length: int) -> DataFrame:
    """Find repeats in two passes: sort the segments' suffixes, then the unresolved windows of split keys."""

    def run_first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, is_partial_key in _iter_segment_chunks(batches):
            yield from _sort_segments(chunk, is_partial_key, min_length)

    def run_second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = (
            []
        )  # distinct windows of the last key seen, which may continue in the next batch
        for batch in _limit_batch_bytes(batches):
            yield batch.filter(batch["content"].is_null())
            if len(windows := batch.filter(batch["content"].is_valid())):
                windows = pa.concat_batches([*carryover, windows])
                keys = windows["key"].to_numpy()
                repeats, unresolved = _sort_segments(
                    windows, keys == keys[-1], min_length
                )
                carryover = [unresolved.cast(batch.schema)]
                yield repeats

    return _repartition_and_sort_by_key(
        _repartition_and_sort_by_key(segments).mapInArrow(run_first_pass, _SEGMENTS)
    ).mapInArrow(run_second_pass, _SEGMENTS)


def _find_candidate_segments(
    texts: DataFrame, min_length: int, segments_per_key: int
) -> tuple[DataFrame, DataFrame]:
    """Return the segments that need sorting, and the positions of periodic repeats, which are already confirmed."""

    def is_periodic_repeat(place: Column) -> Column:
        return place.bitwiseAND(_ECHO) == _ECHO

    def drop_periodic_repeats(column_name: str) -> Column:
        return F.filter(
            column_name, lambda _, index: ~is_periodic_repeat(F.get("places", index))
        ).alias(column_name)

    anchor_selector = _build_anchor_selector(texts, min_length, segments_per_key)
    candidates = materialize(
        _find_candidate_positions(texts, anchor_selector), release_shuffles=True
    )
    periodic_repeats = candidates.select(
        "id", F.explode(F.filter("places", is_periodic_repeat)).alias("place")
    )
    candidate_texts = spread_out(texts, ["id"]).join(
        candidates.select(
            "id", drop_periodic_repeats("places"), drop_periodic_repeats("sharing")
        ),
        "id",
    )
    return (
        _extract_segment_content(
            candidate_texts,
            anchor_selector,
            _max_segments_per_key(candidates, segments_per_key),
        ),
        periodic_repeats,
    )


def _find_repeated_positions(
    texts: DataFrame, min_length: int, segments_per_key: int
) -> DataFrame:
    """Return the positions (``places``) of the runs of repeated windows, for each document that has any."""
    segments, periodic_repeats = _find_candidate_segments(
        texts, min_length, segments_per_key
    )
    repeats = union_all(periodic_repeats, _repeats(segments, min_length))
    return materialize(
        _group_positions_by_document(repeats, F.col("place")), release_shuffles=True
    )


def _remove_spans(values: pa.Array, places: pa.Array, min_length: int) -> pa.Array:
    """Merge each text's sorted runs of repeated windows into spans, and remove those spans from the text."""
    contents = Texts.of(values)
    repeats = _unpack_positions(
        ragged.owners(value_sizes(places)), places.flatten().to_numpy()
    )
    starts = contents.bounds[repeats.row] + repeats.start
    ends = np.maximum.accumulate(starts + repeats.windows + min_length - 1)
    is_span_start = ragged.flag_run_starts(repeats.row)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    run_starts, run_lengths = ragged.runs(is_span_start)
    rows = repeats.row[run_starts]
    starts = starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]
    spans = struct_array(
        start=starts - contents.bounds[rows], end=ends - contents.bounds[rows]
    )
    span_bounds = np.searchsorted(rows, np.arange(len(values) + 1)).tolist()
    data = contents.data.tobytes()
    kept_bytes = []
    kept_texts = []
    for row, (lo, hi) in enumerate(zip(span_bounds, span_bounds[1:])):
        kept_ranges = zip(
            [contents.bounds[row], *ends[lo:hi]],
            [*starts[lo:hi], contents.bounds[row + 1]],
        )
        fragments = [data[start:end] for start, end in kept_ranges]
        kept_bytes.append(b"".join(fragments))
        kept_texts.append(
            "".join(fragment.decode(errors="ignore") for fragment in fragments)
        )
    return struct_array(
        removed_spans=list_array(spans, np.diff(span_bounds)),
        kept_bytes=pa.array(kept_bytes, pa.binary()),
        kept_text=pa.array(kept_texts, pa.string()),
    )


def remove_repeated_spans(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    segments_per_key: int = SEGMENTS_PER_KEY,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_length`` UTF-8 bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Matches may
    overlap, never cross document boundaries, and are evaluated against the original input. All rows are preserved,
    and these columns are added or replaced:

    - ``removed_spans``: the maximal runs of removed bytes, as ``start`` and exclusive ``end`` offsets;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes as a string, dropping any character that a span partially removed.

    Null text is treated as empty, long texts are never truncated, and empty input returns no rows. Ids may be of any
    type, null or duplicated; ``with_surrogate_key`` defines their order. Rows with the same id and text are treated
    as one document and get the same result. ``segments_per_key`` only affects load balancing.
    """
    if not ANCHOR_BYTES <= min_length <= MAX_WINDOW:
        raise ValueError(f"min_length must be from {ANCHOR_BYTES} to {MAX_WINDOW}")
    id_column = unique_column_name(documents, "_id")
    positions_column = unique_column_name(documents, "_places")
    keyed_df, has_duplicates = with_surrogate_key(documents, id_column)
    texts = keyed_df.select(id_column, text_or_empty().cast("binary")).toDF(
        "id", "content"
    )
    distinct_texts = materialize(texts.distinct()) if has_duplicates else texts
    repeats = _find_repeated_positions(
        distinct_texts, min_length, segments_per_key
    ).toDF(id_column, positions_column)

    def remove_batch_spans(values: pa.Array, positions: pa.Array) -> pa.Array:
        return _remove_spans(values, positions, min_length)

    result_schema = "removed_spans array<struct<start long, end long>>, kept_bytes binary, kept_text string"
    joined_df = spread_out(keyed_df, [id_column]).join(repeats, id_column, "left")
    result_struct = apply_sliced_udf(
        remove_batch_spans,
        result_schema,
        text_or_empty().cast("binary"),
        F.col(positions_column),
    )
    return expand_struct(joined_df, result_struct).drop(id_column, positions_column)
