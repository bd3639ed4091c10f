"""Test suffix sorting and repeated span removal against brute-force implementations."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from packlens.llm import queries, repeated_spans
from packlens.llm.anchors import AnchorSelector, Texts, merge_periodic_segments
from packlens.llm.repeated_spans import remove_repeated_spans
from packlens.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    HASH_COLLISION_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, read_records


def brute_force_remove_spans(rows, length=100):
    """Yield the ID, removed spans and remaining bytes of each document."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"\1+", removed_mask)
        ], kept_bytes


def generate_overlapping_documents():
    rng = random.Random(4)
    passages = [generate_text(rng, num_words) for num_words in (6, 12, 16, 18, 40, 90)]
    mixed_texts = [
        "".join(rng.choice([*passages, generate_text(rng, 9), "é"]) for _ in range(6))
        for _ in range(300)
    ]
    short_texts = [passages[-1][:60] + "|", "ab" * 30, "ab" * 30]
    return list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *mixed_texts,
                *[mixed_texts[0]] * 150,
                *short_texts,
                generate_text(rng, 20_000) * 2,
            ]
        )
    )


@pytest.mark.parametrize("shallow_depth", [0, 8, 24, 200])
def test_suffix_array_is_sorted_and_stable(shallow_depth):
    rng = np.random.default_rng(5)
    data = rng.choice(np.array([0, 97, 255], np.uint8), 6000, p=[0.96, 0.02, 0.02])
    starts = rng.permutation(5800)
    buckets = rng.integers(0, 4, 5800)
    depths = np.array([5, 24, 61, 100])[buckets]
    order, is_first = sort_suffixes(data, starts, depths, buckets, shallow_depth)
    keys = [
        (bucket, data[start : start + depth].tobytes())
        for start, depth, bucket in zip(starts, depths, buckets)
    ]
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert is_first.tolist() == [
        True,
        *(
            keys[previous] != keys[current]
            for previous, current in zip(order, order[1:])
        ),
    ]


def test_frequent_passage_is_distributed_across_keys():
    texts = Texts.of(pa.array([generate_text(random.Random(6), 40)] * 400))
    frequent_hashes = np.unique(texts.hashes(slice(None)).view(np.int64))
    selector = AnchorSelector(100, frequent_hashes, np.full(len(frequent_hashes), 10))
    keys = np.concatenate(
        [
            selector.keys(texts, block, np.arange(400))[0]
            for block in selector.segments(texts)
        ]
    )
    assert np.unique(keys, return_counts=True)[1].max() < 80


def test_large_periodic_text_has_few_segments_and_keeps_one_period(spark):
    rows = [(1, "a" * 8_000_000), (2, "word " * 1_000_000)]
    texts = Texts.of(pa.array(dict(rows).values()))
    selector = AnchorSelector(100, np.zeros(0, int), np.zeros(0, int))
    assert (
        sum(
            len(merge_periodic_segments(texts, block, 100)[1])
            for block in selector.segments(texts)
        )
        < 1000
    )
    result_df = remove_repeated_spans(documents(spark, rows))
    assert_same_rows(result_df.select("doc_id", "kept_text"), [(1, "a"), (2, "word ")])


@pytest.mark.parametrize(
    ("length", "segments_per_key"), [(100, 2048), (100, 16), (32, 64), (333, 8)]
)
def test_spans_match_brute_force_regardless_of_key_splitting(
    spark, length, segments_per_key
):
    rows = generate_overlapping_documents()
    result_df = remove_repeated_spans(
        documents(spark, rows).repartition(3), length, segments_per_key
    )
    assert_same_rows(
        result_df.select("doc_id", "removed_spans", "kept_bytes"),
        brute_force_remove_spans(rows, length),
    )


def test_key_exceeding_sort_limit_is_split_within_task(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "_SEGMENT_BYTES_AT_ONCE", 8000)
    rows = generate_overlapping_documents()
    result_df = remove_repeated_spans(documents(spark, rows), segments_per_key=10**9)
    assert_same_rows(
        result_df.select("doc_id", "removed_spans", "kept_bytes"),
        brute_force_remove_spans(rows),
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(random.Random(7), 50)
    docs_df = documents(
        spark,
        [
            (1, text),
            (1, text),
            (1, "other"),
            (2, text),
            (2, text),
            (None, text),
            (None, None),
        ],
    )
    result_df = remove_repeated_spans(with_conflicting_columns(docs_df)).select(
        "doc_id", "kept_text", "_places"
    )
    expected = [
        (1, text),
        (1, text),
        (1, "other"),
        (2, ""),
        (2, ""),
        (None, ""),
        (None, ""),
    ]
    assert_same_rows(result_df, [(*row, "mine") for row in expected])


@pytest.mark.parametrize(
    ("kind", "ids"), [("long", [3, None, None]), ("string", ["u-10", "u-9", "u-9"])]
)
def test_texts_with_same_id_and_checksum_are_distinct_documents(spark, kind, ids):
    shared_prefix = " ".join(map(str, range(60)))
    rows = zip(ids, ["first", *(shared_prefix + text for text in HASH_COLLISION_TEXTS)])
    kept_texts = [
        row.kept_text
        for row in remove_repeated_spans(
            create_df(spark, f"doc_id {kind}, text string", rows)
        ).collect()
    ]
    assert sorted(text.removeprefix(shared_prefix) for text in kept_texts) == [
        "buckeroo",
        "first",
        "plumless",
    ]
    assert "".join(kept_texts).count(shared_prefix) == 1


def test_all_hot_keys_are_split_regardless_of_count(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "_MAX_FREQUENT_STRINGS", 50)
    rng = random.Random(8)
    pages = [generate_text(rng, 40) for _ in range(12)]
    rows = [
        (doc_id, generate_text(rng, 2) + pages[doc_id % 12])
        for doc_id in range(12 * 400)
    ]
    texts_df = documents(spark, rows).selectExpr(
        "doc_id AS id", "CAST(text AS binary) AS content"
    )
    segments_df, _ = repeated_spans._find_candidate_segments(texts_df, 100, 32)
    assert segments_df.groupBy("key").count().agg({"count": "max"}).first()[0] < 64
    result_df = remove_repeated_spans(documents(spark, rows), segments_per_key=32)
    assert_same_rows(
        result_df.select("doc_id", "removed_spans", "kept_bytes"),
        brute_force_remove_spans(rows),
    )


def test_kept_text_drops_characters_split_by_span_boundary(spark):
    passage = "".join(f"{number:04}" for number in range(30))
    result_df = remove_repeated_spans(
        documents(spark, [(1, f"{passage}é"), (2, f"<{passage}è>")])
    ).filter("doc_id = 2")
    assert_same_rows(result_df.select("kept_bytes", "kept_text"), [(b"<\xa8>", "<>")])


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")
    }
    expected = [
        (
            i,
            len(texts[i].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for i, spans, kept_bytes in brute_force_remove_spans(texts.items())
    ]
    assert_same_rows(queries.repeated_span_report(spark, sample_dir), expected)
