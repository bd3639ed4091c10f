"""Test bottom-k sketch estimates against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from packlens.llm import fingerprints
from packlens.llm.versions import compare_versions, with_next_document
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_executed_plan


def build_shingles(text):
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def compute_exact_metrics(left, right):
    left = build_shingles(left)
    right = build_shingles(right)
    overlap = len(left & right)
    return (
        overlap / len(left | right) if left | right else 1.0,
        overlap / len(left) if left else 1.0,
        len(left),
    )


def estimate_metrics(spark, pairs, sketch_size):
    sketches_df = create_df(spark, "a string, b string", pairs).select(
        *(fingerprints.sketch(F.col(name), sketch_size).alias(name) for name in "ab")
    )
    left, right = F.col("a"), F.col("b")
    return sketches_df.select(
        fingerprints.estimate_jaccard(left, right, sketch_size),
        fingerprints.estimate_containment(left, right, sketch_size),
        fingerprints.distinct_shingles(left, sketch_size),
    ).collect()


def test_estimates_are_exact_for_short_texts(spark):
    text = generate_text(random.Random(18), 40)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "a b c d e f",
        "a  b\tc\u00a0d e",
        "e d c b a",
        text,
        text[:150],
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert [tuple(row) for row in estimate_metrics(spark, pairs, 64)] == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    rng = random.Random(19)
    shared_text = generate_text(rng, 6000)
    pairs = [
        (
            shared_text + generate_text(rng, suffix_len),
            generate_text(rng, prefix_len) + shared_text,
        )
        for suffix_len, prefix_len in [(0, 9000), (3000, 3000)]
    ]
    pairs.append((generate_text(rng, 150_000), shared_text))
    for pair, (jaccard, containment, shingle_count) in zip(
        pairs, estimate_metrics(spark, pairs, 1024)
    ):
        assert (jaccard, containment) == pytest.approx(
            compute_exact_metrics(*pair)[:2], abs=0.05
        )
        assert shingle_count == pytest.approx(compute_exact_metrics(*pair)[2], rel=0.1)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(random.Random(20), 3000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 2996, 100)
    ]
    merged_df = fingerprints.merge_sketches_by_key(
        fingerprints.with_sketch(documents(spark, [*chunks, (None, None)])), ["doc_id"]
    )
    full_text_df = fingerprints.with_sketch(
        documents(spark, [(1, " ".join(words)), (None, "")])
    )
    assert "WindowGroupLimit" in get_executed_plan(merged_df)
    assert_same_rows(merged_df, full_text_df.drop("text"))
    half_sketches = (
        fingerprints.sketch(F.lit(" ".join(half)))
        for half in (words[:1504], words[1500:])
    )
    assert (
        full_text_df.filter(
            F.col("sketch") == fingerprints.merge_sketches(*half_sketches)
        ).count()
        == 1
    )


def test_sketches_edge_case_rows_without_python_udfs(spark):
    df = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "one")])
    ).repartition(2)
    sketched_df = fingerprints.with_sketch(df).select(
        "doc_id", fingerprints.sketch_to_hex(F.col("sketch"))
    )
    assert "Python" not in get_executed_plan(sketched_df)
    hex_sketches = sketched_df.collect()
    assert len(hex_sketches) == len(EDGE_CASE_TEXTS) + 2
    assert (
        dict(hex_sketches)[0] == dict(hex_sketches)[3] == ""
        and len(dict(hex_sketches)[4]) == 16
    )
    assert dict(hex_sketches)[4] == dict(hex_sketches)[None]
    assert (
        fingerprints.merge_sketches_by_key(
            fingerprints.with_sketch(df.limit(0)), ["doc_id"]
        ).count()
        == 0
    )


def test_duplicate_rows_get_same_next_document(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (None, "d"), (5, "c"), (5, "c")]
    paired_df = with_next_document(with_conflicting_columns(documents(spark, rows)))
    expected = [(1, ""), (1, ""), (2, "c"), (5, "d"), (5, "d"), (None, "a")]
    assert_same_rows(paired_df.select("doc_id", "next_text"), expected)
    assert with_next_document(documents(spark, [])).isEmpty()


def test_compare_versions_handles_very_long_and_null_texts(spark):
    paired_df = with_next_document(
        documents(spark, [(1, generate_text(random.Random(20), 200_000)), (2, None)])
    )
    edited_df = paired_df.withColumn(
        "edited", F.expr("right(text, length(text) div 2)")
    )
    long_row, null_row = sorted(compare_versions(edited_df).collect())
    assert (long_row.near_edited, long_row.near_next, null_row.near_edited) == (
        pytest.approx(0.5, abs=0.2),
        0,
        1,
    )
