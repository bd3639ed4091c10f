"""Test hard negative mining with the threshold algorithm against brute-force scoring of every pair."""

import math
import random

import numpy as np
import pytest

from packlens.llm import queries
from packlens.llm.block_search import BlockSearch, TopKCandidates
from packlens.llm.corpus import read_corpus_table
from packlens.llm.hard_negatives import SortedLists, mine_hard_negatives
from tests.llm.corpora import with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, create_df, read_records
from tests.test_lost_tasks import fail_first_attempt

LABELLED_VECTOR_SCHEMA = "vec_id long, label string, vector array<long>"


def brute_force_hard_negatives(anchors, rows, max_positives=5, max_negatives=10):
    for anchor_id, anchor_label, anchor in anchors:
        scored = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), i, label)
            for i, label, vector in rows
        )
        positives = [
            (i, -score)
            for score, i, label in scored
            if label == anchor_label and i != anchor_id
        ]
        negatives = [(i, -score) for score, i, label in scored if label != anchor_label]
        for positive_id, positive_score in positives[:max_positives]:
            in_band = [
                (i, score)
                for i, score in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ]
            for rank, (negative_id, score) in enumerate(in_band[:max_negatives], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@pytest.mark.parametrize(
    ("low", "high"), [(-100, 100), (-1, 1), (0, 3), (-(10**8), 10**8)]
)
def test_sharded_block_search_matches_brute_force(spark, low, high):
    rng = random.Random(31)
    vectors = [[rng.randint(low, high) for _ in range(12)] for _ in range(400)]
    vectors += [vectors[0]] * 200 + [[], [0] * 12, [-1] * 12, [high] * 3]
    rows = [(i, rng.choice("aaabc"), vector) for i, vector in enumerate(vectors)]
    rows += [
        (900, "alone", vectors[1]),
        (901, "opposed", [5] * 12),
        (902, "opposed", [-5] * 12),
    ]
    anchors = rows[::40] + rows[-7:]
    input_dfs = (
        with_conflicting_columns(create_df(spark, LABELLED_VECTOR_SCHEMA, data))
        for data in (anchors, rows)
    )
    triples_df = mine_hard_negatives(
        *input_dfs, blocks=BlockSearch(queries_per_block=12, vectors_per_shard=250)
    )
    assert_same_rows(triples_df, set(brute_force_hard_negatives(anchors, rows)))


def test_search_stops_early_when_threshold_is_below_every_score_window():
    rng = np.random.default_rng(32)
    vectors = rng.integers(-1000, 1000, (5000, 1)) * [1, -1, 1, 0] + rng.integers(
        -20, 20, (5000, 4)
    )
    anchor = np.array([3.0, -2, 1, 0])
    ids = np.arange(5000)
    scores = vectors @ anchor
    top_k_lists = [
        TopKCandidates(10),
        TopKCandidates(10, 4000, 5000),
        TopKCandidates(10, 7000, 8000),
    ]
    assert (
        SortedLists(ids, vectors.astype(float)).search(
            anchor, np.ones(5000, bool), top_k_lists
        )
        < 1000
    )
    ranked_ids = ids[np.lexsort((ids, -scores))]
    assert [list(top_k.ids) for top_k in top_k_lists] == [
        [*ranked_ids[:10]],
        [*ranked_ids[scores[ranked_ids] <= 5000][:10]],
        [],
    ]


def test_search_continues_when_threshold_equals_kth_score():
    for ids in (np.arange(500), np.arange(500)[::-1]):
        top_k = TopKCandidates(3)
        SortedLists(ids, np.ones((500, 2))).search(
            np.array([1.0, 1.0]), np.ones(500, bool), [top_k]
        )
        assert list(top_k.ids) == [0, 1, 2]


def test_search_skips_empty_band_when_positive_scores_below_zero():
    index = SortedLists(
        np.arange(500),
        np.random.default_rng(33).integers(-99, 99, (500, 4)).astype(float),
    )
    assert (
        index.search(np.ones(4), np.ones(500, bool), [TopKCandidates(10, -30, -90)])
        == 0
    )


@pytest.mark.parametrize(
    "option", [{"positives": 0}, {"negatives": 0}, {"lowest_percent": 95}]
)
def test_rejects_options_that_cannot_produce_triples(spark, option):
    empty_df = create_df(spark, LABELLED_VECTOR_SCHEMA, [])
    with pytest.raises(ValueError, match="Triples need"):
        mine_hard_negatives(empty_df, empty_df, **option)


def test_score_band_is_inclusive_and_invalid_or_duplicate_rows_are_ignored(spark):
    rows = [
        (0, "a", [1]),
        (1, "a", [100]),
        *((score, "b", [score]) for score in (29, 30, 90, 91)),
    ]
    rows += [
        rows[3],
        (30, "c", [50]),
        (None, "b", [50]),
        (5, None, [50]),
        (6, "b", None),
        (7, "b", [50, None]),
    ]
    df = create_df(spark, LABELLED_VECTOR_SCHEMA, rows)
    triples_df = mine_hard_negatives(df.filter("vec_id = 0"), fail_first_attempt(df))
    assert_same_rows(triples_df, [(0, 1, 1, 90, 100, 90), (0, 1, 2, 30, 100, 30)])


def test_invalid_embeddings_are_skipped_and_large_values_saturate(spark, tmp_path):
    labelled_vectors = [
        (0, [1 / 256]),
        (0, [3e38]),
        (1, [2.0**54]),
        (1, [math.nan]),
        (1, [-math.inf]),
        (1, [1.0]),
    ]
    rows = [
        {"vec_id": i, "label": label, "embedding": vector}
        for i, (label, vector) in enumerate(labelled_vectors)
    ]
    embeddings_df = read_corpus_table(
        spark, write_corpus(tmp_path, embeddings=rows), "embeddings"
    )
    assert_same_rows(
        queries.build_embedding_triples(embeddings_df), [(0, 1, 1, 2, 2**63 - 1, 2**62)]
    )
    assert queries.build_embedding_triples(embeddings_df.filter("vec_id > 0")).isEmpty()
    assert queries.build_embedding_triples(embeddings_df.limit(0)).isEmpty()


def test_sample_triples_match_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["label"], [math.floor(256 * x) for x in row["embedding"]])
        for row in read_records(sample_dir, "embeddings")
    ]
    triples_df = queries.build_embedding_triples(
        read_corpus_table(spark, sample_dir, "embeddings")
    )
    assert_same_rows(
        triples_df,
        brute_force_hard_negatives([row for row in rows if row[0] % 100 == 0], rows),
    )
