"""Test MaxScore top-k search against brute-force scoring of all pairs."""

import math
import random
import re

import pytest

from packlens.llm import queries
from packlens.llm.top_k import top_k
from tests.llm.corpora import run_embeddings_sql, with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, executed_plans, create_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidate_rows
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    ("low", "high"),
    [(-100, 100), (-1, 1), (0, 3), (-(10**5), 10**5), (-(10**8), 10**8)],
)
def test_top_k_matches_brute_force_across_blocks_and_shards(spark, low, high):
    rng = random.Random(21)
    vectors = [[rng.randint(low, high) for _ in range(40)] for _ in range(400)]
    vectors += [vectors[0]] * 200 + [[], [0] * 40, [-1] * 40, [high] * 3]
    rows = list(enumerate(vectors))
    query_rows = rows[::25] + rows[-3:]
    input_dfs = (
        with_conflicting_columns(create_df(spark, VECTOR_SCHEMA, side))
        for side in (query_rows, rows)
    )
    assert_same_rows(
        top_k(*input_dfs, 5, queries_per_block=10, vectors_per_shard=250),
        brute_force_top_k(query_rows, rows, 5),
    )


def test_each_side_is_shuffled_once_regardless_of_block_count(spark):
    vectors_df = create_df(spark, VECTOR_SCHEMA, [(i, [i, -i]) for i in range(30)])
    with executed_plans(spark) as plans:
        assert (
            top_k(
                vectors_df, vectors_df, 2, queries_per_block=10, vectors_per_shard=4
            ).count()
            == 60
        )
    assert (
        sum(
            bool(re.search(r"\) Exchange\nInput \[\d+\]: \[id#", plan))
            for plan in plans
        )
        == 2
    )
    assert sum("MapInArrow" in plan for plan in plans) == 3


def test_handles_fewer_than_k_candidates_and_duplicate_rows(spark):
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        [(1, [2]), (1, [2]), (2, [-3]), (2, [9]), (None, [5]), (3, None), (4, [None])],
    )
    assert_same_rows(top_k(vectors_df, vectors_df, 5), [(1, 1, 2, -6), (2, 1, 1, -6)])


def test_invalid_embeddings_are_excluded_and_large_values_saturate(spark, tmp_path):
    vectors = {
        0: [0.5, -0.001],
        1: [0.25, 1],
        2: [math.nan, 1],
        3: [math.inf, 1],
        4: [3e38, 0],
        50: None,
        100: [None],
    }
    corpus_dir = write_corpus(
        tmp_path,
        embeddings=[
            {"vec_id": i, "embedding": vector} for i, vector in vectors.items()
        ],
    )
    assert_same_rows(
        queries.nearest_embeddings(spark, corpus_dir),
        [(0, 1, 4, 2**63 - 1), (0, 2, 1, 128 * 64 - 256)],
    )


def test_nearest_neighbours_match_sql_on_sample_data(spark, sample_dir):
    expected = run_embeddings_sql(sample_dir, queries.NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)
