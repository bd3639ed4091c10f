"""Exact top-k inner-product search over integer vectors by MaxScore (Turtle and Flood, 1995).

Each dimension is a term, and its postings are the shard's values in that dimension. The minimum and maximum posting
bound a term's score contribution, for query weights of either sign. Terms whose combined upper bounds cannot reach
the current top-k threshold are non-essential: they are only evaluated for candidates that are still competitive.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.block_search import (
    BlockSearch,
    TopKCandidates,
    score_window,
    prepare_search_vectors,
)
from packlens.llm.vectors import clip_to_int64, to_aligned_matrices

# The initial threshold comes from fully scoring the vectors that rank best on this many of the highest-bound terms.
_SEED_TERMS = 12
_SEEDS_PER_RESULT = 8
# The fraction of the threshold that non-essential bounds may sum to. Any value below 1 gives exact results. Dense
# vectors have a posting for every term, so near 1 about half of them would have to be probed.
_NON_ESSENTIAL_FRACTION = 0.5


class _Shard:
    """The postings of a shard of vectors, with each term's minimum and maximum."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.postings = np.ascontiguousarray(vectors.T)
        self.lowest, self.highest = self.postings.min(axis=1), self.postings.max(axis=1)

    def _threshold(
        self,
        query: np.ndarray,
        partial_scores: np.ndarray,
        eligible: np.ndarray,
        k: int,
    ):
        """Return a lower bound on the ``k``-th best score, or the lowest score if fewer vectors are eligible."""
        num_seeds = min(_SEEDS_PER_RESULT * k, len(eligible))
        seeds = eligible[
            np.argpartition(partial_scores[eligible], -num_seeds)[-num_seeds:]
        ]
        return np.sort(query @ self.postings[:, seeds])[-min(k, num_seeds)]

    def search(self, query_id: int, query: np.ndarray, leaders: TopKCandidates) -> None:
        """Update ``leaders`` with every vector that could enter the top k, excluding the query's own id."""
        eligible = np.flatnonzero(self.ids != query_id)
        if not eligible.size:
            return
        upper_bounds = np.maximum(
            np.maximum(query * self.highest, query * self.lowest), 0
        )
        terms = np.argsort(upper_bounds)
        # Exclusive prefix sum: the maximum score contribution of all preceding terms.
        cumulative_bounds = np.cumsum(np.insert(upper_bounds[terms], 0, 0))
        seed_start = max(len(terms) - _SEED_TERMS, 0)
        scores = query[terms[seed_start:]] @ self.postings[terms[seed_start:]]
        threshold = (
            leaders.bar
            if len(leaders.ids) == leaders.k
            else self._threshold(query, scores, eligible, leaders.k)
        )
        num_non_essential = min(
            np.searchsorted(cumulative_bounds[1:], threshold * _NON_ESSENTIAL_FRACTION),
            seed_start,
        )
        essential_terms = terms[num_non_essential:seed_start]
        if essential_terms.size:
            scores += query[essential_terms] @ self.postings[essential_terms]
        candidates, scores = eligible, scores[eligible]
        for num_remaining in range(num_non_essential, -1, -1):
            is_competitive = scores >= threshold - cumulative_bounds[num_remaining]
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
            if num_remaining:
                scores += (
                    query[terms[num_remaining - 1]]
                    * self.postings[terms[num_remaining - 1]][candidates]
                )
        leaders.offer(self.ids[candidates], clip_to_int64(scores))


def _search_shard(
    queries: pa.RecordBatch,
    vectors: pa.RecordBatch,
    leaders: list[list[TopKCandidates]],
) -> None:
    query_matrix, vector_matrix = to_aligned_matrices(
        queries["vector"], vectors["vector"]
    )
    shard = _Shard(vectors["id"].to_numpy(), vector_matrix)
    for query_id, query, (top_candidates,) in zip(
        queries["id"].to_pylist(), query_matrix, leaders
    ):
        shard.search(query_id, query, top_candidates)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    queries_per_block: int = 16_384,
    vectors_per_shard: int = 16_384,
) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product for each query, as ``query_id, rank, vec_id, score``.

    Ties are broken by the smaller id, and self-matches (same id) are excluded. Rows with a null id, vector or
    component are skipped. Duplicate ids are deduplicated, keeping the smallest vector. Shorter vectors are
    zero-padded, and scores are clipped to the range of a long. Other columns are ignored, and no rows are returned
    if either input is empty.

    Each vector is shuffled once. Blocks of queries then scan the stored shards (see ``block_search``), so both
    inputs may be of any size.
    """
    queries, vectors = (
        prepare_search_vectors(df, id_column, vector_column)
        for df in (queries, vectors)
    )
    windowed_queries = queries.withColumn("windows", F.array(score_window()))
    matches = BlockSearch(queries_per_block, vectors_per_shard).best(
        windowed_queries, vectors, k, _search_shard
    )
    return matches.select("query_id", "rank", "vec_id", "score")
