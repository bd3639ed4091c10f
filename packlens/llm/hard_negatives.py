"""Mines hard negatives for contrastive training with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each shard sorts its candidates by every dimension. For each anchor, these lists are scanned in lockstep, descending
where the anchor's component is positive and ascending where it is negative, and each new candidate is scored exactly.
The threshold, the anchor's inner product with the last values read, is an upper bound on all unseen scores. A score
window is therefore final once the threshold is strictly below its kth score; on equality, an unseen tie may remain.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.llm.block_search import (
    BlockSearch,
    TopKCandidates,
    score_window,
    prepare_search_vectors,
)
from packlens.llm.vectors import clip_to_int64, to_aligned_matrices, clamp_to_long
from packlens.sources.scratch import materialize

# The threshold is checked after this many entries of each list, and then each time the depth grows by half.
_INITIAL_DEPTH = 16


class SortedLists:
    """Index of a shard's candidates, sorted in ascending and descending order of each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1)
        self.lists = np.concatenate([ascending, ascending[:, ::-1]])

    def search(
        self, anchor: np.ndarray, is_eligible: np.ndarray, windows: list[TopKCandidates]
    ) -> int:
        """Update each window with its top-k eligible candidates, and return the number of candidates scored."""
        # All candidates tie for a zero vector, so any list can be used.
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, int)
        list_indices = dimensions + len(anchor) * (anchor[dimensions] > 0)
        is_unseen = is_eligible
        num_eligible = np.count_nonzero(is_eligible)
        num_scored = 0
        depth = 0
        # Skip windows with an empty score range: they never fill, so the scan would run down to their lower bound.
        windows = [window for window in windows if window.bar <= window.high]
        while windows and num_scored < num_eligible:
            entries = self.lists[
                list_indices, depth : depth + max(depth // 2, _INITIAL_DEPTH)
            ]
            in_batch = np.zeros(len(self.ids), bool)
            in_batch[entries] = True
            new_indices = np.flatnonzero(in_batch & is_unseen)
            ids = self.ids[new_indices]
            scores = clip_to_int64(self.vectors[new_indices] @ anchor)
            for window in windows:
                window.offer(ids, scores)
            (threshold,) = clip_to_int64(
                self.vectors[None, entries[:, -1], dimensions] @ anchor[dimensions]
            )
            windows = [window for window in windows if threshold >= window.bar]
            is_unseen = is_unseen & ~in_batch
            num_scored = num_scored + len(new_indices)
            depth = depth + entries.shape[1]
        return num_scored


def _search_shard(
    label_test: Callable[[pa.Array, pa.Scalar], pa.Array],
    anchors: pa.RecordBatch,
    shard: pa.RecordBatch,
    leaders: list[list[TopKCandidates]],
) -> None:
    anchor_vectors, vectors = to_aligned_matrices(anchors["vector"], shard["vector"])
    index = SortedLists(shard["id"].to_numpy(), vectors)
    for anchor_id, label, anchor, windows in zip(
        anchors["id"].to_pylist(), anchors["label"], anchor_vectors, leaders
    ):
        label_mask = label_test(shard["label"], label).to_numpy(zero_copy_only=False)
        index.search(anchor, label_mask & (index.ids != anchor_id), windows)


def _negative_score_window(
    score: Column, lowest_percent: int, highest_percent: int
) -> Column:
    one_percent = score.cast("decimal(21, 2)") / 100
    low = F.ceil(one_percent * lowest_percent)
    high = F.floor(one_percent * highest_percent)
    return score_window(clamp_to_long(low), clamp_to_long(high))


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    lowest_percent: int = 30,
    highest_percent: int = 90,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "vector",
    blocks: BlockSearch = BlockSearch(),
) -> DataFrame:
    """Return training triplets: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of integer vectors, ranked in descending order with ties broken by the smaller id. An
    anchor's positives are the top candidates with the same label, excluding itself. A positive's negatives are the top
    candidates with a different label that score between ``lowest_percent`` and ``highest_percent`` of its score:
    lower ones are too easy to learn from, and higher ones are likely to be mislabelled. A positive that scores below
    zero therefore has no negatives and produces no rows.

    Rows with a null id, label, vector or component are dropped, and other columns are ignored. Rows are deduplicated
    by id, keeping the smallest label and vector. Shorter vectors are zero-padded, and scores are clamped to the range
    of a long. If either input is empty, so is the result. Candidates are partitioned by id, so a frequent label or
    vector does not cause skew.
    """
    if min(positives, negatives) < 1 or lowest_percent > highest_percent:
        raise ValueError(
            "Triples need at least one positive and one negative, and percentages in ascending order"
        )

    def prepare_vectors(df: DataFrame) -> DataFrame:
        return prepare_search_vectors(
            df, id_column, vector_column, label=F.col(label_column)
        )

    anchors = prepare_vectors(anchors)
    candidates = prepare_vectors(candidates)
    positive_queries = anchors.withColumn("windows", F.array(score_window()))
    positives_df = blocks.best(
        positive_queries, candidates, positives, partial(_search_shard, pc.equal)
    )
    ranked_scores = F.sort_array(F.collect_list(F.struct("rank", "score")))["score"]
    negative_windows = F.transform(
        ranked_scores,
        lambda score: _negative_score_window(score, lowest_percent, highest_percent),
    )
    windows_df = positives_df.groupBy(F.col("query_id").alias("id")).agg(
        negative_windows.alias("windows")
    )
    negative_queries = materialize(anchors.join(windows_df, "id"))
    negatives_df = blocks.best(
        negative_queries, candidates, negatives, partial(_search_shard, pc.not_equal)
    )
    positive_pairs = positives_df.selectExpr(
        "query_id",
        "rank - 1 AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    return negatives_df.join(positive_pairs, ["query_id", "window"]).selectExpr(
        "query_id AS anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
