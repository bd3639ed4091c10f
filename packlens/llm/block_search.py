"""Exact top-k search of many queries against all vectors, without replicating the vectors.

The vectors are materialized once. Queries are broadcast one block at a time, with blocks sized from the measured data.
Each task scans its vectors shard by shard and keeps a running top k per query, which sets the threshold for the next
shard. Tasks emit only those candidates, so the shuffle grows with query count and cluster size, not vector count.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlens.llm.vectors import HIGHEST, LOWEST, drop_null_vectors
from packlens.operators.rows import first_per_key, named
from packlens.session import MAX_BROADCAST_BYTES
from packlens.sources.scratch import materialize, scratch_folder

_RESULT_SCHEMA = "query_id long, window int, vec_id long, score long"
_TASKS_PER_CORE = 4
_EMPTY_ARRAY = np.zeros(0, np.int64)


class TopKCandidates:
    """The running top ``k`` candidates within a score window. Ties are broken by the smaller id."""

    def __init__(self, k: int, low: int = LOWEST, high: int = HIGHEST):
        self.k = k
        self.high = high
        self.ids = _EMPTY_ARRAY
        self.scores = _EMPTY_ARRAY
        # Minimum score a candidate needs to enter the top k.
        self.bar = low

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        in_range = (scores >= self.bar) & (scores <= self.high)
        if in_range.any():
            ids = np.concatenate([self.ids, ids[in_range]])
            scores = np.concatenate([self.scores, scores[in_range]])
            top_indices = np.lexsort((ids, ~scores))[: self.k]
            self.ids, self.scores = ids[top_indices], scores[top_indices]
            if len(top_indices) == self.k:
                self.bar = int(self.scores[-1])


# Takes a query block, a vector shard and each query's top-k collectors, and offers them every vector that may qualify.
ShardSearch = Callable[
    [pa.RecordBatch, pa.RecordBatch, list[list[TopKCandidates]]], None
]


def score_window(low: Column | int = LOWEST, high: Column | int = HIGHEST) -> Column:
    """Build a struct for the score range from ``low`` to ``high``, inclusive."""
    return F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"))


def prepare_search_vectors(
    df: DataFrame, id_column: str, vector_column: str, **extra_columns: Column
) -> DataFrame:
    """Materialize ``id``, ``extra_columns`` and ``vector``, dropping rows with a null in any of them.

    Rows are deduplicated by id, keeping the one that sorts first.
    """
    valid_df = drop_null_vectors(
        df,
        vector_column,
        F.col(id_column).cast("long").alias("id"),
        *named(extra_columns),
    ).dropna()
    return materialize(first_per_key(valid_df, ["id"], [], valid_df.columns[1:]))


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_size: int
) -> Iterator[pa.RecordBatch]:
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) >= shard_size:
            yield pending.slice(0, shard_size)
            pending = pending.slice(shard_size)
    if pending is not None and len(pending):
        yield pending


def _build_result_batch(
    query_ids: list[int], top_k: list[list[TopKCandidates]]
) -> pa.RecordBatch:
    entries = [
        (query_id, *window)
        for query_id, query_top_k in zip(query_ids, top_k)
        for window in enumerate(query_top_k)
    ]
    entry_query_ids, window_indices, windows = zip(*entries)
    sizes = [len(window.ids) for window in windows]
    return pa.record_batch(
        {
            "query_id": np.repeat(np.array(entry_query_ids, np.int64), sizes),
            "window": np.repeat(np.array(window_indices, np.int32), sizes),
            "vec_id": np.concatenate([window.ids for window in windows]),
            "score": np.concatenate([window.scores for window in windows]),
        }
    )


@dataclass(frozen=True)
class BlockSearch:
    """Blockwise top-k search. The block and shard sizes limit per-task memory and do not affect the results."""

    queries_per_block: int = 16_384
    vectors_per_shard: int = 16_384

    def best(
        self, queries: DataFrame, vectors: DataFrame, k: int, search_fn: ShardSearch
    ) -> DataFrame:
        """Return ``query_id, window, vec_id, score, rank`` for the top ``k`` vectors in each of a query's ``windows``.

        Both inputs must come from ``prepare_search_vectors``, and every query must have at least one window.
        Windows are numbered from 0 and ranks from 1.
        """
        spark = vectors.sparkSession
        num_blocks = self._blocks(queries)
        coalesced_df = vectors.coalesce(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
        )
        output_dir = scratch_folder(spark, "search")
        for block_id in range(num_blocks):
            block = spark.sparkContext.broadcast(
                queries.filter(
                    F.pmod(F.xxhash64("id"), num_blocks) == block_id
                ).toArrow()
            )
            ranked_df = (
                self._scan(coalesced_df, block, k, search_fn)
                .withColumn("rank", rank)
                .filter(F.col("rank") <= k)
            )
            ranked_df.write.parquet(output_dir, mode="append")
            block.unpersist()
        return spark.read.schema(ranked_df.schema).parquet(output_dir)

    def _blocks(self, queries: DataFrame) -> int:
        """Return the number of blocks needed to keep each within the row limit and the broadcast size limit."""
        row_bytes = 8 * F.size("vector").cast("long") + 16 * F.size("windows")
        num_queries, total_bytes = queries.agg(
            F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))
        ).first()
        blocks_by_size = min(
            total_bytes / max(MAX_BROADCAST_BYTES.get(queries.sparkSession), 1),
            num_queries,
        )
        return math.ceil(max(num_queries / self.queries_per_block, blocks_by_size, 1))

    def _scan(
        self, vectors: DataFrame, block: Broadcast, k: int, search_fn: ShardSearch
    ) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if len(block.value):
                queries = pa.concat_batches(block.value.to_batches())
                top_k = [
                    [TopKCandidates(k, **window) for window in windows]
                    for windows in queries["windows"].to_pylist()
                ]
                for shard in _iter_shards(batches, self.vectors_per_shard):
                    search_fn(queries, shard, top_k)
                yield _build_result_batch(queries["id"].to_pylist(), top_k)

        return vectors.mapInArrow(search_shards, _RESULT_SCHEMA)
