"""Exact k-means over integer vectors, accelerated with ns-bounds (Newling and Fleuret, 2016).

Each vector stores the distance to its assigned centroid and to the nearest other centroid in each centroid group,
along with the round in which each was computed. Stored distances are not updated when a centroid moves. Instead, the
bound test relaxes them by the norm of the centroid's net displacement since that round, which comes from the centroid
history and never exceeds the sum of its per-round moves. Groups that fail the test are scanned exactly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.llm.batches import list_array
from packlens.llm.vectors import (
    WIDE_INTEGER_TYPE,
    clip_to_int64,
    as_matrix,
    drop_null_vectors,
    select_exact_dtype,
    max_abs_value,
    clamp_to_long,
)
from packlens.sources.scratch import materialize

# Bounds are widened by this relative tolerance, which far exceeds the rounding error of storing them as floats.
_BOUND_TOLERANCE = 1e-6
# Approximate number of vector components or distances that a task holds in memory at a time.
_MAX_CELLS_PER_SLICE = 1 << 20
_STATE_SCHEMA = """vector array<long>, previous int, cluster int, upper float, upper_round int,
    lower array<float>, lower_round array<int>"""


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return (matrix * matrix).sum(axis=-1)


def _float_sqrt(values: np.ndarray) -> np.ndarray:
    return np.sqrt(values.astype(float))


@dataclass
class Bounds:
    """Each vector's ``cluster``, ``upper`` bound and per-group ``lower`` bounds, with the round each was computed."""

    cluster: np.ndarray
    upper: np.ndarray
    upper_round: np.ndarray
    lower: np.ndarray
    lower_round: np.ndarray

    @classmethod
    def unknown(cls, num_vectors: int, num_groups: int) -> "Bounds":
        """Create initial bounds that fail every test, forcing a full scan."""
        cluster, upper_round = np.zeros((2, num_vectors), np.int32)
        lower = np.zeros((num_vectors, num_groups), np.float32)
        lower_round = np.zeros((num_vectors, num_groups), np.int32)
        return cls(
            cluster,
            np.full(num_vectors, np.inf, np.float32),
            upper_round,
            lower,
            lower_round,
        )

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> "Bounds":
        per_vector = (
            np.array(batch[name]) for name in ("cluster", "upper", "upper_round")
        )
        per_group = (
            np.array(batch[name].flatten()).reshape(len(batch), -1)
            for name in ("lower", "lower_round")
        )
        return cls(*per_vector, *per_group)

    def columns(self) -> dict[str, np.ndarray | pa.Array]:
        sizes = np.full(*self.lower.shape)
        return {
            name: list_array(values.ravel(), sizes) if values.ndim > 1 else values
            for name, values in vars(self).items()
        }


class Centroids:
    """The current centroids, with each one's displacement since every round and the maximum displacement per group."""

    def __init__(self, history: np.ndarray, num_groups: int):
        self.round = len(history) - 1
        self.present = history[-1]
        self.groups = min(num_groups, len(self.present))
        self.group_bounds = (
            np.arange(self.groups + 1) * len(self.present) // self.groups
        )
        # Unsigned subtraction is exact across the full int64 range.
        deltas = np.maximum(history, self.present).view(np.uint64) - np.minimum(
            history, self.present
        ).view(np.uint64)
        self.displacement = np.linalg.norm(deltas.astype(float), axis=2) * (
            1 + _BOUND_TOLERANCE
        )
        self.group_displacement = np.maximum.reduceat(
            self.displacement, self.group_bounds[:-1], axis=1
        )

    def _exact(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dtype = select_exact_dtype(
            vectors.shape[1]
            * (max_abs_value(vectors) + max_abs_value(self.present)) ** 2
        )
        return vectors.astype(dtype), self.present.astype(dtype)

    def distances(self, vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return each vector's exact squared distance to the centroid of its cluster."""
        vectors, centroids = self._exact(vectors)
        return _squared_norms(vectors - centroids[clusters])

    def assign(self, vectors: np.ndarray, bounds: Bounds) -> int:
        """Assign each vector to its nearest centroid, updating ``bounds``. Return the number of distances computed."""
        lower = (
            bounds.lower * (1 - _BOUND_TOLERANCE)
            - self.group_displacement[bounds.lower_round, np.arange(self.groups)]
        )
        upper = (
            bounds.upper * (1 + _BOUND_TOLERANCE)
            + self.displacement[bounds.upper_round, bounds.cluster]
        )
        candidates = np.flatnonzero(lower.min(axis=1) <= upper)
        bounds.upper[candidates] = _float_sqrt(
            self.distances(vectors[candidates], bounds.cluster[candidates])
        )
        bounds.upper_round[candidates] = self.round
        scan_mask = lower[candidates] <= bounds.upper[candidates, None] * (
            1 + _BOUND_TOLERANCE
        )
        needs_rescan = scan_mask.any(axis=1)
        return len(candidates) + self._rescan(
            vectors, bounds, candidates[needs_rescan], scan_mask[needs_rescan]
        )

    def _rescan(
        self,
        vectors: np.ndarray,
        bounds: Bounds,
        rows: np.ndarray,
        scan_mask: np.ndarray,
    ) -> int:
        indices = np.arange(len(rows))
        # A reassigned vector needs a lower bound for its previous centroid, so its current group is always scanned.
        scan_mask[
            indices,
            np.searchsorted(self.group_bounds, bounds.cluster[rows], "right") - 1,
        ] = True
        vectors, centroids = self._exact(vectors[rows])
        sq_norms = _squared_norms(vectors)
        nearest, second_nearest = np.full((2, *scan_mask.shape), np.inf, vectors.dtype)
        nearest_cluster = np.zeros(scan_mask.shape, np.int32)
        for group, (start, end) in enumerate(pairwise(self.group_bounds)):
            scan_rows = np.flatnonzero(scan_mask[:, group])
            dot_products = vectors[scan_rows] @ centroids[start:end].T
            sq_dists = (
                sq_norms[scan_rows, None]
                - 2 * dot_products
                + _squared_norms(centroids[start:end])
            )
            nearest_cluster[scan_rows, group], nearest[scan_rows, group] = (
                start + sq_dists.argmin(axis=1),
                sq_dists.min(axis=1),
            )
            if end - start > 1:
                second_nearest[scan_rows, group] = np.partition(sq_dists, 1, axis=1)[
                    :, 1
                ]
        best_group = nearest.argmin(axis=1)
        bounds.cluster[rows], bounds.upper[rows] = nearest_cluster[
            indices, best_group
        ], _float_sqrt(nearest[indices, best_group])
        nearest[indices, best_group] = second_nearest[indices, best_group]
        bounds.lower[rows] = np.where(
            scan_mask, _float_sqrt(nearest), bounds.lower[rows]
        )
        bounds.lower_round[rows] = np.where(
            scan_mask, self.round, bounds.lower_round[rows]
        )
        return int(scan_mask.sum(axis=0) @ np.diff(self.group_bounds))


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _assign_clusters(
    state_df: DataFrame, centroids: Centroids, is_final: bool
) -> DataFrame:
    """Materialize the vectors with updated clusters and bounds, or only id, cluster and distance if ``is_final``."""
    broadcast_centroids = state_df.sparkSession.sparkContext.broadcast(centroids)
    rows_per_slice = max(
        _MAX_CELLS_PER_SLICE
        // max(centroids.present.shape[1], np.diff(centroids.group_bounds).max()),
        1,
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = broadcast_centroids.value
        for batch in _slice_batches(batches, rows_per_slice):
            vectors = as_matrix(batch["vector"], centroids.present.shape[1])
            bounds = (
                Bounds.read(batch)
                if centroids.round
                else Bounds.unknown(len(batch), centroids.groups)
            )
            centroids.assign(vectors, bounds)
            if is_final:
                result = {
                    "cluster": bounds.cluster,
                    "distance": clip_to_int64(
                        centroids.distances(vectors, bounds.cluster)
                    ),
                }
            else:
                previous = (
                    batch["cluster"]
                    if centroids.round
                    else pa.nulls(len(batch), pa.int32())
                )
                result = {
                    "vector": batch["vector"],
                    "previous": previous,
                    **bounds.columns(),
                }
            yield pa.record_batch({"id": batch["id"], **result})

    schema = f"id {state_df.schema['id'].dataType.simpleString()}, {'cluster int, distance long' if is_final else _STATE_SCHEMA}"
    assigned_df = materialize(state_df.mapInArrow(assign, schema))
    broadcast_centroids.unpersist()
    return assigned_df


def _update_cluster_totals(state_df: DataFrame, totals: np.ndarray) -> None:
    """Incrementally update each cluster's sums and count (the last column) from the vectors that changed cluster."""
    reassigned_df = state_df.filter(~F.col("cluster").eqNullSafe(F.col("previous")))
    signed_df = reassigned_df.selectExpr(
        "vector", "stack(2, cluster, 1, previous, -1) AS (cluster, sign)"
    ).dropna()
    exploded_df = signed_df.select(
        "cluster",
        "sign",
        F.posexplode(F.array_append("vector", 1)).alias("dimension", "value"),
    )
    deltas_df = exploded_df.groupBy("cluster", "dimension").agg(
        F.sum(F.col("value").cast("decimal(20, 0)") * F.col("sign"))
    )
    clusters, dimensions, sums = deltas_df.toArrow().columns
    totals[clusters.to_numpy(), dimensions.to_numpy()] += np.array(
        list(map(int, sums.to_pylist())), object
    )


def _sample_initial_centroids(
    vectors: DataFrame, k: int, seed: int, dimensions: int
) -> np.ndarray:
    sample_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    sampled_rows = (
        vectors.withColumn("draw", sample_key)
        .orderBy(F.asc_nulls_last("draw"), "vector")
        .limit(k)
        .collect()
    )
    return np.array([row.vector for row in sampled_rows], np.int64).reshape(
        -1, dimensions
    )


class ClusteringResult(NamedTuple):
    """``members`` has each vector's id, ``cluster`` and squared ``distance``.

    ``clusters`` has one row per ``cluster``, including empty ones, with its ``centroid``, ``size`` and ``inertia``.
    """

    members: DataFrame
    clusters: DataFrame


def collect_centroids(clusters: DataFrame) -> list[list[int]]:
    """Collect the centroids from ``clusters`` in cluster order, for use as the ``start`` of another run."""
    return [
        centroid
        for _, centroid in sorted(clusters.select("cluster", "centroid").collect())
    ]


def _validate_initial_centroids(
    start: Sequence[Sequence[int]], k: int, dimensions: int
) -> np.ndarray:
    if not 0 < len(start) <= k or any(
        len(centroid) != dimensions for centroid in start
    ):
        raise ValueError(
            f"start must hold 1 to {k} centroids of {dimensions} components"
        )
    return np.array(start, np.int64)


def _summarize_clusters(
    spark: SparkSession, members_df: DataFrame, centroids: np.ndarray
) -> DataFrame:
    centroid_lists = list_array(centroids.ravel(), np.full(*centroids.shape))
    columns = {"cluster": np.arange(len(centroids)), "centroid": centroid_lists}
    inertia = clamp_to_long(F.sum(F.col("distance").cast(WIDE_INTEGER_TYPE)))
    totals_df = members_df.groupBy("cluster").agg(
        F.count("*").alias("size"), inertia.alias("inertia")
    )
    centroids_df = spark.createDataFrame(
        pa.table(columns), "cluster int, centroid array<long>"
    )
    return materialize(centroids_df.join(totals_df, "cluster", "left").fillna(0))


def k_means(
    df: DataFrame,
    k: int,
    dimensions: int,
    rounds: int,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    bounds_per_vector: int = 16,
    start: Sequence[Sequence[int]] | None = None,
) -> ClusteringResult:
    """Cluster integer vectors, with results identical to brute-force k-means (Lloyd's algorithm).

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``, or all vectors if there
    are fewer. Each round assigns every vector to its nearest centroid, breaking ties by lowest index, and then moves
    each centroid to the mean of its vectors, rounded down. Empty clusters keep their centroid. A final assignment
    follows the last round. Pass ``start`` to replace the sampled centroids, either to resume exactly where an earlier
    run ended or, with zero rounds, to assign new vectors to its clusters.

    Vectors that are null, contain a null or do not have ``dimensions`` components are dropped, and other columns are
    ignored. Every remaining row is counted and assigned, including duplicates. Rows with a null id are sampled last.
    A distance or inertia that overflows a long is clamped to the maximum long. Empty input produces no clusters,
    apart from those in ``start``.

    Vectors are never shuffled, so a cluster can be of any size. Only the centroids and their sums are collected to the
    driver. A higher ``bounds_per_vector`` skips more distance computations but increases the state stored per round.
    """
    spark = df.sparkSession
    vectors = drop_null_vectors(df, vector_column, F.col(id_column).alias("id"))
    state_df = vectors.filter(F.size("vector") == dimensions)
    history = (
        _sample_initial_centroids(state_df, k, seed, dimensions)
        if start is None
        else _validate_initial_centroids(start, k, dimensions)
    )[None]
    if history.size:
        totals = np.zeros((history.shape[1], dimensions + 1), object)
        for _ in range(rounds):
            state_df = _assign_clusters(
                state_df, Centroids(history, bounds_per_vector), is_final=False
            )
            _update_cluster_totals(state_df, totals)
            sums, sizes = totals[:, :-1], totals[:, -1:]
            means = np.where(
                sizes > 0, sums // np.maximum(sizes, 1), history[-1]
            ).astype(np.int64)
            if (means == history[-1]).all():
                break
            history = np.concatenate([history, means[None]])
        members_df = _assign_clusters(
            state_df, Centroids(history, bounds_per_vector), is_final=True
        )
    else:
        members_df = state_df.selectExpr("id", "0 AS cluster", "0L AS distance").limit(
            0
        )
    return ClusteringResult(
        members_df.withColumnRenamed("id", id_column),
        _summarize_clusters(spark, members_df, history[-1]),
    )
