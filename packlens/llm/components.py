"""Connected components of a graph that is too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.batches import rebatch_by_key
from packlens.operators.skew import salted_join
from packlens.sources.scratch import materialize

EDGE_SCHEMA = "node long, parent long"
_EDGES_PER_BATCH = 1_000_000


def contract_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a minimal set with the same connectivity: one from each node to its smallest reachable node."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(node_ids))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    has_parent = roots != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[has_parent], "parent": node_ids[roots[has_parent]]}
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", _EDGES_PER_BATCH):
        yield contract_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component as ``parent``. The smallest node itself gets no row.

    ``edges`` must point from a ``node`` to a smaller ``parent``. Two steps alternate until convergence, as in the
    small-star and large-star algorithm (Kiveris et al., 2014): each task contracts the edges of its nodes, and then
    each edge is redirected to its grandparent (pointer jumping). The number of iterations is logarithmic in component
    size, and edges to the root of a very large component are salted to avoid join skew.
    """
    previous_checksum = None
    while True:
        partitioned_df = edges.repartition("node").sortWithinPartitions(
            "node", "parent"
        )
        edges = materialize(partitioned_df.mapInArrow(_contract_batches, EDGE_SCHEMA))
        # Any change removes an edge or lowers a parent id, so the count and sum are enough to detect convergence.
        checksum = edges.agg(
            F.count("*"), F.sum(F.col("parent").cast("decimal(38, 0)"))
        ).first()
        if checksum == previous_checksum or not checksum[0]:
            return edges
        previous_checksum = checksum
        grandparents_df = edges.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        joined_df = salted_join(edges, grandparents_df, ["parent"], "left", ["node"])
        edges = joined_df.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
