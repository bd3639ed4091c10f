"""Sparse logistic regression with FTRL-Proximal (McMahan et al., 2013), trained in parallel shards.

Each coordinate has three accumulators: the gradient sum (``linear``), the accumulated inverse learning rate
(``stiffness``) and the sum of squared gradients (``squares``). Its weight is exactly zero while the linear term
stays within the L1 penalty. All three are sums over examples, so shard updates are merged by addition.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm import ragged
from packlens.llm.batches import value_sizes

_ACCUMULATOR_FIELDS = ("linear", "stiffness", "squares")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer with per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    merges: int = 3
    passes_per_merge: int = 4
    rows_per_step: int = 16
    rows_per_shard: int = 10_000

    def weights(self, linear: np.ndarray, inverse_rates: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return soft_thresholded / (self.beta / self.alpha + inverse_rates + self.l2)

    def learn(
        self,
        state: np.ndarray,
        shard: pa.Table,
        feature_values: np.ndarray,
        intercept: float,
    ) -> np.ndarray:
        """Run ``passes_per_merge`` mini-batch epochs over a shard and return the three updated accumulator rows."""
        linear, inverse_rates, squares = new_state = state.copy()
        shard = shard.sort_by("order")
        coordinates = shard["coordinates"].combine_chunks()
        labels = shard["label"].to_numpy()
        sizes = value_sizes(coordinates)
        flat_coordinates = coordinates.flatten().to_numpy()
        offsets = ragged.sizes_to_offsets(sizes)
        for start in [
            *range(0, len(labels), self.rows_per_step)
        ] * self.passes_per_merge:
            end = min(start + self.rows_per_step, len(labels))
            active, inverse_indices = np.unique(
                flat_coordinates[offsets[start] : offsets[end]], return_inverse=True
            )
            row_indices = ragged.owners(sizes[start:end])
            weights = self.weights(linear[active], inverse_rates[active])
            margins = intercept + np.bincount(
                row_indices,
                (weights * feature_values[active])[inverse_indices],
                end - start,
            )
            gradient = feature_values[active] * np.bincount(
                inverse_indices, (sigmoid(margins) - labels[start:end])[row_indices]
            )
            sigma = (
                np.sqrt(squares[active] + gradient**2) - np.sqrt(squares[active])
            ) / self.alpha
            linear[active] += gradient - sigma * weights
            inverse_rates[active] += sigma
            squares[active] += gradient**2
        return new_state

    def fit(
        self, examples: DataFrame, feature_values: np.ndarray, intercept: float = 0.0
    ) -> np.ndarray:
        """Fit weights on materialized ``examples`` with a ``label``, distinct ``coordinates`` and a random ``order``.

        Each listed coordinate takes its value from ``feature_values``. The fixed ``intercept`` is added to every margin.
        """
        num_shards = max(math.ceil(examples.count() / self.rows_per_shard), 1)
        sharded_df = examples.withColumn(
            "shard", F.pmod("order", F.lit(num_shards))
        ).repartition(num_shards, "shard")
        state = np.zeros((len(_ACCUMULATOR_FIELDS), len(feature_values)))
        # Split the accumulators and the regularization penalties evenly across shards.
        shard_learner = replace(
            self,
            beta=self.beta / num_shards,
            l1=self.l1 / num_shards,
            l2=self.l2 / num_shards,
        )
        for _ in range(self.merges):
            state = state + shard_learner._progress(
                sharded_df, state / num_shards, feature_values, intercept
            )
        return self.weights(*state[:2])

    def _progress(
        self,
        sharded_df: DataFrame,
        state: np.ndarray,
        feature_values: np.ndarray,
        intercept: float,
    ) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            delta = self.learn(state, shard, feature_values, intercept) - state
            updated = np.flatnonzero(delta.any(axis=0))
            return pa.table(
                [updated, *(accumulator[updated] for accumulator in delta)],
                ["coordinate", *_ACCUMULATOR_FIELDS],
            )

        schema = ", ".join(
            ["coordinate long", *(f"{name} double" for name in _ACCUMULATOR_FIELDS)]
        )
        deltas_df = sharded_df.groupBy("shard").applyInArrow(train_shard, schema)
        coordinates, *sums = (
            deltas_df.groupBy("coordinate").sum(*_ACCUMULATOR_FIELDS).toArrow().columns
        )
        total_delta = np.zeros_like(state)
        total_delta[:, coordinates.to_numpy()] = [column.to_numpy() for column in sums]
        return total_delta
