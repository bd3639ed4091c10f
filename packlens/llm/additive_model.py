"""A generalised additive model with pairwise interactions (Lou et al., 2013) for binary classification.

Features are binned. Boosting cycles through the terms, fits a shallow tree to each term's gradient histogram and adds
the leaf values, scaled by the learning rate, to that term's lookup table. A prediction sums one entry from each table.
"""

import json
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from packlens.llm.ftrl import sigmoid

# The feature indices of a lookup table: a single feature or an interacting pair.
Term = tuple[int, ...]

BINS = 128
# Pairwise terms use coarser bins, each spanning this many single-feature bins.
_PAIR_BIN_WIDTH = 4
_PAIR_BINS = BINS // _PAIR_BIN_WIDTH


def _compute_bin_edges(features: np.ndarray) -> list[np.ndarray]:
    """Return each feature's bin edges: half are quantiles, half evenly spaced to cover the gaps between clusters."""
    if not len(features):
        return [np.zeros(0)] * features.shape[1]
    quantiles = np.quantile(features, np.linspace(0.001, 0.999, BINS // 2), axis=0)
    return [
        np.union1d(column, np.linspace(column[0], column[-1], BINS // 2)[1:-1])
        for column in quantiles.T
    ]


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T)
        ]
    )


def _cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    return (
        bins[term[0]] // _PAIR_BIN_WIDTH * _PAIR_BINS + bins[term[1]] // _PAIR_BIN_WIDTH
    )


def _gradient_histogram(
    cells: np.ndarray, term: Term, labels: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Return the per-cell sums of residuals and Hessians as two stacked 2D arrays."""
    shape = (BINS, 1) if len(term) == 1 else (_PAIR_BINS, _PAIR_BINS)
    gradient_stats = (labels - probabilities, probabilities * (1 - probabilities))
    return np.array(
        [
            np.bincount(cells, weights, shape[0] * shape[1]).reshape(shape)
            for weights in gradient_stats
        ]
    )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model whose lookup tables hold the log-odds contribution of each feature or feature pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def predict(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        return sigmoid(
            self.intercept
            + sum(
                table[_cell_indices(bins, term)] for term, table in self.tables.items()
            )
        )

    def to_json(self) -> str:
        return json.dumps(
            {**vars(self), "tables": list(self.tables.items())},
            default=np.ndarray.tolist,
        )

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        payload = json.loads(text)
        tables = {tuple(term): np.array(table) for term, table in payload["tables"]}
        return cls(list(map(np.array, payload["edges"])), payload["intercept"], tables)


@dataclass(frozen=True)
class CyclicBoosting:
    """Fits main effects first, then the top ``pairs`` interactions, ranked by their gain on the residuals."""

    cycles: int = 60
    pairs: int = 8
    pair_cycles: int = 20
    depth: int = 2
    learning_rate: float = 0.05
    l2: float = 1.0

    def _tree(self, histogram: np.ndarray, depth: int) -> np.ndarray:
        """Fit a tree greedily and return each cell's leaf value, computed as a Newton step."""
        total = histogram.sum(axis=(1, 2))
        best_gain = total[0] ** 2 / (total[1] + self.l2)
        best_split = None
        for axis in (1, 2) if depth else ():
            left = histogram.sum(axis=3 - axis).cumsum(axis=1)[:, :-1]
            gains = sum(
                child[0] ** 2 / (child[1] + self.l2)
                for child in (left, total[:, None] - left)
            )
            if gains.size and gains.max() > best_gain:
                # Splits separated only by empty bins tie on gain; the middle one generalises best.
                ties = np.flatnonzero(gains == gains.max())
                best_gain = gains.max()
                best_split = (axis, ties[len(ties) // 2] + 1)
        if best_split is None:
            return np.full(histogram.shape[1:], total[0] / (total[1] + self.l2))
        axis, split_index = best_split
        return np.concatenate(
            [
                self._tree(child, depth - 1)
                for child in np.split(histogram, [split_index], axis)
            ],
            axis - 1,
        )

    def _boost(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        margins: np.ndarray,
        terms: list[Term],
        cycles: int,
    ) -> dict:
        """Fit and return a lookup table for each term, updating ``margins`` in place."""
        cells = {term: _cell_indices(bins, term) for term in terms}
        tables = {}
        for term in terms * cycles:
            histogram = _gradient_histogram(cells[term], term, labels, sigmoid(margins))
            step = self.learning_rate * self._tree(histogram, self.depth).ravel()
            tables[term] = tables.get(term, 0) + step
            margins += step[cells[term]]
        return tables

    def _strongest_pairs(
        self, bins: np.ndarray, labels: np.ndarray, probabilities: np.ndarray
    ) -> list[Term]:
        def interaction_gain(pair: Term) -> float:
            histogram = _gradient_histogram(
                _cell_indices(bins, pair), pair, labels, probabilities
            )
            return (histogram[0] * self._tree(histogram, self.depth)).sum()

        return sorted(
            combinations(range(len(bins)), 2), key=interaction_gain, reverse=True
        )[: self.pairs]

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit a model to a feature matrix with one row per label. Empty input gives a model that predicts 0.5."""
        edges = _compute_bin_edges(features)
        bins = _bin_features(features, edges)
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), intercept)
        tables = self._boost(
            bins,
            labels,
            margins,
            [(feature,) for feature in range(len(bins))],
            self.cycles,
        )
        pairs = self._strongest_pairs(bins, labels, sigmoid(margins))
        return AdditiveModel(
            edges,
            intercept,
            tables | self._boost(bins, labels, margins, pairs, self.pair_cycles),
        )
