"""Scores toxicity with a sparse logistic regression over hashed word n-grams and skip-grams.

A text has thousands of features, and a single one can make it toxic. The hash space is therefore large enough that
harmless features do not collide with toxic ones, and Spark first counts them all to drop those unrelated to the label.
Word stems are features too, so that an insult is recognised in forms that are absent from the training data.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.llm import ragged
from packlens.llm.batches import (
    SLICE_BYTES,
    PerWorker,
    to_code_points,
    list_array,
    apply_sliced_udf,
    value_sizes,
    slice_bounds,
    to_strings,
)
from packlens.llm.corpus import (
    sample_labelled_documents,
    checkpoint_to_parquet,
    text_or_empty,
)
from packlens.llm.ftrl import Ftrl, sigmoid
from packlens.llm.words import Words, build_character_table
from packlens.sources.scratch import materialize

# Word offsets for each feature type: unigrams, bigrams, and skip-grams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# A fixed-length prefix approximates a word's stem, which avoids language-specific stemming rules.
STEM_LENGTH = 5
# A stem's first three occurrences are separate features, as abuse tends to repeat it and a mere mention does not.
STEM_WEIGHT = 3
# The 99.9th percentile of the chi-squared distribution with one degree of freedom.
_MIN_G_STATISTIC = 10.83
_MIN_TOXIC_TEXTS = 2
_FILTER_BITS = 23
# Clean texts are counted only for features that pass a bit filter indexed by this many hash bits. A fuller filter
# gives more false positives, but never false negatives.
_SCREEN_BITS = 24


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of each feature type's occurrences. Words are lower-cased alphanumeric runs."""
    code_points, sizes = to_code_points([text.lower() for text in to_strings(texts)])
    words = Words.find(
        code_points,
        sizes,
        np.char.isalnum(build_character_table(code_points))[code_points],
    )
    for offsets in NGRAM_OFFSETS:
        hashes, is_complete = words.grams(offsets)
        yield words.text[: len(hashes)][is_complete], hashes[is_complete].view(np.int64)
    rows, stems = words.stems(code_points, STEM_LENGTH)
    order = np.argsort(stems ^ rows)
    run_starts, stem_counts = ragged.runs(
        ragged.flag_run_starts(rows[order], stems[order])
    )
    for occurrence in range(STEM_WEIGHT):
        indices = order[run_starts[stem_counts > occurrence]]
        yield rows[indices], stems[indices] + occurrence


def _find_feature_occurrences(
    texts: pa.Array, bit_filter: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature hash) pairs that pass the optional ``bit_filter``, sorted by hash."""
    rows, hashes = map(np.concatenate, zip(*_extract_features(texts)))
    if bit_filter is not None:
        bits = hashes.view(np.uint64) >> np.uint64(64 - _SCREEN_BITS)
        passed = np.flatnonzero(
            bit_filter[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)
        )
        rows, hashes = rows[passed], hashes[passed]
    order = np.lexsort((rows, hashes))
    distinct = order[ragged.flag_run_starts(rows[order], hashes[order])]
    return rows[distinct], hashes[distinct]


class _FeatureIndex:
    """Looks up text features in a sorted array of hashes. A bit filter rejects most misses before the search."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._may_occur = np.zeros(1 << _FILTER_BITS, bool)
        self._may_occur[hashes >> (64 - _FILTER_BITS)] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, feature index) pairs in sorted order."""
        matches = []
        for rows, hashes in _extract_features(texts):
            candidates = np.flatnonzero(self._may_occur[hashes >> (64 - _FILTER_BITS)])
            candidates = candidates[np.argsort(hashes[candidates])]
            feature_indices = np.searchsorted(self._hashes[:-1], hashes[candidates])
            matches.append(
                (rows[candidates] << 32 | feature_indices)[
                    self._hashes[feature_indices] == hashes[candidates]
                ]
            )
        pairs = np.sort(np.concatenate(matches))
        return np.divmod(pairs[ragged.flag_run_starts(pairs)], 1 << 32)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model. A text's log-odds are ``bias`` plus the weights of the features it contains."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame, text_column: str = "text") -> Column:
        """Return the probability that each full text is toxic. Null and empty texts are scored on the bias alone."""
        index = PerWorker(documents.sparkSession, _FeatureIndex, self.hashes)
        weights, bias = self.weights, self.bias

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            rows, features = index.get().find(texts)
            return pa.array(
                sigmoid(bias + np.bincount(rows, weights[features], len(texts)))
            )

        return apply_sliced_udf(predict_toxicity, "double", text_or_empty(text_column))

    def to_json(self) -> str:
        return json.dumps(vars(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        fields = json.loads(text)
        return cls(
            np.array(fields["hashes"], np.int64),
            np.array(fields["weights"]),
            fields["bias"],
        )


def _deduplicate_texts(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Deduplicate by ``text`` and set ``is_toxic`` by majority vote. Groups by digest rather than by the full text."""
    rebalanced = labelled.hint("rebalance")
    key_columns = {
        "row": F.monotonically_increasing_id(),
        "digest": F.unhex(F.sha2("text", 256)),
    }
    keyed = checkpoint_to_parquet(rebalanced.withColumns(key_columns), "sample")
    majority_labels = keyed.groupBy("digest").agg(
        F.min("row").alias("row"), (F.avg("label") >= 0.5).alias("is_toxic")
    )
    selected = materialize(
        majority_labels.orderBy("digest").limit(max_rows).drop("digest")
    )
    return keyed.join(F.broadcast(selected), "row").select("text", "is_toxic")


def _count_texts_per_feature(
    sample: DataFrame, bit_filter: np.ndarray | None = None
) -> DataFrame:
    """Count the ``clean`` and ``toxic`` texts that contain each feature ``hash``."""
    broadcast_filter = sample.sparkSession.sparkContext.broadcast(bit_filter)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
            for start, length in slice_bounds(value_sizes(batch["text"]), SLICE_BYTES):
                rows, hashes = _find_feature_occurrences(
                    batch["text"].slice(start, length), broadcast_filter.value
                )
                run_starts, text_counts = ragged.runs(ragged.flag_run_starts(hashes))
                toxic_counts = ragged.segment_sums(is_toxic[start + rows], text_counts)
                yield pa.record_batch(
                    {
                        "hash": hashes[run_starts],
                        "clean": text_counts - toxic_counts,
                        "toxic": toxic_counts,
                    }
                )

    partial_counts = sample.mapInArrow(
        count_partition, "hash long, clean long, toxic long"
    )
    return partial_counts.groupBy("hash").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _build_bit_filter(features: DataFrame) -> np.ndarray:
    """Build a fixed-size bit filter with the bit for each feature hash set."""
    bit = F.shiftrightunsigned("hash", 64 - _SCREEN_BITS).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    word_indices, words = (
        features.groupBy(F.shiftright(bit, 6)).agg(F.bit_or(mask)).toArrow().columns
    )
    bit_filter = np.zeros(1 << (_SCREEN_BITS - 6), np.int64)
    bit_filter[word_indices.to_numpy()] = words.to_numpy()
    return bit_filter.view(np.uint64)


def _g_statistic(class_totals: dict[str, int]) -> Column:
    """Compute the G statistic of each feature's 2x2 contingency table against the label, given the texts per class."""
    num_texts = max(sum(class_totals.values()), 1)
    feature_total = F.col("clean") + F.col("toxic")
    terms = []
    for label, total in class_totals.items():
        for observed, marginal in (
            (F.col(label), feature_total),
            (total - F.col(label), num_texts - feature_total),
        ):
            terms.append(
                F.when(
                    observed > 0,
                    observed * F.log(observed / (marginal * (total / num_texts))),
                ).otherwise(0.0)
            )
    return 2 * sum(terms)


def _select_features(sample: DataFrame, class_totals: dict[str, int]) -> pa.Table:
    """Return text counts, sorted by hash, for the features that occur in enough toxic texts and pass the G-test."""
    has_min_support = F.col("toxic") >= _MIN_TOXIC_TEXTS
    bit_filter = _build_bit_filter(
        _count_texts_per_feature(sample.filter("is_toxic")).filter(has_min_support)
    )
    significant = _count_texts_per_feature(sample, bit_filter).filter(
        has_min_support & (_g_statistic(class_totals) >= _MIN_G_STATISTIC)
    )
    return significant.toArrow().sort_by("hash")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_training_rows: int = 50_000,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on the full texts of at most ``max_training_rows`` labelled documents, deduplicated by text.

    Feature selection is univariate, so it does not depend on the number of features. A feature's value is its
    smoothed log-likelihood ratio, which lets informative features overcome the L1 penalty first. If there are no
    labelled rows, every text scores 0.5.
    """
    sample = _deduplicate_texts(
        sample_labelled_documents(documents, labels, label_column, max_training_rows),
        max_training_rows,
    )
    class_totals = sample.agg(
        F.count_if(~F.col("is_toxic")).alias("clean"),
        F.count_if("is_toxic").alias("toxic"),
    ).first()
    hashes, *counts = (
        column.to_numpy()
        for column in _select_features(sample, class_totals.asDict()).columns
    )
    class_priors = (np.array(class_totals)[:, None] + 1) / (sum(class_totals) + 2)
    clean_rate, toxic_rate = (counts + class_priors) / class_priors
    feature_values = np.log(toxic_rate / clean_rate)
    index = PerWorker(sample.sparkSession, _FeatureIndex, hashes)

    def find_feature_indices(texts: pa.Array) -> pa.Array:
        rows, features = index.get().find(texts)
        return list_array(features, np.bincount(rows, minlength=len(texts)))

    examples = sample.select(
        F.xxhash64("text").alias("order"),
        F.col("is_toxic").cast("double").alias("label"),
        F.array_append(
            apply_sliced_udf(find_feature_indices, "array<int>", F.col("text")),
            len(hashes),
        ).alias("coordinates"),
    )
    prior_log_odds = math.log(class_priors[1, 0] / class_priors[0, 0])
    coefficients = learner.fit(
        materialize(examples), np.append(feature_values, 1.0), prior_log_odds
    )
    nonzero = np.flatnonzero(coefficients[:-1])
    return ToxicityModel(
        hashes[nonzero],
        coefficients[nonzero] * feature_values[nonzero],
        prior_log_odds + coefficients[-1],
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the toxicity from 0 to 1. All rows are preserved, and no shuffle is required."""
    return documents.withColumn("score", model.score(documents, text_column))
