"""A character-bigram naive Bayes classifier that needs no text encoder and tolerates typos and missing spaces."""

from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.models.classifiers import Classifier, with_prediction
from packlens.models.encoders import NO_ENCODER, TextEncoder
from packlens.schemas import CLEAN_DESCRIPTION, TYPE_CATEGORY, UNIT_GROUP

# Rounds away floating-point error from the logarithms, which could push exactly 0.6 below that threshold.
_CONFIDENCE_DECIMALS = 12
# Sentinel token added once per row, so its count equals the class size.
_ALL_ROWS_TOKEN = ""


def _tokens() -> Column:
    """Return the character bigrams of the cleaned text, followed by the unit group and type category."""
    bigrams = F.regexp_extract_all(CLEAN_DESCRIPTION, F.lit("(?s)(?=(..))"), 1)
    return F.concat(bigrams, F.array(UNIT_GROUP, TYPE_CATEGORY))


@dataclass(frozen=True)
class NaiveBayesClassifier(Classifier):
    """Multinomial naive Bayes with add-one smoothing. Out-of-vocabulary tokens are ignored.

    Cleaned text has fewer than 40 distinct characters, so the count table stays small regardless of the row count.
    """

    class_sizes: dict[str, int]
    token_counts: dict[str, dict[str, int]]
    encoder = NO_ENCODER

    @classmethod
    def fit(cls, features_df: DataFrame, label: str) -> Self:
        """Fit on a non-null label column in a single pass."""
        tokens_df = features_df.select(
            label, F.explode(F.array_append(_tokens(), _ALL_ROWS_TOKEN)).alias("token")
        )
        token_counts = {}
        for class_name, token, count in (
            tokens_df.groupBy(label, "token").count().collect()
        ):
            token_counts.setdefault(token, {})[class_name] = count
        return cls(token_counts.pop(_ALL_ROWS_TOKEN, {}), token_counts)

    def predict(self, embedded_df: DataFrame) -> DataFrame:
        """Add ``prediction``. A model fitted on no examples predicts null with confidence 0."""
        classes = sorted(self.class_sizes)
        vocabulary = sorted(self.token_counts)
        if not classes:
            return with_prediction(
                embedded_df, embedded_df.columns, classes, F.array(F.lit(0.0))
            )
        smoothed = np.array(
            [
                [self.token_counts[token].get(name, 0) + 1 for token in vocabulary]
                for name in classes
            ]
        )
        log_likelihoods = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        log_priors = np.log([self.class_sizes[name] for name in classes])

        def compute_posteriors(tokens: pa.Array) -> pa.Array:
            token_ids = pc.index_in(tokens.flatten(), pa.array(vocabulary))
            row_ids = (
                pc.list_parent_indices(tokens).filter(token_ids.is_valid()).to_numpy()
            )
            known_ids = token_ids.drop_null().to_numpy()
            scores = (
                log_priors
                + np.array(
                    [
                        np.bincount(row_ids, weights[known_ids], len(tokens))
                        for weights in log_likelihoods
                    ]
                ).T
            )
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            posteriors = exp_scores / exp_scores.sum(axis=1, keepdims=True)
            return pa.FixedSizeListArray.from_arrays(
                posteriors.ravel(), len(classes)
            ).cast(pa.list_(pa.float64()))

        probabilities = F.arrow_udf(compute_posteriors, "array<double>")(_tokens())
        return with_prediction(
            embedded_df,
            embedded_df.columns,
            classes,
            probabilities,
            _CONFIDENCE_DECIMALS,
        )

    def write(self, spark: SparkSession, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, about: dict, encoder: TextEncoder
    ) -> Self:
        return cls(about["class_sizes"], about["token_counts"])
