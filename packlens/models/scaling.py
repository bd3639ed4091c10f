"""Per-model length standardisation and categorical feature encoding."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.functions.arrays import string_array
from packlens.models.encoders import COMPACT_ENCODER, EMBEDDING, TextEncoder
from packlens.operators.rows import named
from packlens.schemas import (
    CLEAN_DESCRIPTION,
    DESCRIPTION_LENGTH,
    TYPE_CATEGORY,
    UNIT_GROUP,
)
from packlens.sources import filesystem

_FILE_NAME = "scaling.json"


@dataclass(frozen=True)
class FeatureScaling:
    """Standardises the description length and ordinal-encodes unit groups and type categories in sorted order."""

    length_mean: float
    length_deviation: float
    unit_groups: list[str]
    type_categories: list[str]

    @classmethod
    def fit(cls, features_df: DataFrame) -> "FeatureScaling":
        """Compute the statistics in a single pass. Both categorical columns have small, fixed vocabularies."""
        mean, stddev, unit_groups, type_categories = features_df.agg(
            F.avg(DESCRIPTION_LENGTH),
            F.stddev_pop(DESCRIPTION_LENGTH),
            F.collect_set(UNIT_GROUP),
            F.collect_set(TYPE_CATEGORY),
        ).first()
        return cls(
            mean or 0.0, stddev or 0.0, sorted(unit_groups), sorted(type_categories)
        )

    def scaled_length(self) -> Column:
        """Return the z-score of the description length, or 0 if the fitted lengths had zero variance."""
        if not self.length_deviation:
            return F.lit(0.0)
        return (F.col(DESCRIPTION_LENGTH) - self.length_mean) / self.length_deviation

    def columns(self) -> dict[str, Column]:
        """Return ``scaled_length``, ``unit_code`` and ``type_code``. Values unseen during fitting get code -1."""

        def ordinal_encode(column: str, vocabulary: list[str]) -> Column:
            return (F.array_position(string_array(vocabulary), F.col(column)) - 1).cast(
                "int"
            )

        return {
            "scaled_length": self.scaled_length(),
            "unit_code": ordinal_encode(UNIT_GROUP, self.unit_groups),
            "type_code": ordinal_encode(TYPE_CATEGORY, self.type_categories),
        }

    def indicators(self) -> Column:
        """Return the one-hot encodings of the unit group and the type category, concatenated into one array."""

        def one_hot_encode(column: str, vocabulary: list[str]) -> Column:
            return F.transform(
                string_array(vocabulary),
                lambda value: (value == F.col(column)).cast("double"),
            )

        return F.concat(
            one_hot_encode(UNIT_GROUP, self.unit_groups),
            one_hot_encode(TYPE_CATEGORY, self.type_categories),
        )

    def feature_array(self) -> Column:
        """Return the ``embedding`` concatenated with the scaled length, unit code and type code."""
        return F.concat(
            vector_to_array(F.col(EMBEDDING), "float32"),
            F.array(*self.columns().values()),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        filesystem.write_text(
            spark,
            filesystem.join(folder, _FILE_NAME),
            json.dumps(asdict(self), indent=2),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureScaling":
        return cls(
            **json.loads(
                filesystem.read_text(spark, filesystem.join(folder, _FILE_NAME))
            )
        )


def with_feature_array(
    features_df: DataFrame,
    scaling: FeatureScaling,
    encoder: TextEncoder = COMPACT_ENCODER,
) -> DataFrame:
    """Add the scaled and encoded columns, and ``features``: the embedding followed by those three values."""
    feature_columns = named({**scaling.columns(), "features": scaling.feature_array()})
    return encoder.encode(features_df, CLEAN_DESCRIPTION).select(
        *features_df.columns, *feature_columns
    )
