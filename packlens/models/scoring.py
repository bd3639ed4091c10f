"""Hierarchical scoring with one category model and one subcategory model per routed category."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.functions.labels import (
    CONFIDENCE_THRESHOLD,
    ROUTED_CATEGORIES,
    Label,
    apply_threshold,
    choose_label,
    fallback_label,
)
from packlens.models.classifiers import Classifier, load_stored_encoder
from packlens.models.embeddings import wrap_with_cache
from packlens.models.encoders import TextEncoder
from packlens.operators.rows import named, union_all
from packlens.schemas import CATEGORY, CLEAN_DESCRIPTION, SUBCATEGORY, Level
from packlens.session import map_concurrently
from packlens.sources.scratch import materialize

CATEGORY_MODEL = "category_model"


def subcategory_model_name(category: str) -> str:
    """Return the registry name of a category's subcategory model."""
    return f"subcategory_model_{category}"


@dataclass(frozen=True)
class ModelNames:
    """Registry names of the category model and of each routed category's subcategory model."""

    category: str
    subcategories: Mapping[str, str]

    @property
    def all(self) -> list[str]:
        return [self.category, *self.subcategories.values()]


DEFAULT_MODEL_NAMES = ModelNames(
    CATEGORY_MODEL, {name: subcategory_model_name(name) for name in ROUTED_CATEGORIES}
)


def _prediction_to_label(model_name: str, threshold: float) -> Label:
    """Convert ``prediction`` to a label with the model name as its reason, then apply the confidence threshold."""
    predicted_label = Label(
        F.col("prediction.label"), F.col("prediction.confidence"), F.lit(model_name)
    )
    return apply_threshold(predicted_label, threshold)


def _fill_missing_label(df: DataFrame, level: Level, label: Label) -> DataFrame:
    """Set the label at ``level`` for rows flagged as needing one."""
    existing_label = Label(*map(F.col, level.columns))
    return df.withColumns(
        choose_label(F.col(level.needs_model), label, existing_label).at(level)
    ).drop("prediction")


def with_category(
    features_df: DataFrame,
    encoder: TextEncoder,
    model: Classifier,
    threshold: float = CONFIDENCE_THRESHOLD,
    model_name: str = CATEGORY_MODEL,
) -> DataFrame:
    """Score each row with the category model, adding ``category``, ``confidence`` and ``reason``."""
    label_columns = dict(
        zip(
            ("category", "confidence", "reason"),
            _prediction_to_label(model_name, threshold),
        )
    )
    return model.predict(encoder.encode(features_df, CLEAN_DESCRIPTION)).select(
        *features_df.columns, *named(label_columns)
    )


@dataclass(frozen=True)
class ModelSet:
    """A text encoder, the category model and subcategory models by category. Model names are used as label reasons."""

    encoder: TextEncoder
    category: Classifier
    subcategories: Mapping[str, Classifier]
    names: ModelNames = DEFAULT_MODEL_NAMES

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        registry: str,
        encoder: TextEncoder | None = None,
        names: ModelNames = DEFAULT_MODEL_NAMES,
    ) -> "ModelSet":
        """Load the latest version of each named model, of any classifier type. Raises if a model is missing.

        ``encoder`` defaults to the one saved with the models.
        """
        encoder = encoder or load_stored_encoder(spark, registry, names.all)
        models = map_concurrently(
            spark,
            lambda name: Classifier.load(spark, registry, name, encoder),
            names.all,
        )
        return cls(
            encoder, models[0], dict(zip(names.subcategories, models[1:])), names
        )

    def score(
        self,
        features_df: DataFrame,
        threshold: float = CONFIDENCE_THRESHOLD,
        cache_folder: str | None = None,
    ) -> DataFrame:
        """Predict the labels that the dictionary lookup did not assign.

        The subcategory comes from the final category's model, or falls back to the category itself. Each subcategory
        model scores only the rows routed to it, and labelled components skip scoring. An expensive encoder runs once
        per distinct text and reuses embeddings cached in ``cache_folder``. A cheap encoder needs no shuffle.
        """
        embedded_df = wrap_with_cache(self.encoder, cache_folder).encode(
            features_df.filter("needs_model"), CLEAN_DESCRIPTION
        )
        predicted_df = self.category.predict(embedded_df)
        remaining_df = materialize(
            _fill_missing_label(
                predicted_df,
                CATEGORY,
                _prediction_to_label(self.names.category, threshold),
            )
        )
        result_dfs = [features_df.filter(~F.col("needs_model"))]
        for category, model in self.subcategories.items():
            is_routed = F.col(SUBCATEGORY.needs_model) & F.col(
                CATEGORY.label
            ).eqNullSafe(category)
            label = _prediction_to_label(
                self.names.subcategories.get(
                    category, subcategory_model_name(category)
                ),
                threshold,
            )
            result_dfs.append(
                _fill_missing_label(
                    model.predict(remaining_df.filter(is_routed)), SUBCATEGORY, label
                )
            )
            remaining_df = remaining_df.filter(~is_routed)
        result_dfs.append(
            _fill_missing_label(
                remaining_df, SUBCATEGORY, fallback_label(F.col(CATEGORY.label))
            )
        )
        return union_all(*(df.select(*features_df.columns) for df in result_dfs))
