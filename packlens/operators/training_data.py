"""Builds training data by joining material group target labels to extract rows and components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.operators.features import DEFAULT_TEXT_RULES, TextRules, with_features
from packlens.operators.lines import unique_components
from packlens.operators.rows import named
from packlens.operators.skew import fits_broadcast, lookup_join
from packlens.schemas import (
    COMPONENT,
    FEATURE_COLUMNS,
    MATERIAL_GROUP,
    TRAINING_COLUMNS,
)
from packlens.sources.scratch import materialize


def _distinct_with_empty_as_null(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(
        *(F.nullif(F.col(name), F.lit("")).alias(name) for name in columns)
    ).distinct()


def training_table(
    extract: DataFrame, targets: DataFrame, columns: Sequence[str] = TRAINING_COLUMNS
) -> DataFrame:
    """Deduplicate the extract on ``columns`` and return each row once per ``final_category`` of its material group.

    Empty strings are treated as null, and rows with a null group get the labels of the null group.
    """
    # Nulls inside arrays compare as equal, so wrapping the key in an array makes it null-safe for any kind of join.
    join_key = F.array(MATERIAL_GROUP).alias("_group")
    distinct_rows = _distinct_with_empty_as_null(extract, *columns).select(
        "*", join_key
    )
    labels = _distinct_with_empty_as_null(
        targets, MATERIAL_GROUP, "final_category"
    ).select(join_key, "final_category")
    return lookup_join(
        distinct_rows, labels, "_group", "left", fits_broadcast(targets)
    ).drop("_group")


def class_balance(training_df: DataFrame) -> DataFrame:
    """Return the row count, material group count and share of all rows per target category, including null."""
    aggregations = {
        "training_rows": F.count("*"),
        "material_groups": F.count_distinct(MATERIAL_GROUP),
    }
    class_counts = materialize(
        training_df.groupBy("final_category").agg(*named(aggregations))
    )
    return class_counts.withColumn(
        "share",
        F.col("training_rows") / class_counts.agg(F.sum("training_rows")).scalar(),
    )


def labelled_components(
    lines: DataFrame,
    abbreviations: DataFrame,
    targets: DataFrame,
    rules: TextRules = DEFAULT_TEXT_RULES,
) -> DataFrame:
    """Return the features of every component whose material group has exactly one target category.

    That category becomes ``true_category``. ``true_subcategory`` is null unless the group has exactly one subcategory.
    """

    def get_unambiguous_label(label_col: str) -> Column:
        return F.when(F.min(label_col) == F.max(label_col), F.min(label_col))

    ground_truth = (
        targets.groupBy(MATERIAL_GROUP)
        .agg(
            get_unambiguous_label("final_category").alias("true_category"),
            get_unambiguous_label("final_subcategory").alias("true_subcategory"),
        )
        .filter(F.isnotnull("true_category"))
    )
    labelled = lookup_join(
        unique_components(lines),
        ground_truth,
        MATERIAL_GROUP,
        "inner",
        fits_broadcast(targets),
    )
    features = with_features(labelled, abbreviations, rules)
    return features.select(
        COMPONENT, "true_category", "true_subcategory", *FEATURE_COLUMNS
    )
