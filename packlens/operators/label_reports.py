"""Reports on dictionary coverage and label quality.

Lines are pre-aggregated by component before joining to the component table. This avoids skew: even a component
that appears on a third of all lines contributes only a few rows to each join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlens.functions.labels import CONFIDENCE_THRESHOLD, get_input_label
from packlens.functions.text import lookup_key
from packlens.operators.dictionary import BY_GROUP_THEN_TYPE, look_up_labels
from packlens.operators.lines import (
    described_lines,
    first_lines,
    count_lines_per_component,
)
from packlens.operators.rows import count_rows, named
from packlens.schemas import (
    CATEGORY,
    COMPONENT,
    COMPONENT_COLUMNS,
    DESCRIPTION,
    LEVELS,
    MATERIAL_GROUP,
    TYPE_CODE,
    UNIT_CODE,
)

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def coverage_counts() -> list[Column]:
    """Return aggregate expressions that count total rows, labelled rows and rows that need a model prediction."""
    flags = ["needs_model", *(level.needs_model for level in LEVELS)]
    return [
        F.count("*").alias("total_rows"),
        *(F.count(level.label).alias(f"{level.name}_filled") for level in LEVELS),
        *(F.count_if(flag).alias(flag) for flag in flags),
    ]


def daily_coverage(labelled_lines: DataFrame) -> DataFrame:
    """Compute label coverage by creation date and source system. Also supports streaming DataFrames."""
    return (
        labelled_lines.groupBy(
            F.col("created_dttm").cast("date").alias("created_day"), "src_sys_cd"
        )
        .agg(*coverage_counts())
        .withColumnRenamed("total_rows", "line_count")
        .drop(*(level.needs_model for level in LEVELS))
    )


def category_mix(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Count line keys, components and keys that need a model prediction, by source system, category and subcategory."""
    key_counts = count_rows(
        first_lines(lines, ("src_sys_cd", COMPONENT)), ["src_sys_cd", COMPONENT], "keys"
    )
    return (
        key_counts.join(components, COMPONENT, "left")
        .groupBy(
            "src_sys_cd", *(F.col(level.label).alias(level.name) for level in LEVELS)
        )
        .agg(
            F.sum("keys").alias("line_keys"),
            F.count(COMPONENT).alias("components"),
            F.sum(F.when(F.col("needs_model"), F.col("keys")).otherwise(0)).alias(
                "keys_needing_model"
            ),
        )
    )


def rank_unmapped_groups(
    lines: DataFrame, components: DataFrame, top_n: int = 50
) -> DataFrame:
    """Rank unmapped material groups by how many lines would get a category if they were added to the dictionary."""
    unmapped_df = components.filter(CATEGORY.needs_model).select(
        COMPONENT, lookup_key(MATERIAL_GROUP).alias("material_group")
    )
    sort_order = [F.desc("line_count"), F.asc("material_group")]
    return (
        unmapped_df.dropna()
        .join(count_lines_per_component(lines), COMPONENT)
        .groupBy("material_group")
        .agg(F.count("*").alias("components"), F.sum("line_count").alias("line_count"))
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("group_rank", F.row_number().over(Window.orderBy(*sort_order)))
    )


def conflicting_components(lines: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Return components whose lines conflict, ignoring case and padding, with the distinct count for each field."""
    variants = count_rows(described_lines(lines), COMPONENT_COLUMNS, "lines")
    distinct_counts = {
        "descriptions": F.count_distinct(lookup_key(DESCRIPTION)),
        "material_groups": F.count_distinct(lookup_key(MATERIAL_GROUP)),
        "type_codes": F.count_distinct(lookup_key(TYPE_CODE)),
        "unit_codes": F.count_distinct(lookup_key(UNIT_CODE)),
        "categories": F.count_distinct(CATEGORY.dictionary_label),
    }
    return (
        look_up_labels(variants, mapping_df, BY_GROUP_THEN_TYPE)
        .groupBy(COMPONENT)
        .agg(F.sum("lines").alias("line_count"), *named(distinct_counts))
        .filter(F.greatest(*distinct_counts) > 1)
    )


def label_agreement(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Compare the lines' input categories with the dictionary categories, grouped by the input label's reason."""
    input_label = get_input_label(CATEGORY)
    component_stats = (
        lines.filter(F.isnotnull(CATEGORY.label) & input_label.value.isNotNull())
        .groupBy(
            COMPONENT,
            input_label.reason.alias("reason"),
            input_label.value.alias("given_category"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.count(input_label.confidence).alias("scores"),
            F.sum(input_label.confidence).alias("score_sum"),
        )
    )
    mapped_df = components.select(
        COMPONENT, F.col(CATEGORY.label).alias("dictionary_category")
    ).dropna()
    labels_match = F.col("dictionary_category") == F.col("given_category")
    return (
        component_stats.join(mapped_df, COMPONENT)
        .groupBy(
            "reason",
            "dictionary_category",
            "given_category",
            labels_match.alias("agrees"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_confidence"),
        )
    )


def confidence_quantiles(
    lines: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Per category, count scored lines and those below the threshold, and approximate p10, p50 and p90 confidence."""
    input_label = get_input_label(CATEGORY)
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx(
        input_label.confidence, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        lines.filter(F.isnotnull(CATEGORY.label) & input_label.is_scored)
        .groupBy(input_label.value.alias("category"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(input_label.confidence < threshold).alias(
                "low_confidence_lines"
            ),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )
