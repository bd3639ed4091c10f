"""Selects labels from scored predictions and joins them to lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.functions.labels import (
    CONFIDENCE_THRESHOLD,
    DICTIONARY_REASON,
    ROUTED_CATEGORIES,
    apply_threshold,
    choose_label,
    clean_confidence,
    fallback_label,
    get_input_label,
)
from packlens.operators.by_source import lookup_by_source
from packlens.operators.dictionary import BY_GROUP_THEN_TYPE, look_up_labels
from packlens.operators.rows import first_per_key
from packlens.schemas import (
    CATEGORY,
    COMPONENT,
    LABEL_COLUMNS,
    LEVELS,
    LINE_ORDER,
    SUBCATEGORY,
)


def best_predictions(predictions: DataFrame, are_counted: bool = False) -> DataFrame:
    """Return each component's highest-confidence prediction, its source file and row, and the prediction count.

    Predictions are ranked by category confidence, then subcategory confidence, then file order. Supports
    streaming input. Set ``are_counted`` to merge earlier results of this function, summing their counts.
    """
    valid_predictions = predictions.filter(
        F.isnotnull(COMPONENT)
        & (F.isnotnull(CATEGORY.label) | F.isnotnull(SUBCATEGORY.label))
    )
    cleaned = valid_predictions.withColumns(
        {level.confidence: clean_confidence(level.confidence) for level in LEVELS}
    )
    sort_keys = [
        sort_key
        for level in LEVELS
        for sort_key in (F.isnull(level.confidence), F.negative(level.confidence))
    ]
    ranked = cleaned.withColumn("_rank", F.struct(*sort_keys))
    columns = [*LABEL_COLUMNS, *LINE_ORDER]
    prediction_count = F.sum("predictions") if are_counted else F.count("*")
    return first_per_key(
        ranked,
        [COMPONENT],
        ["_rank", *LINE_ORDER],
        columns,
        predictions=prediction_count,
    )


def attach_labels(line_keys: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join each line key to its component's six label columns and add the source ``file_name``.

    ``labels`` must have one row per component. The result is grouped by source file.
    """
    labelled = lookup_by_source(
        line_keys, labels.select(COMPONENT, *LABEL_COLUMNS), COMPONENT
    )
    return labelled.withColumn("file_name", F.col("src_file"))


def with_dictionary_labels(labelled: DataFrame) -> DataFrame:
    """Copy the labels that came from the dictionary into separate columns."""
    return labelled.withColumns(
        {
            level.dictionary_label: F.when(
                F.col(level.reason) == DICTIONARY_REASON, F.col(level.label)
            )
            for level in LEVELS
        }
    )


def find_stale_labels(
    labelled: DataFrame, dictionary: DataFrame, has_new_models: bool = False
) -> DataFrame:
    """Return the labelled components whose dictionary lookup result has changed at either level.

    With ``has_new_models``, components with any label that did not come from the dictionary are also stale.
    """
    dictionary_labels = F.array(*(level.dictionary_label for level in LEVELS))
    with_previous = with_dictionary_labels(labelled).select(
        *labelled.columns, dictionary_labels.alias("_before")
    )
    is_stale = (dictionary_labels != F.col("_before")) | (
        F.exists(dictionary_labels, lambda label: label.isNull()) & has_new_models
    )
    return (
        look_up_labels(with_previous, dictionary, BY_GROUP_THEN_TYPE)
        .filter(is_stale)
        .select(*labelled.columns)
    )


def enforce_confidence_rules(
    scored: DataFrame,
    threshold: float = CONFIDENCE_THRESHOLD,
    routed_categories: Sequence[str] = ROUTED_CATEGORIES,
) -> DataFrame:
    """Apply the threshold, routing and fallback rules to rows that have a category score, without rescoring."""
    category = get_input_label(CATEGORY)
    subcategory = get_input_label(SUBCATEGORY)
    categorized = scored.filter(category.is_scored).withColumns(
        apply_threshold(category, threshold).at(CATEGORY)
    )
    is_routed = F.col(CATEGORY.label).isin(list(routed_categories))
    scored_subcategory = choose_label(
        subcategory.is_scored, apply_threshold(subcategory, threshold)
    )
    final_subcategory = choose_label(
        is_routed, scored_subcategory, fallback_label(F.col(CATEGORY.label))
    )
    return categorized.withColumns(
        {**final_subcategory.at(SUBCATEGORY), "routed": is_routed}
    )
