"""Builds the four model input features: cleaned text, raw text length, unit group and type category."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.functions.codes import type_category, unit_group
from packlens.functions.descriptions import clean_description
from packlens.operators.abbreviations import with_expansion
from packlens.operators.rows import count_rows
from packlens.operators.skew import fits_broadcast, lookup_join
from packlens.schemas import (
    CLEAN_DESCRIPTION,
    DESCRIPTION,
    DESCRIPTION_LENGTH,
    TYPE_CATEGORY,
    TYPE_CODE,
    UNIT_CODE,
    UNIT_GROUP,
)
from packlens.sources.scratch import materialize


@dataclass(frozen=True)
class TextRules:
    """Preprocessing options for descriptions. Training and inference must use the same rules.

    ``loose_ends`` also expands abbreviations that end in a period, as in ``inj. vial``. ``whole_word_market``
    removes the market marker only when it appears as a whole word.
    """

    loose_ends: bool = False
    whole_word_market: bool = False


DEFAULT_TEXT_RULES = TextRules()


def distinct_descriptions(lines: DataFrame) -> DataFrame:
    """Return each distinct non-null description with its ``line_count``."""
    return count_rows(
        lines.filter(F.isnotnull(DESCRIPTION)), [DESCRIPTION], "line_count"
    )


def with_clean_text(
    df: DataFrame,
    abbreviations: DataFrame,
    input_col: str,
    output_col: str,
    rules: TextRules = DEFAULT_TEXT_RULES,
) -> DataFrame:
    """Expand abbreviations in ``input_col``, clean it for the models and add the result as ``output_col``."""
    expanded_df = with_expansion(df, abbreviations, input_col, rules.loose_ends)
    return expanded_df.select(
        *df.columns,
        clean_description("expanded_text", rules.whole_word_market).alias(output_col),
    )


def with_clean_texts(
    df: DataFrame, abbreviations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_clean`` for columns with many duplicate values, cleaning each distinct text only once."""
    result_df = materialize(df)
    texts = (
        result_df.select(F.explode(F.array(*columns)).alias("text")).dropna().distinct()
    )
    cleaned_df = materialize(
        with_clean_text(texts, abbreviations, "text", "clean_text")
    )
    can_broadcast = fits_broadcast(cleaned_df)
    for column in columns:
        result_df = lookup_join(
            result_df,
            cleaned_df.toDF(column, f"{column}_clean"),
            column,
            "left",
            can_broadcast,
        )
    return result_df.select(*df.columns, *(f"{column}_clean" for column in columns))


def distinct_clean_texts(lines: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Return each distinct ``clean_text`` model input with its total ``line_count``."""
    cleaned_df = with_clean_text(
        distinct_descriptions(lines), abbreviations, DESCRIPTION, "clean_text"
    )
    return cleaned_df.groupBy("clean_text").agg(F.sum("line_count").alias("line_count"))


def with_features(
    components: DataFrame,
    abbreviations: DataFrame,
    rules: TextRules = DEFAULT_TEXT_RULES,
    where: Column | None = None,
) -> DataFrame:
    """Add the four feature columns. Rows that do not match ``where`` skip text processing and get nulls."""

    def null_if_excluded(value: Column) -> Column:
        return value if where is None else F.when(where, value)

    texts = components.withColumn("_text", null_if_excluded(F.col(DESCRIPTION)))
    return with_clean_text(
        texts, abbreviations, "_text", CLEAN_DESCRIPTION, rules
    ).select(
        *components.columns,
        CLEAN_DESCRIPTION,
        F.length("_text").alias(DESCRIPTION_LENGTH),
        null_if_excluded(unit_group(UNIT_CODE)).alias(UNIT_GROUP),
        null_if_excluded(type_category(TYPE_CODE)).alias(TYPE_CATEGORY),
    )


def with_features_for_unlabelled(
    mapped_df: DataFrame,
    abbreviations: DataFrame,
    rules: TextRules = DEFAULT_TEXT_RULES,
) -> DataFrame:
    """Add features for components that have no dictionary label at one or both levels."""
    return with_features(mapped_df, abbreviations, rules, F.col("needs_model"))
