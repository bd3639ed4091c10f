"""Labels components and lines using the manually maintained mapping sheet."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.functions.labels import (
    UNMAPPED_REASON,
    choose_label,
    clean_label,
    dictionary_label,
    get_input_label,
)
from packlens.functions.text import lookup_key
from packlens.operators.lines import unique_components
from packlens.operators.rows import last_per_key
from packlens.operators.skew import fits_broadcast, lookup_join
from packlens.schemas import (
    CATEGORY,
    COMPONENT_COLUMNS,
    DESCRIPTION,
    LEVELS,
    MATERIAL_GROUP,
    SUBCATEGORY,
    TYPE_CODE,
)
from packlens.sources.scratch import materialize

KEY_COLUMNS = ("direct_mapping", "component_title", "component_description")

# Join keys in priority order: input column -> key column in the mapping sheet.
BY_GROUP_THEN_TYPE = {MATERIAL_GROUP: "direct_mapping", TYPE_CODE: "direct_mapping"}
BY_TITLE_THEN_DESCRIPTION = {
    "cmpnt_matl_title": "component_title",
    DESCRIPTION: "component_description",
}

_DICTIONARY_LABEL_COLUMNS = [level.dictionary_label for level in LEVELS]


def resolve_dictionary(
    mapping_df: DataFrame, key_columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return one label per key column, level and key, with the count of distinct labels for that key.

    Conflicts resolve to the label whose first occurrence is latest. Repeats are ignored, so A, B, A resolves to B.
    """
    keys = [lookup_key(name).alias(name) for name in key_columns]
    labels = [clean_label(level.sheet_label).alias(level.name) for level in LEVELS]
    levels = [level.name for level in LEVELS]
    group_cols = ["key_column", "level", "lookup_key"]
    first_seen_df = (
        mapping_df.select("map_row", *keys, *labels)
        .unpivot(["map_row", *levels], list(key_columns), "key_column", "lookup_key")
        .unpivot(["map_row", "key_column", "lookup_key"], levels, "level", "label")
        .dropna()
        .groupBy(*group_cols, "label")
        .agg(F.min("map_row").alias("map_row"))
    )
    return last_per_key(
        first_seen_df,
        group_cols,
        ["map_row"],
        ["label", "map_row"],
        label_count=F.count("*"),
    )


def look_up_labels(
    df: DataFrame, mapping_df: DataFrame, join_keys: Mapping[str, str]
) -> DataFrame:
    """Add ``dictionary_category`` and ``dictionary_subcategory``, each from the first join key that yields a label."""
    level_aggs = [
        F.max(F.when(F.col("level") == level.name, F.col("label"))).alias(level.name)
        for level in LEVELS
    ]
    resolved_df = resolve_dictionary(mapping_df, sorted(set(join_keys.values())))
    entries = materialize(
        resolved_df.groupBy("key_column", "lookup_key").agg(
            F.struct(*level_aggs).alias("labels")
        )
    )
    can_broadcast = fits_broadcast(entries)
    match_cols = [f"_hit_{i}" for i in range(len(join_keys))]
    for match_col, (column, key_column) in zip(match_cols, join_keys.items()):
        lookup_df = (
            entries.filter(F.col("key_column") == key_column)
            .drop("key_column")
            .toDF("_key", match_col)
        )
        df = lookup_join(
            df.withColumn("_key", lookup_key(column)),
            lookup_df,
            "_key",
            "left",
            can_broadcast,
        ).drop("_key")
    labels = {
        level.dictionary_label: F.coalesce(*(f"{c}.{level.name}" for c in match_cols))
        for level in LEVELS
    }
    return df.withColumns(labels).drop(*match_cols)


def with_routing_flags(df: DataFrame) -> DataFrame:
    """Flag the levels that are still unlabelled and need a model prediction."""
    flags = {level.needs_model: F.isnull(level.label) for level in LEVELS}
    return df.withColumns(
        {
            **flags,
            "needs_model": flags[CATEGORY.needs_model] | flags[SUBCATEGORY.needs_model],
        }
    )


def label_components(components: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Label components by material group, falling back to type code. Existing labels and flags are overwritten."""
    labelled_df = look_up_labels(components, mapping_df, BY_GROUP_THEN_TYPE)
    for level in LEVELS:
        labelled_df = labelled_df.withColumns(
            dictionary_label(F.col(level.dictionary_label)).at(level)
        )
    return with_routing_flags(labelled_df.drop(*_DICTIONARY_LABEL_COLUMNS))


def map_components(lines: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Deduplicate lines into components and label them from the dictionary."""
    return label_components(unique_components(lines), mapping_df)


def relabel_components(existing_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Relabel existing components, keeping ``old_category`` and ``old_subcategory`` and adding a ``changed`` flag."""
    old_labels = {f"old_{level.name}": level.label for level in LEVELS}
    previous_df = existing_df.select(
        *COMPONENT_COLUMNS,
        *(F.col(label).alias(name) for name, label in old_labels.items()),
    )
    is_unchanged = F.array(*old_labels) == F.array(*old_labels.values())
    return label_components(previous_df, mapping_df).withColumn(
        "changed", ~is_unchanged
    )


def label_lines(lines: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Label lines by title, falling back to description. Input labels with a confidence and reason are preserved."""
    labelled_df = look_up_labels(lines, mapping_df, BY_TITLE_THEN_DESCRIPTION)
    for level in LEVELS:
        input_label = get_input_label(level)
        fallback = dictionary_label(F.col(level.dictionary_label), UNMAPPED_REASON)
        labelled_df = labelled_df.withColumns(
            choose_label(input_label.is_complete, input_label, fallback).at(level)
        )
    return with_routing_flags(labelled_df.drop(*_DICTIONARY_LABEL_COLUMNS))
