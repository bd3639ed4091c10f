"""General-purpose DataFrame operators."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from packlens.functions.times import round_to_microseconds
from packlens.schemas import COLUMN_ALIASES

_NANOSECOND_CAST_TYPES = (LongType(), TimestampNTZType())


def named(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` and ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    **aggregations: Column,
) -> DataFrame:
    """Return ``columns`` from the first row per key, sorted by ``order_by``, followed by any named aggregations.

    Using an aggregate reduces each key map-side before the shuffle, however many rows it has, and also supports
    streaming input. Ties are broken by ``columns``, so the result is deterministic across task retries.
    """
    return _pick_per_key(
        df, keys, F.min(_record(*order_by, *columns)), columns, aggregations
    )


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    **aggregations: Column,
) -> DataFrame:
    """Like ``first_per_key``, but return the last row per key."""
    return _pick_per_key(
        df, keys, F.max(_record(*order_by, *columns)), columns, aggregations
    )


def _record(*columns: str) -> Column:
    return F.struct(*dict.fromkeys(columns))


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    row_selector: Column,
    columns: Sequence[str],
    aggregations: dict[str, Column],
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(
        row_selector.alias("_picked"), *named(aggregations)
    )
    return aggregated.select(
        *keys, *(f"_picked.{name}" for name in columns), *aggregations
    )


def count_rows(df: DataFrame, keys: Sequence[Column | str], name: str) -> DataFrame:
    """Count the rows per key into the column ``name``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of copies dropped for each in ``duplicates_removed``."""
    return df.groupBy(*df.columns).agg((F.count("*") - 1).alias("duplicates_removed"))


def anti_join_stored(df: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """Return the rows whose key is not in ``stored``, or all rows if nothing is stored yet."""
    return df if stored is None else df.join(stored.select(key), key, "left_anti")


def unnest(
    df: DataFrame, keep: Sequence[Column | str], struct_array: Column | str
) -> DataFrame:
    """Explode an array of structs into one row per element, with the ``keep`` columns followed by the struct fields.

    Uses ``explode_outer`` because Spark infers and pushes down a filter for a plain ``explode``, which would
    evaluate an expensive array expression twice.
    """
    exploded = df.select(*keep, F.explode_outer(struct_array).alias("_record")).where(
        F.isnotnull("_record")
    )
    return exploded.select(*exploded.columns[:-1], "_record.*")


def select_where_not_null(
    df: DataFrame, keep: Sequence[Column | str], expression: Column, name: str
) -> DataFrame:
    """Select the ``keep`` columns and an expensive ``expression`` as ``name``, dropping rows where it is null.

    A plain filter would be pushed below the projection and evaluate the expression twice.
    """
    return df.select(*keep, F.explode(F.array_compact(F.array(expression))).alias(name))


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _field_to_column(field: StructField) -> Column:
    return F.col(quoted(field.name))


def _cast_field(source_field: StructField, target_type: DataType) -> Column:
    if source_field.dataType == target_type:
        return _field_to_column(source_field)
    if (source_field.dataType, target_type) == _NANOSECOND_CAST_TYPES:
        return round_to_microseconds(_field_to_column(source_field))
    return _field_to_column(source_field).cast(target_type)


def can_conform(df: DataFrame, schema: StructType) -> Column:
    """Return whether each row can be cast to the types in ``schema``, which must declare every column of ``df``."""
    column_types = (
        (_field_to_column(field), field.dataType, schema[field.name].dataType)
        for field in df.schema
    )
    casts = (
        (column, target)
        for column, source, target in column_types
        if source != target and (source, target) != _NANOSECOND_CAST_TYPES
    )
    return reduce(
        and_,
        (
            column.isNull() | column.try_cast(target).isNotNull()
            for column, target in casts
        ),
        F.lit(True),
    )


def conform_columns(
    df: DataFrame, schema: StructType, keep_extra: bool = False
) -> DataFrame:
    """Select and cast columns to match ``schema``, resolving names case-insensitively or by a known alias.

    Missing columns are filled with null. Extra columns are appended if ``keep_extra`` is set. A long where a
    timestamp is expected is interpreted as nanoseconds, which is how Spark loads timestamps written by pandas.
    """
    unmatched_fields = {field.name.lower(): field for field in df.schema}

    def resolve_column(field: StructField) -> Column:
        source_fields = [
            unmatched_fields.pop(name)
            for name in (field.name, COLUMN_ALIASES.get(field.name))
            if name in unmatched_fields
        ]
        values = [
            _cast_field(source_field, field.dataType) for source_field in source_fields
        ] or [F.lit(None).cast(field.dataType)]
        return reduce(F.coalesce, values).alias(field.name)

    columns = [resolve_column(field) for field in schema]
    return df.select(
        *columns,
        *(map(_field_to_column, unmatched_fields.values()) if keep_extra else ()),
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
