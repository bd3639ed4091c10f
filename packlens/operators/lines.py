"""Deduplication and statistics for bill-of-materials lines. Lines are ordered by file, then by row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packlens.operators.by_source import SourceTasks, file_chunk_id
from packlens.operators.rows import (
    count_rows,
    deduplicate_with_counts,
    first_per_key,
    union_all,
)
from packlens.schemas import (
    BUSINESS_KEY,
    COMPONENT,
    COMPONENT_COLUMNS,
    COMPONENT_DETAILS,
    DESCRIPTION,
    KEY_FILE,
    LINE_KEY,
    LINE_ORDER,
)

# 2^14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def described_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with a non-null component number and description. Blank descriptions are kept."""
    return lines.filter(F.isnotnull(COMPONENT) & F.isnotnull(DESCRIPTION))


def first_lines(
    lines: DataFrame,
    columns: tuple[str, ...] = (*LINE_ORDER, *COMPONENT_COLUMNS),
    by_source: bool = False,
) -> DataFrame:
    """Deduplicate lines across all files, keeping the first line for each non-null line key.

    With ``by_source``, the result is grouped by source file, which shuffles less than repartitioning afterwards.
    """
    keyed_lines = lines.filter(F.isnotnull(LINE_KEY))
    if not by_source:
        return first_per_key(keyed_lines, [LINE_KEY], LINE_ORDER, columns)
    tasks = SourceTasks.measure(lines)
    chunked = keyed_lines.withColumns(
        {"_run": file_chunk_id(lines), "_task": tasks.number}
    )
    chunk_cols = ["src_file", "_run", "_task"]
    # Each file chunk keeps its first line per key, unless a duplicate marker shows that an earlier chunk has the key.
    chunks_per_key = chunked.groupBy(LINE_KEY).agg(
        F.sort_array(F.collect_set(F.struct(*chunk_cols))).alias("_runs")
    )
    duplicate_markers = chunks_per_key.select(
        LINE_KEY,
        F.inline(F.slice("_runs", 2, F.size("_runs"))),
        F.lit(True).alias("_repeat"),
    )
    colocated = union_all(chunked, duplicate_markers).repartitionById(
        tasks.count, "_task"
    )
    value_cols = [name for name in columns if name not in chunk_cols]
    first_per_chunk = first_per_key(
        colocated,
        [*chunk_cols, LINE_KEY],
        ["src_row"],
        value_cols,
        _repeats=F.count("_repeat"),
    )
    return first_per_chunk.filter(F.col("_repeats") == 0).select(LINE_KEY, *columns)


def first_lines_per_file(lines: DataFrame) -> DataFrame:
    """Return the first line for each non-null line key within each file, flagging the first across all files."""
    keyed_lines = lines.filter(F.isnotnull(LINE_KEY))
    columns = ["src_row", *COMPONENT_COLUMNS]
    per_file = first_per_key(
        keyed_lines,
        ["src_file", LINE_KEY],
        ["src_row"],
        columns,
        lines_in_file=F.count("*"),
    )
    # At this point each key has at most one row per file.
    first_file = F.min("src_file").over(Window.partitionBy(LINE_KEY))
    return per_file.withColumn("is_first_overall", F.col("src_file") == first_file)


def unique_components(
    lines: DataFrame, columns: tuple[str, ...] = COMPONENT_DETAILS
) -> DataFrame:
    """Return one row per component, taken from its first line with a description."""
    # Spark sorts on an eight-byte key prefix, which distinguishes hashes but not zero-padded numbers.
    hashed = described_lines(lines).withColumn("_hash", F.xxhash64(COMPONENT))
    return first_per_key(hashed, ["_hash", COMPONENT], LINE_ORDER, columns).drop(
        "_hash"
    )


def count_lines_per_component(
    lines: DataFrame, output_col: str = "line_count"
) -> DataFrame:
    """Count the lines for each component, including duplicates."""
    return count_rows(lines, [COMPONENT], output_col)


def business_keys(lines: DataFrame) -> DataFrame:
    """Return the distinct combinations of source system, material, plant and component."""
    return lines.select(*BUSINESS_KEY).distinct()


def key_file_rows(lines: DataFrame) -> DataFrame:
    """Return the distinct keys within each file, with the ``src_row`` of their first occurrence."""
    return lines.groupBy(*KEY_FILE.names).agg(F.min("src_row").alias("src_row"))


def file_statistics(lines: DataFrame) -> DataFrame:
    """Count each file's rows, duplicate rows and distinct keys, and the keys and components first seen in it."""

    def count_first_seen(df: DataFrame, key: str, output_col: str) -> DataFrame:
        return count_rows(
            df.groupBy(key).agg(F.min("src_file").alias("src_file")),
            ["src_file"],
            output_col,
        )

    duplicate_count = F.sum("duplicates_removed")
    row_counts = (
        deduplicate_with_counts(lines.drop("src_row"))
        .groupBy("src_file")
        .agg(
            (F.count("*") + duplicate_count).alias("row_count"),
            duplicate_count.alias("duplicate_rows"),
        )
    )
    distinct_keys = (
        lines.filter(F.isnotnull(LINE_KEY)).select("src_file", LINE_KEY).distinct()
    )
    metrics = union_all(
        row_counts,
        count_rows(distinct_keys, ["src_file"], "line_keys"),
        count_first_seen(distinct_keys, LINE_KEY, "new_line_keys"),
        count_first_seen(described_lines(lines), COMPONENT, "new_components"),
    )
    return metrics.groupBy("src_file").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics.columns[1:])
    )


def estimate_distinct_keys(lines: DataFrame) -> DataFrame:
    """Estimate the number of distinct keys, components and descriptions per source system and in total.

    The total merges the per-system HyperLogLog sketches, so the lines are read once and never shuffled.
    """
    metric_cols = {
        "line_keys": LINE_KEY,
        "components": COMPONENT,
        "descriptions": DESCRIPTION,
    }
    # Values are hashed first because the sketch skips empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_PRECISION
        ).alias(name)
        for name, column in metric_cols.items()
    ]
    per_system = lines.groupBy("src_sys_cd").agg(
        F.count("*").alias("line_count"), *sketches
    )
    total = per_system.agg(
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
        *(F.hll_union_agg(name).alias(name) for name in metric_cols),
    )
    combined = union_all(
        per_system.withColumn("is_total", F.lit(False)),
        total.withColumn("is_total", F.lit(True)),
    )
    return combined.select(
        "is_total",
        "src_sys_cd",
        "line_count",
        *(F.hll_sketch_estimate(name).alias(name) for name in metric_cols),
    )
