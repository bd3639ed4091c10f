"""Operators that partition lines by source file while shuffling the full rows only once.

Lookup data is computed from a narrow projection and routed to the partition of the lines that need it. The two are
combined with a union, because a join would make Spark reshuffle both sides on all of the join keys.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlens.operators.rows import quoted, union_all, unique_column_name
from packlens.session import ROWS_PER_SALT

# Approximate number of lines that a task can sort in memory.
_LINES_PER_TASK = 400_000


def file_chunk_id(df: DataFrame) -> Column:
    """Return a line's chunk ID. Large files are split into chunks of consecutive rows to spread them across tasks."""
    return F.floor(F.col("src_row") / ROWS_PER_SALT.get(df.sparkSession))


@dataclass(frozen=True)
class SourceTasks:
    """Hash-partitions source file chunks across ``count`` tasks; ``number`` is a line's partition ID."""

    count: int
    number: Column

    @classmethod
    def measure(cls, lines: DataFrame) -> "SourceTasks":
        """Derive the partition count from the line count, so larger inputs get more tasks rather than larger ones."""
        min_partitions = math.ceil(lines.count() / _LINES_PER_TASK)
        num_partitions = max(
            min_partitions,
            int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        chunk_id = (
            file_chunk_id(lines)
            if "src_row" in map(str.lower, lines.columns)
            else F.lit(0)
        )
        return cls(num_partitions, F.pmod(F.hash("src_file", chunk_id), num_partitions))


def lookup_by_source(lines: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join to a lookup table of any size with unique keys, leaving the lines partitioned by source file.

    Each lookup row is replicated once per partition containing its key, regardless of how many lines match there.
    """
    tasks = SourceTasks.measure(lines)
    task_col, lookup_col, match_col = (
        unique_column_name(lines, name) for name in ("_task", "_offered", "_found")
    )
    assigned_df = lines.withColumn(task_col, tasks.number)
    tasks_per_key = assigned_df.groupBy(key).agg(
        F.collect_set(task_col).alias(task_col)
    )
    records = lookup_df.select(
        key,
        F.struct(*(quoted(c) for c in lookup_df.columns if c != key)).alias(lookup_col),
    )
    replicated_df = tasks_per_key.join(records, key).withColumn(
        task_col, F.explode(task_col)
    )
    union_df = union_all(assigned_df, replicated_df).repartitionById(
        tasks.count, task_col
    )
    # Spark's sort prefix is the first eight bytes of the key, which distinguishes hashes but not zero-padded numbers.
    window = Window.partitionBy(F.xxhash64(key), key, task_col)
    joined_df = union_df.withColumn(
        match_col, F.first(lookup_col, ignorenulls=True).over(window)
    ).filter(F.isnull(lookup_col))
    return joined_df.select(*map(quoted, lines.columns), f"{match_col}.*")
