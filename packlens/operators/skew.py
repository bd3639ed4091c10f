"""Skew-resistant joins and rankings for data in which one key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlens.operators.rows import quoted, unique_column_name
from packlens.session import MAX_BROADCAST_BYTES, ROWS_PER_SALT
from packlens.sources.scratch import materialize

# Only the most frequent keys are salted, which bounds the size of the hot-key broadcast. Any other key holds less
# than 1/10,000 of the rows and is joined unsalted.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 10_000
# Sampling this many rows per salt estimates key frequencies accurately enough.
_SAMPLED_ROWS_PER_SALT = 100
# Key frequencies in a stream are not known in advance, so every key gets this many salts.
_STREAM_SALTS = 32
_ROW_OVERHEAD_BYTES = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame is small enough to broadcast, returning early if the row count alone rules it out."""
    max_bytes = MAX_BROADCAST_BYTES.get(df.sparkSession)
    if df.count() * _ROW_OVERHEAD_BYTES > max_bytes:
        return False
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


@dataclass(frozen=True)
class _Salt:
    """An extra join key column that splits the hot keys of one side of a join into buckets."""

    name: str
    key_hash: Column
    hot_keys: DataFrame

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_salt: int,
        name: str,
        sample_by: Sequence[str] = (),
    ) -> "_Salt":
        """Find the hot keys in all rows or in a sample. Sampling is hash-based, so re-evaluation is deterministic."""
        if (
            sample_by
            and (sample_modulus := rows_per_salt // _SAMPLED_ROWS_PER_SALT) > 1
        ):
            rows, rows_per_salt = (
                rows.filter(F.xxhash64(*keys, *sample_by) % sample_modulus == 0),
                rows_per_salt // sample_modulus,
            )
        key_hash = F.xxhash64(
            *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
        )
        hot_keys = (
            rows.groupBy(key_hash.alias("_key_hash"))
            .agg(
                F.least(F.ceil(F.count("*") / rows_per_salt), F.lit(_MAX_SALTS)).alias(
                    "_salts"
                )
            )
            .filter(F.col("_salts") > 1)
            .orderBy(F.desc("_salts"), "_key_hash")
            .limit(_MAX_HOT_KEYS)
        )
        return cls(name, key_hash, hot_keys)

    def _added(self, rows: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        key_hash_col, num_salts_col = (
            unique_column_name(rows, name) for name in self.hot_keys.columns
        )
        hot_keys = F.broadcast(self.hot_keys.toDF(key_hash_col, num_salts_col))
        joined = rows.withColumn(key_hash_col, self.key_hash).join(
            hot_keys, key_hash_col, "left"
        )
        return joined.select(
            *map(quoted, rows.columns),
            salt_fn(F.coalesce(num_salts_col, F.lit(1))).alias(self.name),
        )

    def spread(self, rows: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salts. Assignment is hash-based, so it is stable across task retries."""
        return self._added(
            rows, lambda num_salts: F.pmod(F.xxhash64(*salt_by), num_salts)
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once per salt of its key."""
        return self._added(
            rows, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
        )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Run an ``inner`` or ``left`` equi-join, salting the hot keys of ``facts`` to distribute them across tasks.

    Each key gets one salt per ``spark.packlens.rowsPerSalt`` rows, and only the lookup rows of hot keys are
    replicated. Key frequencies come from a sample of ``facts``, or from ``profile`` if the caller has a cheaper
    source; they never affect the result.

    Adaptive query execution (AQE) is not enough: it does not split a skewed join if one side comes from an aggregate.
    """
    profile_df, sample_by = (facts, salt_by) if profile is None else (profile, ())
    salt = _Salt.measure(
        profile_df,
        keys,
        ROWS_PER_SALT.get(facts.sparkSession),
        unique_column_name(facts, "_salt"),
        sample_by,
    )
    return (
        salt.spread(facts, salt_by)
        .join(salt.copy(lookup), [*keys, salt.name], how)
        .drop(salt.name)
    )


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join two DataFrames of distinct rows, salting keys that are skewed on either or both sides."""
    # Output size is the product of both sides' bucket sizes, so use smaller buckets than for a lookup join.
    rows_per_salt = max(ROWS_PER_SALT.get(left.sparkSession) // 100, 1)
    left_salt = _Salt.measure(left, [key], rows_per_salt, "_left_salt")
    right_salt = _Salt.measure(right, [key], rows_per_salt, "_right_salt")
    salted_left = right_salt.copy(left_salt.spread(left, left.columns))
    salted_right = left_salt.copy(right_salt.spread(right, right.columns))
    return salted_left.join(salted_right, [key, left_salt.name, right_salt.name]).drop(
        left_salt.name, right_salt.name
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str, use_broadcast: bool
) -> DataFrame:
    """Join to a lookup table, by broadcast if ``use_broadcast`` is set (see ``fits_broadcast``), else by salted join."""
    if use_broadcast:
        return facts.join(F.broadcast(lookup), key, how)
    hashable_cols = [
        quoted(name) for name, dtype in facts.dtypes if "map<" not in dtype
    ]
    if facts.isStreaming:
        salt_col = unique_column_name(facts, "_salt")
        salted_facts = facts.withColumn(
            salt_col, F.pmod(F.hash(*hashable_cols), _STREAM_SALTS)
        )
        replicated_lookup = lookup.withColumn(
            salt_col, F.explode(F.lit(list(range(_STREAM_SALTS))))
        )
        return salted_facts.join(replicated_lookup, [key, salt_col], how).drop(salt_col)
    return salted_join(
        facts, lookup, [key], how, hashable_cols, profile=facts.select(key)
    )


def spread_out(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small but compute-heavy rows into a fixed number of partitions so that AQE does not coalesce them."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def rank_within(
    rows: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Assign row numbers from 1 within each non-null group without shuffling a whole group to one task.

    The rows are range-partitioned into ordered partitions of similar size. A row's number is its position within
    its group and partition, plus the group's row count in all preceding partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(group_col, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(group_col, "_slice")
        .count()
        .select(group_col, "_slice", preceding_count.alias("_offset"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_slice").orderBy(*order_by)
    )
    return partitioned.join(offsets, [group_col, "_slice"]).select(
        *rows.columns, (F.col("_offset") + local_row_number).alias(output_col)
    )
