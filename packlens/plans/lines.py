"""Queries on bill-of-materials (BOM) lines, their keys and their source files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.functions.times import round_to_microseconds
from packlens.jobs.keys import (
    publish_keys,
    pull_dataset,
    register_new_keys,
    write_key_files,
)
from packlens.operators.lines import (
    estimate_distinct_keys,
    file_statistics,
    first_lines_per_file,
)
from packlens.plans import shared_sql as sql
from packlens.schemas import COMPONENT, LINE_KEY, LINE_ORDER
from packlens.sources.scratch import scratch_folder
from packlens.sources.tables import read_table, table_path
from packlens.sources.versions import VersionedDataset

# Incremental queries do an initial load of all data before this date, then show what a second run changes.
FIRST_RUN_CUTOFF = "2024-07-01"


def is_before(time_column: str, cutoff: str) -> Column:
    """Return whether a ``timestamp_ntz`` column is earlier than the ``cutoff`` date or timestamp."""
    return F.col(time_column) < F.lit(cutoff).cast("timestamp_ntz")


def unique_lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines by line key within each source file, flagging the first occurrence across all files."""
    return first_lines_per_file(read_table(spark, data_dir, "bom_lines"))


UNIQUE_LINES_PER_FILE_SQL = f"""
SELECT src_file, logl_key_comb_col_val, src_row, cmpnt_matl_num, {sql.DETAIL_COLUMNS},
    count(*) OVER (PARTITION BY src_file, logl_key_comb_col_val) AS lines_in_file,
    src_file = min(src_file) OVER (PARTITION BY logl_key_comb_col_val) AS is_first_overall
FROM bom_lines WHERE logl_key_comb_col_val IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src_file, logl_key_comb_col_val ORDER BY src_row) = 1"""


def source_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's rows, duplicates and distinct keys, plus the keys and components first seen in it."""
    return file_statistics(read_table(spark, data_dir, "bom_lines"))


SOURCE_FILE_STATS_SQL = f"""
WITH {sql.DEDUPLICATED_LINES},
distinct_rows AS (SELECT DISTINCT * EXCLUDE (src_row) FROM bom_lines),
first_descriptions AS (
    SELECT min(src_file) AS src_file FROM bom_lines
    WHERE cmpnt_matl_num IS NOT NULL AND cmpnt_matl_desc IS NOT NULL GROUP BY cmpnt_matl_num)
SELECT src_file, count(*) AS row_count,
    count(*) - (SELECT count(*) FROM distinct_rows WHERE src_file = b.src_file) AS duplicate_rows,
    count(DISTINCT logl_key_comb_col_val) AS line_keys,
    (SELECT count(*) FROM first_lines WHERE src_file = b.src_file) AS new_line_keys,
    (SELECT count(*) FROM first_descriptions WHERE src_file = b.src_file) AS new_components
FROM bom_lines b GROUP BY src_file"""


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key, component and description counts per source system and overall, to size a run."""
    return estimate_distinct_keys(read_table(spark, data_dir, "bom_lines"))


def round_extract_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each line's nanosecond extract time to a microsecond timestamp for compatibility with other engines."""
    extracted_at = round_to_microseconds(F.col("extracted_ns")).alias("extracted_at")
    return read_table(spark, data_dir, "bom_lines").select(
        *LINE_ORDER, "extracted_ns", extracted_at
    )


ROUND_EXTRACT_TIMES_SQL = """
SELECT src_file, src_row, extracted_ns,
    make_timestamp(micros + CASE WHEN rest > 500 OR rest = 500 AND micros % 2 <> 0 THEN sign(extracted_ns) ELSE 0 END)
        AS extracted_at
FROM (SELECT *, extracted_ns // 1000 AS micros, abs(extracted_ns % 1000) AS rest FROM bom_lines)"""


def generate_key_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated key file for each source file and return the written rows."""
    return write_key_files(
        spark, table_path(data_dir, "bom_lines"), scratch_folder(spark, "key-files")
    )


GENERATE_KEY_FILES_SQL = f"""
SELECT DISTINCT src_file, src_sys_cd, matl_num, plnt_cd, cmpnt_matl_num, {sql.DETAIL_COLUMNS}, created_dttm,
    NULL::VARCHAR AS file_name
FROM bom_lines"""


def register_new_line_keys(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Seed a key store with lines created before ``cutoff``, then return the new keys added by the full extract."""
    lines = read_table(spark, data_dir, "bom_lines")
    store_dir = scratch_folder(spark, "key-store")
    register_new_keys(spark, lines.filter(is_before("created_dttm", cutoff)), store_dir)
    return register_new_keys(spark, lines, store_dir).select(
        LINE_KEY, *LINE_ORDER, COMPONENT
    )


REGISTER_NEW_LINE_KEYS_SQL = f"""
WITH {sql.DEDUPLICATED_LINES}
SELECT logl_key_comb_col_val, src_file, src_row, cmpnt_matl_num
FROM first_lines
ANTI JOIN (SELECT * FROM bom_lines WHERE created_dttm < '2024-07-01') USING (logl_key_comb_col_val)"""


def publish_key_reference(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Publish the business keys of the lines before ``cutoff``, then of all lines, and return both versions."""
    lines = read_table(spark, data_dir, "bom_lines")
    registry = scratch_folder(spark, "datasets")
    name = "business_keys"
    publish_keys(spark, lines.filter(is_before("created_dttm", cutoff)), registry, name)
    publish_keys(spark, lines, registry, name)
    previous, latest = VersionedDataset.named(spark, registry, name).versions()

    def pull_version(version: int | None) -> DataFrame:
        keys = pull_dataset(
            spark, registry, name, scratch_folder(spark, "pulled-keys"), version
        )
        return keys.select(
            F.lit(version or latest).alias("version"),
            "*",
            F.lit(version is None).alias("is_latest"),
        )

    return pull_version(previous).unionByName(pull_version(None))


PUBLISH_KEY_REFERENCE_SQL = """
SELECT 1 AS version, src_sys_cd, matl_num, plnt_cd, cmpnt_matl_num, false AS is_latest
FROM bom_lines WHERE created_dttm < '2024-07-01'
UNION SELECT 2, src_sys_cd, matl_num, plnt_cd, cmpnt_matl_num, true FROM bom_lines"""
