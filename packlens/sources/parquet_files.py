"""Parquet readers and writers that handle schema drift between input files."""

import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from packlens.functions.text import percent_decode
from packlens.operators.by_source import file_chunk_id
from packlens.operators.rows import conform_columns, union_all
from packlens.schemas import BOM_LINES, COLUMN_ALIASES, LINE_ORDER
from packlens.sources import filesystem
from packlens.sources.file_headers import uri_to_spark_path
from packlens.sources.inspection import OK, inspect_footers

FILE_OPTIONS = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": "true"}
# Directory names that are valid on any file system and do not clash with Spark's reserved names.
_SAFE_NAME_PATTERN = r"\A[\w .-]{0,200}[A-Za-z0-9]\z"


def build_read_schema(schema: StructType) -> StructType:
    """Return a read schema with the declared columns and their shortened aliases."""
    aliases = [
        StructField(COLUMN_ALIASES[f.name], f.dataType)
        for f in schema
        if f.name in COLUMN_ALIASES
    ]
    return StructType([*schema, *aliases])


def relative_file_path(spark: SparkSession, root: str, uri_column: str) -> Column:
    """Return the path in ``uri_column`` relative to ``root``, or the file name if ``root`` is the file itself."""
    depth = len(re.findall("[^/]+", filesystem.qualify_path(spark, root)))
    return percent_decode(
        F.regexp_replace(uri_column, rf"\A(?:[^/]+/+){{1,{depth}}}", "")
    )


def conform_scan(
    scan_df: DataFrame, root: str, schema: StructType, keep_extra: bool = False
) -> DataFrame:
    """Conform a scan of the files under ``root`` to a schema.

    Null lineage columns are filled from file metadata: the path relative to ``root``, the full path and the row index.
    """
    lineage_defaults = {
        "src_file": relative_file_path(
            scan_df.sparkSession, root, "_metadata.file_path"
        ),
        "src_path": percent_decode("_metadata.file_path"),
        "src_row": F.col("_metadata.row_index"),
    }
    lineage_columns = {
        name: F.coalesce(name, value)
        for name, value in lineage_defaults.items()
        if name in schema.names
    }
    return conform_columns(scan_df, schema, keep_extra).withColumns(lineage_columns)


def _list_files(
    spark: SparkSession, path: str, may_be_empty: bool = False
) -> list[str]:
    uris = (
        spark.read.format("binaryFile").options(**FILE_OPTIONS).load(path).inputFiles()
    )
    if not uris and not may_be_empty:
        raise FileNotFoundError(f"No Parquet file in {path}")
    return uris


def _scan_by_schema(spark: SparkSession, path: str, uris: list[str]) -> list[DataFrame]:
    """Return one scan per distinct file schema. A corrupt file raises an error here or when its pages are read."""
    paths_by_schema = defaultdict(list)
    for result in inspect_footers(spark, uris) if len(uris) > 1 else ():
        if result.status != OK:
            raise ValueError(f"{unquote(result.uri)} is not a readable Parquet file")
        paths_by_schema[result.layout].append(uri_to_spark_path(result.uri))
    if len(paths_by_schema) > 1:
        return [
            spark.read.parquet(*paths_by_schema[schema_hash])
            for schema_hash in sorted(paths_by_schema)
        ]
    return [spark.read.options(**FILE_OPTIONS).parquet(path)]


def read_deliveries(
    spark: SparkSession, path: str, schema: StructType, may_be_empty: bool = False
) -> DataFrame:
    """Read all Parquet files under a path into one DataFrame with the declared schema.

    Columns are matched by name regardless of case and position, and cast to the declared types. Missing columns are
    filled with null and undeclared columns are dropped. Raises an error if a file is unreadable, or if there are no
    files and ``may_be_empty`` is false.
    """
    if not (uris := _list_files(spark, path, may_be_empty)):
        return read_output(spark, path, schema)
    return union_all(
        *(
            conform_scan(scan_df, path, schema)
            for scan_df in _scan_by_schema(spark, path, uris)
        )
    )


def read_all_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read BOM line files like ``read_deliveries``, but keep every column found in any file."""

    def conform_bom_lines(scan_df: DataFrame) -> DataFrame:
        column_names = {*LINE_ORDER, *map(str.lower, scan_df.columns)}
        return conform_scan(
            scan_df,
            path,
            StructType([f for f in BOM_LINES if f.name in column_names]),
            keep_extra=True,
        )

    return union_all(
        *map(conform_bom_lines, _scan_by_schema(spark, path, _list_files(spark, path)))
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    return spark.read.parquet(path)


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of one of this module's writers, which may contain no data files."""
    return spark.read.options(**FILE_OPTIONS).schema(schema).parquet(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write Snappy-compressed Parquet, replacing any existing output, and return the stored table."""
    with filesystem.replacing(df.sparkSession, path):
        df.write.parquet(path, compression="snappy")
    return read_output(df.sparkSession, path, df.schema)


def repartition_by_source(df: DataFrame) -> DataFrame:
    """Repartition rows by source file, splitting large files into contiguous chunks across multiple tasks."""
    return (
        df.withColumn("_run", file_chunk_id(df))
        .hint("rebalance", "src_file", "_run")
        .drop("_run")
    )


def source_partition_value(source_column: str) -> Column:
    """Return the partition value that ``write_partitioned_by_source`` uses for a source file."""
    sanitized_name = F.concat_ws(
        "-",
        F.regexp_replace(F.substring(source_column, 1, 100), r"[^\w .-]", "_"),
        F.md5(source_column),
    )
    return F.when(
        F.col(source_column).rlike(_SAFE_NAME_PATTERN), F.col(source_column)
    ).otherwise(sanitized_name)


def write_partitioned_by_source(
    df: DataFrame, path: str, source_column: str = "src_file"
) -> DataFrame:
    """Like ``write_parquet``, but with one ``source=<name>`` partition per source file.

    Call ``repartition_by_source`` first if the rows have been shuffled. Otherwise, every task writes a small
    file to every partition.
    """
    partition_value = source_partition_value(source_column)
    with filesystem.replacing(df.sparkSession, path):
        df.withColumn("source", partition_value).write.partitionBy("source").parquet(
            path, compression="snappy"
        )
    return read_output(df.sparkSession, path, df.schema)
