"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from packlens.schemas import TABLES
from packlens.sources.filesystem import join

# Repartitioning keys for the tables that store an entire file per row.
_DOCUMENT_KEYS = {
    "leaflets": "doc_id",
    "subtitle_files": "doc_id",
    "recognitions": "doc_id",
    "synthesis_archives": "job_id",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return join(data_dir, f"{name}.parquet")


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema of table ``name``.

    Documents take far longer to parse than to read, so a document table with fewer partitions than cores
    is repartitioned across all cores. Larger tables are not shuffled.
    """
    df = spark.read.schema(TABLES[name]).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if name in _DOCUMENT_KEYS and df.rdd.getNumPartitions() < num_cores:
        return df.repartition(num_cores, _DOCUMENT_KEYS[name])
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_table_at(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]
