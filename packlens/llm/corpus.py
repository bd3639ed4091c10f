"""Utilities to read a corpus, assign surrogate keys to documents and sample labelled training data."""

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from packlens.operators.rows import unique_column_name
from packlens.operators.skew import rank_within
from packlens.sources.filesystem import get_total_bytes
from packlens.sources.scratch import materialize, scratch_folder
from packlens.sources.tables import table_path

# Below this size per core, a table is cheap enough to shuffle just to keep all cores busy.
_SMALL_TABLE_BYTES_PER_CORE = 16 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is small and has few files, as text processing is CPU-heavy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    has_few_files = len(documents.inputFiles()) < cores
    if (
        has_few_files
        and get_total_bytes(spark, table_path(data_dir, "documents"))
        < cores * _SMALL_TABLE_BYTES_PER_CORE
    ):
        return documents.repartition(cores, "doc_id")
    return documents


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``TOKENIZER_DIR``). Executors never read it."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint ``df`` as Parquet in the shared checkpoint directory, for data that is read often or only in part."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


class NumberedDocuments(NamedTuple):
    """Documents with a surrogate key, and whether any key is duplicated."""

    rows: DataFrame
    has_copies: bool


def with_surrogate_key(documents: DataFrame, key_column: str) -> NumberedDocuments:
    """Add a long surrogate key that identifies and orders the documents, whatever the type of ``doc_id``.

    Keys are ordered by id (nulls last), then by the SHA-256 of the text. Rows that match on both are duplicates
    and share a key. Unique, non-null integer ids are used directly, which avoids scanning the text.
    """
    row_count, distinct_id_count = documents.agg(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    if row_count == distinct_id_count and isinstance(
        documents.schema["doc_id"].dataType, IntegralType
    ):
        return NumberedDocuments(
            documents.withColumn(key_column, F.col("doc_id").cast("long")), False
        )
    join_key = unique_column_name(documents, "_identity")
    natural_key = F.struct(
        F.isnull("doc_id").alias("is_last"),
        "doc_id",
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
    )
    keyed_df = documents.withColumn(join_key, natural_key)
    distinct_keys = materialize(
        keyed_df.select(join_key, F.lit(0).alias("all")).distinct()
    )
    key_mapping = materialize(
        rank_within(distinct_keys, "all", [join_key], key_column).drop("all")
    )
    return NumberedDocuments(
        materialize(keyed_df.join(key_mapping, join_key).drop(join_key)),
        key_mapping.count() < row_count,
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: struct_df[temp_col][field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def assign_fold(num_folds: int, id_column: str = "doc_id") -> Column:
    """Return a zero-based validation fold from the CRC-32 of the id cast to string, or null if the id is null."""
    return F.crc32(F.col(id_column).cast("string")) % num_folds


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_rows`` labelled documents, sampled by a hash of ``doc_id``.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting labels are averaged.
    """
    label = F.col(label_column).cast("double")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
