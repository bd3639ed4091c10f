"""Readers and writers for directories with one file per document, named by document ID."""

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.functions.arrays import bind_once
from packlens.functions.text import concat_text, find_all, percent_decode, replace_each
from packlens.sources import filesystem
from packlens.sources.scratch import materialize
from packlens.sources.task_files import open_location, write_atomically

# File systems limit names to 255 bytes; the remainder is reserved for a suffix.
_MAX_FILENAME_BYTES = 220
_EMPTY_NAME_PLACEHOLDER = "%"
# Encoded names never contain a plus sign, so this suffix cannot collide with a document file.
_NAME_SIDECAR_FILE = "+name"
# Spark packs only a few dozen files into a split, however small they are, so coalesce splits to avoid tiny tasks.
_SPLITS_PER_TASK = 16
# Small-file writes to remote storage are latency-bound, so run them concurrently.
_REMOTE_WRITERS_PER_TASK = 16
_FILES = "_files"


def _cast_to_string(name: Column | str) -> Column:
    return (F.col(name) if isinstance(name, str) else name).cast("string")


def _percent_encode(text: Column) -> Column:
    """Percent-encode ASCII characters that can be special in a path, leaving non-ASCII characters unchanged."""

    def encode_chunk(chunk: Column) -> Column:
        return F.when(
            F.ascii(chunk) < 128,
            replace_each(F.url_encode(chunk), {"+": "%20", "*": "%2A"}),
        ).otherwise(chunk)

    encoded = F.array_join(
        F.transform(find_all(text, r"\p{ASCII}+|\P{ASCII}+"), encode_chunk), ""
    )
    return F.regexp_replace(F.regexp_replace(encoded, r"\A\.", "%2E"), r"\A_", "%5F")


def _is_too_long(encoded: Column) -> Column:
    return F.octet_length(encoded) > _MAX_FILENAME_BYTES


def safe_name(name: Column | str) -> Column:
    """Encode arbitrary text as a single, non-hidden file name to prevent path traversal.

    A name that exceeds the length limit is replaced by its checksum. The writers in this module store the full name
    in a ``<checksum>+name`` sidecar file, from which the readers restore it.
    """
    text = _cast_to_string(name)
    encoded_or_hash = bind_once(
        _percent_encode(text),
        lambda encoded: F.when(_is_too_long(encoded), F.sha2(text, 256)).otherwise(
            encoded
        ),
    )
    return F.when(text == "", _EMPTY_NAME_PLACEHOLDER).otherwise(encoded_or_hash)


def file_name(key: Column | str, suffix: str) -> Column:
    """Return the file name for the document with the given key."""
    return concat_text(safe_name(key), suffix)


def _read_by_stem(
    spark: SparkSession, folder: str, suffix: str, column: str
) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(folder)
    )
    stem = F.regexp_extract("path", rf"([^/]*){re.escape(suffix)}\z", 1)
    return files_df.select(stem.alias("stem"), F.col("content").alias(column))


def read_binary_files(
    spark: SparkSession, folder: str, suffix: str, key: str, column: str
) -> DataFrame:
    """Return one row per non-empty ``<key><suffix>`` file in a directory, with its binary content in ``column``."""
    files_df = _read_by_stem(spark, folder, suffix, column)
    sidecars_df = _read_by_stem(spark, folder, _NAME_SIDECAR_FILE, "long_name")
    files_df = files_df.coalesce(
        max(
            files_df.rdd.getNumPartitions() // _SPLITS_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )
    )
    name = F.when(F.col("stem") == _EMPTY_NAME_PLACEHOLDER, "").otherwise(
        percent_decode("stem")
    )
    if sidecars_df.inputFiles():
        files_df = files_df.join(sidecars_df, "stem", "left")
        name = F.coalesce(_cast_to_string("long_name"), name)
    return files_df.select(name.alias(key), column)


def read_documents(
    spark: SparkSession, location: str, suffix: str, column: str
) -> DataFrame:
    """Read ``(doc_id, column)`` from a directory of UTF-8 files or a ``.parquet`` table with those columns.

    Prefer a table for millions of documents. In both cases, ``doc_id`` is returned as a string.
    """
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(location).select(
            F.col("doc_id").cast("string"), column
        )
    files_df = read_binary_files(spark, location, suffix, "doc_id", column)
    return files_df.withColumn(column, F.make_valid_utf8(F.col(column).cast("string")))


def _with_file_writes(
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    suffix: str,
    content: Column,
    output_columns: Sequence[Column | str],
) -> DataFrame:
    """Select ``output_columns`` and, on evaluation, write each row's non-null content to ``<key>/.../<key><suffix>``.

    Executors write the files directly because ``partitionBy`` cannot control file names and would commit one
    directory per document sequentially. Writes are idempotent, so task retries are safe.
    """
    uri = filesystem.qualify_path(df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, root = open_location(uri)

        def write_row(files: pa.ListScalar) -> None:
            for file in files.as_py():
                write_atomically(target_fs, f"{root}/{file['path']}", file["content"])

        with ThreadPoolExecutor(
            1 if target_fs.type_name == "local" else _REMOTE_WRITERS_PER_TASK
        ) as pool:
            for batch in batches:
                list(pool.map(write_row, batch[_FILES].drop_null()))
                yield batch.drop_columns(_FILES)

    def build_file_struct(depth: int, file_suffix: str, value: Column) -> Column:
        path = concat_text(F.concat_ws("/", *map(safe_name, keys[:depth])), file_suffix)
        return F.struct(path.alias("path"), value.cast("binary").alias("content"))

    sidecar_files = (
        F.when(
            _is_too_long(_percent_encode(name)),
            build_file_struct(depth, _NAME_SIDECAR_FILE, name),
        )
        for depth, name in enumerate(map(_cast_to_string, keys), 1)
    )
    files = F.array_compact(
        F.array(*sidecar_files, build_file_struct(len(keys), suffix, F.col(_FILES)))
    )
    files_df = df.withColumn(_FILES, content).select(
        *output_columns, F.when(F.isnotnull(_FILES), files).alias(_FILES)
    )
    return files_df.mapInArrow(write_batches, files_df.drop(_FILES).schema)


def write_documents(
    df: DataFrame, folder: str, suffix: str, content: Column, key: str = "doc_id"
) -> int:
    """Write one ``<key><suffix>`` file per row, replacing any existing output, and return the row count."""
    with filesystem.replacing(df.sparkSession, folder):
        return _with_file_writes(df, folder, [key], suffix, content, [key]).count()


def write_archive_members(
    members_df: DataFrame,
    folder: str,
    output_columns: Sequence[Column | str] = ("job_id",),
) -> DataFrame:
    """Add the members of readable archives to a directory as ``<job_id>/<member_name>`` and return ``output_columns``.

    Both happen in a single pass, so no archive is read or decompressed twice. Each member's full path is encoded as
    one file name, which prevents path traversal and name collisions within an archive.
    """
    return materialize(
        _with_file_writes(
            members_df,
            folder,
            ["job_id", "member_name"],
            "",
            F.col("content"),
            output_columns,
        )
    )
