"""Extract metadata such as Parquet footers or CSV headers from many files without reading them in full."""

import io
import math
import re
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.functions.arrow import apply_arrow_udf
from packlens.sources import filesystem
from packlens.sources.scratch import materialize
from packlens.sources.task_files import is_supported_uri, open_location

# Inspecting up to this many files on the driver is faster than launching a Spark job.
_FEW_FILES = 8
_FILES_PER_TASK = 200
_EMPTY_HOST = r"\A([^/]+:)///"


class StorageError(RuntimeError):
    """Raised when a read fails in the storage layer. It does not imply that the file is corrupt."""


class StorageErrorStream(io.RawIOBase):
    """Stream wrapper that distinguishes storage failures from corrupt data, as Arrow raises ``OSError`` for both."""

    def __init__(self, stream: pa.NativeFile | io.RawIOBase, name: str):
        self._stream, self.name = stream, name

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._stream.seek(offset, whence)

    def read(self, size: int = -1) -> bytes:
        try:
            return self._stream.read(size) if size >= 0 else self._stream.read()
        except OSError as exc:
            raise StorageError(str(exc)) from exc


def plain_uri(uri: str) -> str:
    """Normalize a file URI, which Spark may report with or without an empty host."""
    return re.sub(_EMPTY_HOST, r"\1/", uri)


def select_file_metadata(files_df: DataFrame) -> DataFrame:
    """Select the normalized ``uri``, ``size`` and ``modified`` time of each file in a ``binaryFile`` source.

    File contents are not read. Spark returns no row for an empty file.
    """
    return files_df.select(
        F.regexp_replace("_metadata.file_path", _EMPTY_HOST, "$1/").alias("uri"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def uri_to_spark_path(uri: str) -> str:
    """Convert a URI to a glob-escaped path that Spark's readers resolve to exactly this file."""
    return filesystem.escape_glob(unquote(uri))


def _look_into(uri: str, describe: Callable[[StorageErrorStream], dict]) -> dict:
    source_fs, path = open_location(quote(uri, safe="%/:@"))
    with source_fs.open_input_file(path) as stream:
        return describe(StorageErrorStream(stream, uri))


def describe_files(
    spark: SparkSession,
    uris: Sequence[str],
    describe: Callable[[StorageErrorStream], dict],
    fields: str,
) -> Iterator[tuple[str, dict]]:
    """Apply ``describe`` to each open file and yield the URI with the resulting small record of schema ``fields``.

    Files are read on the executors through Arrow, or on the driver through Hadoop if there are only a few or Arrow
    does not support the file system. Storage failures are raised so that the task or batch is retried.
    """
    if len(uris) <= _FEW_FILES or not is_supported_uri(uris[0]):
        for uri in uris:
            with filesystem.InputFile(spark, unquote(uri)) as stream:
                yield uri, describe(StorageErrorStream(stream, uri))
        return
    uris_df = spark.createDataFrame(pa.table({"uri": uris})).repartition(
        math.ceil(len(uris) / _FILES_PER_TASK)
    )
    metadata_col = apply_arrow_udf(
        _look_into, f"struct<{fields}>", "uri", describe=describe
    )
    for uri, metadata in materialize(
        uris_df.select("uri", metadata_col)
    ).toLocalIterator(prefetchPartitions=True):
        yield uri, metadata.asDict()
