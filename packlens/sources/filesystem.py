"""File and path utilities built on the Hadoop FileSystem API, supporting any location that Spark can read."""

import io
import logging
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
# Backup directory for replaced outputs. Spark's readers skip directories whose names start with an underscore.
REPLACED_FOLDER = "_replaced"
_TEMPORARY_FOLDER = "_temporary"

join = posixpath.join


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Like ``qualify_path``, but without percent-encoding, as Spark expects for table locations."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters such as ``[`` and ``*`` so that Spark's readers treat them literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class InputFile(io.RawIOBase):
    """Random-access reader for a file on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._stream = None
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        self._size = fs.getFileStatus(hadoop_path).getLen()
        self._position = 0
        # Bypass checksum verification for local files, or Hadoop would report a corrupt file as a storage failure.
        self._stream = (fs.getRaw() if fs.getUri().getScheme() == "file" else fs).open(
            hadoop_path
        )

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def read(self, size: int = -1) -> bytes:
        if not 0 <= self._position < self._size:
            return b""
        self._stream.seek(self._position)
        content = bytes(
            self._stream.readAllBytes()
            if size < 0
            else self._stream.readNBytes(min(size, self._size))
        )
        self._position += len(content)
        return content

    def close(self) -> None:
        if self._stream is not None and not self.closed:
            self._stream.close()
        super().close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Could not move {source} to {target}")


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory of files. Calling this again resumes an interrupted move on an object store."""
    if not exists(spark, target):
        _rename(spark, source, target)
    for name in list_child_names(spark, source):
        if not exists(spark, join(target, name)):
            _rename(spark, join(source, name), join(target, name))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a success marker, meaning that its write completed."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Write the success marker if it is missing, since some clusters configure Spark not to write it."""
    if not is_complete(spark, folder):
        write_text(spark, join(folder, SUCCESS_MARKER), "")


def _back_up_output(spark: SparkSession, folder: str) -> None:
    is_job_output = is_complete(spark, folder) or exists(
        spark, join(folder, _TEMPORARY_FOLDER)
    )
    if not is_job_output and list_child_names(spark, folder):
        raise FileExistsError(
            f"{folder} holds something other than the output of a job"
        )
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    backup_name = f"{hadoop_path.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    _, backup_path = _resolve_hadoop_path(
        spark, join(hadoop_path.getParent().toString(), REPLACED_FOLDER, backup_name)
    )
    if not (fs.mkdirs(backup_path.getParent()) and fs.rename(hadoop_path, backup_path)):
        raise OSError(f"Could not move the earlier output in {folder} aside")
    log.info("The earlier output in %s is now in %s", folder, backup_path.toString())


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[None]:
    """Back up any existing output in a directory before the block runs, and write the success marker afterwards.

    Existing output, complete or partial, is moved to a sibling ``_replaced`` directory because the library never
    deletes data. Any other content at the path raises an error, which guards against mistyped locations.
    """
    if exists(spark, folder):
        _back_up_output(spark, folder)
    yield
    write_success_marker(spark, folder)
