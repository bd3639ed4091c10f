"""File access from inside Python tasks, which cannot use the JVM's file systems."""

import re
import uuid

from pyarrow import fs

# Hadoop URI schemes that have an Arrow file system implementation.
_SUPPORTED_SCHEMES = ("file", "hdfs", "s3", "s3a", "s3n", "gs", "abfs", "abfss")


def is_supported_uri(uri: str) -> bool:
    return uri.partition(":")[0] in _SUPPORTED_SCHEMES


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_atomically(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    """Write a file atomically, so a failed or duplicate task never leaves a partial file at ``path``."""
    parent_dir = path.rpartition("/")[0]
    # Object store uploads become visible only once complete; other file systems need a temp file and a rename.
    is_object_store = filesystem.type_name in ("s3", "gcs")
    write_path = path if is_object_store else f"{parent_dir}/.{uuid.uuid4().hex}.part"
    if not is_object_store:
        filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if not is_object_store:
        filesystem.move(write_path, path)
