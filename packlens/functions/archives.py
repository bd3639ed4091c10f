"""Reads zip archives stored in a binary column."""

import io
import lzma
import struct
import zipfile
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.arrow import apply_arrow_udf
from packlens.functions.text import drop_byte_order_mark

# Errors that ``zipfile`` raises for truncated, corrupt or encrypted archives, or for unsupported compression.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_READ_CHUNK_BYTES = 1024 * 1024


def _archive_members(
    archive: bytes | None, only: str | None
) -> list[tuple[str, bytes]] | None:
    members = {}
    try:
        with zipfile.ZipFile(io.BytesIO(archive or b"")) as zip_file:
            for entry in zip_file.infolist():
                with zip_file.open(entry) as stream:
                    if only in (
                        None,
                        entry.orig_filename,
                    ) and not entry.orig_filename.endswith("/"):
                        members[entry.orig_filename] = stream.read()
                    while stream.read(
                        _READ_CHUNK_BYTES
                    ):  # a member must be read in full to verify its integrity
                        pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return list(members.items())


def archive_members(archive: Column | str, only: str | None = None) -> Column:
    """Extract all files from a zip, or just the one named ``only``. Return null if any member fails to decompress."""
    return apply_arrow_udf(
        _archive_members,
        "array<struct<member_name:string, content:binary>>",
        archive,
        only=only,
    )


def read_archive_text(archive: Column | str, member_name: str) -> Column:
    """Read one member as text. Return null if it is missing or not UTF-8, or if the archive is unreadable."""
    content = F.get(archive_members(archive, member_name), 0)["content"]
    return drop_byte_order_mark(F.try_validate_utf8(content.cast("string")))
