"""Lossless readers and writers for CSV extracts and manually maintained mapping sheets."""

import hashlib
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from packlens.operators.rows import conform_columns, union_all
from packlens.schemas import (
    ABBREVIATIONS,
    DIRECT_MAPPINGS,
    LEVELS,
    MATERIAL_GROUP,
    TARGET_LABELS,
    select_fields,
)
from packlens.sources import filesystem
from packlens.sources.file_headers import (
    StorageErrorStream,
    uri_to_spark_path,
    describe_files,
)

# Follow RFC 4180: escape quotes by doubling them and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Never occurs in the data, so using it as nullValue distinguishes a quoted empty string from a missing value.
_NULL_SENTINEL = "\0null\0"
# Multiline CSV files are fastest to read in a single task, so cap the size of each output file.
_ROWS_PER_FILE = 1_000_000
# Maximum number of header bytes used to group files. Spark validates the full header on read.
_HEADER_BYTES = 1 << 16
# Compressed file extensions mapped to Arrow codecs, or to None if Arrow cannot read the Hadoop format.
_CODECS = {
    "gz": "gzip",
    "gzip": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "deflate": None,
    "lz4": None,
    "snappy": None,
}


def _normalize_column_names(rows: DataFrame) -> DataFrame:
    """Convert column names to snake case, e.g. `` Direct Mapping `` to ``direct_mapping``."""
    return rows.toDF(*("_".join(name.lower().split()) for name in rows.columns))


def _read_header_checksum(stream: StorageErrorStream) -> dict:
    """Return a checksum of the file's first non-empty line, or null if there is no such line."""
    if (extension := stream.name.rpartition(".")[2]) in _CODECS:
        if not _CODECS[extension]:
            return {"header": extension}
        stream = pa.CompressedInputStream(stream, _CODECS[extension])
    header_match = re.search(rb"[^\r\n]+", stream.read(_HEADER_BYTES))
    return {"header": header_match and hashlib.sha256(header_match[0]).hexdigest()}


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files with headers into one DataFrame, with all columns as strings and empty values as null.

    Files with the same header share a scan. Columns are matched by name regardless of case and position, and missing
    columns are filled with null. Spark reads each multiline file in a single task. If no value contains a line break,
    pass ``multiline=False`` so that large files can be split.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, enforceSchema=False
    )
    groups = defaultdict(list)
    for uri, metadata in describe_files(
        spark,
        spark.read.text(path).inputFiles(),
        _read_header_checksum,
        "header string",
    ):
        if metadata["header"]:
            groups[metadata["header"]].append(uri_to_spark_path(uri))
    if len(groups) <= 1:
        return _normalize_column_names(reader.csv(path))
    scans = (
        reader.csv(paths, _read_header_schema(spark, paths[0]))
        for paths in sorted(map(sorted, groups.values()))
    )
    return union_all(*map(_normalize_column_names, scans))


def _read_header_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema from the header, which the multiline reader cannot do if the file name contains a bracket."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).schema


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, replacing any existing output."""
    with filesystem.replacing(rows.sparkSession, path):
        rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def _require_columns(rows: DataFrame, path: str, required: list[str]) -> None:
    if missing_columns := sorted(set(required) - set(rows.columns)):
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")


def read_mapping_csv(
    spark: SparkSession, location: str, schema: StructType, required: list[str]
) -> DataFrame:
    """Read a mapping CSV file. If ``location`` is a directory, read its first CSV file in name order.

    Later rows take precedence, so the row position is added as ``map_row`` unless that column already exists.
    """
    path = location
    if not location.lower().endswith(".csv"):
        csv_names = [
            name
            for name in filesystem.list_child_names(spark, location)
            if name.lower().endswith(".csv")
        ]
        if not csv_names:
            raise FileNotFoundError(f"No CSV file in {location}")
        path = filesystem.join(location, filesystem.escape_glob(csv_names[0]))
    # A multiline file is read as a single split, so the generated IDs match the row positions.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL
    )
    mapping_df = _normalize_column_names(
        reader.csv(path, _read_header_schema(spark, path))
    )
    _require_columns(mapping_df, path, required)
    if "map_row" not in mapping_df.columns:
        mapping_df = mapping_df.withColumn("map_row", F.monotonically_increasing_id())
    return conform_columns(mapping_df, schema)


def read_mapping_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Read the label mapping sheet, which may contain any of the three key columns."""
    schema = select_fields(
        DIRECT_MAPPINGS, *(name for name in DIRECT_MAPPINGS.names if name != "added_at")
    )
    return read_mapping_csv(
        spark, location, schema, [level.sheet_label for level in LEVELS]
    )


def read_abbreviation_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Read the abbreviations used in descriptions and their expansions."""
    return read_mapping_csv(
        spark, location, ABBREVIATIONS, ["abbreviation_list", "abbreviation_expension"]
    )


def read_target_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read the training labels per material group. Row order does not matter, so they may span multiple files."""
    labels_df = read_csv(spark, path)
    _require_columns(labels_df, path, [MATERIAL_GROUP, "final_category"])
    return conform_columns(labels_df, TARGET_LABELS)
