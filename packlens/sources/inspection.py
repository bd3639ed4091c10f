"""Validate input Parquet files from their footers and determine the read schema for each."""

import hashlib
import json
import sys
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from packlens.schemas import COLUMN_ALIASES
from packlens.sources.file_headers import StorageErrorStream, describe_files

OK = "ok"
MISSING_COLUMNS = "missing_columns"
UNREADABLE = "unreadable"
VALIDATION_RESULT_FIELDS = (
    "status string, missing_columns string, reason string, rows long, layout string"
)
_BUFFER_BYTES = 1 << 20
# Spark SQL types for Parquet's physical types, simple logical types, and integers (by signedness and bit width).
_PHYSICAL_TYPES = {
    "BOOLEAN": "boolean",
    "INT32": "int",
    "INT64": "bigint",
    "INT96": "timestamp",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BYTE_ARRAY": "binary",
    "FIXED_LEN_BYTE_ARRAY": "binary",
}
_LOGICAL_TYPES = {
    "String": "string",
    "Enum": "string",
    "JSON": "string",
    "Date": "date",
}
_INTEGER_TYPES = {
    True: {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint"},
    False: {8: "smallint", 16: "int", 32: "bigint", 64: "decimal(20,0)"},
}


class Verdict(NamedTuple):
    """Validation result for a file. Files with the same ``layout`` can share a scan; unreadable files have none."""

    uri: str
    status: str
    missing_columns: str | None = None
    reason: str | None = None
    rows: int | None = None
    layout: str | None = None

    def rejected(self, reason: str) -> "Verdict":
        return Verdict(self.uri, UNREADABLE, reason=reason)


def _to_spark_type(column: pq.ColumnSchema) -> str | None:
    match json.loads(column.logical_type.to_json()):
        case {"Type": "None"}:
            return _PHYSICAL_TYPES[column.physical_type]
        case {"Type": "Int", "isSigned": is_signed, "bitWidth": bit_width}:
            return _INTEGER_TYPES[is_signed][bit_width]
        case {"Type": "Decimal", "precision": precision, "scale": scale} if (
            precision <= 38
        ):
            return f"decimal({precision},{scale})"
        case {"Type": "Timestamp", "timeUnit": "nanoseconds"}:
            return "bigint"
        case {"Type": "Timestamp", "isAdjustedToUTC": is_utc_adjusted}:
            return "timestamp" if is_utc_adjusted else "timestamp_ntz"
        case logical_type:
            return _LOGICAL_TYPES.get(logical_type["Type"])


def _is_all_null(parquet_file: pq.ParquetFile, column_name: str) -> bool:
    """Return whether a column is all null. This is cheap: it stops at the first value, and null columns are tiny."""
    batches = parquet_file.iter_batches(columns=[column_name], use_threads=False)
    return all(batch.column(0).null_count == len(batch) for batch in batches)


def _get_declared_columns_ddl(
    parquet_file: pq.ParquetFile, declared: Mapping[str, str]
) -> str:
    """Return DDL for the declared columns as stored in this file, omitting all-null columns with a mismatched type."""
    flat_columns = {
        column.path: column
        for column in parquet_file.schema
        if not column.max_repetition_level
    }
    column_types = {}
    for name in parquet_file.schema_arrow.names:
        stored_type = (
            _to_spark_type(flat_columns[name]) if name in flat_columns else None
        )
        if (
            name.lower() not in declared
            or stored_type != declared[name.lower()]
            and _is_all_null(parquet_file, name)
        ):
            continue
        if stored_type is None:
            raise ValueError(
                f"Column {name} has the type {parquet_file.schema_arrow.field(name).type}"
            )
        column_types[name.lower()] = stored_type
    if len(
        [
            name
            for name in parquet_file.schema_arrow.names
            if name.lower() in column_types
        ]
    ) > len(column_types):
        raise ValueError("Two columns have the same name")
    return ", ".join(f"`{name}` {column_types[name]}" for name in sorted(column_types))


def _hash_file_schema(parquet_file: pq.ParquetFile) -> str:
    arrow_types = sorted(
        (field.name.lower(), str(field.type)) for field in parquet_file.schema_arrow
    )
    physical_types = sorted(
        (column.path.lower(), column.physical_type) for column in parquet_file.schema
    )
    return hashlib.sha256(str([arrow_types, physical_types]).encode()).hexdigest()


def _validate_footer(
    stream: StorageErrorStream,
    declared: Mapping[str, str] | None,
    required: Sequence[str],
) -> dict:
    try:
        parquet_file = pq.ParquetFile(stream, buffer_size=_BUFFER_BYTES)
        layout = (
            _hash_file_schema(parquet_file)
            if declared is None
            else _get_declared_columns_ddl(parquet_file, declared)
        )
    except (pa.ArrowException, LookupError, OSError, ValueError) as exc:
        return {"status": UNREADABLE, "reason": str(exc).strip()}
    column_names = {name.lower() for name in parquet_file.schema_arrow.names}
    result = {"status": OK, "rows": parquet_file.metadata.num_rows, "layout": layout}
    if missing := ",".join(
        sorted(
            name
            for name in required
            if not column_names & {name, COLUMN_ALIASES.get(name)}
        )
    ):
        return {
            **result,
            "status": MISSING_COLUMNS,
            "missing_columns": missing,
            "reason": f"It lacks {missing}",
        }
    return result


def inspect_footers(
    spark: SparkSession,
    uris: Sequence[str],
    schema: StructType | None = None,
    required: Sequence[str] = (),
) -> list[Verdict]:
    """Return a validation result for each file. Driver memory usage is comparable to Spark's own file index.

    If ``schema`` is given, ``layout`` is the file's read schema and undeclared columns are ignored. Otherwise, it is
    a checksum of all column names and types.
    """
    declared = (
        None
        if schema is None
        else {field.name: field.dataType.simpleString() for field in schema}
    )
    footers = describe_files(
        spark,
        uris,
        partial(_validate_footer, declared=declared, required=required),
        VALIDATION_RESULT_FIELDS,
    )
    results = (Verdict(uri, **footer) for uri, footer in footers)
    return [
        result._replace(layout=result.layout and sys.intern(result.layout))
        for result in results
    ]
