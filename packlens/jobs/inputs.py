"""Helpers for loading job inputs from either a path or a DataFrame."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from packlens.schemas import BOM_LINES, LINE_ORDER, REQUIRED_LINE_COLUMNS, select_fields
from packlens.sources.checked_files import FileValidator, run_on_valid_files
from packlens.sources.documents import read_documents
from packlens.sources.parquet_files import read_deliveries
from packlens.sources.tables import read_table_at

Source = str | DataFrame
Result = TypeVar("Result")

# The line columns retained in persistent stores.
STORED_LINES_SCHEMA = select_fields(BOM_LINES, *LINE_ORDER, *REQUIRED_LINE_COLUMNS)


def load(
    spark: SparkSession, source: Source, reader: Callable[..., DataFrame], *args
) -> DataFrame:
    """Return ``source`` if it is a DataFrame, otherwise read it with ``reader(spark, source, *args)``."""
    return source if isinstance(source, DataFrame) else reader(spark, source, *args)


def load_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Load bill-of-materials lines from a DataFrame, a Parquet file or a directory of Parquet files."""
    return load(spark, source, read_deliveries, BOM_LINES)


def apply_to_valid_lines(
    spark: SparkSession,
    lines: Source,
    rejects_path: str,
    transform: Callable[[DataFrame], Result],
) -> Result:
    """Apply ``transform`` to the input lines, skipping files that are corrupt or missing a required column.

    Skipped files are recorded in ``rejects_path``. A DataFrame input is passed through without validation.
    """
    if isinstance(lines, DataFrame):
        return transform(lines)
    return run_on_valid_files(
        FileValidator(spark, lines, STORED_LINES_SCHEMA, REQUIRED_LINE_COLUMNS),
        rejects_path,
        transform,
    )


def load_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Load one of the tables defined in ``schemas.TABLES``."""
    return load(spark, source, read_table_at, table_name)


def load_html(spark: SparkSession, source: Source) -> DataFrame:
    """Load ``(doc_id, html)`` from a DataFrame, a directory of ``<doc_id>.html`` files or a Parquet table."""
    return load(spark, source, read_documents, ".html", "html").select("doc_id", "html")


def load_subtitles(spark: SparkSession, source: Source) -> DataFrame:
    """Load ``(doc_id, srt)`` from a DataFrame, a directory of ``<doc_id>.srt`` files or a Parquet table."""
    return load(spark, source, read_documents, ".srt", "srt").select("doc_id", "srt")
