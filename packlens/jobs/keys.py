"""Jobs that derive, persist and publish the keys of bill-of-materials lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from packlens.jobs.inputs import Source, apply_to_valid_lines, load_lines
from packlens.operators.lines import business_keys, first_lines, key_file_rows
from packlens.operators.rows import count_rows
from packlens.schemas import BOM_LINES, KEY_FILE, LINE_KEY, REQUIRED_LINE_COLUMNS
from packlens.sources.checked_files import read_valid_files
from packlens.sources.filesystem import join
from packlens.sources.key_store import KeyStore
from packlens.sources.parquet_files import (
    repartition_by_source,
    read_deliveries,
    write_parquet,
    write_partitioned_by_source,
)
from packlens.sources.versions import VersionedDataset

log = logging.getLogger(__name__)


def load_valid_lines(
    spark: SparkSession, lines: str, output: str, verdicts: str | None = None
) -> DataFrame:
    """Write the rows of all valid line files to one table and return a validation report with one row per file."""
    valid_df, report_df = read_valid_files(
        spark, lines, BOM_LINES, REQUIRED_LINE_COLUMNS, verdicts
    )
    if valid_df is not None:
        write_parquet(valid_df, output)
    return report_df


def write_key_files(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Write each input file's distinct rows using the ten-column key schema, filling missing columns with null.

    Key files are written to ``<output>/keys`` and per-file row counts to the table ``<output>/report``.
    An unreadable file raises an error.
    """
    lines_df = read_deliveries(
        spark, lines, StructType([*KEY_FILE, BOM_LINES["src_row"]])
    )
    keys_df = write_partitioned_by_source(
        repartition_by_source(key_file_rows(lines_df)).drop("src_row"),
        join(output, "keys"),
    )
    write_parquet(
        count_rows(keys_df, ["src_file"], "rows_written"), join(output, "report")
    )
    log.info("The rows written per file are listed in %s", join(output, "report"))
    return keys_df


def register_new_keys(
    spark: SparkSession, lines: Source, store: str, rejects: str | None = None
) -> DataFrame:
    """Insert line keys that are not yet in the store and return the first line for each new key.

    Each run appends one version that becomes visible only once complete, so an interrupted run cannot create
    duplicate keys. Only incoming keys are shuffled, never stored ones. If ``rejects`` is set, files that are corrupt
    or missing a required column are recorded there and skipped; otherwise a corrupt file raises an error.
    """
    key_store = KeyStore(spark, store, LINE_KEY)

    def find_new_keys(df: DataFrame) -> DataFrame:
        return key_store.unseen(first_lines(df))

    return key_store.add(
        apply_to_valid_lines(spark, lines, rejects, find_new_keys)
        if rejects
        else find_new_keys(load_lines(spark, lines))
    )


def publish_keys(
    spark: SparkSession, lines: Source, registry: str, name: str
) -> DataFrame:
    """Publish the business keys of the lines as the next version of a named dataset."""
    return VersionedDataset.named(spark, registry, name).publish(
        business_keys(load_lines(spark, lines))
    )


def pull_dataset(
    spark: SparkSession,
    registry: str,
    name: str,
    output: str,
    version: int | None = None,
) -> DataFrame:
    """Copy a version of a named dataset (the latest by default) to ``output``, overwriting any existing copy."""
    return write_parquet(
        VersionedDataset.named(spark, registry, name).read(version), output
    )
