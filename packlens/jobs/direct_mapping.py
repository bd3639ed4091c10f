"""Jobs that label lines using only the mapping dictionary."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from packlens.jobs.inputs import Source, load, load_lines
from packlens.operators.dictionary import (
    BY_TITLE_THEN_DESCRIPTION,
    label_lines,
    map_components,
    relabel_components,
)
from packlens.operators.label_reports import coverage_counts
from packlens.operators.lines import business_keys, count_lines_per_component
from packlens.operators.rows import conform_columns
from packlens.schemas import (
    BOM_LINES,
    BUSINESS_KEY,
    COMPONENT,
    LABEL_COLUMNS,
    LEVELS,
    select_fields,
)
from packlens.sources.csv_files import read_mapping_sheet
from packlens.sources.parquet_files import read_all_columns
from packlens.sources.scratch import materialize
from packlens.sources.versions import VersionedDataset

log = logging.getLogger(__name__)


def _prepare_for_labelling(lines: DataFrame) -> DataFrame:
    """Conform known columns to the schema's names and types, and add any missing columns required for labelling."""
    column_names = {
        *(name.lower() for name in lines.columns),
        *BY_TITLE_THEN_DESCRIPTION,
        *LABEL_COLUMNS,
    }
    schema = select_fields(
        BOM_LINES, *(name for name in BOM_LINES.names if name in column_names)
    )
    return conform_columns(lines, schema, keep_extra=True)


def direct_map(
    spark: SparkSession,
    lines: Source,
    mapping: Source,
    key_dataset: str,
    line_dataset: str,
) -> DataFrame:
    """Label every line by title, then description, and publish keys and lines as new dataset versions.

    All input columns are preserved. Keys are not published if any business key column is missing.
    """
    lines_df = _prepare_for_labelling(load(spark, lines, read_all_columns))
    observation = Observation()
    labelled_df = label_lines(
        lines_df, load(spark, mapping, read_mapping_sheet)
    ).observe(observation, *coverage_counts())

    def validate_and_log_coverage(_: DataFrame) -> None:
        coverage, expected_rows = (
            observation.get,
            lines_df.count(),
        )  # Counting Parquet rows only reads the footers
        if coverage["total_rows"] != expected_rows:
            raise RuntimeError(
                f"Labelling turned {expected_rows} lines into {coverage['total_rows']}"
            )
        log.info("Labelled the lines for %s: %s", line_dataset, coverage)

    published_df = VersionedDataset(spark, line_dataset).publish(
        labelled_df, validate_and_log_coverage
    )
    if missing_columns := sorted(
        set(BUSINESS_KEY) - {name.lower() for name in lines_df.columns}
    ):
        log.warning(
            "No keys are published, because the lines lack %s",
            ", ".join(missing_columns),
        )
    else:
        VersionedDataset(spark, key_dataset).publish(business_keys(lines_df))
    return published_df


def store_component_labels(
    spark: SparkSession, lines: Source, mapping: Source, store: str
) -> DataFrame:
    """Publish the dictionary labels of all components as a new version of the component table."""
    components_df = map_components(
        load_lines(spark, lines), load(spark, mapping, read_mapping_sheet)
    )
    return VersionedDataset(spark, store).publish(components_df)


def update_component_labels(
    spark: SparkSession, lines: Source, mapping: Source, store: str
) -> DataFrame:
    """Relabel the stored component table with an updated dictionary and return the changes.

    Only stored components are relabelled; ``lines`` is used to count the lines affected by each change.
    """
    dataset = VersionedDataset(spark, store)
    stored_df = dataset.read()
    relabelled_df = materialize(
        relabel_components(stored_df, load(spark, mapping, read_mapping_sheet))
    )
    changes_df = relabelled_df.filter("changed")
    if not changes_df.isEmpty():
        dataset.publish(relabelled_df.select(*stored_df.columns))
    return changes_df.join(
        count_lines_per_component(load_lines(spark, lines), "lines_affected"), COMPONENT
    ).select(
        COMPONENT,
        *(f"old_{level.name}" for level in LEVELS),
        *(F.col(level.label).alias(f"new_{level.name}") for level in LEVELS),
        "lines_affected",
    )
