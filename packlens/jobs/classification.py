"""Four-stage pipeline that assigns a category and a subcategory to bill-of-materials lines."""

import logging
import uuid
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from packlens.functions.labels import CONFIDENCE_THRESHOLD
from packlens.jobs.inputs import Source, load, load_lines
from packlens.models.encoders import TextEncoder
from packlens.models.scoring import DEFAULT_MODEL_NAMES, ModelNames, ModelSet
from packlens.operators.dictionary import map_components
from packlens.operators.features import (
    DEFAULT_TEXT_RULES,
    TextRules,
    with_features_for_unlabelled,
)
from packlens.operators.lines import first_lines
from packlens.operators.predictions import (
    attach_labels,
    best_predictions,
    with_dictionary_labels,
)
from packlens.schemas import (
    COMPONENT,
    LABEL_COLUMNS,
    LABELLED_LINES,
    LINE_KEYS,
    PREDICTIONS,
)
from packlens.session import run_concurrently
from packlens.sources.checked_files import read_valid_files
from packlens.sources.csv_files import read_abbreviation_sheet, read_mapping_sheet
from packlens.sources.filesystem import join
from packlens.sources.parquet_files import (
    read_deliveries,
    read_output,
    write_parquet,
    write_partitioned_by_source,
)
from packlens.sources.scratch import materialize
from packlens.sources.stages import (
    StagedRun,
    compute_content_checksum,
    compute_listing_checksum,
)
from packlens.sources.versions import VersionedDataset

log = logging.getLogger(__name__)


def extract_line_keys(spark: SparkSession, lines: Source, output: str) -> DataFrame:
    """Write the first line for each line key, partitioned by source file."""
    return write_partitioned_by_source(
        first_lines(load_lines(spark, lines), by_source=True), output
    )


def extract_components(
    spark: SparkSession, lines: Source, mapping: Source, output: str
) -> DataFrame:
    """Write one row per component, labelled from the dictionary and flagged if it still needs model scoring."""
    return write_parquet(
        map_components(
            load_lines(spark, lines), load(spark, mapping, read_mapping_sheet)
        ),
        output,
    )


def extract_and_map(
    spark: SparkSession,
    lines: Source,
    mapping: Source,
    key_output: str,
    component_output: str,
) -> DataFrame:
    """Stage 1: split lines into line keys and components, and label the components from the dictionary."""
    lines_df = load_lines(spark, lines)
    mapping_df = load(spark, mapping, read_mapping_sheet)
    _, components = run_concurrently(
        spark,
        lambda: extract_line_keys(spark, lines_df, key_output),
        lambda: extract_components(spark, lines_df, mapping_df, component_output),
    )
    return components


def prepare_features(
    spark: SparkSession,
    components: str,
    abbreviations: Source,
    output: str,
    text_rules: TextRules = DEFAULT_TEXT_RULES,
) -> DataFrame:
    """Stage 2: add features to the stored components that need model scoring."""
    abbreviations_df = load(spark, abbreviations, read_abbreviation_sheet)
    return write_parquet(
        with_features_for_unlabelled(
            spark.read.parquet(components), abbreviations_df, text_rules
        ),
        output,
    )


def score_features(
    spark: SparkSession,
    features: str,
    models: str | ModelSet,
    output: str,
    threshold: float = CONFIDENCE_THRESHOLD,
    encoder: TextEncoder | None = None,
    model_names: ModelNames = DEFAULT_MODEL_NAMES,
    embeddings: str | None = None,
) -> DataFrame:
    """Stage 3: predict the missing labels, using a ``ModelSet`` or the named models loaded from a path."""
    model_set = (
        models
        if isinstance(models, ModelSet)
        else ModelSet.load(spark, models, encoder, model_names)
    )
    return write_parquet(
        model_set.score(spark.read.parquet(features), threshold, embeddings), output
    )


def _select_best_labels(predictions: DataFrame) -> DataFrame:
    return materialize(best_predictions(predictions).select(COMPONENT, *LABEL_COLUMNS))


def _read_line_keys(spark: SparkSession, folder: str) -> DataFrame:
    return read_deliveries(spark, folder, LINE_KEYS, may_be_empty=True)


def merge_labels(
    spark: SparkSession,
    predictions: Source,
    keys: Source,
    output: str,
    verdicts: str | None = None,
) -> DataFrame | None:
    """Stage 4: join each component's best prediction to its line keys and write them partitioned by source file.

    Invalid prediction files are skipped and logged. If no valid file remains, nothing is written.
    """
    if isinstance(predictions, str):
        required_columns = [COMPONENT, *LABEL_COLUMNS]
        labels_df = read_valid_files(
            spark,
            predictions,
            PREDICTIONS,
            required_columns,
            verdicts,
            _select_best_labels,
        ).rows
    else:
        labels_df = _select_best_labels(predictions)
    if labels_df is None:
        log.error("No valid prediction file in %s; nothing was written", predictions)
        return None
    labelled_df = attach_labels(load(spark, keys, _read_line_keys), labels_df)
    return write_partitioned_by_source(
        labelled_df.select(*LABELLED_LINES.names), output, "file_name"
    )


def _models_fingerprint(
    spark: SparkSession, models: str | ModelSet, model_names: ModelNames
) -> str:
    """Return a fingerprint of the models. In-memory models have no stable identity, so they always count as changed."""
    if isinstance(models, ModelSet):
        return uuid.uuid4().hex
    return compute_listing_checksum(
        spark,
        *(
            VersionedDataset.named(spark, models, name).path()
            for name in model_names.all
        )
    )


def classify_lines(
    spark: SparkSession,
    lines: Source,
    mapping: Source,
    abbreviations: Source,
    models: str | ModelSet,
    output: str,
    run_date: str | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
    encoder: TextEncoder | None = None,
    model_names: ModelNames = DEFAULT_MODEL_NAMES,
    text_rules: TextRules = DEFAULT_TEXT_RULES,
    embeddings: str | None = None,
) -> DataFrame:
    """Run all four stages into ``<output>/<run date>``, labelling from the dictionary and falling back to the models.

    Each component is labelled once, however many lines reference it. A rerun for the same date reuses
    completed stages whose lines, sheets, models and settings have not changed.
    """
    lines_df = load_lines(spark, lines)
    mapping_df = load(spark, mapping, read_mapping_sheet)
    abbreviations_df = load(spark, abbreviations, read_abbreviation_sheet)
    run = StagedRun(
        spark,
        join(
            output,
            (date.fromisoformat(run_date) if run_date else date.today()).isoformat(),
        ),
    )
    lines_checksum, mapping_checksum, abbreviations_checksum = run_concurrently(
        spark,
        lambda: (
            compute_listing_checksum(spark, lines)
            if isinstance(lines, str)
            else compute_content_checksum(lines_df)
        ),
        lambda: compute_content_checksum(mapping_df),
        lambda: compute_content_checksum(abbreviations_df),
    )

    def run_keys_stage() -> str:
        return run.stage(
            "keys",
            lambda folder: extract_line_keys(spark, lines_df, folder),
            lines=lines_checksum,
        )

    def run_labelling_stages() -> str:
        mapped_path = run.stage(
            "mapped",
            lambda folder: extract_components(spark, lines_df, mapping_df, folder),
            lines=lines_checksum,
            mapping=mapping_checksum,
        )
        features_path = run.stage(
            "features",
            lambda folder: prepare_features(
                spark, mapped_path, abbreviations_df, folder, text_rules
            ),
            mapped=mapped_path,
            abbreviations=abbreviations_checksum,
            text_rules=asdict(text_rules),
        )
        return run.stage(
            "predictions",
            lambda folder: score_features(
                spark,
                features_path,
                models,
                folder,
                threshold,
                encoder,
                model_names,
                embeddings,
            ),
            features=features_path,
            models=_models_fingerprint(spark, models, model_names),
            model_names=asdict(model_names),
            encoder=encoder and encoder.name,
            threshold=threshold,
        )

    keys_path, predictions_path = run_concurrently(
        spark, run_keys_stage, run_labelling_stages
    )
    # Read this run's own predictions strictly: skipping a corrupt file would silently lose labels.
    merge_inputs = read_output(spark, predictions_path, PREDICTIONS), read_output(
        spark, keys_path, LINE_KEYS
    )
    labelled_path = run.stage(
        "lines",
        lambda folder: merge_labels(spark, *merge_inputs, folder),
        keys=keys_path,
        predictions=predictions_path,
    )
    return with_dictionary_labels(read_output(spark, labelled_path, LABELLED_LINES))
