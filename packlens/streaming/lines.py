"""Streaming jobs for incoming files of bill-of-materials lines. Sheets and models are loaded once at startup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.jobs.inputs import Source, load
from packlens.models.classifiers import Classifier, load_stored_encoder
from packlens.models.embeddings import wrap_with_cache
from packlens.models.encoders import TextEncoder
from packlens.models.scoring import CATEGORY_MODEL, with_category
from packlens.operators.dictionary import BY_TITLE_THEN_DESCRIPTION, label_lines
from packlens.operators.features import DEFAULT_TEXT_RULES, TextRules, with_features
from packlens.operators.label_reports import daily_coverage
from packlens.operators.lines import unique_components
from packlens.operators.predictions import best_predictions
from packlens.schemas import (
    BOM_LINES,
    COMPONENT,
    COMPONENT_COLUMNS,
    DESCRIPTION,
    FEATURE_COLUMNS,
    LABEL_COLUMNS,
    LINE_ORDER,
    PREDICTIONS,
    REQUIRED_LINE_COLUMNS,
    TYPE_CODE,
    UNIT_CODE,
    select_fields,
)
from packlens.session import MAX_BYTES_PER_BATCH
from packlens.sources.checked_files import FileValidator
from packlens.sources.csv_files import read_abbreviation_sheet, read_mapping_sheet
from packlens.sources.scratch import materialize
from packlens.streaming.arrivals import deduplicate_first_seen, build_ingestion
from packlens.streaming.intake import FileIngestion
from packlens.streaming.stored import TableStreamWriter

_COVERAGE_INPUT_SCHEMA = select_fields(
    BOM_LINES, "created_dttm", "src_sys_cd", *BY_TITLE_THEN_DESCRIPTION, *LABEL_COLUMNS
)


def line_intake(
    spark: SparkSession, arrivals: str, output: str, rejects: str
) -> FileIngestion:
    """Append lines from incoming files of any schema to one table with the declared schema.

    Files that are corrupt or lack a required column are listed in ``rejects`` with the reason and do not block others.
    """
    validator = FileValidator(spark, arrivals, BOM_LINES, REQUIRED_LINE_COLUMNS)
    return FileIngestion(validator, output, rejects, MAX_BYTES_PER_BATCH.get(spark))


def new_components(
    spark: SparkSession, arrivals: str, output: str, forget_after: str | None = None
) -> TableStreamWriter:
    """Append the first occurrence of each component that has a description, so it is labelled only once.

    Deduplication state is kept indefinitely unless ``forget_after`` sets a TTL such as ``90 days``.
    """
    ingestion = build_ingestion(
        spark,
        arrivals,
        select_fields(BOM_LINES, *LINE_ORDER, *COMPONENT_COLUMNS),
        output,
        unique_components,
    )
    deduplicated_df = deduplicate_first_seen(
        ingestion.follow(numbered="arrival"), [COMPONENT], ["arrival"], forget_after
    )
    return TableStreamWriter(
        ingestion, deduplicated_df.select(*COMPONENT_COLUMNS), output
    )


def coverage_by_day(
    spark: SparkSession, arrivals: str, mapping: Source, output: str
) -> TableStreamWriter:
    """Label incoming lines from the dictionary and maintain daily counts, including arbitrarily late data."""
    mapping_df = materialize(load(spark, mapping, read_mapping_sheet))
    key_cols = ("created_day", "src_sys_cd")
    ingestion = build_ingestion(
        spark,
        arrivals,
        _COVERAGE_INPUT_SCHEMA,
        output,
        lambda df: daily_coverage(label_lines(df, mapping_df)),
    )
    counts_df = ingestion.follow()
    totals_df = counts_df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in counts_df.columns if name not in key_cols)
    )
    return TableStreamWriter(ingestion, totals_df, output, key_cols)


def best_labels(spark: SparkSession, arrivals: str, output: str) -> TableStreamWriter:
    """Upsert the highest-confidence prediction for each component."""
    ingestion = build_ingestion(spark, arrivals, PREDICTIONS, output, best_predictions)
    return TableStreamWriter(
        ingestion,
        best_predictions(ingestion.follow(), are_counted=True),
        output,
        key=(COMPONENT,),
    )


def scored_descriptions(
    spark: SparkSession,
    arrivals: str,
    abbreviations: Source,
    models: str,
    output: str,
    encoder: TextEncoder | None = None,
    model_name: str = CATEGORY_MODEL,
    text_rules: TextRules = DEFAULT_TEXT_RULES,
    embeddings: str | None = None,
) -> TableStreamWriter:
    """Append a predicted category for each new combination of description, type and unit, scoring each only once."""
    encoder = encoder or load_stored_encoder(spark, models, [model_name])
    model = Classifier.load(spark, models, model_name, encoder)
    cached_encoder = wrap_with_cache(encoder, embeddings)
    abbreviations_df = materialize(load(spark, abbreviations, read_abbreviation_sheet))
    schema = select_fields(BOM_LINES, DESCRIPTION, TYPE_CODE, UNIT_CODE)
    ingestion = build_ingestion(
        spark,
        arrivals,
        schema,
        output,
        lambda df: df.filter(F.isnotnull(DESCRIPTION)).distinct(),
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        features_df = with_features(batch_df, abbreviations_df, text_rules)
        return with_category(
            features_df, cached_encoder, model, model_name=model_name
        ).drop(*FEATURE_COLUMNS)

    return TableStreamWriter(
        ingestion,
        deduplicate_first_seen(ingestion.follow(), schema.names),
        output,
        enrich=score_batch,
    )
