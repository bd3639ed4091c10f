"""Streaming queries that process all available files of a table and return the resulting output table."""

from pyspark.sql import DataFrame, SparkSession

from packlens.jobs.training import fit_models
from packlens.models.training import CATEGORY_TASK
from packlens.plans import shared_sql as sql
from packlens.plans.models import TRAINING_INPUTS
from packlens.sources.scratch import scratch_folder
from packlens.sources.tables import read_table, read_tables, table_path
from packlens.streaming.classification import classified_lines
from packlens.streaming.lines import (
    best_labels,
    coverage_by_day,
    new_components,
    scored_descriptions,
)
from packlens.streaming.narration import ended_jobs, live_cues, section_store


def stream_new_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each component that has a description in the incoming BOM lines."""
    return new_components(
        spark, table_path(data_dir, "bom_lines"), scratch_folder(spark, "stream")
    ).run()


def stream_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of incoming lines that are labelled by the dictionary and of those that need a model."""
    lines_path = table_path(data_dir, "bom_lines")
    mappings = read_table(spark, data_dir, "direct_mappings")
    return coverage_by_day(
        spark, lines_path, mappings, scratch_folder(spark, "stream")
    ).run()


STREAM_DAILY_COVERAGE_SQL = f"""
WITH {sql.LABELLED_LINES}
SELECT created_dttm::DATE AS created_day, src_sys_cd, count(*) AS line_count,
    count(ai_final_category) AS category_filled, count(ai_final_subcategory) AS subcategory_filled,
    count(*) FILTER (needs_model) AS needs_model
FROM labelled_lines GROUP BY 1, 2"""


def stream_best_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's highest-confidence labels from the incoming predictions."""
    return best_labels(
        spark, table_path(data_dir, "bom_lines"), scratch_folder(spark, "stream")
    ).run()


STREAM_BEST_LABELS_SQL = f"WITH {sql.BEST_PREDICTIONS} SELECT * FROM best_predictions"


def stream_score_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the category model, then predict a category for each new description in the stream."""
    lines, abbreviations, targets = read_tables(spark, data_dir, *TRAINING_INPUTS)
    model_dir = scratch_folder(spark, "models")
    output_dir = scratch_folder(spark, "stream")
    fit_models(spark, lines, abbreviations, targets, model_dir, tasks=[CATEGORY_TASK])
    return scored_descriptions(
        spark, table_path(data_dir, "bom_lines"), abbreviations, model_dir, output_dir
    ).run()


def stream_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, then store each incoming line key with its component's labels."""
    model_dir = scratch_folder(spark, "models")
    store_dir = scratch_folder(spark, "store")
    fit_models(spark, *read_tables(spark, data_dir, *TRAINING_INPUTS), model_dir)
    lookup_tables = read_tables(spark, data_dir, "direct_mappings", "abbreviations")
    return classified_lines(
        spark, table_path(data_dir, "bom_lines"), *lookup_tables, model_dir, store_dir
    ).run()


def stream_active_cue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated playback events with the subtitle cue that is active at each event's position."""
    events_path = table_path(data_dir, "playback_events")
    subtitles = read_table(spark, data_dir, "subtitle_files")
    return live_cues(
        spark, events_path, subtitles, scratch_folder(spark, "stream")
    ).run()


STREAM_ACTIVE_CUE_SQL = f"""
WITH {sql.ACTIVE_CUES}
SELECT event_id, session_id, doc_id, event_time, position_ms, cue_no, cue_text
FROM active_cues WHERE event_kind IN ('play', 'tick', 'seek')"""


def stream_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each synthesis job's first terminal outcome and its timestamp from the incoming polls."""
    return ended_jobs(
        spark,
        table_path(data_dir, "synthesis_responses"),
        scratch_folder(spark, "stream"),
    ).run()


STREAM_JOB_OUTCOMES_SQL = f"""
WITH {sql.POLLS}
SELECT job_id, doc_id, outcome, result_url, first_polled_at, polled_at AS ended_at
FROM (SELECT *, min(polled_at) OVER (PARTITION BY job_id) AS first_polled_at FROM polls)
WHERE outcome <> 'running' QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY polled_at, poll_id) = 1"""


def stream_section_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest text of each section from the incoming leaflet revisions."""
    return section_store(
        spark, table_path(data_dir, "leaflets"), scratch_folder(spark, "stream")
    ).run()
