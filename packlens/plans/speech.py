"""Queries on text-to-speech requests, jobs and results."""

from pyspark.sql import DataFrame, SparkSession

from packlens.jobs.narration import locate_words
from packlens.jobs.speech import (
    publish_library,
    summarize_polls,
    write_requests,
    write_subtitles,
)
from packlens.operators.synthesis import missing_narration, word_gaps
from packlens.plans import shared_sql as sql
from packlens.sources.scratch import scratch_folder
from packlens.sources.tables import read_table, read_tables, table_path


def build_synthesis_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the text-to-speech requests for all leaflets, as plain text and as SSML."""
    return write_requests(
        spark, table_path(data_dir, "leaflets"), scratch_folder(spark, "requests")
    )


def synthesis_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each synthesis job's latest outcome from the poll log, with its result URL or error."""
    return summarize_polls(
        spark,
        table_path(data_dir, "synthesis_responses"),
        scratch_folder(spark, "poll-rejects"),
    )


SYNTHESIS_JOB_OUTCOMES_SQL = f"""
WITH {sql.POLLS}
SELECT job_id, doc_id, status, outcome, result_url, error_code, error_message, polled_at AS last_polled_at,
    count(*) OVER (PARTITION BY job_id) AS polls
FROM polls QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY polled_at DESC, poll_id DESC) = 1"""


def leaflets_to_resubmit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leaflets without narration after an interrupted or partly failed run, with the next action for each."""
    return missing_narration(
        *read_tables(
            spark, data_dir, "leaflets", "synthesis_responses", "synthesis_archives"
        )
    )


def synthesis_word_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word timings from the result archives, with the silence before each word."""
    return word_gaps(read_table(spark, data_dir, "synthesis_archives"))


def locate_spoken_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the character range of each synthesised word in its leaflet's text, for word-level highlighting."""
    archives, leaflets = read_tables(spark, data_dir, "synthesis_archives", "leaflets")
    return locate_words(spark, archives, leaflets, scratch_folder(spark, "word-spans"))


def subtitles_from_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a subtitle file for each synthesis job, built from the sentence timings in its archive."""
    return write_subtitles(
        spark,
        table_path(data_dir, "synthesis_archives"),
        scratch_folder(spark, "subtitles"),
    )


def publish_narration_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each leaflet's current recording and subtitles, and return a listing that flags outdated recordings."""
    tables = read_tables(
        spark, data_dir, "leaflets", "synthesis_archives", "synthesis_responses"
    )
    return publish_library(spark, *tables, scratch_folder(spark, "library")).drop(
        "audio"
    )
