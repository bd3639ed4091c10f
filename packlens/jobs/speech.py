"""Jobs that prepare text-to-speech requests and process the service's responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.jobs.inputs import Source, load, load_table
from packlens.operators.leaflets import to_ssml
from packlens.operators.synthesis import (
    archive_states,
    current_recordings,
    job_outcomes,
    list_members,
    manifest_columns,
    sentence_subtitles,
    synthesis_requests,
    list_invalid_polls,
)
from packlens.sources.documents import (
    write_archive_members,
    read_binary_files,
    write_documents,
)
from packlens.sources.filesystem import replacing
from packlens.sources.parquet_files import read_parquet, write_parquet
from packlens.sources.scratch import materialize
from packlens.sources.versions import VersionedDataset

log = logging.getLogger(__name__)


def write_ssml(spark: SparkSession, leaflets: Source, output: str) -> DataFrame:
    """Write an SSML file for each leaflet that has text, a language and a voice."""
    documents_df = materialize(to_ssml(load_table(spark, leaflets, "leaflets")))
    write_documents(documents_df, output, ".ssml", F.col("ssml"))
    return documents_df


def write_requests(spark: SparkSession, leaflets: Source, output: str) -> DataFrame:
    """Write each synthesis request as ``<job_id>.json`` without sending it."""
    requests_df = materialize(
        synthesis_requests(load_table(spark, leaflets, "leaflets"))
    )
    write_documents(requests_df, output, ".json", F.col("request_json"), key="job_id")
    return requests_df


def summarize_polls(spark: SparkSession, responses: Source, rejects: str) -> DataFrame:
    """Return each synthesis job's current outcome, writing malformed polls and those with no job ID to ``rejects``."""
    polls_df = load_table(spark, responses, "synthesis_responses")
    if invalid_count := write_parquet(list_invalid_polls(polls_df), rejects).count():
        log.warning("%d unusable responses are listed in %s", invalid_count, rejects)
    return job_outcomes(polls_df)


def unpack_archives(spark: SparkSession, archives: Source, output: str) -> DataFrame:
    """Extract each archive member to ``<job_id>/<member>`` and return a manifest of the members."""
    members_df = list_members(load_table(spark, archives, "synthesis_archives"))
    with replacing(spark, output):
        manifest_df = write_archive_members(members_df, output, manifest_columns())
    if unreadable_count := manifest_df.filter(~F.col("readable")).count():
        log.warning("%d archives are unreadable and were skipped", unreadable_count)
    return manifest_df


def unpack_downloads(
    spark: SparkSession, downloads: str, jobs: Source, output: str
) -> DataFrame:
    """Extract a directory of ``<job_id>.zip`` files.

    ``jobs`` lists the ``job_id`` and ``doc_id`` of the expected downloads. Missing ones are reported as unreadable.
    """
    files_df = read_binary_files(spark, downloads, ".zip", "name", "zip_bytes")
    expected_df = load(spark, jobs, read_parquet).select("job_id", "doc_id")
    joined_df = expected_df.join(files_df, F.col("job_id") == F.col("name"), "full")
    return unpack_archives(
        spark, joined_df.withColumn("job_id", F.coalesce("job_id", "name")), output
    )


def write_subtitles(spark: SparkSession, archives: Source, output: str) -> DataFrame:
    """Write ``<job_id>.srt`` for each archive that has sentence timings."""
    subtitles_df = materialize(
        sentence_subtitles(load_table(spark, archives, "synthesis_archives"))
    )
    write_documents(subtitles_df, output, ".srt", F.col("srt"), key="job_id")
    return subtitles_df


def publish_library(
    spark: SparkSession,
    leaflets: Source,
    archives: Source,
    responses: Source,
    library: str,
) -> DataFrame:
    """Publish each leaflet's current recording and subtitles as the next version of a library.

    Unreadable archives are logged and skipped. Readers see the previous version until the new one is complete.
    """
    archives_df = load_table(spark, archives, "synthesis_archives")
    states_df = materialize(archive_states(archives_df))
    unreadable_count, example_job_id = (
        states_df.filter(~F.col("readable")).agg(F.count("*"), F.min("job_id")).first()
    )
    if unreadable_count:
        log.warning(
            "%d archives are unreadable and were skipped, for example that of job %s",
            unreadable_count,
            example_job_id,
        )
    leaflets_df = load_table(spark, leaflets, "leaflets")
    polls_df = load_table(spark, responses, "synthesis_responses")
    recordings_df = current_recordings(
        leaflets_df, states_df.filter("has_recording"), polls_df, archives_df
    )
    # Sort within files so that a lookup by leaflet_code can skip nearly all row groups.
    return VersionedDataset(spark, library).publish(
        recordings_df.sortWithinPartitions("leaflet_code")
    )


def fetch_recording(spark: SparkSession, library: str, leaflet_code: str) -> DataFrame:
    """Return a leaflet's row, with ``audio`` and ``srt``, from the latest library version; empty if not recorded."""
    return (
        VersionedDataset(spark, library)
        .read()
        .filter(F.col("leaflet_code") == leaflet_code)
    )
