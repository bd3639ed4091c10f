"""Streaming jobs for incoming leaflets, speech job polls and playback events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.jobs.inputs import Source, load_subtitles
from packlens.operators.cues import list_cues
from packlens.operators.playback import cue_intervals, with_active_cue
from packlens.operators.sections import (
    SECTION_KEY,
    merge_latest_sections,
    newest_sections,
)
from packlens.operators.synthesis import get_first_terminal_states, poll_summaries
from packlens.schemas import (
    LEAFLETS,
    PLAYBACK_EVENTS,
    SYNTHESIS_RESPONSES,
    select_fields,
)
from packlens.streaming.arrivals import build_ingestion, drop_exact_duplicates
from packlens.streaming.stored import TableStreamWriter

# Event types that indicate audio is playing.
PLAYING_EVENTS = ("play", "tick", "seek")


def live_cues(
    spark: SparkSession,
    arrivals: str,
    subtitles: Source,
    output: str,
    forget_after: str | None = None,
) -> TableStreamWriter:
    """Append deduplicated playback events, each enriched with the cue active at its position.

    Deduplication state is kept indefinitely unless ``forget_after`` sets a TTL such as ``30 days``.
    """
    subtitles_df = load_subtitles(spark, subtitles).withColumn(
        "doc_id", F.col("doc_id").try_cast("long")
    )
    cues = cue_intervals(list_cues(subtitles_df)).materialized()
    schema = select_fields(
        PLAYBACK_EVENTS,
        "event_id",
        "session_id",
        "doc_id",
        "event_time",
        "position_ms",
        "event_kind",
    )

    def filter_playing_events(events_df: DataFrame) -> DataFrame:
        return events_df.filter(F.col("event_kind").isin(*PLAYING_EVENTS)).drop(
            "event_kind"
        )

    ingestion = build_ingestion(spark, arrivals, schema, output, filter_playing_events)
    deduplicated_df = drop_exact_duplicates(
        ingestion.follow(), ["event_id"], forget_after
    )
    return TableStreamWriter(
        ingestion,
        deduplicated_df,
        output,
        enrich=lambda batch_df: with_active_cue(batch_df, cues, may_repeat=False),
    )


def ended_jobs(spark: SparkSession, arrivals: str, output: str) -> TableStreamWriter:
    """Upsert the first terminal state of each speech job and the time it was reached."""
    ingestion = build_ingestion(
        spark, arrivals, SYNTHESIS_RESPONSES, output, poll_summaries
    )
    return TableStreamWriter(
        ingestion,
        get_first_terminal_states(ingestion.follow()),
        output,
        key=("job_id",),
    )


def section_store(spark: SparkSession, arrivals: str, output: str) -> TableStreamWriter:
    """Upsert the latest text of each leaflet section, even when revisions arrive out of order."""
    schema = select_fields(LEAFLETS, "doc_id", "leaflet_code", "revision", "html")
    ingestion = build_ingestion(spark, arrivals, schema, output, newest_sections)
    return TableStreamWriter(
        ingestion, merge_latest_sections(ingestion.follow()), output, key=SECTION_KEY
    )
