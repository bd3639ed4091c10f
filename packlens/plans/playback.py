"""Queries on playback events from the narration player."""

from pyspark.sql import DataFrame, SparkSession

from packlens.operators import playback
from packlens.operators.claims import unclaimed_spans
from packlens.operators.cues import list_cues
from packlens.operators.highlighting import cue_spans
from packlens.operators.leaflets import list_text_nodes
from packlens.operators.selections import (
    get_selected_spans,
    resolve_spans,
    exclude_overlapping_spans,
)
from packlens.operators.timeline import list_timed_sections, timed_documents
from packlens.operators.transcripts import list_recognised_words
from packlens.plans import shared_sql as sql
from packlens.sources.tables import read_table, read_tables


def active_cue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active subtitle cue at each logged playback position."""
    events, subs = read_tables(spark, data_dir, "playback_events", "subtitle_files")
    return playback.with_active_cue(
        events.select(*playback.POSITION_COLUMNS),
        playback.cue_intervals(list_cues(subs)),
    )


ACTIVE_CUE_SQL = f"WITH {sql.ACTIVE_CUES} SELECT event_id, doc_id, position_ms, cue_no, cue_text FROM active_cues"


def active_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recognised words highlighted at each logged playback position."""
    events, recognitions = read_tables(
        spark, data_dir, "playback_events", "recognitions"
    )
    return playback.highlighted_words(events, list_recognised_words(recognitions))


ACTIVE_WORDS_SQL = f"""
WITH {sql.RECOGNISED_WORDS}
SELECT DISTINCT event_id, word_no, doc_id, position_ms, word
FROM playback_events JOIN recognised_words USING (doc_id)
WHERE position_ms::HUGEINT * 10000 BETWEEN offset_ticks AND end_ticks"""


def seek_cue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cue at which highlighting resumes after each seek event."""
    events, subs = read_tables(spark, data_dir, "playback_events", "subtitle_files")
    return playback.resume_cues(events, list_cues(subs))


SEEK_CUE_SQL = f"""
WITH {sql.CUES}
SELECT event_id, e.doc_id, position_ms, cue_no, start_ms, start_ms < position_ms AS wrapped
FROM playback_events e LEFT JOIN cues c ON e.doc_id = c.doc_id AND start_ms IS NOT NULL AND position_ms IS NOT NULL
WHERE event_kind = 'seek' QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY wrapped, cue_no) = 1"""


def section_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens, seeks and sessions for each timed section."""
    events, leaflets, subs = read_tables(
        spark, data_dir, "playback_events", "leaflets", "subtitle_files"
    )
    return playback.listening_by_section(
        events, list_timed_sections(timed_documents(leaflets, subs))
    )


def resolve_selection_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each selected span to its start and end text nodes, their offsets and the selected text."""
    events, leaflets = read_tables(spark, data_dir, "playback_events", "leaflets")
    return resolve_spans(events, list_text_nodes(leaflets))


def selections_outside_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return selected spans that overlap no cue span: text of interest that is never highlighted during playback."""
    events, leaflets, subs = read_tables(
        spark, data_dir, "playback_events", "leaflets", "subtitle_files"
    )
    return exclude_overlapping_spans(
        get_selected_spans(events), cue_spans(leaflets, subs)
    )


def unclaimed_selection_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return selected spans that overlap no earlier selection in the same session and document."""
    return unclaimed_spans(read_table(spark, data_dir, "playback_events"))


UNCLAIMED_SELECTION_SPANS_SQL = """
WITH spans AS (
    SELECT DISTINCT * FROM playback_events
    WHERE event_kind = 'select' AND doc_id IS NOT NULL AND span_start >= 0 AND span_start < span_end)
SELECT event_id, session_id, doc_id, span_start, span_end
FROM spans s ANTI JOIN spans earlier
    ON s.session_id = earlier.session_id AND s.doc_id = earlier.doc_id
    AND (earlier.event_time, earlier.event_id) < (s.event_time, s.event_id)
    AND earlier.span_start < s.span_end AND s.span_start < earlier.span_end"""
