"""Queries that align leaflets with their subtitles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.jobs.narration import (
    write_rejected_subtitle_blocks,
    retime_sections,
    split_sections,
)
from packlens.operators.cues import build_cue_index, list_cues
from packlens.operators.highlighting import cue_spans, highlight_track
from packlens.operators.timeline import section_cues, timed_documents
from packlens.plans import shared_sql as sql
from packlens.sources.scratch import scratch_folder
from packlens.sources.tables import read_table, read_tables, table_path


def cue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered navigation index for each recording, with one entry per subtitle cue."""
    return build_cue_index(list_cues(read_table(spark, data_dir, "subtitle_files")))


CUE_INDEX_SQL = f"""
WITH {sql.CUES}
SELECT doc_id, cue_no, 'Section ' || cue_no || ': ' || substr(cue_text, 1, 30) || '...' AS label,
    start_ms / 1000 AS start_seconds
FROM cues"""


def rejected_subtitle_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the subtitle blocks that are not valid timed cues, so that they can be repaired."""
    subtitles = read_table(spark, data_dir, "subtitle_files")
    return write_rejected_subtitle_blocks(
        spark, subtitles, scratch_folder(spark, "subtitle-rejects")
    )


REJECTED_SUBTITLE_BLOCKS_SQL = f"""
WITH {sql.CUES}
SELECT doc_id, block_no, CASE
    WHEN len(lines) < 3 THEN 'too_few_lines' WHEN len(sides) = 1 THEN 'no_arrow' WHEN len(sides) > 2 THEN 'many_arrows'
    WHEN start_ms IS NULL OR end_ms IS NULL THEN 'bad_timecode' WHEN end_ms < start_ms THEN 'reversed' END AS reason,
    block_text
FROM subtitle_blocks WHERE reason IS NOT NULL"""


def retime_sections_past_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each leaflet's sections as JSON, then compute their timings, skipping a narrated table of contents."""
    sections_dir = scratch_folder(spark, "sections")
    output_dir = scratch_folder(spark, "timed-sections")
    split_sections(spark, read_table(spark, data_dir, "leaflets"), sections_dir)
    timed_sections = retime_sections(
        spark, sections_dir, table_path(data_dir, "subtitle_files"), output_dir
    )
    return timed_sections.withColumn("doc_id", F.col("doc_id").cast("long"))


def cues_in_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cues played during each section."""
    return section_cues(
        timed_documents(*read_tables(spark, data_dir, "leaflets", "subtitle_files"))
    )


def locate_cue_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cue to a separate span of its leaflet's page text, so repeated sentences are highlighted in order."""
    return cue_spans(*read_tables(spark, data_dir, "leaflets", "subtitle_files"))


def cue_highlight_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each leaflet's highlight track: the timings, text nodes and offsets of every spoken cue."""
    return highlight_track(*read_tables(spark, data_dir, "leaflets", "subtitle_files"))
