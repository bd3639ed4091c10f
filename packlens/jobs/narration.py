"""Jobs that split leaflets into sections and align them with their recordings.

HTML and subtitles are read from a directory of ``<doc_id>.html`` or ``<doc_id>.srt`` files, or from a Parquet table.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.functions.json_text import to_json
from packlens.functions.read_along import render_read_along_page
from packlens.functions.subtitles import parse_subtitle_cues
from packlens.functions.text import concat_text
from packlens.jobs.inputs import Source, load_html, load_subtitles, load_table
from packlens.operators.cues import list_invalid_blocks
from packlens.operators.highlighting import read_along_markup, spoken_word_spans
from packlens.operators.rows import unnest
from packlens.operators.sections import changed_sections, merge_sections
from packlens.operators.timeline import (
    list_timed_sections,
    sections_per_document,
    timed_documents,
    with_cues,
    with_section_times,
)
from packlens.session import run_concurrently
from packlens.sources import section_files
from packlens.sources.documents import file_name, write_documents
from packlens.sources.filesystem import join
from packlens.sources.parquet_files import write_parquet
from packlens.sources.scratch import materialize
from packlens.sources.section_store import SectionStore

log = logging.getLogger(__name__)


def _write_cues(documents_df: DataFrame, output_dir: str) -> None:
    def to_cue_struct(cue: Column) -> Column:
        time_columns = (cue[name].alias(name) for name in ("start_time", "end_time"))
        return F.struct(*time_columns, cue["cue_text"].alias("text"))

    write_documents(
        documents_df,
        output_dir,
        ".json",
        F.coalesce(to_json(F.transform("cues", to_cue_struct)), F.lit("[]")),
    )


def split_sections(spark: SparkSession, html: Source, output: str) -> DataFrame:
    """Split each leaflet at its second-level headings and write its sections to a JSON file."""
    documents_df = materialize(
        sections_per_document(load_html(spark, html), with_content=True)
    )
    section_files.write_sections(documents_df, output)
    return unnest(documents_df, ["doc_id"], "sections")


def write_rejected_subtitle_blocks(
    spark: SparkSession, subtitles: Source, output: str
) -> DataFrame:
    """Write subtitle blocks that are not valid timed cues to a table, with the rejection reason."""
    return write_parquet(list_invalid_blocks(load_subtitles(spark, subtitles)), output)


def extract_cues(spark: SparkSession, subtitles: Source, output: str) -> DataFrame:
    """Write each subtitle file's cues as JSON to ``<output>/cues`` and its invalid blocks to ``<output>/rejects``."""
    documents_df = materialize(
        load_subtitles(spark, subtitles).withColumn("cues", parse_subtitle_cues("srt"))
    )
    _, invalid_count = run_concurrently(
        spark,
        lambda: _write_cues(documents_df, join(output, "cues")),
        lambda: write_rejected_subtitle_blocks(
            spark, documents_df, join(output, "rejects")
        ).count(),
    )
    if invalid_count:
        log.warning(
            "%d faulty subtitle blocks are listed in %s",
            invalid_count,
            join(output, "rejects"),
        )
    return unnest(documents_df, ["doc_id"], "cues")


def build_timeline(
    spark: SparkSession,
    html: Source,
    subtitles: Source,
    output: str,
    as_table: bool = False,
) -> DataFrame:
    """Split leaflets into timestamped sections and write the JSON directories ``sections``, ``cues`` and ``timed``.

    This produces three small files per leaflet. ``as_table`` instead writes one Parquet table in a single pass, with
    one row per leaflet containing its ``cues`` and timestamped ``sections``.
    """
    timed_df = timed_documents(
        load_html(spark, html), load_subtitles(spark, subtitles), with_content=True
    )
    if as_table:
        return list_timed_sections(write_parquet(timed_df, output))
    documents_df = materialize(timed_df)
    run_concurrently(
        spark,
        lambda: section_files.write_sections(documents_df, join(output, "sections")),
        lambda: _write_cues(documents_df, join(output, "cues")),
        lambda: section_files.write_timed_sections(documents_df, join(output, "timed")),
    )
    return list_timed_sections(documents_df)


def retime_sections(
    spark: SparkSession, sections: str, subtitles: Source, output: str
) -> DataFrame:
    """Recompute stored section timestamps, using each title's second occurrence to skip the table of contents."""
    stored_df = with_cues(
        section_files.read_sections(spark, sections), load_subtitles(spark, subtitles)
    )
    documents_df = materialize(with_section_times(stored_df, skip_contents=True))
    section_files.write_timed_sections(documents_df, output)
    return list_timed_sections(documents_df, "title_matches")


def upsert_sections(spark: SparkSession, leaflets: Source, store: str) -> DataFrame:
    """Upsert the sections of leaflet revisions into a JSON store and return the new version.

    Only the partitions containing these leaflets are read and rewritten.
    """
    revisions_df = load_table(spark, leaflets, "leaflets")
    section_store = SectionStore(spark, store)
    section_store.update(
        revisions_df, lambda stored_df: merge_sections(stored_df, revisions_df)
    )
    return section_store.read()


def fetch_sections(spark: SparkSession, store: str, leaflet_code: str) -> DataFrame:
    """Return a leaflet's merged sections from the latest store version, or no rows if the leaflet is not found."""
    return SectionStore(spark, store).read_leaflet(leaflet_code)


def section_changes(
    spark: SparkSession, store: str, since: int | None = None
) -> DataFrame:
    """Return sections that need narration because their text was added or changed after version ``since``.

    ``since`` defaults to the previous version. Only partitions rewritten after that version are read.
    """
    return changed_sections(*SectionStore(spark, store).rewritten(since))


def write_read_along_pages(
    spark: SparkSession,
    leaflets: Source,
    recognitions: Source,
    output: str,
    audio_prefix: str = "",
) -> DataFrame:
    """Write an HTML page per leaflet that plays ``<audio_prefix><doc_id>.mp3`` and highlights each word in sync."""
    leaflets_df = load_table(spark, leaflets, "leaflets")
    recognitions_df = load_table(spark, recognitions, "recognitions")
    pages_df = materialize(read_along_markup(leaflets_df, recognitions_df))
    audio_url = concat_text(audio_prefix, file_name("doc_id", ".mp3"))
    write_documents(
        pages_df, output, ".html", render_read_along_page(F.col("markup"), audio_url)
    )
    return pages_df


def locate_words(
    spark: SparkSession, archives: Source, leaflets: Source, output: str
) -> DataFrame:
    """Write the span of each synthesised word in its leaflet's text and log the number of unmatched words."""
    archives_df = load_table(spark, archives, "synthesis_archives")
    leaflets_df = load_table(spark, leaflets, "leaflets")
    spans_df = write_parquet(spoken_word_spans(archives_df, leaflets_df), output)
    if unmatched_count := spans_df.filter(F.isnull("span_start")).count():
        log.warning(
            "%d spoken words were not found; they have no span in %s",
            unmatched_count,
            output,
        )
    return spans_df
