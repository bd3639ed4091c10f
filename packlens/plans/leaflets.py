"""Queries on the structure and text of leaflets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from packlens.jobs.narration import section_changes, upsert_sections
from packlens.jobs.speech import write_ssml
from packlens.operators.abbreviations import GlossaryEntry
from packlens.operators.leaflets import (
    GLOSSARY,
    list_blocks,
    list_paragraphs,
    list_text_nodes,
    standard_paragraphs,
    to_markdown,
)
from packlens.operators.sections import SECTION_KEY, list_sections, tag_by_keyword
from packlens.plans import shared_sql as sql
from packlens.plans.lines import FIRST_RUN_CUTOFF, is_before
from packlens.sources.scratch import scratch_folder
from packlens.sources.section_store import SectionStore
from packlens.sources.tables import read_table, table_path


def leaflet_text_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text nodes of each leaflet's page body, with the character offsets used for all highlighting."""
    return list_text_nodes(read_table(spark, data_dir, "leaflets"))


def leaflet_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each leaflet's headings, paragraphs, list items, table cells and images in reading order."""
    return list_blocks(read_table(spark, data_dir, "leaflets"))


def leaflet_to_ssml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each leaflet as SSML, with emphasis on headings and pauses after list items and table rows."""
    return write_ssml(
        spark, table_path(data_dir, "leaflets"), scratch_folder(spark, "ssml")
    )


def leaflet_to_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each leaflet to Markdown, preserving structure, bolding warnings and adding image placeholders."""
    return to_markdown(read_table(spark, data_dir, "leaflets"))


def tag_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each section with its topic, such as side effects or usage instructions, by keyword matching."""
    sections = list_sections(
        read_table(spark, data_dir, "leaflets"), with_content=False
    )
    return tag_by_keyword(sections).select(
        "doc_id", "section_no", "title", "tag", "matched_in"
    )


def _build_store_in_two_runs(spark: SparkSession, data_dir: str, cutoff: str) -> str:
    leaflets = read_table(spark, data_dir, "leaflets")
    store_dir = scratch_folder(spark, "section-store")
    is_before_cutoff = is_before("received_at", cutoff)
    upsert_sections(spark, leaflets.filter(is_before_cutoff), store_dir)
    upsert_sections(spark, leaflets.filter(~is_before_cutoff), store_dir)
    return store_dir


def upsert_leaflet_sections(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Load leaflets received before ``cutoff`` into a section store, upsert the rest, and return its contents."""
    merged = SectionStore(
        spark, _build_store_in_two_runs(spark, data_dir, cutoff)
    ).read()
    return merged.select(*SECTION_KEY, "section_no", "doc_id", "section_text")


def changed_leaflet_sections(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Return sections added or changed by leaflets received on or after ``cutoff``; these need new narration."""
    return section_changes(spark, _build_store_in_two_runs(spark, data_dir, cutoff))


def clean_leaflet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each leaflet's plain text into paragraphs, removing page numbers, footers and consecutive duplicates."""
    return list_paragraphs(read_table(spark, data_dir, "leaflets"))


CLEAN_LEAFLET_TEXT_SQL = rf"""
WITH text_lines AS (
    SELECT doc_id, line_no, {sql.collapse_whitespace("raw")} AS line
    FROM (
        SELECT doc_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS raw
        FROM (SELECT doc_id, string_split({sql.normalize_file_text("plain_text")}, chr(10)) AS lines FROM leaflets))),
kept AS (
    SELECT *, lag(line, 1, '') OVER (PARTITION BY doc_id ORDER BY line_no) AS above FROM text_lines
    WHERE NOT regexp_full_match(lower(line), 'ref:.*|see next page|[0-9]+(/[0-9]+)?|page [0-9]+( of [0-9]+)?')
    QUALIFY line <> above AND line <> ''),
grouped AS (
    SELECT *, sum((above = '' OR line LIKE '•%')::INT) OVER (PARTITION BY doc_id ORDER BY line_no) AS paragraph_no
    FROM kept)
SELECT doc_id, paragraph_no::INT AS paragraph_no,
    replace(regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '(\pL)-\n', '\1', 'g'), chr(10), ' ')
        AS paragraph
FROM grouped GROUP BY doc_id, paragraph_no"""


def standardize_leaflet_terms(
    spark: SparkSession, data_dir: str, glossary: Sequence[GlossaryEntry] = GLOSSARY
) -> DataFrame:
    """Return cleaned paragraphs for narration, with abbreviations expanded using a per-language glossary."""
    return standard_paragraphs(read_table(spark, data_dir, "leaflets"), glossary)
