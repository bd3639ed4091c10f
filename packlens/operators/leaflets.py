"""Document-level leaflet transformations. Each operates on a single leaflet row, so none requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.functions.arrays import count_where, null_if_empty
from packlens.functions.html_structure import (
    CELL_TAGS,
    HEADING_TAGS,
    blocks,
    text_nodes,
)
from packlens.functions.markdown import WARNING_WORDS, is_warning, render_markdown
from packlens.functions.paragraphs import HEADER_FOOTER_PATTERNS, paragraphs
from packlens.functions.ssml import render_ssml
from packlens.operators.abbreviations import GlossaryEntry, with_glossary_terms
from packlens.operators.rows import unnest, select_where_not_null

# Abbreviations that a text-to-speech voice would otherwise spell out or mispronounce.
GLOSSARY = (
    GlossaryEntry("en-GB", "TBD", "To Be Determined"),
    GlossaryEntry("en-GB", "inj.", "injection"),
    GlossaryEntry("en-GB", "soln.", "solution"),
    GlossaryEntry("en-GB", "mg", "milligrams"),
    GlossaryEntry("en-GB", "ml", "millilitres"),
    GlossaryEntry("en-GB", "cm²", "square centimetres"),
)


def list_text_nodes(leaflets: DataFrame) -> DataFrame:
    """Return one row per text node in the HTML body, with its offsets in the page text."""
    return unnest(leaflets, ["doc_id"], text_nodes("html"))


def list_blocks(leaflets: DataFrame) -> DataFrame:
    """Return one row per heading, paragraph, list item, table cell and image."""
    return unnest(leaflets, ["doc_id"], blocks("html")).select(
        "doc_id", "block_no", "kind", "group_no", "block_text"
    )


def list_paragraphs(
    leaflets: DataFrame,
    exclude_patterns: Sequence[str] = HEADER_FOOTER_PATTERNS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per paragraph of the plain text, dropping lines that match any of ``exclude_patterns``."""
    exploded = leaflets.select(
        *keep, F.posexplode(paragraphs("plain_text", exclude_patterns))
    )
    return exploded.select(
        *keep, (F.col("pos") + 1).alias("paragraph_no"), F.col("col").alias("paragraph")
    )


def standard_paragraphs(
    leaflets: DataFrame, glossary: Sequence[GlossaryEntry] = GLOSSARY
) -> DataFrame:
    """Return each paragraph as ``standard_text``, with the abbreviations for the leaflet's language expanded."""
    expanded = with_glossary_terms(
        list_paragraphs(leaflets, keep=["doc_id", "lang"]), glossary, "paragraph"
    )
    return expanded.select(
        "doc_id",
        "paragraph_no",
        F.col("expanded_text").alias("standard_text"),
        "replacements",
    )


def to_ssml(leaflets: DataFrame) -> DataFrame:
    """Render SSML for each leaflet that has text, a language and a voice."""
    return select_where_not_null(
        leaflets, ["doc_id"], render_ssml(blocks("html"), "lang", "voice"), "ssml"
    )


def to_markdown(
    leaflets: DataFrame, warning_words: Sequence[str] = WARNING_WORDS
) -> DataFrame:
    """Render Markdown for each leaflet with at least one block, and count its blocks by type."""
    block_predicates = {
        "headings": lambda block: block["kind"].isin(*HEADING_TAGS),
        "list_items": lambda block: block["kind"] == "li",
        "table_cells": lambda block: block["kind"].isin(*CELL_TAGS),
        "figures": lambda block: block["kind"] == "img",
        "warnings": lambda block: is_warning(block, warning_words),
    }
    return select_where_not_null(
        leaflets, ["doc_id"], null_if_empty(blocks("html")), "blocks"
    ).select(
        "doc_id",
        render_markdown("blocks", warning_words).alias("markdown"),
        *(
            count_where("blocks", predicate).alias(name)
            for name, predicate in block_predicates.items()
        ),
    )
