"""Renders a leaflet's blocks as speech synthesis markup (SSML)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.arrays import split_runs
from packlens.functions.html_structure import CELL_TAGS, HEADING_TAGS, ITEM_TAGS
from packlens.functions.text import concat_text, escape_xml, escape_xml_attribute

# The pauses after a list item or table cell, and after a table row.
ITEM_PAUSE = '<break time="500ms"/>'
ROW_PAUSE = '<break time="600ms"/>'


def _render_block(block: Column) -> Column:
    text = escape_xml(block["block_text"])
    return (
        F.when(
            block["kind"].isin(*HEADING_TAGS),
            concat_text('<s><emphasis level="strong">', text, "</emphasis></s>"),
        )
        .when(
            block["kind"].isin(*ITEM_TAGS),
            concat_text("<s>", text, f"</s>{ITEM_PAUSE}"),
        )
        .otherwise(text)
    )


def _is_same_paragraph(previous: Column, block: Column) -> Column:
    both_items = previous["kind"].isin(*ITEM_TAGS) & block["kind"].isin(*ITEM_TAGS)
    return both_items & previous["group_no"].eqNullSafe(block["group_no"])


def _render_paragraph(blocks: Column) -> Column:
    pause = F.when(
        F.element_at(blocks, -1)["kind"].isin(*CELL_TAGS), ROW_PAUSE
    ).otherwise("")
    return concat_text(
        "<p>", F.array_join(F.transform(blocks, _render_block), ""), pause, "</p>"
    )


def render_ssml(blocks: Column, lang: Column | str, voice: Column | str) -> Column:
    """Render SSML with emphasised headings and pauses after items and rows; null without text, language or voice."""
    text_blocks = F.filter(blocks, lambda block: block["kind"] != "img")
    body = F.array_join(
        F.transform(split_runs(text_blocks, _is_same_paragraph), _render_paragraph), ""
    )
    return concat_text(
        '<speak version="1.0" xmlns="http://www.w3.org/2001/10/synthesis" xml:lang="',
        escape_xml_attribute(lang),
        '"><voice name="',
        escape_xml_attribute(voice),
        '">',
        F.nullif(body, F.lit("")),
        "</voice></speak>",
    )
