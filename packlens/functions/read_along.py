"""Builds web pages that highlight each word while it is spoken."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.text import concat_text, escape_xml_attribute
from packlens.functions.times import ticks_to_seconds_text

_PAGE_START = """<!DOCTYPE html>
<meta charset="utf-8">
<title>Read along</title>
<style>.spoken { background: gold }</style>
"""
_PAGE_END = """
<script>
const spans = document.querySelectorAll("[data-start]");
document.querySelector("audio").ontimeupdate = ({ target: { currentTime: now } }) => {
  for (const span of spans) span.classList.toggle("spoken", +span.dataset.start <= now && now <= +span.dataset.end);
};
</script>
"""


def is_timed(word: Column) -> Column:
    """Check whether a recognised word has both a start and an end time."""
    return word["end_ticks"].isNotNull()


def render_timed_markup(tokens: Column, words: Column) -> Column:
    """Join tokens with spaces, wrapping each in a ``span`` with the timings of the word at the same index, if any."""

    def render_token(token: Column, index: Column) -> Column:
        word = F.get(words, index)
        start = ticks_to_seconds_text(word["offset_ticks"])
        end = ticks_to_seconds_text(word["end_ticks"])
        opening_tag = concat_text(
            '<span id="word', index, '" data-start="', start, '" data-end="', end, '">'
        )
        return F.coalesce(concat_text(opening_tag, token, "</span>"), token)

    return F.array_join(F.transform(tokens, render_token), " ")


def render_read_along_page(markup: Column, audio_url: Column) -> Column:
    """Render a complete HTML page with an audio player and the timed markup."""
    player = concat_text(
        '<audio controls src="', escape_xml_attribute(audio_url), '"></audio>\n'
    )
    return concat_text(_PAGE_START, player, "<p>", markup, "</p>", _PAGE_END)
