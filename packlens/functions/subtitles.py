"""Reads and writes the SubRip (SRT) subtitle format with native expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.arrays import bind_once
from packlens.functions.text import (
    collapse_spaces,
    concat_text,
    normalize_file_text,
    replace_each,
    trim,
)
from packlens.functions.times import ms_to_timecode, timecode_to_ms

TIMECODE_SEPARATOR = " --> "


def subtitle_blocks(srt: Column | str) -> Column:
    """Split an SRT file into blocks of ``[first line, second line, remainder]``; null for a blank file."""
    text = F.nullif(trim(normalize_file_text(srt)), F.lit(""))
    return F.transform(F.split(text, "\n\n"), lambda block: F.split(block, "\n", 3))


def _split_timing_line(lines: Column) -> Column:
    # Splitting on a multi-character delimiter would compile a regex for every block.
    return F.split(replace_each(F.get(lines, 1), {TIMECODE_SEPARATOR: "\n"}), "\n")


def parse_subtitle_cues(srt: Column | str) -> Column:
    """Parse an SRT file's cues in order. A cue has three or more lines, with exactly one ``-->`` in the second."""

    def parse_block(lines: Column) -> Column:
        text = replace_each(F.get(lines, 2), {"\n": " "})
        return F.struct(_split_timing_line(lines).alias("sides"), text.alias("text"))

    def is_cue(block: Column) -> Column:
        return block["text"].isNotNull() & (F.size(block["sides"]) == 2)

    def trim_fields(block: Column) -> Column:
        return F.array(
            trim(block["sides"][0]), trim(block["sides"][1]), trim(block["text"])
        )

    def to_cue(fields: Column, index: Column) -> Column:
        start, end, text = fields[0], fields[1], fields[2]
        return F.struct(
            (index + 1).alias("cue_no"),
            start.alias("start_time"),
            end.alias("end_time"),
            timecode_to_ms(start).alias("start_ms"),
            timecode_to_ms(end).alias("end_ms"),
            text.alias("cue_text"),
        )

    return F.transform(
        F.transform(
            F.filter(F.transform(subtitle_blocks(srt), parse_block), is_cue),
            trim_fields,
        ),
        to_cue,
    )


def block_rejection_reason(lines: Column) -> Column:
    """Return the reason a block is not a valid timed cue, or null if it is valid."""

    def get_reason(timecodes: Column) -> Column:
        duration = timecode_to_ms(F.get(timecodes, 1)) - timecode_to_ms(
            F.get(timecodes, 0)
        )
        return (
            F.when(F.size(lines) < 3, "too_few_lines")
            .when(F.size(timecodes) < 2, "no_arrow")
            .when(F.size(timecodes) > 2, "many_arrows")
            .when(duration.isNull(), "bad_timecode")
            .when(duration < 0, "reversed")
        )

    return bind_once(
        F.transform(_split_timing_line(lines), lambda timecode: trim(timecode)),
        get_reason,
    )


def render_subtitles(timings: Column | str) -> Column:
    """Render an array of ``(text, start_ms, end_ms)`` as an SRT file."""

    def render_cue(timing: Column, index: Column) -> Column:
        start = ms_to_timecode(timing["start_ms"])
        end = ms_to_timecode(timing["end_ms"])
        return concat_text(
            index + 1,
            "\n",
            start,
            TIMECODE_SEPARATOR,
            end,
            "\n",
            collapse_spaces(timing["text"]),
            "\n",
        )

    return F.array_join(F.transform(timings, render_cue), "\n")
