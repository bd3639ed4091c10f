"""Finds where each section of a leaflet starts and ends in its recording.

Leaflets are joined to their subtitles once on ``doc_id``, which is unique on both sides. After that, ``sections``
and ``cues`` are arrays in the same row, so timings are computed without shuffling individual sections or cues.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.functions.arrays import last_items
from packlens.functions.html_structure import sections
from packlens.functions.search import match_cues
from packlens.functions.subtitles import parse_subtitle_cues
from packlens.functions.text import (
    SPACE_PATTERN,
    WORD_CHARACTERS,
    replace_each,
    split_words,
)
from packlens.operators.intervals import BucketedIntervals
from packlens.operators.rows import unnest
from packlens.operators.skew import spread_out
from packlens.sources.scratch import materialize

# Percentage of a section's opening title words (start) or closing words (end) that a cue must contain to match.
MATCH_PERCENT = 60
TITLE_WORDS = 15
CLOSING_WORDS = 8
# The bucket width for interval joins with sections.
SECTION_BUCKET_MS = 120_000

TIMELINE_COLUMNS = (
    "doc_id",
    "section_no",
    "title",
    "start_cue_no",
    "end_cue_no",
    "start_ms",
    "end_ms",
    "is_valid",
)


def opening_words(title: Column) -> Column:
    """Return the first words of the title, used to locate the section's start."""
    return F.slice(split_words(title), 1, TITLE_WORDS)


def closing_words(section_text: Column) -> Column:
    """Return the last words of the escaped text without punctuation, used to locate the section's end."""
    escaped = replace_each(section_text, {"&": "amp", "<": "lt", ">": "gt"})
    return last_items(
        split_words(
            F.regexp_replace(escaped, f"[^{WORD_CHARACTERS}{SPACE_PATTERN}]+", "")
        ),
        CLOSING_WORDS,
    )


def sections_per_document(leaflets: DataFrame, with_content: bool = False) -> DataFrame:
    """Replace the ``html`` column with an array of its parsed ``sections``."""
    return leaflets.withColumn(
        "sections", sections("html", with_content=with_content)
    ).drop("html")


def with_cues(documents: DataFrame, subtitle_files: DataFrame) -> DataFrame:
    """Add a ``cues`` array to each document, which is null if the document has no subtitles."""
    joined = documents.join(subtitle_files.select("doc_id", "srt"), "doc_id", "left")
    return joined.withColumn("cues", parse_subtitle_cues("srt")).drop("srt")


def with_section_times(documents: DataFrame, skip_contents: bool = False) -> DataFrame:
    """Add the start and end cue number, timecode and millisecond offset to each of a document's ``sections``.

    Both boundaries use the first matching cue. With ``skip_contents``, the start uses the second match if there is
    one, because a narrated table of contents mentions every title once before its section.
    """

    def get_search_phrases(section: Column) -> Column:
        return F.array(
            opening_words(section["title"]), closing_words(section["section_text"])
        )

    def with_timing(section: Column, index: Column) -> Column:
        title_match = F.get("_found", index * 2)
        closing_match = F.get("_found", index * 2 + 1)
        start_cue = F.try_element_at(
            "cues",
            F.try_element_at(title_match["cue_nos"], F.lit(-1 if skip_contents else 1)),
        )
        end_cue = F.try_element_at("cues", F.get(closing_match["cue_nos"], 0))
        return F.struct(
            *(section[name].alias(name) for name in ("section_no", "title", "content")),
            start_cue["cue_no"].alias("start_cue_no"),
            end_cue["cue_no"].alias("end_cue_no"),
            start_cue["start_time"].alias("start_time"),
            end_cue["end_time"].alias("end_time"),
            start_cue["start_ms"].alias("start_ms"),
            end_cue["end_ms"].alias("end_ms"),
            F.coalesce(start_cue["start_ms"] < end_cue["end_ms"], F.lit(False)).alias(
                "is_valid"
            ),
            title_match["matches"].alias("title_matches"),
        )

    cue_matches = match_cues(
        F.flatten(F.transform("sections", get_search_phrases)),
        F.col("cues.cue_text"),
        MATCH_PERCENT,
    )
    return (
        documents.withColumn("_found", cue_matches)
        .withColumn("sections", F.transform("sections", with_timing))
        .drop("_found")
    )


def timed_documents(
    leaflets: DataFrame, subtitle_files: DataFrame, with_content: bool = False
) -> DataFrame:
    """Return leaflets with their ``cues`` and timed ``sections``."""
    return with_section_times(
        sections_per_document(with_cues(leaflets, subtitle_files), with_content)
    )


def list_timed_sections(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode timed documents into one row per section."""
    return unnest(documents, ["doc_id"], "sections").select(
        *TIMELINE_COLUMNS, *extra_cols
    )


def section_cues(documents: DataFrame) -> DataFrame:
    """Return the cues that overlap each section, in file order. A section with no end extends past the last cue.

    Every cue may overlap every section, so an interval join is used to distribute long recordings across tasks.
    """

    def select_timings(array_col: str, id_field: str) -> Column:
        return F.arrays_zip(
            *(
                F.col(array_col)[name].alias(name)
                for name in (id_field, "start_ms", "end_ms")
            )
        ).alias(array_col)

    timings = materialize(
        documents.select(
            "doc_id",
            select_timings("sections", "section_no"),
            select_timings("cues", "cue_no"),
        )
    )
    start, end = F.col("start_ms"), F.col("end_ms")
    # Normalise the interval bounds, since a section or cue may end before it starts.
    lower_bound = F.least(start, end)
    upper_bound = F.greatest(start, end)
    cues = (
        unnest(timings, ["doc_id"], "cues")
        .dropna()
        .withColumns({"first": lower_bound, "last": upper_bound})
    )
    default_end = (F.array_max("cues.start_ms") + 1).alias("after_all_cues")
    section_intervals = (
        unnest(timings, ["doc_id", default_end], "sections")
        .select(
            "doc_id",
            "section_no",
            start,
            F.coalesce(F.nullifzero(end), "after_all_cues").alias("end_ms"),
        )
        .dropna()
        .transform(spread_out, ["doc_id", "section_no"])
    )
    cue_intervals = BucketedIntervals.of(cues, SECTION_BUCKET_MS)
    candidates = cue_intervals.overlapping(
        section_intervals, lower_bound, upper_bound, ["section_no"], may_repeat=False
    )
    overlapping_cues = F.filter(
        "matches", lambda cue: (cue["end_ms"] > start) & (cue["start_ms"] < end)
    )
    return candidates.select(
        "doc_id", "section_no", F.posexplode(overlapping_cues).alias("index", "cue")
    ).select(
        "doc_id",
        "section_no",
        "cue.cue_no",
        (F.col("index") + 1).alias("play_order"),
        F.col("cue.start_ms").alias("cue_start_ms"),
        F.col("cue.end_ms").alias("cue_end_ms"),
    )
