"""Aligns speech with positions in the leaflet text so that a player can highlight it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.functions.arrays import count_at_most, count_where
from packlens.functions.html_structure import text_nodes
from packlens.functions.read_along import is_timed, render_timed_markup
from packlens.functions.search import assign_phrase_spans, find_word_spans
from packlens.functions.speech import (
    WORD_MEMBER,
    last_recognized_offsets,
    recognised_words,
    parse_synthesis_timings,
)
from packlens.functions.subtitles import parse_subtitle_cues
from packlens.functions.text import (
    SPACE_PATTERN,
    WORD_CHARACTERS,
    concat_text,
    normalize_file_text,
    find_all,
)
from packlens.operators.rows import unnest, select_where_not_null
from packlens.operators.skew import salted_join


def _with_cue_ranges(leaflets: DataFrame, subtitle_files: DataFrame) -> DataFrame:
    """Return each subtitled document with its ``cues``, its text ``nodes`` and each cue's span in ``claims``."""
    pages = subtitle_files.join(leaflets.select("doc_id", "html"), "doc_id", "left")
    parsed_df = pages.select(
        "doc_id",
        parse_subtitle_cues("srt").alias("cues"),
        text_nodes("html").alias("nodes"),
    )
    return parsed_df.withColumn(
        "claims",
        assign_phrase_spans(
            F.array_join("nodes.node_text", ""), F.col("cues.cue_text")
        ),
    )


def cue_spans(leaflets: DataFrame, subtitle_files: DataFrame) -> DataFrame:
    """Assign each cue its own span of the page text, so that repeated sentences are highlighted in order."""
    numbered_spans = F.transform(
        "claims", lambda span, index: span.withField("cue_no", index + 1)
    )
    spans = unnest(
        _with_cue_ranges(leaflets, subtitle_files), ["doc_id"], numbered_spans
    )
    return spans.select("doc_id", "cue_no", "span_start", "span_end", "first_start")


def highlight_track(leaflets: DataFrame, subtitle_files: DataFrame) -> DataFrame:
    """Return each matched cue's timings, with the text node and offset at the start and end of its span."""

    def node_at(position: Column) -> Column:
        return F.get(
            "nodes",
            count_at_most(F.col("nodes"), position, lambda node: node["node_end"]),
        )

    def locate_cue(cue: Column, span: Column) -> Column:
        start, end = span["span_start"], span["span_end"]
        nodes = node_at(start).dropFields("node_text"), node_at(end - 1).dropFields(
            "node_text"
        )
        return F.when(
            start.isNotNull(),
            F.struct(
                cue.alias("cue"), span.alias("claim"), F.array(*nodes).alias("ends")
            ),
        )

    start_node = F.col("ends")[0]
    end_node = F.col("ends")[1]
    return unnest(
        _with_cue_ranges(leaflets, subtitle_files),
        ["doc_id"],
        F.zip_with("cues", "claims", locate_cue),
    ).select(
        "doc_id",
        "cue.cue_no",
        "cue.start_ms",
        "cue.end_ms",
        start_node["node_no"].alias("start_node"),
        (F.col("claim.span_start") - start_node["node_start"]).alias("start_offset"),
        end_node["node_no"].alias("end_node"),
        (F.col("claim.span_end") - end_node["node_start"]).alias("end_offset"),
    )


def spoken_word_spans(archives: DataFrame, leaflets: DataFrame) -> DataFrame:
    """Return the span of each synthesised word in its leaflet's plain text, or nulls if the word is not found."""
    jobs = salted_join(
        archives,
        leaflets.select("doc_id", "plain_text"),
        ["doc_id"],
        "left",
        ["job_id"],
    )
    words = parse_synthesis_timings("zip_bytes", WORD_MEMBER)
    timings = select_where_not_null(
        jobs, ["job_id", "doc_id", "plain_text"], words, "words"
    )
    aligned_df = timings.withColumn(
        "spans", find_word_spans(normalize_file_text("plain_text"), F.col("words.text"))
    )
    pairs = aligned_df.select(
        "job_id",
        "doc_id",
        F.posexplode(F.arrays_zip("words", "spans")).alias("word_no", "pair"),
    )
    word = F.col("pair.words.text").alias("word")
    return pairs.select(
        "job_id", "word_no", "doc_id", word, "pair.words.start_ms", "pair.spans.*"
    )


def _tokens_and_words(
    leaflets: DataFrame, recognitions: DataFrame, tokens: Column
) -> DataFrame:
    """Return each leaflet that has non-null text, with its ``tokens`` and any recognised ``words``."""
    joined_df = leaflets.filter(F.isnotnull("plain_text")).join(
        recognitions, "doc_id", "left"
    )
    words = F.coalesce(recognised_words(F.col("result_json")), F.array())
    return joined_df.select("doc_id", tokens.alias("tokens"), words.alias("words"))


def read_along_markup(leaflets: DataFrame, recognitions: DataFrame) -> DataFrame:
    """Render markup that pairs leaflet words with recognised timings by position, even if the words differ."""
    return _tokens_and_words(
        leaflets, recognitions, find_all("plain_text", f"[{WORD_CHARACTERS}]+")
    ).select(
        "doc_id",
        F.size("tokens").alias("token_count"),
        count_where(F.slice("words", 1, F.size("tokens")), is_timed).alias(
            "timed_count"
        ),
        render_timed_markup(F.col("tokens"), F.col("words")).alias("markup"),
    )


def annotate_with_offsets(leaflets: DataFrame, recognitions: DataFrame) -> DataFrame:
    """Append ``(ticks)`` to each word in a leaflet, using the offset of that word's last recognised occurrence."""

    def normalize_token(token: Column) -> Column:
        return F.when(token != "\n", F.lower(F.btrim(token, F.lit(",.!?"))))

    def annotate_token(token: Column, ticks: Column) -> Column:
        return F.coalesce(concat_text(token, " (", ticks, ")"), token)

    # Keep line breaks as separate tokens so that joining the tokens restores the layout.
    tokens = find_all(
        F.regexp_replace(normalize_file_text("plain_text"), r"\n\z", ""),
        f"\n|[^{SPACE_PATTERN}]+",
    )
    offsets = last_recognized_offsets(
        F.transform("tokens", normalize_token), F.col("words")
    )
    text = F.array_join(F.zip_with("tokens", "offsets", annotate_token), " ")
    return (
        _tokens_and_words(leaflets, recognitions, tokens)
        .withColumn("offsets", offsets)
        .select(
            "doc_id",
            F.size(F.array_remove("tokens", "\n")).alias("token_count"),
            F.size(F.array_compact("offsets")).alias("matched_count"),
            F.regexp_replace(text, " ?\n ?", "\n").alias("aligned_text"),
        )
    )
