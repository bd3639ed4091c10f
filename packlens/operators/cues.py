"""Parses subtitle files into DataFrames of cues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.functions.subtitles import (
    block_rejection_reason,
    subtitle_blocks,
    parse_subtitle_cues,
)
from packlens.functions.text import concat_text
from packlens.operators.rows import unnest, select_where_not_null


def list_cues(subtitle_files: DataFrame) -> DataFrame:
    """Return one row per cue, numbered in file order. Malformed blocks are skipped."""
    return unnest(subtitle_files, ["doc_id"], parse_subtitle_cues("srt"))


def list_invalid_blocks(subtitle_files: DataFrame) -> DataFrame:
    """Return one row per block that is not a valid timed cue, with the rejection ``reason``."""
    blocks = subtitle_files.select(
        "doc_id", F.posexplode(subtitle_blocks("srt")).alias("index", "lines")
    )
    invalid_df = select_where_not_null(
        blocks, blocks.columns, block_rejection_reason(F.col("lines")), "reason"
    )
    block_text = F.array_join("lines", "\n").alias("block_text")
    return invalid_df.select(
        "doc_id", (F.col("index") + 1).alias("block_no"), "reason", block_text
    )


def build_cue_index(cues: DataFrame, preview_length: int = 30) -> DataFrame:
    """Build a menu entry for each cue with its number, a text preview and its start time."""
    label = concat_text(
        "Section ",
        F.col("cue_no"),
        ": ",
        F.substring("cue_text", 1, preview_length),
        "...",
    )
    return cues.select(
        "doc_id",
        "cue_no",
        label.alias("label"),
        (F.col("start_ms") / 1000).alias("start_seconds"),
    )
