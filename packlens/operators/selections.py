"""Operators on spans of page text selected by listeners. Offsets are zero-based, in code points, and end-exclusive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.functions.text import find_all
from packlens.operators.intervals import BucketedIntervals
from packlens.operators.rows import named

SPAN_COLUMNS = ("event_id", "session_id", "doc_id", "span_start", "span_end")

# Text nodes are split into chunks of at most this length, so a short span never joins to a long node's full text.
_PIECE_LENGTH = 512


def _filter_selection_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_kind") == "select")


def _is_valid_range() -> Column:
    return (F.col("span_start") >= 0) & (F.col("span_start") < F.col("span_end"))


def get_selected_spans(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the events in which a listener selected at least one character of a document."""
    return (
        _filter_selection_events(events)
        .filter(F.isnotnull("doc_id") & _is_valid_range())
        .select(*SPAN_COLUMNS, *extra_cols)
    )


def _join_overlapping(spans: DataFrame, intervals: DataFrame) -> DataFrame:
    inclusive_end = F.when(_is_valid_range(), F.col("span_end") - 1)
    bucketed = BucketedIntervals.of(intervals, _PIECE_LENGTH)
    return bucketed.overlapping(
        spans, F.col("span_start"), inclusive_end, spans.columns
    )


def resolve_spans(events: DataFrame, nodes: DataFrame) -> DataFrame:
    """Resolve each selected span to its start and end text nodes, the offsets within them, and the selected text.

    A span that is empty, reversed or out of the page's bounds gets nulls, with ``resolved`` set to false.
    """
    text_chunks = find_all("node_text", f"(?s).{{1,{_PIECE_LENGTH}}}")
    chunk_start = F.col("node_start") + F.col("index") * _PIECE_LENGTH
    chunks = nodes.select(
        "doc_id",
        "node_no",
        "node_start",
        F.posexplode(text_chunks).alias("index", "text"),
    ).select(
        "doc_id",
        chunk_start.alias("first"),
        (chunk_start + F.length("text") - 1).alias("last"),
        "node_no",
        "node_start",
        "text",
    )
    start = F.col("span_start")
    end = F.col("span_end")

    def extract_selected_text(chunk: Column) -> Column:
        offset = F.greatest(start - chunk["first"], F.lit(0))
        return F.substring(chunk["text"], offset + 1, end - chunk["first"] - offset)

    first_chunk = F.get("matches", 0)
    last_chunk = F.try_element_at("matches", F.lit(-1))
    is_resolved = F.coalesce(last_chunk["last"] + 1 >= end, F.lit(False))
    resolved_cols = {
        "start_node": first_chunk["node_no"],
        "start_offset": start - first_chunk["node_start"],
        "end_node": last_chunk["node_no"],
        "end_offset": end - last_chunk["node_start"],
        "covered_text": F.array_join(F.transform("matches", extract_selected_text), ""),
    }
    spans = _filter_selection_events(events).select(
        "event_id", "doc_id", "span_start", "span_end"
    )
    return _join_overlapping(spans, chunks).select(
        "event_id",
        "doc_id",
        is_resolved.alias("resolved"),
        *named(
            {name: F.when(is_resolved, value) for name, value in resolved_cols.items()}
        ),
    )


def exclude_overlapping_spans(spans: DataFrame, existing_spans: DataFrame) -> DataFrame:
    """Return the distinct spans that overlap no existing span in the same document. Adjacent spans do not overlap."""
    intervals = existing_spans.select(
        "doc_id",
        F.col("span_start").alias("first"),
        (F.col("span_end") - 1).alias("last"),
    )
    return (
        _join_overlapping(spans, intervals.distinct())
        .filter(F.size("matches") == 0)
        .drop("matches")
    )
