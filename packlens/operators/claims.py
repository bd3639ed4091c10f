"""Finds selected spans that do not overlap any earlier selection, without pairwise comparison.

The text is divided into slots of 1 character at level 0, 64 at level 1, 4096 at level 2, and so on. A cell is 64
consecutive slots, so any subset of its slots fits in a 64-bit mask. At each level, a span gets an entry in the cells
containing its endpoints, with bitmasks of the slots it intersects (``touched``) and fully covers (``filled``).

Every character of a span lies in a slot that the span fills in one of those cells. Two spans therefore overlap if
and only if, in a shared cell, one touches a slot that the other fills. Only the first span to touch or fill a slot
affects later spans, so each cell has at most 128 claims to check, regardless of session size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlens.operators.selections import SPAN_COLUMNS, get_selected_spans
from packlens.operators.skew import salted_join
from packlens.sources.scratch import materialize

_SLOT_BITS = 6
_SLOTS = 1 << _SLOT_BITS
_CELL = ("session_id", "doc_id", "level", "cell")


def _slot_mask(start: Column, end: Column) -> Column:
    """Return a 64-bit mask with the bits from ``start`` (inclusive) to ``end`` (exclusive) set."""

    def mask_from(slot: Column) -> Column:
        shifted = F.call_function(
            "shiftleft", F.lit(-1).cast("long"), F.greatest(slot, F.lit(0))
        )
        return F.when(slot < _SLOTS, shifted).otherwise(0)

    return mask_from(start).bitwiseAND(F.bitwise_not(mask_from(end)))


def _cell_entries(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per level and endpoint cell, using as many levels as the longest span needs."""
    start = F.col("span_start")
    end = F.col("span_end")
    max_span_length = spans.agg(F.max(end - start)).first()[0] or 1
    max_level = (max_span_length.bit_length() - 1) // _SLOT_BITS

    def slot_index(position: Column) -> Column:
        return F.call_function("shiftright", position, F.col("level") * _SLOT_BITS)

    def slot_offset(position: Column) -> Column:
        return slot_index(position) - F.col("cell")

    # A cell is identified by the index of its first slot.
    end_cells = F.array_distinct(
        F.array(
            slot_index(start).bitwiseAND(-_SLOTS),
            slot_index(end - 1).bitwiseAND(-_SLOTS),
        )
    )
    return (
        spans.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max_level))))
        .withColumn("cell", F.explode(end_cells))
        .withColumn("touched", _slot_mask(slot_offset(start), slot_offset(end - 1) + 1))
        .withColumn("filled", _slot_mask(slot_offset(start - 1) + 1, slot_offset(end)))
    )


def _claims_per_cell(entries: DataFrame) -> DataFrame:
    """Collect each cell's ``claims``: the entries that were the first to touch or fill one of its slots."""
    preceding_window = (
        Window.partitionBy(*_CELL)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sets_new_bits(mask_col: str) -> Column:
        previous_mask = F.coalesce(F.bit_or(mask_col).over(preceding_window), F.lit(0))
        return F.col(mask_col).bitwiseAND(F.bitwise_not(previous_mask)) != 0

    # A cell has only a few thousand possible masks, which bounds the window partition size.
    return (
        entries.groupBy(*_CELL, "touched", "filled")
        .agg(F.min("turn").alias("turn"))
        .withColumn("is_claim", sets_new_bits("touched") | sets_new_bits("filled"))
        .filter("is_claim")
        .groupBy(*_CELL)
        .agg(F.collect_list(F.struct("turn", "touched", "filled")).alias("claims"))
    )


def _is_blocking_claim(claim: Column) -> Column:
    overlap = (
        claim["filled"]
        .bitwiseAND(F.col("touched"))
        .bitwiseOR(claim["touched"].bitwiseAND(F.col("filled")))
    )
    return (overlap != 0) & (claim["turn"] < F.col("turn"))


def unclaimed_spans(events: DataFrame) -> DataFrame:
    """Return the selected spans that do not overlap an earlier span in the same session and document."""
    spans = materialize(
        get_selected_spans(
            events, F.struct("event_time", "event_id").alias("turn")
        ).distinct()
    )
    entries = _cell_entries(spans)
    return (
        salted_join(entries, _claims_per_cell(entries), _CELL, "inner", ["event_id"])
        .groupBy(*SPAN_COLUMNS)
        .agg(F.bool_or(F.exists("claims", _is_blocking_claim)).alias("is_claimed"))
        .filter(~F.col("is_claimed"))
        .select(*SPAN_COLUMNS)
    )
