"""Joins logged playback positions to cues, words and sections. Duplicate events are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packlens.functions.times import TICKS_PER_MILLISECOND, TICKS_PER_SECOND
from packlens.operators.intervals import BucketedIntervals
from packlens.operators.rows import named, unnest
from packlens.operators.skew import salted_join
from packlens.operators.timeline import SECTION_BUCKET_MS
from packlens.sources.scratch import materialize

POSITION_COLUMNS = ("event_id", "doc_id", "position_ms")

# Bucket widths for the interval joins.
_CUE_BUCKET_MS = 20_000
_WORD_BUCKET_TICKS = 5 * TICKS_PER_SECOND
_MIN_POSITION = -(2**63)


def _select_intervals(
    df: DataFrame, start_col: str, end_col: str, *columns: str
) -> DataFrame:
    return df.select(
        "doc_id",
        *columns,
        F.col(start_col).alias("first"),
        F.col(end_col).alias("last"),
    )


def _with_first_matching_interval(
    events: DataFrame, intervals: BucketedIntervals, may_repeat: bool = True
) -> DataFrame:
    matched = intervals.covering(events, F.col("position_ms"), ["event_id"], may_repeat)
    return matched.select(*events.columns, F.get("matches", 0).alias("cover"))


def cue_intervals(cues: DataFrame) -> BucketedIntervals:
    """Build the bucketed cue time intervals used by ``with_active_cue``."""
    return BucketedIntervals.of(
        _select_intervals(cues, "start_ms", "end_ms", "cue_no", "cue_text"),
        _CUE_BUCKET_MS,
    )


def with_active_cue(
    events: DataFrame, cues: BucketedIntervals, may_repeat: bool = True
) -> DataFrame:
    """Add the cue active at each event's position: the earliest if several match, or nulls if none does."""
    return _with_first_matching_interval(events, cues, may_repeat).select(
        *events.columns, "cover.cue_no", "cover.cue_text"
    )


def highlighted_words(events: DataFrame, words: DataFrame) -> DataFrame:
    """Return one row per event and recognised word at its position. A shared word boundary matches both words."""
    position_ticks = F.try_multiply("position_ms", F.lit(TICKS_PER_MILLISECOND))
    word_intervals = BucketedIntervals.of(
        _select_intervals(words, "offset_ticks", "end_ticks", "word_no", "word"),
        _WORD_BUCKET_TICKS,
    )
    matched = word_intervals.covering(
        events.select(*POSITION_COLUMNS).dropna(), position_ticks, ["event_id"]
    )
    return unnest(matched, POSITION_COLUMNS, "matches").select(
        "event_id", "word_no", "doc_id", "position_ms", "word"
    )


def resume_cues(events: DataFrame, cues: DataFrame) -> DataFrame:
    """For each seek event, find the first cue in file order that starts at or after its position.

    If there is none, fall back to the document's first cue and set ``wrapped``. A cue matches exactly the
    positions between the latest start of any preceding cue and its own start, so this is an interval join even
    when timestamps are out of order.
    """
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("cue_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lower_bound = F.coalesce(
        F.max("start_ms").over(preceding_window) + 1, F.lit(_MIN_POSITION)
    )
    timed_cues = cues.filter(F.isnotnull("start_ms")).withColumn("first", lower_bound)
    resume_intervals = materialize(
        _select_intervals(timed_cues, "first", "start_ms", "cue_no")
    )
    first_cues = resume_intervals.filter(F.col("first") == _MIN_POSITION).select(
        "doc_id", F.struct("cue_no", "first", "last").alias("opening")
    )
    seek_events = events.filter(F.col("event_kind") == "seek").select(*POSITION_COLUMNS)
    with_next_cue = _with_first_matching_interval(
        seek_events, BucketedIntervals.of(resume_intervals, _CUE_BUCKET_MS)
    )
    cue = F.when(F.isnotnull("position_ms"), F.coalesce("cover", "opening"))
    return salted_join(
        with_next_cue, first_cues, ["doc_id"], "left", ["event_id"], profile=seek_events
    ).select(
        *POSITION_COLUMNS,
        cue["cue_no"].alias("cue_no"),
        cue["last"].alias("start_ms"),
        F.when(cue.isNotNull(), F.isnull("cover")).alias("wrapped"),
    )


def listening_by_section(events: DataFrame, timeline: DataFrame) -> DataFrame:
    """Count events, seeks and sessions per section with valid timing. Each event counts for at most one section."""
    join_keys = ["doc_id", "section_no"]
    valid_sections = materialize(
        timeline.filter("is_valid").select(*join_keys, "title", "start_ms", "end_ms")
    )
    section_intervals = BucketedIntervals.of(
        _select_intervals(valid_sections, "start_ms", "end_ms", "section_no"),
        SECTION_BUCKET_MS,
    )
    aggregations = {
        "event_count": F.count("*"),
        "seeks": F.count_if(F.col("event_kind") == "seek"),
        "sessions": F.count_distinct("session_id"),
    }
    section_counts = (
        _with_first_matching_interval(
            events.select(*POSITION_COLUMNS, "session_id", "event_kind").dropna(),
            section_intervals,
        )
        .groupBy("doc_id", F.col("cover.section_no").alias("section_no"))
        .agg(*named(aggregations))
    )
    return (
        valid_sections.select(*join_keys, "title")
        .join(section_counts, join_keys, "left")
        .fillna(0, list(aggregations))
    )
