"""Conversions between timecodes, milliseconds, speech ticks and timestamps, in exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.text import concat_text

# Speech recognition measures time in ticks of 100 ns.
TICKS_PER_MILLISECOND = 10_000
TICKS_PER_SECOND = 10_000_000

_TIMECODE_PATTERN = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\z"


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def timecode_to_ms(timecode: Column) -> Column:
    """Convert ``HH:MM:SS,mmm`` to milliseconds; null for any other format."""
    hours, minutes, seconds, millis = (
        F.substring(timecode, start, length).cast("long")
        for start, length in ((1, 2), (4, 2), (7, 2), (10, 3))
    )
    return F.when(
        timecode.rlike(_TIMECODE_PATTERN),
        ((hours * 60 + minutes) * 60 + seconds) * 1000 + millis,
    )


def ms_to_timecode(millis: Column) -> Column:
    """Format a non-negative number of milliseconds as ``HH:MM:SS,mmm``."""
    fields = (
        _integer_divide(millis, 3_600_000),
        _integer_divide(millis, 60_000) % 60,
        _integer_divide(millis, 1000) % 60,
        millis % 1000,
    )
    return F.when(millis.isNotNull(), F.format_string("%02d:%02d:%02d,%03d", *fields))


def ticks_to_seconds_text(ticks: Column) -> Column:
    """Format ticks as exact decimal seconds, trimming trailing zeros but keeping at least one decimal place."""
    sign = F.when(ticks < 0, "-").otherwise("")
    fraction = F.lpad(F.abs(ticks % TICKS_PER_SECOND).cast("string"), 7, "0")
    decimals = F.concat(
        F.substring(fraction, 1, 1), F.rtrim(F.substring(fraction, 2, 6), F.lit("0"))
    )
    return concat_text(
        sign, F.abs(_integer_divide(ticks, TICKS_PER_SECOND)), ".", decimals
    )


def round_to_microseconds(nanoseconds: Column) -> Column:
    """Convert epoch nanoseconds to ``TIMESTAMP_NTZ``, rounding half to even at microsecond precision."""
    # Round only the remainder modulo two microseconds, which avoids overflow.
    remainder = nanoseconds % 2000
    remainder_micros = (
        F.when(F.abs(remainder) <= 500, 0).when(F.abs(remainder) < 1500, 1).otherwise(2)
    )
    micros = _integer_divide(nanoseconds, 2000) * 2 + F.when(
        remainder < 0, -remainder_micros
    ).otherwise(remainder_micros)
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL '0.000001' SECOND") * micros
    )
