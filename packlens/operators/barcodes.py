"""Validates barcodes decoded from artwork pages."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.functions.text import trim

EXPECTED_QR_SIZE_MM = 15.621
SIZE_TOLERANCE_MM = 0.5
GTIN_DIGITS = 14

# Status symbols and comments shown in the report.
PASSED, FAILED = "✅", "❌"
MATCH_COMMENT = "GTIN matches EAN-13"
MISMATCH_COMMENT = "Mismatch or missing"


def _null_if_zero_or_nan(size: str) -> Column:
    return F.nullif(F.nanvl(size, F.lit(0.0)), F.lit(0.0))


def _pad_gtin(gtin: str) -> Column:
    digits = F.nullif(trim(gtin), F.lit(""))
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(GTIN_DIGITS)), "0")


def _null_to_empty(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(""))


def _format_two_decimals(size: Column) -> Column:
    return _null_to_empty(F.call_function("format_number", size, F.lit("0.00")))


def _format_check_result(passed: Column) -> Column:
    return F.when(passed, PASSED).when(~passed, FAILED).otherwise("")


def check_barcodes(
    scans: DataFrame,
    expected_mm: float = EXPECTED_QR_SIZE_MM,
    tolerance_mm: float = SIZE_TOLERANCE_MM,
) -> DataFrame:
    """Check that each scan's QR code has the expected size and the same GTIN as the linear barcode.

    The report is meant for display, so results are formatted as strings and checks with missing inputs are blank.
    """
    # Use Decimal so that floating-point error does not shift the bounds away from the values users expect.
    low, high = (
        float(Decimal(str(expected_mm)) + sign * Decimal(str(tolerance_mm)))
        for sign in (-1, 1)
    )
    width = _null_if_zero_or_nan("qr_width_mm")
    height = _null_if_zero_or_nan("qr_height_mm")
    size_ok = F.when(
        width.isNotNull() & height.isNotNull(),
        width.between(low, high) & height.between(low, high),
    )
    gtin_match = _pad_gtin("qr_gtin") == _pad_gtin("ean_gtin")
    return scans.select(
        "file_name",
        (F.col("page_num") + 1).alias("page"),
        _null_to_empty("qr_gtin").alias("qr_gtin"),
        _null_to_empty("ean_gtin").alias("ean13_gtin"),
        _null_to_empty("qr_url").alias("qr_url"),
        _format_two_decimals(width).alias("qr_width_mm"),
        _format_two_decimals(height).alias("qr_height_mm"),
        F.lit(f"{expected_mm:.3f} × {expected_mm:.3f}").alias("expected_qr_size_mm"),
        _format_check_result(size_ok).alias("qr_size_ok"),
        _format_check_result(gtin_match).alias("gtin_match"),
        F.when(gtin_match, MATCH_COMMENT).otherwise(MISMATCH_COMMENT).alias("comment"),
    )
