"""Jobs that process finished products and their artwork."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.jobs.inputs import Source, load_table
from packlens.operators.barcodes import (
    EXPECTED_QR_SIZE_MM,
    FAILED,
    SIZE_TOLERANCE_MM,
    check_barcodes,
)
from packlens.operators.products import with_erp_material_number
from packlens.sources.csv_files import write_csv
from packlens.sources.parquet_files import write_parquet

log = logging.getLogger(__name__)


def write_numbered_products(
    spark: SparkSession, products: Source, output: str
) -> DataFrame:
    """Write the product summary with the ERP material number for each product's source system."""
    return write_parquet(
        with_erp_material_number(load_table(spark, products, "product_summary")), output
    )


def write_barcode_report(
    spark: SparkSession,
    scans: Source,
    output: str,
    expected_mm: float = EXPECTED_QR_SIZE_MM,
    tolerance_mm: float = SIZE_TOLERANCE_MM,
) -> DataFrame:
    """Validate the size and GTIN of the QR code on each scanned page and write the report as CSV."""
    report_df = check_barcodes(
        load_table(spark, scans, "page_scans"), expected_mm, tolerance_mm
    )
    write_csv(report_df, output)
    if failed_count := report_df.filter(
        (F.col("qr_size_ok") == FAILED) | (F.col("gtin_match") == FAILED)
    ).count():
        log.warning("%d scanned pages fail a check; see %s", failed_count, output)
    return report_df
