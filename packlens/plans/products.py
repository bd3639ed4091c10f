"""Queries on finished products, their bills of materials and their artwork."""

from pyspark.sql import DataFrame, SparkSession

from packlens.jobs.products import write_numbered_products
from packlens.operators.barcodes import check_barcodes
from packlens.operators.dictionary import map_components
from packlens.operators.products import category_profile
from packlens.operators.structure import exploded_categories, where_used
from packlens.plans import shared_sql as sql
from packlens.sources.scratch import scratch_folder
from packlens.sources.tables import read_table, read_tables, table_path


def add_erp_material_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product summary with an ERP material number selected by source system."""
    return write_numbered_products(
        spark,
        table_path(data_dir, "product_summary"),
        scratch_folder(spark, "products"),
    )


ADD_ERP_MATERIAL_NUMBER_SQL = f"""
SELECT *, CASE {sql.key("source_system")}
    WHEN 'IMS' THEN new_match_matl_num WHEN 'BOTH' THEN new_match_matl_num WHEN 'EMS' THEN matl_num
    ELSE erp_part_num END AS erp_material_number
FROM product_summary"""


def product_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's direct components by dictionary category."""
    products, lines, mappings = read_tables(
        spark, data_dir, "product_summary", "bom_lines", "direct_mappings"
    )
    return category_profile(products, lines, map_components(lines, mappings))


_LINKS_SQL = """
links AS (
    SELECT DISTINCT matl_num, cmpnt_matl_num FROM bom_lines
    WHERE matl_num IS NOT NULL AND cmpnt_matl_num IS NOT NULL)"""

PRODUCT_CATEGORY_PROFILE_SQL = f"""
WITH {sql.COMPONENTS}, {_LINKS_SQL}
SELECT product_id, erp_material_number, count(cmpnt_matl_num) AS components,
    count(*) FILTER (category = 'CHM') AS chm, count(*) FILTER (category = 'PKG') AS pkg,
    count(*) FILTER (category = 'FNW') AS fnw,
    count(*) FILTER (category NOT IN ('CHM', 'PKG', 'FNW')) AS other_labelled,
    count(cmpnt_matl_num) FILTER (category IS NULL) AS unlabelled
FROM (SELECT DISTINCT product_id, erp_material_number FROM ({ADD_ERP_MATERIAL_NUMBER_SQL}))
LEFT JOIN links ON erp_material_number = matl_num LEFT JOIN components USING (cmpnt_matl_num)
GROUP BY ALL"""


def explode_bom_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each top-level product's multi-level BOM and count its components by dictionary category."""
    lines, mappings = read_tables(spark, data_dir, "bom_lines", "direct_mappings")
    return exploded_categories(lines, map_components(lines, mappings))


_REACHED_SQL = f"""{_LINKS_SQL},
reached (matl_num, cmpnt_matl_num, depth) USING KEY (matl_num, cmpnt_matl_num) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.matl_num, l.cmpnt_matl_num, r.depth + 1
    FROM reached r JOIN links l ON r.cmpnt_matl_num = l.matl_num
    ANTI JOIN recurring.reached known ON known.matl_num = r.matl_num AND known.cmpnt_matl_num = l.cmpnt_matl_num)"""

EXPLODE_BOM_CATEGORIES_SQL = f"""
WITH RECURSIVE {sql.COMPONENTS}, {_REACHED_SQL}
SELECT matl_num, category, count(*) AS components,
    count(*) FILTER (cmpnt_matl_num NOT IN (SELECT matl_num FROM links)) AS leaf_components, max(depth) AS max_depth
FROM reached LEFT JOIN components USING (cmpnt_matl_num)
WHERE matl_num NOT IN (SELECT cmpnt_matl_num FROM links) GROUP BY matl_num, category"""


def component_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count materials and top-level products using each component at any depth, to gauge a wrong label's impact."""
    return where_used(read_table(spark, data_dir, "bom_lines"))


COMPONENT_WHERE_USED_SQL = f"""
WITH RECURSIVE {_REACHED_SQL}
SELECT cmpnt_matl_num, count(*) FILTER (depth = 1) AS direct_users, count(*) AS all_users,
    count(*) FILTER (matl_num NOT IN (SELECT cmpnt_matl_num FROM links)) AS top_products,
    bool_or(matl_num = cmpnt_matl_num) AS in_loop
FROM reached GROUP BY cmpnt_matl_num"""


def barcode_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the QR code's size and GTIN on each scanned artwork page."""
    return check_barcodes(read_table(spark, data_dir, "page_scans"))


def _pad_gtin_sql(gtin: str) -> str:
    return f"repeat('0', 14 - length({sql.trim_whitespace(gtin)})) || nullif({sql.trim_whitespace(gtin)}, '')"


BARCODE_CHECK_REPORT_SQL = f"""
SELECT file_name, page_num + 1 AS page, coalesce(qr_gtin, '') AS qr_gtin, coalesce(ean_gtin, '') AS ean13_gtin,
    coalesce(qr_url, '') AS qr_url, coalesce(printf('%.2f', width), '') AS qr_width_mm,
    coalesce(printf('%.2f', height), '') AS qr_height_mm, '15.621 × 15.621' AS expected_qr_size_mm,
    CASE WHEN width IS NULL OR height IS NULL THEN ''
        WHEN least(width, height) >= 15.121 AND greatest(width, height) <= 16.121 THEN '✅' ELSE '❌' END AS qr_size_ok,
    CASE same WHEN true THEN '✅' WHEN false THEN '❌' ELSE '' END AS gtin_match,
    CASE WHEN same THEN 'GTIN matches EAN-13' ELSE 'Mismatch or missing' END AS comment
FROM (
    SELECT *, nullif({sql.number("qr_width_mm")}, 0) AS width, nullif({sql.number("qr_height_mm")}, 0) AS height,
        {_pad_gtin_sql("qr_gtin")} = {_pad_gtin_sql("ean_gtin")} AS same
    FROM page_scans)"""
