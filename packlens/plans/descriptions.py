"""Queries on component descriptions, units and type codes."""

from pyspark.sql import DataFrame, SparkSession

from packlens.functions.codes import type_category, unit_group
from packlens.functions.descriptions import clean_description
from packlens.operators.abbreviations import audit_abbreviations, with_expansion
from packlens.operators.features import distinct_descriptions
from packlens.operators.rows import count_rows
from packlens.operators.terms import common_words
from packlens.plans import shared_sql as sql
from packlens.schemas import (
    DESCRIPTION,
    TYPE_CATEGORY,
    TYPE_CODE,
    UNIT_CODE,
    UNIT_GROUP,
)
from packlens.sources.tables import read_table, read_tables


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct description with the normalised text used as model input."""
    descriptions = distinct_descriptions(read_table(spark, data_dir, "bom_lines"))
    return descriptions.select(
        DESCRIPTION, clean_description(DESCRIPTION).alias("clean_text")
    )


def clean_text_sql(text_expr: str) -> str:
    """Build a SQL expression that cleans a description."""
    tokens_expr = rf"""lower({text_expr})
        .regexp_replace('[-/]', ' ', 'g')
        .regexp_replace('[^a-z0-9&% ]', '', 'g')
        .regexp_replace(' *% *', '% ', 'g')
        .regexp_replace('(canada|can|ca) *[0-9]*', '', 'g')
        .regexp_replace('([^0-9])([0-9]+ *(ml|l|gr|gm|g|ct))', '\1 \2 ', 'g')
        .regexp_replace(' spf *([0-9])', ' spf\1', 'g')
        .regexp_replace('([0-9]+) *(ml|l|gr|gm|g|ct)( |$)', '\1\2', 'g')
        .regexp_replace('([^0-9])(spf[0-9]+)', '\1 \2 ', 'g')
        .regexp_replace('\b[0-9]+\b', '', 'g')
        .regexp_extract_all('[^ ]+')"""
    return f"array_to_string(list_filter({tokens_expr}, lambda word, place: list_position({tokens_expr}, word) = place), ' ')"


CLEAN_DESCRIPTIONS_SQL = f"""
SELECT cmpnt_matl_desc, {clean_text_sql("cmpnt_matl_desc")} AS clean_text
FROM (SELECT DISTINCT cmpnt_matl_desc FROM bom_lines WHERE cmpnt_matl_desc IS NOT NULL)"""


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct description with its whole-word abbreviations expanded."""
    lines, abbreviations = read_tables(spark, data_dir, "bom_lines", "abbreviations")
    return with_expansion(
        distinct_descriptions(lines).select(DESCRIPTION), abbreviations, DESCRIPTION
    )


def _is_boundary_sql(position: str) -> str:
    before, after = (
        rf"regexp_matches(substr(' ' || text, {position} + {offset}, 1), '[\pL\pN_]')"
        for offset in (0, 1)
    )
    return f"{before} <> {after}"


def expand_column_sql(column: str) -> str:
    """Build a SQL query that expands the abbreviations in each distinct value of a ``bom_lines`` column."""
    return f"""
WITH RECURSIVE
texts AS (SELECT DISTINCT {column} AS text FROM bom_lines WHERE {column} IS NOT NULL),
forms AS (
    SELECT lower(abbreviation_list) AS short_form, min(map_row) AS rank,
        arg_max(abbreviation_expension, map_row) AS long_form
    FROM abbreviations WHERE abbreviation_list <> '' AND abbreviation_expension IS NOT NULL GROUP BY 1),
places AS (
    SELECT *, unnest(range(1, length(text) + 1)) AS place FROM texts JOIN forms ON contains(lower(text), short_form)),
matches AS MATERIALIZED (
    SELECT text, place, place + length(arg_min(short_form, rank)) AS behind, arg_min(long_form, rank) AS long_form
    FROM places
    WHERE lower(substr(text, place, length(short_form))) = short_form
        AND {_is_boundary_sql("place")} AND {_is_boundary_sql("place + length(short_form)")}
    GROUP BY text, place),
scan AS (
    SELECT text, 1::BIGINT AS reached, '' AS done, 0 AS replacements FROM texts
    UNION ALL
    SELECT text, arg_min(behind, place), arg_min(done || substr(text, reached, place - reached) || long_form, place),
        replacements + 1
    FROM scan JOIN matches USING (text) WHERE place >= reached GROUP BY text, replacements)
SELECT text AS {column}, arg_max(done || substr(text, reached), replacements) AS expanded_text,
    max(replacements) AS replacements
FROM scan GROUP BY text"""


EXPAND_ABBREVIATIONS_SQL = expand_column_sql("cmpnt_matl_desc")


def audit_abbreviation_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines where each abbreviation is expanded or missed, to find unused, shadowed and ineffective ones."""
    lines, abbreviations = read_tables(spark, data_dir, "bom_lines", "abbreviations")
    return audit_abbreviations(
        distinct_descriptions(lines), abbreviations, DESCRIPTION, "line_count"
    )


def group_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit code in use with its unit group and line count."""
    code_counts = count_rows(
        read_table(spark, data_dir, "bom_lines"), [UNIT_CODE], "line_count"
    )
    return code_counts.select(
        UNIT_CODE, unit_group(UNIT_CODE).alias(UNIT_GROUP), "line_count"
    )


UNIT_GROUP_SQL = """CASE
    WHEN upper(cmpnt_uom_cd) SIMILAR TO 'KG|KGS|KGA|KGW|G|GR|GM|MG|LB|LBS|OZ|OZA|GW|TON|DR' THEN 'CHM'
    WHEN upper(cmpnt_uom_cd) SIMILAR TO 'L|LT|ML|CC|CL|CCM|GLL' THEN 'Liquid'
    WHEN upper(cmpnt_uom_cd) SIMILAR TO 'EA|PC|PCS|PKT|PK|PAK|PCK|CS|CSE|CT|CA|ST|GRO|BX' THEN 'Discrete'
    WHEN upper(cmpnt_uom_cd) SIMILAR TO 'BOT|BOTTLE|ROLL|ROL|REEL|KAR' THEN 'Containers'
    WHEN upper(cmpnt_uom_cd) SIMILAR TO 'FT|YD|KM|DM|M|M1|M2|KM2|YD2|FT3|SQM|MYD|MI|SM|LM|LF|MH|KN|CH'
        THEN 'Dimensional'
    ELSE 'Unclassified' END"""

GROUP_UNITS_SQL = f"""
SELECT cmpnt_uom_cd, {UNIT_GROUP_SQL} AS unit_group, count(*) AS line_count FROM bom_lines GROUP BY cmpnt_uom_cd"""


def categorize_material_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material type code in use with its type category and line count."""
    code_counts = count_rows(
        read_table(spark, data_dir, "bom_lines"), [TYPE_CODE], "line_count"
    )
    return code_counts.select(
        TYPE_CODE, type_category(TYPE_CODE).alias(TYPE_CATEGORY), "line_count"
    )


TYPE_CATEGORY_SQL = f"""coalesce(MAP {{
    'FERT': 'FINISHED_PRODUCT', 'EPF': 'FINISHED_PRODUCT', 'HALB': 'SEMI_FINISHED', 'ROH': 'RAW_MATERIAL',
    'ZROH': 'RAW_MATERIAL', 'VERP': 'PACKAGING_MATERIAL', 'PACK': 'PACKAGING', 'SAPR': 'PACKAGING',
    'TRAD': 'TRADED_GOOD', 'HAWA': 'TRADING_GOOD', 'TPF': 'TRADE_PRODUCT', 'ERSA': 'SUBCONTRACT_COMPONENT',
    'API': 'API', 'ZHBG': 'INTERMEDIATE', 'IM': 'INTERMEDIATE', 'IG': 'INTERMEDIATE_GOOD', 'EPC': 'EXCIPIENT',
    'ZEXI': 'EXCIPIENT', 'UNBW': 'NON_VALUATED'}}[{sql.key("cmpnt_matl_type_cd")}], 'OTHER')"""

CATEGORIZE_MATERIAL_TYPES_SQL = f"""
SELECT cmpnt_matl_type_cd, {TYPE_CATEGORY_SQL} AS cmpnt_matl_type_category, count(*) AS line_count
FROM bom_lines GROUP BY cmpnt_matl_type_cd"""


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common description words per source system, as candidates for the abbreviation list."""
    return common_words(read_table(spark, data_dir, "bom_lines"))


APPROX_FREQUENT_TERMS_SQL = r"""
SELECT src_sys_cd, term, described_lines, count(*) AS estimated_lines
FROM (
    SELECT src_sys_cd, described_lines,
        unnest(list_distinct(regexp_extract_all(lower(cmpnt_matl_desc), '\pL+'))) AS term
    FROM (SELECT *, count(cmpnt_matl_desc) OVER (PARTITION BY src_sys_cd) AS described_lines FROM bom_lines))
GROUP BY ALL HAVING count(*) >= described_lines * 0.015"""
