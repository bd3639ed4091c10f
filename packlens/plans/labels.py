"""Queries on dictionary-mapped labels and the upstream labels already present on BOM lines."""

from pyspark.sql import DataFrame, SparkSession

from packlens.jobs.classification import extract_line_keys, merge_labels
from packlens.jobs.direct_mapping import store_component_labels, update_component_labels
from packlens.operators import label_reports
from packlens.operators.dictionary import label_lines, map_components
from packlens.operators.predictions import enforce_confidence_rules
from packlens.plans import shared_sql as sql
from packlens.plans.lines import FIRST_RUN_CUTOFF, is_before
from packlens.schemas import LABEL_COLUMNS, LINE_ORDER
from packlens.sources.scratch import scratch_folder
from packlens.sources.tables import read_table, read_tables, table_path


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting the lines labelled after dictionary mapping and those that still need each model."""
    labelled = label_lines(
        *read_tables(spark, data_dir, "bom_lines", "direct_mappings")
    )
    return labelled.agg(*label_reports.coverage_counts())


MAPPING_COVERAGE_SQL = f"""
WITH {sql.LABELLED_LINES}
SELECT count(*) AS total_rows, count(ai_final_category) AS category_filled,
    count(ai_final_subcategory) AS subcategory_filled, count(*) FILTER (needs_model) AS needs_model,
    count(*) FILTER (needs_category_model) AS needs_category_model,
    count(*) FILTER (needs_subcategory_model) AS needs_subcategory_model
FROM labelled_lines"""


def dictionary_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line keys by source system and dictionary labels, including how many still need a model."""
    lines, mappings = read_tables(spark, data_dir, "bom_lines", "direct_mappings")
    return label_reports.category_mix(lines, map_components(lines, mappings))


DICTIONARY_CATEGORY_MIX_SQL = f"""
WITH {sql.COMPONENTS}, {sql.DEDUPLICATED_LINES}
SELECT src_sys_cd, category, subcategory, count(*) AS line_keys, count(DISTINCT l.cmpnt_matl_num) AS components,
    count(c.cmpnt_matl_num) FILTER (category IS NULL OR subcategory IS NULL) AS keys_needing_model
FROM first_lines l LEFT JOIN components c ON l.cmpnt_matl_num = c.cmpnt_matl_num
GROUP BY ALL"""


def top_unmapped_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 unmapped material groups that would label the most lines if added to the dictionary."""
    lines, mappings = read_tables(spark, data_dir, "bom_lines", "direct_mappings")
    return label_reports.rank_unmapped_groups(lines, map_components(lines, mappings))


TOP_UNMAPPED_GROUPS_SQL = f"""
WITH {sql.COMPONENTS}
SELECT *, (row_number() OVER (ORDER BY line_count DESC, material_group))::INT AS group_rank
FROM (
    SELECT {sql.key("c.cmpnt_cat_cd_desc")} AS material_group, count(DISTINCT cmpnt_matl_num) AS components,
        count(*) AS line_count
    FROM components c JOIN bom_lines USING (cmpnt_matl_num) WHERE category IS NULL GROUP BY 1)
WHERE material_group IS NOT NULL QUALIFY group_rank <= 50"""


def relabel_after_dictionary_update(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Return components whose stored labels change when the full dictionary replaces the one as of ``cutoff``."""
    lines, mappings = read_tables(spark, data_dir, "bom_lines", "direct_mappings")
    store_dir = scratch_folder(spark, "component-labels")
    store_component_labels(
        spark, lines, mappings.filter(is_before("added_at", cutoff)), store_dir
    )
    return update_component_labels(spark, lines, mappings, store_dir)


RELABEL_AFTER_DICTIONARY_UPDATE_SQL = f"""
SELECT cmpnt_matl_num, o.category AS old_category, o.subcategory AS old_subcategory,
    n.category AS new_category, n.subcategory AS new_subcategory, count(*) AS lines_affected
FROM (
    WITH sheet AS (SELECT * FROM direct_mappings WHERE added_at < '2024-07-01'),
        {sql.DICTIONARY_FROM_SHEET}, {sql.COMPONENTS_FROM_DICTIONARY}
    SELECT * FROM components) o
JOIN (WITH {sql.COMPONENTS} SELECT * FROM components) n USING (cmpnt_matl_num)
JOIN bom_lines USING (cmpnt_matl_num)
WHERE o.category IS DISTINCT FROM n.category OR o.subcategory IS DISTINCT FROM n.subcategory
GROUP BY ALL"""


def component_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find components with conflicting lines, where deduplicating to the first line can change the text or label."""
    return label_reports.conflicting_components(
        *read_tables(spark, data_dir, "bom_lines", "direct_mappings")
    )


COMPONENT_CONFLICTS_SQL = f"""
WITH {sql.DICTIONARY}
SELECT cmpnt_matl_num, count(*) AS line_count,
    count(DISTINCT {sql.key("cmpnt_matl_desc")}) AS descriptions,
    count(DISTINCT {sql.key("cmpnt_cat_cd_desc")}) AS material_groups,
    count(DISTINCT {sql.key("cmpnt_matl_type_cd")}) AS type_codes,
    count(DISTINCT {sql.key("cmpnt_uom_cd")}) AS unit_codes,
    count(DISTINCT category) AS categories
FROM (SELECT *, {sql.lookup_by_group_then_type("category")} AS category FROM bom_lines)
WHERE cmpnt_matl_num IS NOT NULL AND cmpnt_matl_desc IS NOT NULL
GROUP BY cmpnt_matl_num HAVING greatest(descriptions, material_groups, type_codes, unit_codes, categories) > 1"""


def label_agreement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate upstream categories against dictionary categories, grouped by matching reason."""
    lines, mappings = read_tables(spark, data_dir, "bom_lines", "direct_mappings")
    return label_reports.label_agreement(lines, map_components(lines, mappings))


LABEL_AGREEMENT_MATRIX_SQL = f"""
WITH {sql.COMPONENTS}
SELECT ai_matching_reason_final_category AS reason, category AS dictionary_category, given_category,
    category = given_category AS agrees, count(*) AS line_count,
    avg({sql.number("ai_final_category_confidence")}) AS mean_confidence
FROM (SELECT *, {sql.label("ai_final_category")} AS given_category FROM bom_lines)
JOIN components USING (cmpnt_matl_num)
WHERE category IS NOT NULL AND given_category IS NOT NULL GROUP BY ALL"""


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate confidence quantiles per category, for monitoring labels against the threshold."""
    return label_reports.confidence_quantiles(read_table(spark, data_dir, "bom_lines"))


def apply_confidence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the confidence threshold, subcategory routing and fallback rules to each line's existing scores."""
    predictions = enforce_confidence_rules(read_table(spark, data_dir, "bom_lines"))
    return predictions.select(*LINE_ORDER, *LABEL_COLUMNS, "routed")


def _label_decision_sql(level: str) -> str:
    label = sql.label(f"ai_final_{level}")
    confidence = sql.number(f"ai_final_{level}_confidence")
    return f"""CASE
        WHEN ({label}) IS NULL OR ({confidence}) IS NULL THEN NULL
        WHEN ({confidence}) < 0.6 THEN {{label: 'Other', confidence: {confidence}, reason: 'Low Confidence'}}
        ELSE {{label: {label}, confidence: {confidence}, reason: ai_matching_reason_final_{level}}} END"""


APPLY_CONFIDENCE_RULES_SQL = f"""
SELECT src_file, src_row, c.label AS ai_final_category, c.confidence AS ai_final_category_confidence,
    c.reason AS ai_matching_reason_final_category, if(routed, s.label, c.label) AS ai_final_subcategory,
    if(routed, s.confidence, 0) AS ai_final_subcategory_confidence,
    if(routed, s.reason, 'Fallback') AS ai_matching_reason_final_subcategory, routed
FROM (
    SELECT *, c.label IN ('CHM', 'PKG', 'FNW') AS routed
    FROM (SELECT src_file, src_row, {_label_decision_sql("category")} AS c, {_label_decision_sql("subcategory")} AS s FROM bom_lines))
WHERE c IS NOT NULL"""


def merge_labels_into_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line key to the highest-confidence upstream labels among its component's lines."""
    lines_path = table_path(data_dir, "bom_lines")
    keys_dir = scratch_folder(spark, "line-keys")
    extract_line_keys(spark, lines_path, keys_dir)
    return merge_labels(
        spark, lines_path, keys_dir, scratch_folder(spark, "labelled-lines")
    )


MERGE_LABELS_INTO_LINES_SQL = f"""
WITH {sql.DEDUPLICATED_LINES}, {sql.BEST_PREDICTIONS}
SELECT logl_key_comb_col_val, cmpnt_matl_num, {sql.DETAIL_COLUMNS},
    p.* EXCLUDE (cmpnt_matl_num, src_file, src_row, predictions), l.src_file AS file_name
FROM first_lines l LEFT JOIN best_predictions p USING (cmpnt_matl_num)"""
