"""Queries on the model training data."""

from pyspark.sql import DataFrame, SparkSession

from packlens.functions.codes import unit_group
from packlens.jobs.training import (
    write_frequent_terms,
    write_training_extract,
    write_training_table,
)
from packlens.operators.features import with_clean_texts
from packlens.operators.terms import frequent_terms
from packlens.operators.training_data import class_balance, training_table
from packlens.plans import shared_sql as sql
from packlens.plans.descriptions import (
    UNIT_GROUP_SQL,
    clean_text_sql,
    expand_column_sql,
)
from packlens.schemas import DESCRIPTION, TRAINING_COLUMNS, UNIT_CODE, UNIT_GROUP
from packlens.sources.scratch import scratch_folder
from packlens.sources.tables import read_tables, table_path


def extract_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated training rows as a CSV extract, and return them with the number of duplicates removed."""
    return write_training_extract(
        spark, table_path(data_dir, "bom_lines"), scratch_folder(spark, "extract")
    )


EXTRACT_TRAINING_ROWS_SQL = f"""
SELECT matl_shrt_desc, {sql.DETAIL_COLUMNS}, count(*) - 1 AS duplicates_removed FROM bom_lines GROUP BY ALL"""


def target_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows per target category, to check class balance before training."""
    return class_balance(
        training_table(*read_tables(spark, data_dir, "bom_lines", "target_labels"))
    )


TARGET_LABEL_COUNTS_SQL = f"""
WITH {sql.TRAINING_TABLE}
SELECT final_category, count(*) AS training_rows, count(DISTINCT cmpnt_cat_cd_desc) AS material_groups,
    count(*) / (SELECT count(*) FROM training_table) AS share
FROM training_table GROUP BY final_category"""


def frequent_terms_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table, then write and return the frequent unigrams and bigrams per target category."""
    lines, targets = read_tables(spark, data_dir, "bom_lines", "target_labels")
    training_data = write_training_table(
        spark, lines, targets, scratch_folder(spark, "training")
    )
    return write_frequent_terms(spark, training_data, scratch_folder(spark, "terms"))


def _frequent_terms_sql(training_cte: str, group_by: str) -> str:
    return rf"""
WITH {training_cte},
term_lists AS (
    SELECT *, final_category AS category, [
        CASE WHEN word IN ('tablets', 'wipes', 'drops') THEN word[:-2] ELSE word END
        FOR word IN regexp_extract_all(lower(cmpnt_matl_desc), '\pL+')
        IF word NOT IN ('a', 'an', 'and', 'for', 'in', 'of', 'on', 'or', 'the', 'to', 'with')] AS terms
    FROM training_table WHERE final_category IS NOT NULL)
SELECT {group_by}, kind, term, count(*) AS term_count
FROM (
    SELECT {group_by}, 'unigram' AS kind, unnest(list_distinct(terms)) AS term FROM term_lists
    UNION ALL
    SELECT {group_by}, 'bigram', unnest([terms[i] || ' ' || terms[i + 1] FOR i IN range(1, len(terms))]) FROM term_lists)
GROUP BY ALL HAVING count(*) >= 10"""


FREQUENT_TERMS_BY_CATEGORY_SQL = _frequent_terms_sql(sql.TRAINING_TABLE, "category")


def frequent_terms_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent unigrams and bigrams per source file and category, to monitor vocabulary drift."""
    lines, targets = read_tables(spark, data_dir, "bom_lines", "target_labels")
    labelled = training_table(lines, targets, ("src_file", *TRAINING_COLUMNS)).dropna(
        subset=["final_category"]
    )
    return frequent_terms(
        labelled.withColumnRenamed("final_category", "category"),
        ["src_file", "category"],
    )


FREQUENT_TERMS_PER_FILE_SQL = _frequent_terms_sql(
    sql.training_table(f"src_file, matl_shrt_desc, {sql.DETAIL_COLUMNS}"),
    "src_file, category",
)


def clean_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table with both description columns expanded and cleaned, and a unit group added."""
    lines, targets, abbreviations = read_tables(
        spark, data_dir, "bom_lines", "target_labels", "abbreviations"
    )
    cleaned = with_clean_texts(
        training_table(lines, targets), abbreviations, ("matl_shrt_desc", DESCRIPTION)
    )
    return cleaned.withColumn(UNIT_GROUP, unit_group(UNIT_CODE))


def _clean_texts_sql(column: str) -> str:
    return f"(SELECT {column}, {clean_text_sql('expanded_text')} AS {column}_clean FROM ({expand_column_sql(column)}))"


CLEAN_TRAINING_TABLE_SQL = f"""
WITH {sql.TRAINING_TABLE}
SELECT *, {UNIT_GROUP_SQL} AS unit_group
FROM training_table
LEFT JOIN {_clean_texts_sql("matl_shrt_desc")} USING (matl_shrt_desc)
LEFT JOIN {_clean_texts_sql("cmpnt_matl_desc")} USING (cmpnt_matl_desc)"""
