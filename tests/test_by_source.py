"""Tests that writes partitioned by source file match the baseline results and shuffle full rows only once."""

import re

import pytest
from pyspark.sql import functions as F

from packlens.jobs.classification import extract_line_keys, merge_labels
from packlens.operators.lines import first_lines
from packlens.operators.predictions import attach_labels
from packlens.schemas import (
    COMPONENT,
    DESCRIPTION,
    LABEL_COLUMNS,
    LABELLED_LINES,
    LINE_KEY,
    LINE_KEYS,
    LINE_ORDER,
)
from packlens.session import MAX_BROADCAST_BYTES, ROWS_PER_SALT
from tests.support import assert_same_rows, executed_plans, labels, settings, table

LARGE_INPUT_CONF = {
    MAX_BROADCAST_BYTES.key: 0,
    ROWS_PER_SALT.key: 10,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}
# Synthetic data: duplicate keys within a row range, across ranges and across files, plus ties, exact copies and nulls.
LINES = [
    ("b", 1, "same run", "1", "later"),
    ("b", 0, "same run", "2", "first"),
    ("b", 35, "same file", "1", "later"),
    ("b", 12, "same file", "1", "first"),
    ("a", 99, "three files", "1", "first"),
    ("b", 2, "three files", "2", "later"),
    ("c", 0, "three files", "3", "later"),
    ("c", 1, "copied", "2", "first"),
    ("c", 1, "copied", "2", "first"),
    ("c", 2, "tied", "2", "later"),
    ("c", 2, "tied", "1", "first"),
    ("c", 0, "shared position", "no label", "first"),
    ("a", 0, "no row", "1", "later"),
    ("a", None, "no row", None, "first"),
    ("a", 1, "no file", "1", "later"),
    (None, 50, "no file", "2", "first"),
    ("a", 2, None, "1", "no key"),
]


@pytest.fixture
def lines(spark):
    rows = (
        dict(zip((*LINE_ORDER, LINE_KEY, COMPONENT, DESCRIPTION), line))
        for line in LINES
    )
    with settings(spark, LARGE_INPUT_CONF):
        yield table(spark, "bom_lines", rows).select(*LINE_KEYS.names)


@pytest.fixture
def predictions(spark):
    component_labels = {
        "1": labels("PKG", 0.9, "model"),
        "2": labels(None, None, None, "CAP"),
        "unused": labels("CHM"),
    }
    return table(
        spark,
        "bom_lines",
        (
            {COMPONENT: component, **label}
            for component, label in component_labels.items()
        ),
    )


def count_full_row_shuffles(plans: list[str]) -> int:
    """Count the shuffles that carry line keys with their payload, either as columns or as a ``min`` struct."""
    shuffles = set(
        re.findall(
            r"\) Exchange\nInput (.*)\nArguments: (.*), \[plan_id", "\n".join(plans)
        )
    )
    return sum(
        bool(re.search(rf"{LINE_KEY}#.* ({DESCRIPTION}|min)#", columns))
        for columns, _ in shuffles
    )


def test_extract_line_keys_shuffles_full_rows_once(spark, tmp_path, lines):
    with executed_plans(spark) as plans:
        keys = extract_line_keys(spark, lines, str(tmp_path / "keys"))
    assert_same_rows(keys, first_lines(lines))
    assert_same_rows(keys.select(DESCRIPTION), [("first",)] * 8)
    assert count_full_row_shuffles(plans) == 1


def test_merge_labels_without_broadcast_shuffles_full_rows_once(
    spark, tmp_path, lines, predictions
):
    with executed_plans(spark) as plans:
        merged = merge_labels(spark, predictions, lines, str(tmp_path / "labelled"))
    joined = lines.join(
        predictions.select(COMPONENT, *LABEL_COLUMNS), COMPONENT, "left"
    )
    assert_same_rows(
        merged,
        joined.withColumnRenamed("src_file", "file_name").select(*LABELLED_LINES.names),
    )
    assert count_full_row_shuffles(plans) == 1


def test_attach_labels_does_not_require_src_row(lines, predictions):
    with_positions = attach_labels(lines, predictions)
    assert_same_rows(
        attach_labels(lines.drop("src_row"), predictions),
        with_positions.drop("src_row"),
    )


def test_skewed_component_in_single_file_is_spread_across_partitions(
    spark, predictions
):
    skewed_df = (
        spark.range(8_000)
        .toDF("src_row")
        .withColumns({"src_file": F.lit("a"), COMPONENT: F.lit("1")})
    )
    with settings(spark, LARGE_INPUT_CONF):
        by_partition = attach_labels(skewed_df, predictions).groupBy(
            F.spark_partition_id()
        )
        sizes = [
            size for _, size in by_partition.agg(F.count(LABEL_COLUMNS[0])).collect()
        ]
    assert sum(sizes) == 8_000
    assert max(sizes) < 8_000 / 5
