"""Scalability tests for large and skewed tables: partition balance, column pruning and minimal Python UDF use."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from packlens.operators.highlighting import spoken_word_spans
from packlens.operators.intervals import BucketedIntervals
from packlens.operators.lines import unique_components
from packlens.operators.skew import (
    fits_broadcast,
    many_to_many_join,
    rank_within,
    salted_join,
)
from packlens.operators.synthesis import list_members
from packlens.plans.catalog import all_queries
from packlens.session import MAX_BROADCAST_BYTES, ROWS_PER_SALT
from packlens.sources.parquet_files import repartition_by_source
from packlens.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, create_df, get_executed_plan, settings

ROWS = 30_000
QUERIES = all_queries()


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with ``key`` 0 in a third of its rows, with AQE broadcast joins and coalescing disabled."""
    large_input_conf = {
        ROWS_PER_SALT.key: 200,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, large_input_conf):
        yield spark.range(ROWS).withColumn(
            "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
        )


def assert_no_partition_skew(df):
    """Assert that each partition holds less than a fifth of the rows, well below the hot key's one-third share."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 5


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, skewed):
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert_no_partition_skew(salted_join(skewed, lookup_df, ["key"], "left", ["id"]))
    for how in ("left", "inner"):
        salted_df = salted_join(
            skewed, lookup_df.union(lookup_df), ["key"], how, ["id"]
        )
        assert_same_rows(salted_df, skewed.join(lookup_df.union(lookup_df), "key", how))


def test_many_to_many_join_handles_skew_on_either_side(spark, skewed):
    unique_keys_df = spark.range(1000).select(
        F.col("id").alias("key"), F.col("id").alias("other")
    )
    assert_no_partition_skew(many_to_many_join(skewed, unique_keys_df, "key"))
    assert_no_partition_skew(many_to_many_join(unique_keys_df, skewed, "key"))
    left_df = skewed.filter("id < 90")
    right_df = skewed.filter("id < 60").withColumnRenamed("id", "other")
    assert_same_rows(
        many_to_many_join(left_df, right_df, "key"), left_df.join(right_df, "key")
    )


def test_interval_join_distributes_hot_position_in_hot_document(spark, skewed):
    intervals = BucketedIntervals.of(
        create_df(spark, "doc_id long, first long, last long", [(0, 0, 10)]), width=100
    )
    assert_no_partition_skew(
        intervals.covering(skewed.withColumnRenamed("key", "doc_id"), F.lit(5), ["id"])
    )


def test_large_source_file_is_split_across_partitions(skewed):
    assert_no_partition_skew(repartition_by_source(skewed.toDF("src_row", "src_file")))


def test_rank_within_matches_single_window_on_skewed_groups(skewed):
    expected_df = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(rank_within(skewed, "key", ["id"], "rank"), expected_df)


def test_bucket_count_is_bounded_for_very_long_interval(spark):
    intervals_df = create_df(
        spark, "doc_id long, first long, last long", [(1, -(2**63), 2**63 - 1)]
    )
    assert BucketedIntervals.of(intervals_df, width=20_000).buckets.count() < 10_000


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    with settings(spark, {MAX_BROADCAST_BYTES.key: 10_000}):
        assert fits_broadcast(spark.range(50))
        assert not fits_broadcast(create_df(spark, "text string", [("x" * 10_000,)]))


def test_unique_components_partially_aggregates_before_single_shuffle(
    spark, sample_dir
):
    plan = get_executed_plan(
        unique_components(read_table(spark, sample_dir, "bom_lines"))
    )
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan.partition("Exchange")[2]
    assert (
        "PushedFilters: [IsNotNull(cmpnt_matl_num), IsNotNull(cmpnt_matl_desc)]" in plan
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("group_units", {"cmpnt_uom_cd"}),
        ("embed_descriptions", {"cmpnt_matl_desc"}),
        ("cue_highlight_track", {"doc_id", "html", "srt"}),
        ("narration_error_rate", {"doc_id", "plain_text", "result_json"}),
        ("active_cue", {"event_id", "doc_id", "position_ms", "srt"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, name, columns):
    schemas = re.findall(
        "ReadSchema: (.*)", get_executed_plan(QUERIES[name](spark, sample_dir))
    )
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == columns


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [
        ("embed_descriptions", 0),
        ("cue_index", 0),
        ("annotate_text_with_offsets", 0),
        ("most_missed_words", 0),
        ("leaflet_to_markdown", 1),
        ("tag_sections", 1),
        ("synthesis_word_gaps", 1),
        ("cue_highlight_track", 2),
    ],
)
def test_plan_has_no_redundant_python_udf_evaluations(
    spark, sample_dir, name, python_steps
):
    assert (
        get_executed_plan(QUERIES[name](spark, sample_dir)).count("EvalPython")
        == python_steps
    )


def test_archive_is_opened_and_parsed_once(spark, sample_dir):
    archives_df, leaflets_df = read_tables(
        spark, sample_dir, "synthesis_archives", "leaflets"
    )
    assert (
        get_executed_plan(list_members(archives_df).filter("readable")).count(
            "EvalPython"
        )
        == 1
    )
    with settings(spark, {"spark.sql.debug.maxToStringFields": 100}):
        assert (
            get_executed_plan(spoken_word_spans(archives_df, leaflets_df)).count(
                "from_json(ArrayType"
            )
            == 1
        )
