"""Tests for the incremental stores: their contents, and that each run reads and rewrites only what it needs."""

import math
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from packlens.jobs.narration import fetch_sections, section_changes, upsert_sections
from packlens.operators.sections import list_sections, merge_sections
from packlens.plans.leaflets import changed_leaflet_sections
from packlens.sources.key_store import KeyStore, Segment, select_segments_to_compact
from packlens.sources.section_store import SectionStore
from packlens.sources.tables import read_table
from packlens.sources.versions import VersionedDataset
from tests.support import (
    assert_same_rows,
    executed_plans,
    read_files_recursively,
    get_executed_plan,
    table,
)


def keys(spark, start, end):
    return spark.range(start, end).select(
        F.format_string("k%05d", "id").alias("key"), "id"
    )


def get_input_folders(df):
    return {path.rpartition("/")[0] for path in df.inputFiles()}


@pytest.fixture
def store(spark, tmp_path):
    return KeyStore(
        spark, str(tmp_path / "it's a störe 100%"), "key", rows_per_bucket=50
    )


def test_overlapping_runs_deduplicate_keys_and_compact_segments(spark, store):
    for run in range(5):
        added_df = store.add(
            store.unseen(keys(spark, max(100 * run - 30, 0), 100 * run + 100))
        )
        assert_same_rows(added_df, keys(spark, 100 * run, 100 * run + 100))
    assert_same_rows(store.read(), keys(spark, 0, 500))
    assert len(get_input_folders(store.read())) == 2
    assert store.add(store.unseen(keys(spark, 0, 500))).isEmpty()
    assert (
        VersionedDataset(spark, store.root).latest() == 5
        and not spark.catalog.listTables()
    )


def test_lookup_does_not_shuffle_or_sort_stored_keys(spark, store):
    store.add(keys(spark, 0, 1500))
    store.add(keys(spark, 1500, 1600))
    matched_df = store.find(keys(spark, 1450, 1650))
    plan = get_executed_plan(matched_df)
    assert (
        len(
            re.findall(
                r"ShuffledHashJoin.*LeftSemi, BuildRight\n.*Filter.*\n.*FileScan.*Bucketed: true",
                plan,
            )
        )
        == 2
    )
    assert "Sort" not in plan and "GreaterThanOrEqual(key,k01450)" in plan
    assert set(re.findall(r"out of (\d+)", plan)) == {"32", "8"}
    assert_same_rows(matched_df, keys(spark, 1450, 1600))


def test_small_lookup_prunes_buckets_and_large_lookup_finds_all_matches(spark, store):
    store.add(keys(spark, 0, 1500))
    matched_df = store.find(keys(spark, 7, 8))
    assert (
        matched_df.rdd.getNumPartitions() == 1 < store.read().rdd.getNumPartitions()
        and matched_df.first().id == 7
    )
    assert_same_rows(store.find(keys(spark, 1000, 9000)), keys(spark, 1000, 1500))


def test_upsert_rewrites_only_affected_segments_and_retains_previous_versions(
    spark, store
):
    store.upsert(keys(spark, 0, 1500))
    unaffected_dirs = get_input_folders(store.read())
    store.upsert(keys(spark, 1500, 1600))
    updates_df = keys(spark, 1550, 1700).withColumn("id", -F.col("id"))
    store.upsert(updates_df.select("id", "key"))
    store.upsert(updates_df.limit(0))
    assert_same_rows(store.read(), keys(spark, 0, 1550).union(updates_df))
    assert_same_rows(
        store.find(keys(spark, 1540, 1800)), keys(spark, 1540, 1550).union(updates_df)
    )
    assert (
        unaffected_dirs < get_input_folders(store.read())
        and len(get_input_folders(store.read())) == 2
    )
    assert_same_rows(store.read(version=2), keys(spark, 0, 1600))
    assert VersionedDataset(spark, store.root).latest() == 3


def test_failed_upsert_leaves_store_unchanged_and_can_be_retried(
    spark, store, monkeypatch
):
    store.add(keys(spark, 0, 10))
    updates_df = keys(spark, 5, 10).withColumn("id", -F.col("id"))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(KeyStore, "_publish", lambda *_: 1 / 0)
        store.upsert(updates_df)
    assert_same_rows(store.read(), keys(spark, 0, 10))
    store.upsert(updates_df)
    assert_same_rows(store.read(), keys(spark, 0, 5).union(updates_df))


@pytest.mark.parametrize(
    "sizes", [[1], [1000], [1, 10**6], [3**power for power in range(12)]]
)
def test_segment_count_and_write_amplification_grow_logarithmically(sizes):
    rng, segments, total_rows, rows_written = random.Random(51), [], 0, 0
    for run in range(3000):
        new_segment = Segment(str(run), rng.choice(sizes), 8)
        to_compact = select_segments_to_compact(segments, new_segment)
        row_count = sum(segment.rows for segment in to_compact)
        segments = [
            *(segment for segment in segments if segment not in to_compact),
            new_segment._replace(rows=row_count),
        ]
        total_rows = total_rows + new_segment.rows
        rows_written = rows_written + row_count
        assert len(segments) <= 3 * (1 + math.log(total_rows, 4))
    assert (
        sum(segment.rows for segment in segments) == total_rows
        and rows_written < 15 * total_rows
    )


def test_key_store_can_start_empty_or_from_plain_versioned_dataset(
    spark, tmp_path, store
):
    store.add(keys(spark, 0, 0))
    assert (
        store.exists()
        and store.read().isEmpty()
        and store.unseen(keys(spark, 0, 3)).count() == 3
    )
    imported_store = KeyStore(spark, str(tmp_path / "imported"), "key")
    VersionedDataset(spark, imported_store.root).publish(keys(spark, 0, 5))
    assert imported_store.add(imported_store.unseen(keys(spark, 3, 9))).count() == 4
    assert_same_rows(imported_store.read(), keys(spark, 0, 9))


def make_revisions(spark, codes, revision):
    html = f"<h2>Use</h2><p>{revision}</p><h2>Note {revision}</h2>"
    rows = (
        {
            "doc_id": revision,
            "leaflet_code": f"L{code}",
            "revision": revision,
            "html": html,
        }
        for code in codes
    )
    return table(spark, "leaflets", rows)


def test_section_upsert_reads_and_rewrites_only_affected_partition(spark, tmp_path):
    initial_df = make_revisions(spark, range(60), 1)
    updates_df = make_revisions(spark, [7], 2)
    root = str(tmp_path)
    before_df = upsert_sections(spark, initial_df, root)
    files_before = read_files_recursively(tmp_path)
    with executed_plans(spark) as plans:
        after_df = upsert_sections(spark, updates_df, root)
    (rewritten_dir,) = tmp_path.glob("version=2/part=*")
    assert set(re.findall(r"version=1/(part=\d+)(.)", "".join(plans))) == {
        (rewritten_dir.name, "]")
    }
    assert (
        files_before.items() < read_files_recursively(tmp_path).items()
        and len(get_input_folders(after_df)) > 10
    )
    assert_same_rows(
        after_df,
        merge_sections(None, initial_df.union(updates_df)).select(*after_df.columns),
    )
    assert_same_rows(SectionStore(spark, root).read(1), before_df)
    changes_df = section_changes(spark, root)
    expected = [
        ("L7", "Use", 1, 2, "replaced", "Use1", "Use2"),
        ("L7", "Note 2", 3, 2, "added", None, "Note 2"),
    ]
    assert_same_rows(changes_df, expected)
    assert len(get_input_folders(changes_df)) == 2
    sections_df = fetch_sections(spark, root, "L7")
    assert sections_df.count() == 3 and get_input_folders(sections_df) == {
        rewritten_dir.as_uri().replace("%3D", "=")
    }


def test_section_store_ignores_uncommitted_upsert_and_adds_partitions_as_it_grows(
    spark, tmp_path
):
    store = SectionStore(spark, str(tmp_path), pages_per_partition=2)
    small_df = make_revisions(spark, range(5), 1)
    uncommitted_df = make_revisions(spark, range(5), 3)
    large_df = make_revisions(spark, range(3, 99), 2)
    for leaflets_df in (small_df, uncommitted_df, large_df):
        store.update(
            leaflets_df, lambda existing_df: merge_sections(existing_df, leaflets_df)
        )
        if leaflets_df is uncommitted_df:
            (tmp_path / "version=2" / "_SUCCESS").unlink()
    assert_same_rows(
        store.read(),
        merge_sections(None, small_df.union(large_df)).select(*store.read().columns),
    )
    assert (
        len(get_input_folders(store.read())) > 16
        and store.read_leaflet("L0").count() == 2
    )


def test_changed_sections_match_diff_of_latest_texts_before_and_after_cutoff(
    spark, folder
):
    leaflets_df = read_table(spark, folder, "leaflets")
    texts_before = {}
    texts_after = {}
    for row in sorted(
        list_sections(
            leaflets_df, ("revision", "doc_id", "leaflet_code", "received_at")
        ).collect()
    ):
        texts_after[row.leaflet_code, row.title] = row.section_text
        if row.received_at < datetime(2024, 7, 1):
            texts_before[row.leaflet_code, row.title] = row.section_text
    expected = [
        (*key, texts_before.get(key), text)
        for key, text in texts_after.items()
        if texts_before.get(key) != text
    ]
    changed_df = changed_leaflet_sections(spark, folder)
    assert_same_rows(
        changed_df.select("leaflet_code", "title", "earlier_text", "section_text"),
        expected,
    )
