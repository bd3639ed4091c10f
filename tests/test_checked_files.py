"""Tests for how often input files are validated and scanned. All file corruption here is intentional."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from packlens.jobs.training import write_training_extract
from packlens.schemas import (
    BOM_LINES,
    COMPONENT,
    DESCRIPTION,
    TRAINING_COLUMNS,
    select_fields,
)
from packlens.sources import checked_files
from packlens.sources.checked_files import FileValidator, read_valid_files
from packlens.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    corrupt_parquet_page,
    executed_plans,
    count_column_scans,
)

SCHEMA = select_fields(BOM_LINES, DESCRIPTION)


@pytest.fixture
def delivery(tmp_path):
    (folder := tmp_path / "delivery").mkdir()
    for name in "ab":
        write(folder, name, name)
    return folder


@pytest.fixture
def inspected(monkeypatch):
    """Return a function that lists the names of the files whose footers were read since its last call."""
    uris = []
    original_inspect = checked_files.inspect_footers

    def inspect_spy(spark, files, *args):
        uris.extend(files)
        return original_inspect(spark, files, *args)

    monkeypatch.setattr(checked_files, "inspect_footers", inspect_spy)
    return lambda: sorted(
        uris.pop().rpartition("/")[2].removesuffix(".parquet") for _ in uris[:]
    )


def write(folder, name, text):
    pq.write_table(
        pa.table(dict.fromkeys(TRAINING_COLUMNS, [text])), folder / f"{name}.parquet"
    )
    return folder / f"{name}.parquet"


def test_validation_result_is_cached_until_file_changes(
    spark, tmp_path, delivery, inspected, caplog
):
    def load(required=()):
        caplog.clear()
        valid_df, report = read_valid_files(
            spark, str(delivery), SCHEMA, required, str(tmp_path / "verdicts")
        )
        return valid_df, {
            file.file_name[0]: file.status
            for file in report.collect()
            if file.status != "ok"
        }

    corrupt_parquet_page(write(delivery, "c", "c"), DESCRIPTION)
    (delivery / "e.parquet").touch()
    assert (load()[1], inspected()) == (dict.fromkeys("ce", "unreadable"), [*"abce"])
    with executed_plans(spark) as plans:
        valid_df, rejected = load()
    assert (rejected, inspected(), count_column_scans(plans, DESCRIPTION)) == (
        dict.fromkeys("ce", "unreadable"),
        [],
        0,
    )
    assert "c.parquet: unreadable" in caplog.text
    assert_same_rows(valid_df, [("a",), ("b",)])

    os.utime(write(delivery, "c", "c"), (1, 1))
    write(delivery, "d", "d")
    assert_same_rows(load()[0], [(text,) for text in "abcd"])
    assert inspected() == ["c", "d"]
    assert load([COMPONENT]) == (
        None,
        {**dict.fromkeys("abcd", "missing_columns"), "e": "unreadable"},
    )


def test_job_scans_valid_files_once_and_caches_corrupt_file_status(
    spark, tmp_path, delivery
):
    def extract_and_count_scans():
        with executed_plans(spark) as plans:
            extract = write_training_extract(
                spark, str(delivery), str(tmp_path / "csv"), str(tmp_path / "verdicts")
            )
            assert_same_rows(
                extract.select(DESCRIPTION, "duplicates_removed"), [("a", 0), ("b", 0)]
            )
        return count_column_scans(plans, DESCRIPTION)

    assert extract_and_count_scans() == 1
    corrupt_parquet_page(write(delivery, "c", "a"), DESCRIPTION)
    assert extract_and_count_scans() > 1
    assert extract_and_count_scans() == 1


def test_unrelated_error_is_raised_without_rejecting_files(spark, tmp_path, delivery):
    def fail(df):
        return materialize(df.select(F.raise_error("failed on purpose")))

    with pytest.raises(Exception, match="failed on purpose"):
        read_valid_files(
            spark,
            str(delivery),
            SCHEMA,
            verdicts=str(tmp_path / "verdicts"),
            through=fail,
        )
    assert not (tmp_path / "verdicts").exists()


def test_file_is_accepted_after_transient_scan_failure(spark, delivery, monkeypatch):
    original_scan = FileValidator._falling_short
    failures = iter([True])

    def flaky_scan(validator, files):
        return files if next(failures, False) else original_scan(validator, files)

    monkeypatch.setattr(FileValidator, "_falling_short", flaky_scan)
    assert read_valid_files(spark, str(delivery), SCHEMA).rows.count() == 2


def test_validates_files_on_hadoop_only_filesystem(spark, delivery):
    for number in range(10):
        write(delivery, str(number), "more")
    corrupt_parquet_page(delivery / "a.parquet", DESCRIPTION)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.checked.link./in", delivery.as_uri()
    )
    valid_df, report = read_valid_files(spark, "viewfs://checked/in", SCHEMA)
    assert valid_df.count() == 11
    assert_same_rows(
        report.filter("status != 'ok'").select("file_name"), [("a.parquet",)]
    )
