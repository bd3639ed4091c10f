"""Tests for fault tolerance in unattended batch and streaming runs. All file corruption here is intentional."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from packlens.jobs.deliveries import classify_delivery, labelled_lines
from packlens.jobs.keys import register_new_keys
from packlens.models.classifiers import BatchClassifier
from packlens.models.encoders import HashingEncoder
from packlens.models.scaling import FeatureScaling
from packlens.models.scoring import ModelNames, ModelSet
from packlens.plans import streams as queries
from packlens.schemas import CATEGORY, COMPONENT, DESCRIPTION, LINE_KEY, MATERIAL_GROUP
from packlens.sources.tables import read_tables
from packlens.sources.versions import VersionedDataset
from packlens.streaming.classification import classified_lines
from tests.support import (
    arrow_table,
    assert_same_rows,
    corrupt_parquet_page,
    executed_plans,
    count_column_scans,
    table,
)

RESULT_COLUMNS = (LINE_KEY, COMPONENT, "key_run", "label_run", CATEGORY.label)


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return tmp_path / "arrivals"


@pytest.fixture
def rejects(spark, tmp_path):
    return VersionedDataset(spark, str(tmp_path / "rejects"))


@pytest.fixture
def options(spark, tmp_path):
    """Return job options with empty lookup tables, a new store and a stub model.

    The model classifies descriptions of up to three characters as chemicals.
    """
    scaling = FeatureScaling(3.5, 1.0, [], [])
    models_dir = str(tmp_path / "models")
    model = BatchClassifier(
        ["CHM", "PKG"],
        scaling,
        HashingEncoder(2),
        lambda: lambda x: np.eye(2)[(x[:, 2] > 0) * 1],
    )
    model.save(spark, models_dir, "mine")
    lookup_tables = {
        "mapping": table(spark, "direct_mappings", []),
        "abbreviations": table(spark, "abbreviations", []),
    }
    return {
        **lookup_tables,
        "models": models_dir,
        "store": str(tmp_path / "store"),
        "model_names": ModelNames("mine", {}),
    }


def deliver(directory, file_stem, *lines, without=()):
    lines_table = arrow_table(
        "bom_lines",
        (dict(zip((LINE_KEY, COMPONENT, DESCRIPTION), line)) for line in lines),
    )
    pq.write_table(
        lines_table.drop_columns(list(without)),
        path := directory / f"{file_stem}.parquet",
    )
    return path


def test_registers_keys_from_valid_files_in_single_scan(
    spark, tmp_path, arrivals, rejects
):
    def register():
        return register_new_keys(
            spark, str(arrivals), str(tmp_path / "keys"), rejects.root
        )

    assert register().isEmpty() and rejects.read().isEmpty()
    (arrivals / "cut.parquet").write_text("PAR1")
    assert register().isEmpty() and rejects.read().count() == 1
    deliver(arrivals, "a", ("k1", "1", "oil"), ("k1", "2", "oil"))
    with executed_plans(spark) as plans:
        added_df = register()
    assert count_column_scans(plans, MATERIAL_GROUP) == 1
    assert_same_rows(added_df.select(LINE_KEY, COMPONENT), [("k1", "1")])


def test_batch_run_skips_invalid_files_and_ingests_them_once_repaired(
    spark, arrivals, rejects, options
):
    def run():
        return classify_delivery(spark, str(arrivals), **options, rejects=rejects.root)

    late_lines = ("k1", "9", "wax"), ("k2", "2", "tube")
    corrupt_parquet_page(deliver(arrivals, "a", *late_lines), DESCRIPTION)
    deliver(arrivals, "b", ("k1", "1", "oil"), ("k3", "2", None))
    deliver(arrivals, "c", ("k4", "4", "cap"), without=[COMPONENT])
    assert_same_rows(run(), [(1, "b.parquet", 2, 1)])
    expected_rejects = [("a.parquet", "unreadable"), ("c.parquet", "missing_columns")]
    assert_same_rows(rejects.read().select("file_name", "status"), expected_rejects)

    deliver(arrivals, "a", *late_lines)
    assert_same_rows(run(), [(2, "a.parquet", 1, 2)])
    assert_same_rows(rejects.read().select("file_name", "status"), expected_rejects[1:])
    expected = [
        ("k1", "1", 1, 1, "CHM"),
        ("k2", "2", 2, 2, "PKG"),
        ("k3", "2", 1, 2, "PKG"),
    ]
    assert_same_rows(
        labelled_lines(spark, options["store"]).select(*RESULT_COLUMNS), expected
    )


def test_stream_extends_batch_store_and_recovers_from_corrupt_file_and_crash(
    spark, tmp_path, arrivals, options, monkeypatch
):
    stream = classified_lines(spark, str(arrivals), **options)
    empty_df = stream.run()
    classify_delivery(
        spark,
        str(deliver(tmp_path, "backlog", ("k1", "1", "oil"), ("k2", "2", None))),
        **options,
    )

    deliver(arrivals, "z", ("k1", "9", None), ("k3", "3", "wax"), (None, "2", "tube"))
    (arrivals / "a.parquet").write_text("PAR1")
    stream.intake.run()
    assert stream.rejected().first().file_name == "a.parquet"
    deliver(arrivals, "a", ("k3", "4", "film"), ("k4", "3", "bottle"))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patched.setattr(ModelSet, "score", lambda *_: 1 / 0)
        stream.run()

    result_df = classified_lines(spark, str(arrivals), **options).run()
    expected = [
        ("k1", "1", 1, 1, "CHM"),
        ("k2", "2", 1, 2, "PKG"),
        ("k3", "3", 2, 2, "CHM"),
        ("k4", "3", 2, 2, "CHM"),
    ]
    assert_same_rows(result_df.select(*RESULT_COLUMNS), expected)
    assert (
        stream.rejected().isEmpty()
        and empty_df.isEmpty()
        and empty_df.dtypes == result_df.dtypes
    )


def test_streaming_labels_match_batch_labels(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        queries, "scratch_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    streamed_df = queries.stream_labelled_lines(spark, odd_dir)
    input_dfs = read_tables(
        spark, odd_dir, "bom_lines", "direct_mappings", "abbreviations"
    )
    classify_delivery(
        spark, *input_dfs, str(tmp_path / "models"), str(tmp_path / "batch")
    )
    assert_same_rows(streamed_df, labelled_lines(spark, str(tmp_path / "batch")))
    assert not streamed_df.isEmpty()
