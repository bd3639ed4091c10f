"""Tests for incremental classification and the persisted encoder and embedding cache it relies on."""

import uuid
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from packlens.jobs.classification import classify_lines
from packlens.jobs.deliveries import classify_delivery, labelled_lines, revise_labels
from packlens.models.classifiers import BatchClassifier
from packlens.models.embeddings import CachingEncoder, wrap_with_cache
from packlens.models.encoders import MODEL_ENCODER, BatchEncoder, with_embedding_array
from packlens.models.scaling import FeatureScaling
from packlens.models.scoring import ModelNames, ModelSet
from packlens.plans import models as queries
from packlens.plans.labels import RELABEL_AFTER_DICTIONARY_UPDATE_SQL
from packlens.schemas import CATEGORY, COMPONENT, DESCRIPTION, LINE_KEY, MATERIAL_GROUP
from packlens.session import MAX_BROADCAST_BYTES, ROWS_PER_SALT
from packlens.sources.tables import read_tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    read_files_recursively,
    create_df,
    add_row_numbers,
    read_records,
    run_sql,
    settings,
    table,
)


@pytest.fixture
def costly(tmp_path):
    """Return a fake encoder and a function that counts how many times each text has been encoded."""
    (folder := tmp_path / "shown").mkdir()

    def embed(texts):
        (folder / uuid.uuid4().hex).write_text("".join(f"{text}\n" for text in texts))
        return np.array([["oil" in text, len(text) / 7] for text in texts], np.float32)

    def count_encoded():
        return Counter(
            text for file in folder.iterdir() for text in file.read_text().splitlines()
        )

    return BatchEncoder("oil/v1", 2, lambda: embed), count_encoded


@pytest.mark.parametrize(
    "as_if_large", [{}, {MAX_BROADCAST_BYTES.key: 0, ROWS_PER_SALT.key: 3}]
)
def test_cached_encoder_encodes_each_text_once_across_runs(
    spark, tmp_path, costly, as_if_large
):
    (encoder, count_encoded), cache_dir = costly, str(tmp_path / "vectors")
    for texts in (["oil"] * 50 + ["cap", ""], ["cap", "wax", "wax"], []):
        with settings(spark, as_if_large):
            df = create_df(spark, "id long, text string", enumerate(texts))
            embedded = with_embedding_array(
                df, "text", wrap_with_cache(encoder, cache_dir)
            ).collect()
        expected = [
            (n, text, [float(text == "oil"), float(np.float32(len(text) / 7))])
            for n, text in enumerate(texts)
        ]
        assert_same_rows(embedded, expected)
    assert count_encoded() == dict.fromkeys(["oil", "cap", "", "wax"], 1)


def test_cache_is_per_encoder_and_skipped_for_cheap_encoders(spark, tmp_path, costly):
    (encoder, _), df = costly, create_df(spark, "text string", [("oil",)])
    for base_encoder in (encoder, BatchEncoder("oil/v2", 2, encoder.load)):
        assert (
            CachingEncoder(base_encoder, str(tmp_path / "vectors"))
            .vectors(df, "text")
            .first()
            .is_new
        )
    assert wrap_with_cache(MODEL_ENCODER, str(tmp_path)) is MODEL_ENCODER


def test_runs_label_only_new_components_and_resume_after_failure(
    spark, tmp_path, costly, monkeypatch
):
    (encoder, count_encoded), models, store = (
        costly,
        str(tmp_path / "models"),
        tmp_path / "store",
    )
    classifier = BatchClassifier(
        ["CHM", "PKG"],
        FeatureScaling(0.0, 1.0, [], []),
        encoder,
        lambda: lambda x: np.c_[x[:, 0], 1 - x[:, 0]],
    )
    classifier.save(spark, models, "mine")
    sheets = table(spark, "direct_mappings", []), table(spark, "abbreviations", [])

    def run(name, *lines):
        (folder := tmp_path / name).mkdir(exist_ok=True)
        if lines:
            delivery = arrow_table(
                "bom_lines",
                (dict(zip((LINE_KEY, COMPONENT, DESCRIPTION), row)) for row in lines),
            )
            pq.write_table(delivery, folder / f"{name}.parquet")
        return classify_delivery(
            spark,
            str(folder),
            *sheets,
            models,
            str(store),
            model_names=ModelNames("mine", {}),
        )

    first_report = run(
        "jan",
        ("k1", "1", "oil"),
        ("k1", "1", "box"),
        ("k2", "2", None),
        ("k3", None, "wax"),
    )
    assert_same_rows(first_report, [(1, "jan.parquet", 3, 1)])
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(ModelSet, "score", lambda *_: 1 / 0)
        run(
            "feb",
            ("k1", "3", "oil"),
            (None, "2", "lid"),
            ("k4", "1", "tube"),
            ("k5", "3", None),
        )
    assert_same_rows(run("feb"), [(2, "feb.parquet", 2, 2)])

    before = read_files_recursively(store)
    assert (
        run("feb").isEmpty()
        and run("nothing").isEmpty()
        and read_files_recursively(store) == before
    )
    assert count_encoded() == {"oil": 1, "lid": 1}
    expected = [("k1", 1, 1, "CHM"), ("k2", 1, 2, "PKG"), ("k3", 1, None, None)]
    expected += [("k4", 2, 1, "CHM"), ("k5", 2, 2, "CHM")]
    lines = labelled_lines(spark, str(store))
    assert_same_rows(
        lines.select(LINE_KEY, "key_run", "label_run", CATEGORY.label), expected
    )


def test_incremental_runs_match_full_run(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        queries, "scratch_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    incremental_df = queries.classify_new_deliveries(spark, odd_dir)
    inputs = read_tables(
        spark, odd_dir, "bom_lines", "direct_mappings", "abbreviations"
    )
    full_df = classify_lines(
        spark, *inputs, str(tmp_path / "models"), str(tmp_path / "whole")
    )
    comparable_df = incremental_df.drop("key_run", "label_run")
    assert_same_rows(comparable_df, full_df.select(*comparable_df.columns))

    lines = sorted(
        read_records(odd_dir, "bom_lines"),
        key=lambda line: line["src_file"],
        reverse=True,
    )
    run_by_file = dict(zip(dict.fromkeys(line["src_file"] for line in lines), [3, 2]))
    complete_lines = (
        line for line in lines if None not in (line[COMPONENT], line[DESCRIPTION])
    )
    label_runs = {
        line[COMPONENT]: run_by_file.get(line["src_file"], 1) for line in complete_lines
    }
    for row in incremental_df.collect():
        assert (row.key_run, row.label_run) == (
            run_by_file.get(row.file_name, 1),
            label_runs.get(row[COMPONENT]),
        )


def test_revision_relabels_only_components_affected_by_mapping_or_model_changes(
    spark, tmp_path, costly
):
    (encoder, count_encoded), models, store = (
        costly,
        str(tmp_path / "models"),
        tmp_path / "store",
    )
    job_kwargs = {
        "abbreviations": table(spark, "abbreviations", []),
        "models": models,
        "store": str(store),
    }
    job_kwargs["model_names"] = ModelNames("mine", {})

    def save_model(*classes):
        scaling = FeatureScaling(0.0, 1.0, [], [])
        classifier = BatchClassifier(
            list(classes),
            scaling,
            encoder,
            lambda: lambda x: np.c_[x[:, 0], 1 - x[:, 0]],
        )
        classifier.save(spark, models, "mine")

    def make_mapping(**categories):
        entries = (
            {"direct_mapping": group, CATEGORY.sheet_label: label}
            for group, label in categories.items()
        )
        return table(spark, "direct_mappings", add_row_numbers("map_row", entries))

    def revise(**options):
        report = revise_labels(
            spark,
            make_mapping(kept="FNW", edited="CHM", added="PKG"),
            **job_kwargs,
            **options,
        )
        return report.select(
            COMPONENT, "old_category", CATEGORY.label, CATEGORY.reason, "line_keys"
        ).collect()

    rows = [
        ("k1", "1", "jar", "kept"),
        ("k2", "2", "wax", "edited"),
        ("k3", "2", "wax", "edited"),
    ]
    rows += [
        ("k4", "3", "oil", "removed"),
        (None, "4", "lid", "added"),
        ("k5", "5", "cap", None),
    ]
    lines = (
        dict(
            zip((LINE_KEY, COMPONENT, DESCRIPTION, MATERIAL_GROUP), row), src_file="jan"
        )
        for row in rows
    )
    save_model("CHM", "PKG")
    old_mapping = make_mapping(kept="FNW", edited="FNW", removed="FNW")
    classify_delivery(
        spark,
        table(spark, "bom_lines", add_row_numbers("src_row", lines)),
        old_mapping,
        **job_kwargs,
    )

    before = read_files_recursively(store / "labels")
    expected_changes = [
        ("2", "FNW", "CHM", "direct_mapping", 2),
        ("3", "FNW", "CHM", "mine", 1),
    ]
    expected_changes += [("4", "PKG", "PKG", "direct_mapping", 0)]
    save_model("CHM", "LID")
    assert_same_rows(revise(dry_run=True), expected_changes)
    assert read_files_recursively(store / "labels") == before
    assert_same_rows(
        revise(rescore=True), [*expected_changes, ("5", "PKG", "LID", "mine", 1)]
    )
    after = read_files_recursively(store)
    assert (
        revise() == []
        and read_files_recursively(store) == after
        and set(count_encoded().values()) == {1}
    )
    expected = [
        ("k1", "FNW"),
        ("k2", "CHM"),
        ("k3", "CHM"),
        ("k4", "CHM"),
        ("k5", "LID"),
    ]
    assert_same_rows(
        labelled_lines(spark, str(store)).select(LINE_KEY, CATEGORY.label), expected
    )


def test_revised_labels_match_full_run(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        queries, "scratch_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    revised = (
        queries.revise_stored_labels(spark, sample_dir).select(COMPONENT).collect()
    )
    assert revised
    assert_same_rows(
        revised,
        run_sql(
            sample_dir,
            f"SELECT {COMPONENT} FROM ({RELABEL_AFTER_DICTIONARY_UPDATE_SQL})",
        ),
    )
    inputs = read_tables(
        spark, sample_dir, "bom_lines", "direct_mappings", "abbreviations"
    )
    full_df = classify_lines(
        spark, *inputs, str(tmp_path / "models"), str(tmp_path / "whole")
    )
    stored_df = labelled_lines(spark, str(tmp_path / "store")).drop(
        "src_row", "key_run", "label_run"
    )
    assert_same_rows(stored_df, full_df.select(*stored_df.columns))


def test_cached_embeddings_match_recomputed_embeddings(spark, sample_dir):
    embeddings_df = queries.embed_new_descriptions(spark, sample_dir)
    assert_same_rows(
        embeddings_df.drop("is_new"), queries.embed_descriptions(spark, sample_dir)
    )
    assert 0 < embeddings_df.agg(F.avg(F.col("is_new").cast("int"))).first()[0] < 1
