"""End-to-end tests for the classification jobs, from source files and mapping sheets to stored outputs."""

import csv
import logging
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from packlens.jobs.classification import (
    classify_lines,
    extract_and_map,
    extract_components,
    extract_line_keys,
    merge_labels,
    prepare_features,
)
from packlens.jobs.direct_mapping import (
    direct_map,
    store_component_labels,
    update_component_labels,
)
from packlens.jobs.keys import (
    load_valid_lines,
    publish_keys,
    pull_dataset,
    register_new_keys,
    write_key_files,
)
from packlens.jobs.products import write_barcode_report
from packlens.jobs.training import (
    write_frequent_terms,
    write_training_extract,
    write_training_table,
)
from packlens.models.encoders import NO_ENCODER
from packlens.models.naive_bayes import NaiveBayesClassifier
from packlens.models.scoring import ModelNames
from packlens.operators.features import TextRules
from packlens.schemas import (
    CATEGORY,
    CLEAN_DESCRIPTION,
    COMPONENT,
    DESCRIPTION,
    LABEL_COLUMNS,
    LEVELS,
    LINE_KEY,
    LINE_ORDER,
    MATERIAL_GROUP,
    TYPE_CODE,
    UNIT_CODE,
)
from packlens.sources.versions import VersionedDataset
from tests.support import (
    arrow_table,
    assert_same_rows,
    executed_plans,
    read_files_recursively,
    labels,
    table,
)

COLUMNS = (
    LINE_KEY,
    COMPONENT,
    "cmpnt_matl_title",
    DESCRIPTION,
    MATERIAL_GROUP,
    TYPE_CODE,
    UNIT_CODE,
)
ROWS_BY_FILE = {
    "jan.parquet": [
        ("k1", "1", "Film", "clear film", "Film"),
        ("k1", "1", "Film", "clear film", "Film"),
        ("k2", "2", None, 'btl 5", amber', "Glass"),
    ],
    "may.parquet": [
        ("k2", "3", None, "purified water", None, "ROH", "KG"),
        ("k3", "3", None, "purified water", None, "ROH", "KG"),
        ("k4", None, None, "no number", "Film"),
    ],
}
MAPPING_CSV = """\
Direct Mapping,Component_Title,Mapped_File_Category,Mapped_File_Subcategory
film,film,PKG,FILM
glass,,PKG,
"""


def write_mapping_folder(folder: Path, text: str) -> str:
    folder.mkdir()
    (folder / "sheet.csv").write_text(text)
    return str(folder)


def read_csv_rows(folder: Path) -> list[dict]:
    return [
        row
        for part in folder.glob("*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]


@pytest.fixture
def lines(tmp_path):
    """Write raw source files: upper-case column names, nanosecond timestamps, and no position or label columns."""
    folder = tmp_path / "lines"
    folder.mkdir()
    for name, rows in ROWS_BY_FILE.items():
        delivery = arrow_table("bom_lines", (dict(zip(COLUMNS, row)) for row in rows))
        delivery = (
            delivery.drop_columns([*LINE_ORDER, *LABEL_COLUMNS, "created_dttm"])
            .append_column(
                "created_dttm", pa.array([1500] * len(rows), pa.timestamp("ns"))
            )
            .append_column("note", pa.array(["undeclared"] * len(rows)))
        )
        pq.write_table(
            delivery.rename_columns(
                [column.upper() for column in delivery.column_names]
            ),
            folder / name,
        )
    return str(folder)


@pytest.fixture
def mapping(tmp_path):
    return write_mapping_folder(tmp_path / "mapping", MAPPING_CSV)


@pytest.fixture
def abbreviations(tmp_path):
    return write_mapping_folder(
        tmp_path / "abbreviations",
        "Abbreviation_list,Abbreviation_Expension\nbtl,bottle\n",
    )


def test_failed_run_resumes_from_completed_stages(
    spark, tmp_path, lines, mapping, abbreviations, model_registry
):
    output = str(tmp_path / "runs")
    run_dir = tmp_path / "runs" / "2024-05-01"
    with pytest.raises(FileNotFoundError, match="model"):
        classify_lines(
            spark,
            lines,
            mapping,
            abbreviations,
            str(tmp_path / "no models"),
            output,
            run_dir.name,
        )
    before = read_files_recursively(run_dir)
    assert {path.partition("/")[0] for path in before} == {"keys", "mapped", "features"}

    result = classify_lines(
        spark, lines, mapping, abbreviations, model_registry, output, run_dir.name
    )
    assert before.items() < read_files_recursively(run_dir).items()
    assert {path.name for path in run_dir.glob("*/version=*")} == {"version=1"}
    assert {path.name for path in run_dir.glob("lines/*/source=*")} == {
        f"source={name}" for name in ROWS_BY_FILE
    }

    by_key = {row[LINE_KEY]: row for row in result.collect()}
    assert [by_key[key].file_name for key in sorted(by_key)] == ["jan.parquet"] * 2 + [
        "may.parquet"
    ] * 2
    assert [by_key["k1"][name] for name in LABEL_COLUMNS] == [
        "PKG",
        1,
        "direct_mapping",
        "FILM",
        1,
        "direct_mapping",
    ]
    assert [by_key["k2"][level.dictionary_label] for level in LEVELS] == ["PKG", None]
    assert [by_key["k2"][level.reason] for level in LEVELS] == [
        "direct_mapping",
        "subcategory_model_PKG",
    ]
    assert (by_key["k3"][CATEGORY.label], by_key["k3"][CATEGORY.reason]) == (
        "CHM",
        "category_model",
    )
    assert [by_key["k4"][name] for name in LABEL_COLUMNS] == [None] * 6


def test_rerun_recomputes_only_stages_with_changed_inputs(
    spark, tmp_path, lines, mapping, abbreviations
):
    models = str(tmp_path / "models")
    run_dir = tmp_path / "runs" / "2024-05-01"
    seen_versions = set()
    options = {
        "run_date": run_dir.name,
        "encoder": NO_ENCODER,
        "model_names": ModelNames("mine", {}),
    }

    def classify(**overrides):
        """Run the job and return the stages that got a new version, plus the categories of k1 and k3."""
        options.update(overrides)
        result = classify_lines(
            spark, lines, mapping, abbreviations, models, str(run_dir.parent), **options
        )
        new_versions = set(run_dir.glob("*/version=*")) - seen_versions
        seen_versions.update(new_versions)
        categories = dict(result.select(LINE_KEY, CATEGORY.label).collect())
        return (
            {path.parent.name for path in new_versions},
            categories["k1"],
            categories["k3"],
        )

    downstream_stages = {"predictions", "lines"}
    NaiveBayesClassifier({"CHM": 7, "FNW": 3}, {"zz": {}}).save(spark, models, "mine")
    assert classify() == (
        {"keys", "mapped", "features", *downstream_stages},
        "PKG",
        "CHM",
    )
    assert classify() == (set(), "PKG", "CHM")
    assert classify(threshold=0.8) == (downstream_stages, "PKG", "Other")
    NaiveBayesClassifier({"FNW": 1}, {"zz": {}}).save(spark, models, "mine")
    assert classify() == (downstream_stages, "PKG", "FNW")
    Path(mapping, "sheet.csv").write_text(MAPPING_CSV.replace("PKG,FILM", "AUX,FILM"))
    assert classify() == ({"mapped", "features", *downstream_stages}, "AUX", "FNW")
    pq.write_table(pa.table({LINE_KEY: ["k3"]}), Path(lines, "apr.parquet"))
    assert classify() == (
        {"keys", "mapped", "features", *downstream_stages},
        "AUX",
        None,
    )


def test_prepare_features_applies_text_rules(spark, tmp_path, mapping):
    sheet = write_mapping_folder(
        tmp_path / "sheet", "Abbreviation_list,Abbreviation_Expension\ninj.,injection\n"
    )
    df = table(spark, "bom_lines", [{COMPONENT: "1", DESCRIPTION: "Inj. cap"}])
    mapped = str(tmp_path / "mapped")
    extract_components(spark, df, mapping, mapped)
    for rules, expected in (
        (TextRules(), "inj p"),
        (TextRules(True, True), "injection cap"),
    ):
        features = prepare_features(
            spark, mapped, sheet, str(tmp_path / "features"), rules
        )
        assert features.first()[CLEAN_DESCRIPTION] == expected


@pytest.mark.parametrize("missing", ["lines", "mapping", "abbreviations"])
def test_missing_input_fails_before_writing_output(
    spark, tmp_path, lines, mapping, abbreviations, missing
):
    (tmp_path / "nothing").mkdir()
    inputs = {
        "lines": lines,
        "mapping": mapping,
        "abbreviations": abbreviations,
        missing: str(tmp_path / "nothing"),
    }
    with pytest.raises(FileNotFoundError, match="nothing"):
        classify_lines(spark, **inputs, models="unused", output=str(tmp_path / "runs"))
    assert not (tmp_path / "runs").exists()


def test_extract_and_map_is_idempotent(spark, tmp_path, lines, mapping):
    for _ in range(2):
        components = extract_and_map(
            spark, lines, mapping, str(tmp_path / "keys"), str(tmp_path / "mapped")
        )
    assert_same_rows(
        components.select(COMPONENT, "needs_model"),
        [("1", False), ("2", True), ("3", True)],
    )
    assert sorted(
        pq.read_table(tmp_path / "keys" / "source=may.parquet")[LINE_KEY].to_pylist()
    ) == ["k3", "k4"]


def test_merge_labels_skips_invalid_prediction_files(spark, tmp_path, lines, caplog):
    predictions = tmp_path / "predictions"
    keys = str(tmp_path / "keys")
    output = tmp_path / "output"
    predictions.mkdir()
    extract_line_keys(spark, lines, keys)
    high_conf, low_conf = (
        arrow_table("bom_lines", [{COMPONENT: "3", **labels(*row)}])
        for row in (("A", 0.9), ("B", 0.7))
    )
    pq.write_table(
        high_conf.drop_columns(CATEGORY.reason), predictions / "narrow.parquet"
    )
    (predictions / "broken.parquet").write_text("made up for the test")
    assert merge_labels(spark, str(predictions), keys, str(output)) is None
    assert not output.exists()

    pq.write_table(low_conf, predictions / "sound.parquet")
    merged = merge_labels(spark, str(predictions), keys, str(output))
    assert dict(merged.select(LINE_KEY, CATEGORY.label).collect()) == {
        "k1": None,
        "k2": None,
        "k3": "B",
        "k4": None,
    }
    assert "broken.parquet: unreadable" in caplog.text
    assert f"narrow.parquet: missing_columns {CATEGORY.reason}" in caplog.text


def test_direct_mapping_publishes_versions_and_skips_incomplete_keys(
    spark, tmp_path, lines, mapping, caplog
):
    caplog.set_level(logging.INFO, "packlens")
    keys, labelled = (
        VersionedDataset(spark, str(tmp_path / name)) for name in ("keys", "labelled")
    )
    with executed_plans(spark) as plans:
        published = direct_map(spark, lines, mapping, keys.root, labelled.root)
    # Expect three scans: one to label the lines, one to count them from Parquet footers and one to read their keys.
    scans = [
        scan
        for plan in plans
        for scan in set(re.findall(r"(?s)\) Scan parquet.*?ReadSchema: (\S*)", plan))
    ]
    assert [
        ("src_sys_cd" in scan.lower(), LINE_KEY in scan.lower()) for scan in scans
    ] == [(1, 1), (0, 0), (1, 0)]
    assert dict(published.groupBy(CATEGORY.reason).count().collect()) == {
        "direct_mapping": 2,
        "unmapped": 4,
    }
    assert {("NOTE", "string"), ("created_dttm", "timestamp_ntz")} <= set(
        published.dtypes
    )
    assert "'needs_model': 4" in caplog.text

    direct_map(spark, published.drop("plnt_cd"), mapping, keys.root, labelled.root)
    assert (keys.versions(), labelled.versions()) == ([1], [1, 2])
    assert keys.read().count() == 4
    assert "lack plnt_cd" in caplog.text


def test_repeated_dictionary_update_reports_no_changes(spark, tmp_path, lines, mapping):
    store = str(tmp_path / "store")
    edited = write_mapping_folder(tmp_path / "edited", MAPPING_CSV + "GLASS,,,BOTTLE\n")
    store_component_labels(spark, lines, mapping, store)
    assert_same_rows(
        update_component_labels(spark, lines, edited, store),
        [("2", "PKG", None, "PKG", "BOTTLE", 1)],
    )
    assert update_component_labels(spark, lines, edited, store).isEmpty()
    recomputed = store_component_labels(spark, lines, edited, str(tmp_path / "afresh"))
    assert_same_rows(VersionedDataset(spark, store).read(), recomputed)


def test_key_store_holds_each_key_once_after_interrupted_run(spark, tmp_path, lines):
    store = tmp_path / "store"
    assert register_new_keys(spark, f"{lines}/jan.parquet", str(store)).count() == 2
    register_new_keys(spark, lines, str(store))
    (store / "version=2" / "_SUCCESS").unlink()
    assert_same_rows(
        register_new_keys(spark, lines, str(store)).select(LINE_KEY), [("k3",), ("k4",)]
    )
    assert register_new_keys(spark, lines, str(store)).isEmpty()
    assert VersionedDataset(spark, str(store)).read_all().count() == 4


def test_pull_dataset_overwrites_previous_copy(spark, tmp_path, lines):
    registry = str(tmp_path / "registry")
    copy = str(tmp_path / "copy")
    publish_keys(spark, f"{lines}/jan.parquet", registry, "keys")
    publish_keys(spark, lines, registry, "keys")
    assert pull_dataset(spark, registry, "keys", copy).count() == 4
    assert pull_dataset(spark, registry, "keys", copy, version=1).count() == 2


def test_write_key_files_writes_report(spark, tmp_path, lines):
    write_key_files(spark, lines, str(tmp_path / "output"))
    assert dict(
        spark.read.parquet(str(tmp_path / "output" / "report")).collect()
    ) == dict.fromkeys(ROWS_BY_FILE, 2)
    assert (
        pq.read_table(tmp_path / "output" / "keys" / "source=jan.parquet")[
            "file_name"
        ].null_count
        == 2
    )


def test_write_key_files_aborts_on_unreadable_file(spark, tmp_path, lines):
    Path(lines, "broken.parquet").write_text("made up for the test")
    with pytest.raises(ValueError, match="broken.parquet"):
        write_key_files(spark, lines, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_load_valid_lines_writes_single_table(spark, tmp_path, lines):
    Path(lines, "broken.parquet").write_text("made up for the test")
    report = load_valid_lines(spark, lines, str(tmp_path / "valid"))
    assert sorted(row.status for row in report.collect()) == ["ok", "ok", "unreadable"]
    assert pq.read_table(tmp_path / "valid").num_rows == 6


def test_training_jobs_end_to_end(spark, tmp_path, lines):
    extract, training, terms = (
        tmp_path / name for name in ("extract", "training", "terms")
    )
    assert (
        sum(
            row.duplicates_removed
            for row in write_training_extract(spark, lines, str(extract)).collect()
        )
        == 2
    )
    before = read_files_recursively(extract)
    write_training_extract(spark, f"{lines}/jan.parquet", str(extract))
    assert read_files_recursively(extract) == before

    targets = write_mapping_folder(
        tmp_path / "targets", "CMPNT_CAT_CD_DESC,Final Category\nGlass,PKG\n,CHM\n"
    )
    training_df = write_training_table(spark, str(extract), targets, str(training))
    categories = {
        "clear film": None,
        'btl 5", amber': "PKG",
        "purified water": "CHM",
        "no number": None,
    }
    assert (
        dict(training_df.select(DESCRIPTION, "final_category").collect()) == categories
    )
    assert (
        pq.read_metadata(max(training.glob("*.parquet")))
        .row_group(0)
        .column(0)
        .compression
        == "SNAPPY"
    )

    write_frequent_terms(spark, str(training), str(terms), min_count=1)
    assert {row["word"] for row in read_csv_rows(terms / "words")} == {
        "btl",
        "amber",
        "purified",
        "water",
    }
    assert {"category": "PKG", "bigram": "btl amber", "count": "1"} in read_csv_rows(
        terms / "bigrams"
    )
    write_frequent_terms(
        spark, str(training), str(terms), 1, ["amber", "purified"], {"btl": "bottle"}
    )
    assert {row["word"] for row in read_csv_rows(terms / "words")} == {
        "bottle",
        "water",
    }


def test_barcode_report_applies_size_tolerance(spark, tmp_path, caplog):
    scan = {"file_name": "a.pdf", "page_num": 0, "qr_gtin": "042", "ean_gtin": "42"}
    scans = table(
        spark, "page_scans", [{**scan, "qr_width_mm": 15.625, "qr_height_mm": 15.8}]
    )
    write_barcode_report(spark, scans, str(tmp_path / "report"), tolerance_mm=0.1)
    (row,) = read_csv_rows(tmp_path / "report")
    assert [
        row[name] for name in ("page", "qr_width_mm", "qr_size_ok", "gtin_match")
    ] == ["1", "15.62", "❌", "✅"]
    assert "1 scanned pages fail" in caplog.text
