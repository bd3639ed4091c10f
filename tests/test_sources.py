"""Tests for readers and writers: lossless round trips, schema drift, corrupt files and existing outputs."""

import gzip
import io
from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from packlens.schemas import (
    BOM_LINES,
    COMPONENT,
    LINE_ORDER,
    SUBCATEGORY,
    UNIT_CODE,
    select_fields,
)
from packlens.sources import file_headers, inspection
from packlens.sources.checked_files import read_valid_files
from packlens.sources.csv_files import read_csv, read_mapping_sheet, write_csv
from packlens.sources.documents import read_documents, write_documents
from packlens.sources.parquet_files import (
    read_all_columns,
    read_deliveries,
    write_parquet,
    write_partitioned_by_source,
)
from packlens.sources.scratch import materialize, scratch_folder
from packlens.sources.versions import VersionedDataset
from tests.support import (
    assert_same_rows,
    read_files_recursively,
    create_df,
    get_executed_plan,
    settings,
)

EDGE_CASE_TEXTS = [
    " a ",
    "NA",
    "nan",
    'say "x", y',
    '"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "#",
    "é💊",
    "\t",
]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [
        (first, second)
        for first in [*EDGE_CASE_TEXTS, None]
        for second in [*EDGE_CASE_TEXTS, None]
    ]
    rows += [
        ("".join(characters),) * 2 for characters in product('a ",\\\n\r\0', repeat=3)
    ]
    write_csv(create_df(spark, "a string, b string", rows), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path)), rows)


@pytest.mark.parametrize("multiline", [True, False])
def test_unescaped_quotes_do_not_drop_rows(spark, tmp_path, multiline):
    rows = [
        (str(i), {50: 'PIPE 12" LONG', 940: 'TUBE 3" WIDE'}.get(i, "CAP"))
        for i in range(1000)
    ]
    (tmp_path / "a.csv").write_text(
        "".join(f"{number},{text}\n" for number, text in [("number", "text"), *rows])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        assert_same_rows(read_csv(spark, str(tmp_path), multiline), rows)


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_files_with_different_headers_are_unioned_by_name(
    spark, tmp_path, multiline
):
    for i in range(9):
        (tmp_path / f"a{i}.csv").write_text("group,category\nFilm,PKG\n")
    (tmp_path / "b [new] 100%.csv").write_text("\ufeff Category ,GROUP\r\nCHM,Oil\r\n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b'note,group\n"a, b",Wax\n'))
    (tmp_path / "header only.csv").write_text("category")
    (tmp_path / "empty.csv").touch()
    df = read_csv(spark, str(tmp_path), multiline)
    expected = [("Film", "PKG", None)] * 9 + [
        ("Oil", "CHM", None),
        ("Wax", None, "a, b"),
    ]
    assert_same_rows(df.select("group", "category", "note"), expected)
    assert get_executed_plan(df).count("FileScan") == 4


def test_read_mapping_sheet_reads_first_file_by_name_in_row_order(spark, tmp_path):
    header = "\ufeff Direct Mapping ,Mapped_File_Category,Mapped_File_Subcategory \r\n"
    (tmp_path / "b.csv").write_text(header + "ignored,X,Y\r\n")
    (tmp_path / "a [final].CSV").write_text(
        header + 'Film,PKG,\r\n"two\nlines",NA,OIL\r\n'
    )
    mapping_df = read_mapping_sheet(spark, str(tmp_path))
    assert_same_rows(
        mapping_df,
        [
            (0, "Film", None, None, "PKG", None),
            (1, "two\nlines", None, None, "NA", "OIL"),
        ],
    )


def test_read_mapping_sheet_raises_on_missing_file_or_label_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_mapping_sheet(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("direct_mapping,mapped_file_category\n")
    with pytest.raises(ValueError, match="mapped_file_subcategory"):
        read_mapping_sheet(spark, str(tmp_path))


def test_read_deliveries_matches_columns_by_name_and_adds_source_file_and_row(
    spark, tmp_path
):
    pq.write_table(
        pa.table({"EXTRA": [0, 0], COMPONENT.upper(): ["1", "2"]}),
        tmp_path / "a.parquet",
    )
    pq.write_table(
        pa.table({"ai_matching_reason_final_subcateg": ["manual"]}),
        tmp_path / "b c.parquet",
    )
    (tmp_path / "notes.txt").write_text("not a delivery")
    df = read_deliveries(
        spark,
        str(tmp_path),
        select_fields(BOM_LINES, *LINE_ORDER, COMPONENT, SUBCATEGORY.reason),
    )
    expected = [
        ("a.parquet", 0, "1", None),
        ("a.parquet", 1, "2", None),
        ("b c.parquet", 0, None, "manual"),
    ]
    assert_same_rows(df, expected)


def test_invalid_files_are_reported_and_not_modified(spark, tmp_path):
    pq.write_table(pa.table({COMPONENT: [7]}), tmp_path / "numbers [1] 100%.parquet")
    pq.write_table(pa.table({COMPONENT: pa.nulls(2)}), tmp_path / "nulls é.parquet")
    pq.write_table(pa.table({"other": ["x"]}), tmp_path / "narrow.parquet")
    # These two files are intentionally corrupt.
    (tmp_path / "cut.parquet").write_bytes(
        (tmp_path / "narrow.parquet").read_bytes()[:100]
    )
    (tmp_path / "empty.parquet").touch()
    files_before = read_files_recursively(tmp_path)
    valid_df, report_df = read_valid_files(
        spark, str(tmp_path), select_fields(BOM_LINES, COMPONENT), [COMPONENT]
    )
    assert_same_rows(valid_df, [("7",), (None,), (None,)])
    assert_same_rows(
        report_df.select("file_name", "status", "missing_columns", "rows_loaded"),
        [
            ("numbers [1] 100%.parquet", "ok", None, 1),
            ("nulls é.parquet", "ok", None, 2),
            ("narrow.parquet", "missing_columns", COMPONENT, 0),
            ("cut.parquet", "unreadable", None, 0),
            ("empty.parquet", "unreadable", None, 0),
        ],
    )
    assert read_files_recursively(tmp_path) == files_before


def test_file_with_valid_footer_is_skipped_only_if_selected_column_has_corrupt_pages(
    spark, tmp_path
):
    delivery = pa.table(
        {name: [str(i) for i in range(300)] for name in (COMPONENT, "other")}
    )
    for column_index, name in enumerate(["needed.parquet", "unneeded.parquet"]):
        pq.write_table(delivery, tmp_path / name, row_group_size=100)
        # Intentionally corrupt one column chunk in the last row group.
        with open(tmp_path / name, "r+b") as file:
            file.seek(
                pq.read_metadata(tmp_path / name)
                .row_group(2)
                .column(column_index)
                .dictionary_page_offset
            )
            file.write(b"\xff" * 64)
    valid_df, report_df = read_valid_files(
        spark, str(tmp_path), select_fields(BOM_LINES, COMPONENT)
    )
    assert len(valid_df.collect()) == 300
    expected = [("needed.parquet", "unreadable", 0), ("unneeded.parquet", "ok", 300)]
    assert_same_rows(report_df.select("file_name", "status", "rows_loaded"), expected)


def test_storage_error_is_not_treated_as_file_corruption(monkeypatch):
    class TimeoutStream(io.BytesIO):
        def read(self, size=-1):
            raise OSError("timed out on purpose")

    fake_filesystem = SimpleNamespace(
        open_input_file=lambda path: TimeoutStream(bytes(100))
    )
    monkeypatch.setattr(
        file_headers, "open_location", lambda uri: (fake_filesystem, uri)
    )
    with pytest.raises(file_headers.StorageError, match="timed out"):
        file_headers._look_into(
            "made-up.parquet",
            lambda stream: inspection._validate_footer(stream, None, []),
        )


def test_readers_handle_type_drift_and_duplicate_file_names(spark, tmp_path):
    units_by_month = {
        "jan": pa.array(["KG"]),
        "feb": pa.nulls(1),
        "mar é": pa.nulls(1, pa.float64()),
    }
    for month, values in units_by_month.items():
        (tmp_path / month).mkdir()
        pq.write_table(
            pa.table({UNIT_CODE: values}), tmp_path / month / "part-0.parquet"
        )
    expected = [
        (f"{month}/part-0.parquet", 0, values[0].as_py())
        for month, values in units_by_month.items()
    ]
    assert_same_rows(
        read_deliveries(
            spark, str(tmp_path), select_fields(BOM_LINES, *LINE_ORDER, UNIT_CODE)
        ),
        expected,
    )
    assert_same_rows(read_all_columns(spark, str(tmp_path)), expected)


def test_nanosecond_timestamps_are_rounded_on_read(spark, tmp_path):
    pq.write_table(
        pa.table({"created_dttm": pa.array([2500], pa.timestamp("ns"))}),
        tmp_path / "nanos.parquet",
    )
    pq.write_table(
        pa.table({"created_dttm": pa.array([5], pa.timestamp("us"))}),
        tmp_path / "micros.parquet",
    )
    df = read_valid_files(
        spark, str(tmp_path), select_fields(BOM_LINES, "created_dttm")
    ).required_rows()
    assert_same_rows(
        df, [(datetime(1970, 1, 1, microsecond=micros),) for micros in (2, 5)]
    )


@pytest.mark.parametrize("reader", [read_deliveries, read_valid_files])
def test_readers_raise_on_directory_without_parquet_files(spark, tmp_path, reader):
    (tmp_path / "notes.txt").write_text("not a delivery")
    with pytest.raises(FileNotFoundError):
        reader(spark, str(tmp_path), BOM_LINES)


def test_overwrite_archives_previous_output(spark, tmp_path):
    write_parquet(spark.range(3), str(tmp_path / "table"))
    assert_same_rows(write_parquet(spark.range(5, 6), str(tmp_path / "table")), [(5,)])
    (archived_dir,) = (tmp_path / "_replaced").iterdir()
    assert pq.read_table(archived_dir).num_rows == 3
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_replaced", "table"]


def test_writes_one_partition_per_source_for_any_file_name(spark, tmp_path):
    file_names = [
        "a.parquet",
        "é/a",
        "è/a",
        "x" * 300,
        "",
        "__HIVE_DEFAULT_PARTITION__",
        "a._COPYING_",
    ]
    df = create_df(spark, "src_file string", [(name,) for name in file_names]).coalesce(
        1
    )
    assert_same_rows(write_partitioned_by_source(df, str(tmp_path / "output")), df)
    assert len(list(tmp_path.glob("output/source=*"))) == len(file_names)
    assert (tmp_path / "output" / "source=a.parquet").is_dir()


def test_write_parquet_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("precious")
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(1), str(tmp_path))
    assert read_files_recursively(tmp_path) == {"thesis.txt": b"precious"}


def test_version_that_fails_validation_is_not_published(spark, tmp_path):
    def fail_validation(_):
        raise RuntimeError("wrong rows")

    dataset = VersionedDataset(spark, str(tmp_path))
    assert dataset.read_all() is None
    dataset.publish(spark.range(1))
    with pytest.raises(RuntimeError, match="wrong rows"):
        dataset.publish(spark.range(2), fail_validation)
    assert dataset.latest() == 1
    dataset.publish(spark.range(3))
    assert dataset.versions() == [1, 3]
    assert (
        dataset.read(1).count(),
        dataset.read().count(),
        dataset.read_all().count(),
    ) == (1, 3, 4)
    with pytest.raises(FileNotFoundError):
        dataset.read(2)


def test_documents_round_trip_with_edge_case_ids(spark, tmp_path):
    ids = ["1", "a b+c", "../up", "_hidden", ".dot", "é%41", "a*[b]", "c:d", ""]
    ids += ["инструкция_" * 6, "说明" * 900, "x" * 221]
    rows = [
        (doc_id, f"\ufeff{text}")
        for doc_id, text in zip(ids, reversed(EDGE_CASE_TEXTS))
    ]
    output_dir = str(tmp_path / "some documents")
    assert write_documents(
        create_df(spark, "doc_id string, text string", rows),
        output_dir,
        ".txt",
        F.col("text"),
    ) == len(ids)
    assert_same_rows(read_documents(spark, output_dir, ".txt", "text"), rows)
    assert (tmp_path / "some documents" / f"{'инструкция_' * 6}.txt").is_file()


def test_write_documents_replaces_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "documents")
    for rows in ([("a", "old"), ("b", "old")], [("b", "new")]):
        write_documents(
            create_df(spark, "doc_id string, text string", rows),
            output_dir,
            ".txt",
            F.col("text"),
        )
    assert_same_rows(read_documents(spark, output_dir, ".txt", "text"), [("b", "new")])


def test_intermediate_results_use_shared_checkpoint_directory(spark):
    scratch_dir = scratch_folder(spark, "test")
    materialized_df = materialize(spark.range(3))
    assert scratch_dir.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in scratch_dir
    assert b"ReliableCheckpointRDD" in materialized_df.rdd.toDebugString()
