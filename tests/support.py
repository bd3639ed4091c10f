"""Helpers for building small tables and comparing results."""

import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from packlens.schemas import LABEL_COLUMNS, TABLES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_row_numbers(column: str, rows: Iterable[dict]) -> list[dict]:
    """Return the rows with a zero-based row number in the given column."""
    return [{column: row_number, **row} for row_number, row in enumerate(rows)]


def labels(*values) -> dict:
    """Map values to a BOM line's label columns: category, confidence and reason, then the same for the subcategory."""
    return dict(zip(LABEL_COLUMNS, values))


def read_files_recursively(directory: Path) -> dict[str, bytes]:
    """Return the contents of all files under a directory, keyed by relative path, excluding Hadoop checksum files."""
    paths = (
        path
        for path in directory.rglob("*")
        if path.is_file() and path.suffix != ".crc"
    )
    return {path.relative_to(directory).as_posix(): path.read_bytes() for path in paths}


def corrupt_parquet_page(path: Path, column: str) -> None:
    """Deliberately overwrite the start of a column's last chunk in a Parquet file, leaving the footer intact."""
    metadata = pq.read_metadata(path)
    chunk = metadata.row_group(metadata.num_row_groups - 1).column(
        metadata.schema.names.index(column)
    )
    with open(path, "r+b") as file:
        file.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
        file.write(b"\xff" * 16)


def write_tables(directory: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are written empty."""
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def read_records(directory: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(directory, f"{name}.parquet")).to_pylist()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession):
    """Capture the physical plans of all queries run in the block, including materialized intermediate steps.

    The yielded list is populated only after the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_execution_count() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsCount()

    initial_count = get_execution_count()
    yield plans
    executions = status_store.executionsList(
        initial_count, get_execution_count() - initial_count
    )
    plans += [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]


def count_column_scans(plans: Iterable[str], column: str) -> int:
    """Count the executed plans that read the given column from Parquet files."""
    return sum(bool(re.search(rf"ReadSchema: \S*\b{column}:", plan)) for plan in plans)


class Collected(NamedTuple):
    """The column types, physical plan and collected rows of a query result."""

    dtypes: list[tuple[str, str]]
    plan: str
    rows: list[Row]

    @classmethod
    def of(cls, df: DataFrame) -> "Collected":
        return cls(df.dtypes, get_executed_plan(df), df.collect())


def run_selected_queries(
    request: pytest.FixtureRequest, query: Callable[[str], DataFrame]
) -> Callable[[str], Collected]:
    """Run the query concurrently for each ``name`` parameter of the selected tests that use the calling fixture.

    Concurrency helps because small queries mostly use a single core. A failed query raises only in its own test.
    """
    dependent_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in dependent_tests)
    with ThreadPoolExecutor(6) as executor:
        futures = {
            name: executor.submit(lambda name: Collected.of(query(name)), name)
            for name in names
        }
    return lambda name: futures[name].result()


def _normalize_value(value):
    if isinstance(value, float):
        return "not a number" if math.isnan(value) else float(f"{value:.12g}")
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to 12 significant digits."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected, like {extra[:3]}; {len(missing)} missing, like {missing[:3]}"
        )


_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
}


def run_sql(directory: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{directory}/{name}.parquet'"
            )
        return connection.sql(statement).fetchall()


def assert_matches_sql(
    result: DataFrame | Collected, directory: str, statement: str
) -> None:
    """Assert that column names, types and rows match the result of running the SQL in DuckDB on the same tables."""
    actual = Collected.of(result) if isinstance(result, DataFrame) else result
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype, *_ in run_sql(directory, f"DESCRIBE {statement}")
    ]
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_same_rows(actual.rows, run_sql(directory, statement))
