"""Reads valid Parquet files as one table, and reports corrupt files instead of failing on them.

Footer validation is cheap and detects most corruption. Page validation is expensive, so a job that already reads the
pages validates them implicitly, and per-file checks run only if it fails. Results can be cached for later runs.
"""

import hashlib
import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from packlens.operators.rows import can_conform, conform_columns, union_all
from packlens.sources.file_headers import (
    StorageErrorStream,
    uri_to_spark_path,
    describe_files,
    plain_uri,
)
from packlens.sources.inspection import (
    OK,
    VALIDATION_RESULT_FIELDS,
    Verdict,
    inspect_footers,
)
from packlens.sources.key_store import KeyStore
from packlens.sources.parquet_files import (
    FILE_OPTIONS,
    conform_scan,
    relative_file_path,
    build_read_schema,
)
from packlens.sources.versions import VersionedDataset

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_VERDICTS = f"uri string, {VALIDATION_RESULT_FIELDS}"
_FETCHED_BYTES_AT_ONCE = 8 << 20
_JOB_FAILURES = (Py4JJavaError, PySparkException)


def _table(spark: SparkSession, records: Iterable[dict], fields: str) -> DataFrame:
    schema = StructType.fromDDL(fields)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def _parse_file_schema(layout: str) -> StructType:
    return StructType.fromDDL(layout) if layout else StructType()


def _count_stream_bytes(stream: StorageErrorStream) -> dict:
    return {
        "bytes": sum(map(len, iter(lambda: stream.read(_FETCHED_BYTES_AT_ONCE), b"")))
    }


@dataclass(frozen=True)
class FileValidator:
    """Validates that the files under ``root`` have the ``required`` columns and can be read as ``schema``.

    A file is unreadable if its footer or a page of a declared column is corrupt, or if a value cannot be cast
    to the declared type. An all-null column may have any type.
    """

    spark: SparkSession
    root: str
    schema: StructType
    required: Sequence[str] = ()

    def _scans(
        self, files: Iterable[Verdict], is_tolerant: bool = False
    ) -> Iterator[DataFrame]:
        """Yield one scan per distinct file schema, so that column types can differ between files."""
        paths_by_layout = defaultdict(list)
        for file in files:
            paths_by_layout[file.layout].append(uri_to_spark_path(file.uri))
        options = {
            "ignoreCorruptFiles": is_tolerant,
            "parquet.page.verify-checksum.enabled": True,
        }
        for layout in sorted(paths_by_layout):
            yield self.spark.read.options(**options).schema(
                _parse_file_schema(layout)
            ).parquet(*paths_by_layout[layout])

    def _obstacle(self, layout: str) -> str | None:
        """Return the error message if the file schema cannot be cast to the declared schema, otherwise None."""
        try:
            conform_columns(
                conform_columns(self.spark.range(0), _parse_file_schema(layout)),
                self.schema,
            )
        except AnalysisException as exc:
            return str(exc).partition("\n")[0]
        return None

    def _judge_footers(self, uris: Sequence[str]) -> list[Verdict]:
        files = inspect_footers(
            self.spark, uris, build_read_schema(self.schema), self.required
        )
        schema_errors = {
            layout: self._obstacle(layout)
            for layout in {file.layout for file in files}
            if layout
        }
        return [
            (
                file.rejected(reason)
                if (reason := schema_errors.get(file.layout))
                else file
            )
            for file in files
        ]

    def _falling_short(self, files: list[Verdict]) -> list[Verdict]:
        """Return files with fewer valid rows than their footer row count. Large files are split across tasks."""

        def validate_rows(scan: DataFrame) -> DataFrame:
            # Hash all columns so that column pruning cannot skip decoding any of them.
            valid = can_conform(scan, build_read_schema(self.schema))
            checksum = F.hash(F.lit(0), *scan.columns)
            return scan.select(
                F.col("_metadata.file_path").alias("uri"),
                valid.alias("usable"),
                checksum.alias("sum"),
            )

        if not files:
            return []
        decoded = union_all(*map(validate_rows, self._scans(files, is_tolerant=True)))
        try:
            counts = (
                decoded.groupBy("uri").agg(F.count_if("usable"), F.max("sum")).collect()
            )
        except _JOB_FAILURES:
            # Some corruption (e.g. a bad dictionary index) fails even with ignoreCorruptFiles. Bisect to isolate it.
            mid = len(files) // 2
            return (
                self._falling_short(files[:mid]) + self._falling_short(files[mid:])
                if mid
                else files
            )
        valid_counts = {plain_uri(uri): count for uri, count, _ in counts}
        return [file for file in files if valid_counts.get(file.uri, 0) != file.rows]

    def _judge_pages(self, files: list[Verdict]) -> list[Verdict]:
        """Validate the data pages of each file.

        ``ignoreCorruptFiles`` also suppresses storage errors, so a file is rejected only if it can be fetched
        in full and then fails a second scan.
        """
        suspects = self._falling_short(
            [file for file in files if file.layout is not None]
        )
        sizes = dict(
            describe_files(
                self.spark,
                [file.uri for file in suspects],
                _count_stream_bytes,
                "bytes long",
            )
        )
        reasons = {
            file.uri: f"Its {sizes[file.uri]['bytes']} bytes hold a damaged page or a value of the wrong kind"
            for file in self._falling_short(suspects)
        }
        return [
            file.rejected(reasons[file.uri]) if file.uri in reasons else file
            for file in files
        ]

    def rows(self, files: Iterable[Verdict]) -> DataFrame | None:
        """Return the rows of the valid files, or None if no file is valid."""
        scans = self._scans(file for file in files if file.status == OK)
        conformed = [conform_scan(scan, self.root, self.schema) for scan in scans]
        return union_all(*conformed) if conformed else None

    def judge(self, uris: Sequence[str]) -> list[Verdict]:
        """Validate the footer and data pages of each file."""
        return self._judge_pages(self._judge_footers(uris))

    def judge_while_reading(
        self,
        uris: Sequence[str],
        read: Callable[[DataFrame], Result],
        cached: Sequence[Verdict] = (),
    ) -> tuple[Result | None, list[Verdict]]:
        """Like ``judge``, but also return the result of ``read`` on all valid files, including those in ``cached``.

        ``read`` must consume all columns before it returns. If no page is corrupt, it is the only pass over the data.
        Otherwise it is retried without the corrupt files. Failures not caused by a corrupt file are re-raised.
        """

        def read_files(files: list[Verdict]) -> Result | None:
            df = self.rows([*cached, *files])
            return None if df is None else read(df)

        footer_results = self._judge_footers(uris)
        candidates = [file for file in footer_results if file.status == OK]
        rejected = self._judge_pages(
            [file for file in footer_results if file.status != OK]
        )
        try:
            return read_files(candidates), candidates + rejected
        except _JOB_FAILURES:
            if (page_results := self._judge_pages(candidates)) == candidates:
                raise
        return read_files(page_results), page_results + rejected

    def report(
        self, validated: Sequence[Verdict], cached: Sequence[Verdict] = ()
    ) -> DataFrame:
        """Return one row per file and log the rejected files. ``was_checked`` marks files validated in this run."""
        files = [*validated, *cached]
        for file in files:
            if file.status != OK:
                log.warning(
                    "Skipping %s: %s %s",
                    file.uri,
                    file.status,
                    file.missing_columns or f"({file.reason})",
                )
        file_name = relative_file_path(self.spark, self.root, "uri").alias("file_name")
        rows_loaded = (
            F.when(F.col("status") == OK, F.col("rows"))
            .otherwise(0)
            .alias("rows_loaded")
        )
        records = (
            {**file._asdict(), "was_checked": index < len(validated)}
            for index, file in enumerate(files)
        )
        results = _table(self.spark, records, f"{_VERDICTS}, was_checked boolean")
        return results.select(
            file_name,
            "uri",
            "status",
            "missing_columns",
            rows_loaded,
            "reason",
            "was_checked",
        )


class _ValidationCache:
    """Validation results from earlier runs, keyed by file path, size, modification time and validation rules."""

    def __init__(self, validator: FileValidator, listing: DataFrame, cache_dir: str):
        self._store = KeyStore(validator.spark, cache_dir, "stamp")
        file_rows = listing.select(
            "_metadata.file_path", "length", F.unix_micros("modificationTime")
        ).toLocalIterator()
        # Spark returns no row for an empty file.
        stats_by_uri = {plain_uri(uri): stats for uri, *stats in file_rows}
        rules = [validator.schema.simpleString(), sorted(validator.required)]
        self._stamps = {
            uri: hashlib.sha256(
                json.dumps([uri, stats_by_uri.get(uri), rules]).encode()
            ).hexdigest()
            for uri in map(plain_uri, listing.inputFiles())
        }

    def recall(self) -> list[Verdict]:
        if not self._store.exists():
            return []
        cache_keys = _table(
            self._store.spark,
            ({"stamp": key} for key in self._stamps.values()),
            "stamp string",
        )
        return [
            Verdict(*row)
            for row in self._store.find(cache_keys)
            .select(*Verdict._fields)
            .toLocalIterator()
        ]

    def remember(self, files: Sequence[Verdict]) -> None:
        entries = (
            {"stamp": self._stamps[file.uri], **file._asdict()} for file in files
        )
        self._store.add(
            _table(self._store.spark, entries, f"stamp string, {_VERDICTS}")
        )


class FileValidationResult(NamedTuple):
    """The rows of the valid files, or None if no file is valid, and a report with one row per file."""

    rows: DataFrame | None
    report: DataFrame

    def required_rows(self) -> DataFrame:
        """Return the rows, or raise ``FileNotFoundError`` if no file is valid."""
        if self.rows is None:
            raise FileNotFoundError(
                "None of the Parquet files is valid; the log says why"
            )
        return self.rows


def read_valid_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] = (),
    verdicts: str | None = None,
    through: Callable[[DataFrame], DataFrame] | None = None,
) -> FileValidationResult:
    """Like ``read_deliveries``, but skip and report the files that ``FileValidator`` rejects.

    ``verdicts`` is a cache directory for validation results, so that an unchanged file is validated only once.
    ``through`` is a job's first step, which must read all columns and materialize its result. That result is
    returned instead of the rows, and a separate page validation pass is needed only if the step fails.
    """
    validator = FileValidator(spark, path, schema, required)
    listing = spark.read.format("binaryFile").options(**FILE_OPTIONS).load(path)
    if not (uris := set(map(plain_uri, listing.inputFiles()))):
        raise FileNotFoundError(f"No Parquet file in {path}")
    cache = verdicts and _ValidationCache(validator, listing, verdicts)
    cached = cache.recall() if cache else []
    uncached_uris = sorted(uris - {file.uri for file in cached})
    if through:
        df, validated = validator.judge_while_reading(uncached_uris, through, cached)
    else:
        validated = validator.judge(uncached_uris)
        df = validator.rows(cached + validated)
    if cache:
        cache.remember(validated)
    return FileValidationResult(df, validator.report(validated, cached))


def run_on_valid_files(
    validator: FileValidator, rejects: str, first_step: Callable[[DataFrame], Result]
) -> Result:
    """Run a recurring job's ``first_step`` on the valid files, or on an empty DataFrame if there are none.

    The step must read all columns and have no side effects, because it is retried if it hits a corrupt page. Rejected
    files and their reasons are published as a new version of ``rejects``, which is empty if all files are valid.
    """
    spark = validator.spark
    uris = (
        spark.read.format("binaryFile")
        .options(**FILE_OPTIONS)
        .load(validator.root)
        .inputFiles()
    )
    result, files = validator.judge_while_reading(
        sorted(map(plain_uri, uris)), first_step
    )
    report = validator.report([file for file in files if file.status != OK]).drop(
        "rows_loaded", "was_checked"
    )
    VersionedDataset(spark, rejects).publish(report.coalesce(1))
    return (
        first_step(conform_columns(spark.range(0), validator.schema))
        if result is None
        else result
    )
