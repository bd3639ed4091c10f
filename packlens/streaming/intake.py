"""Ingest incoming Parquet files with any schema, recording corrupt files instead of failing the stream.

Spark's Parquet source enforces one schema and fails permanently on the first incompatible file. This module streams
only file metadata instead, and each micro-batch validates its files and reads them grouped by schema.

Spark's file source reports each path only once. Each batch therefore also retries rejected files that have since
changed, such as one that was read mid-upload, and a second source can trigger a batch when no new files arrive.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from packlens.operators.rows import conform_columns, last_per_key, union_all
from packlens.sources import filesystem
from packlens.sources.checked_files import FileValidator
from packlens.sources.file_headers import (
    uri_to_spark_path,
    select_file_metadata,
    plain_uri,
)
from packlens.sources.filesystem import join
from packlens.sources.inspection import OK, UNREADABLE, Verdict
from packlens.sources.parquet_files import FILE_OPTIONS, write_parquet
from packlens.sources.versions import NO_SUCCESS_MARKER_OPTIONS, VersionedDataset
from packlens.streaming.batch_table import COMPACTION_INTERVAL, BatchTable

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)
_FILE_METADATA_SCHEMA = "uri string, size long, modified timestamp_ltz"
# Up to this many rejected files are looked up individually. Above that, the whole input path is listed.
_SMALL_REJECT_COUNT = 256


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a query checkpointed in ``<output_dir>/checkpoint``. Without an interval, use ``availableNow``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").foreachBatch(batch_fn)
    return (
        writer.option("checkpointLocation", join(output_dir, "checkpoint"))
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class FileIngestion:
    """Appends rows from files that pass ``check`` to a table in ``folder``, and records the rest in ``rejects``.

    ``reduce`` is applied to each micro-batch before it is written. An accepted file is ingested once, and later
    changes to it are ignored. A rejected file is revalidated when its size or modification time changes, and is
    treated as arriving in that later batch. Input files are never modified.

    Each batch is staged in ``<folder>/attempts`` and moved into place once complete. It is never rewritten
    afterwards, so a downstream stream reading the table sees every row exactly once.
    """

    check: FileValidator
    folder: str
    rejects: str
    batch_bytes: int
    reduce: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = COMPACTION_INTERVAL

    @property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.check.spark, self.folder, compact_every=self.compact_every
        )

    @property
    def _verdicts(self) -> VersionedDataset:
        return VersionedDataset(self.check.spark, self.rejects)

    @property
    def _requests(self) -> str:
        return join(self.folder, "requests")

    @cached_property
    def _no_rows(self) -> DataFrame:
        return self._reduced(
            conform_columns(self.check.spark.range(0), self.check.schema)
        )

    def _reduced(self, df: DataFrame) -> DataFrame:
        return self.reduce(df) if self.reduce else df

    def _reader(self) -> DataStreamReader:
        # Ingest new files regardless of how old their modification time is.
        limits = {"maxFileAge": "36500d", "maxBytesPerTrigger": self.batch_bytes}
        return self.check.spark.readStream.options(**FILE_OPTIONS, **limits)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream. Without an interval such as ``1 minute``, it stops once it has caught up."""
        input_path = self.check.root
        # Spark treats a plain path as a directory, but a glob pattern can also match a single file.
        pattern = (
            f"{input_path[:-1]}[t]" if input_path.endswith(".parquet") else input_path
        )
        files_df = select_file_metadata(
            self._reader().load(pattern, "binaryFile", _BINARY_FILE_SCHEMA)
        )
        filesystem.make_folder(self.check.spark, self._requests)
        retry_requests_df = self.check.spark.readStream.text(self._requests).select(
            F.lit(None).cast("string").alias("uri")
        )
        self.retry()
        return start_foreach_batch(
            union_all(files_df, retry_requests_df),
            self._take,
            self.folder,
            trigger_interval,
        )

    def retry(self) -> int:
        """Trigger a batch if any rejected files have changed, and return their count. Called on every start."""
        num_changed = self._changed_rejects().count() if self._verdicts.exists() else 0
        if num_changed:
            filesystem.write_text(
                self.check.spark, join(self._requests, uuid.uuid4().hex), ""
            )
        return num_changed

    def run(self, trigger_interval: str | None = None) -> DataFrame:
        """Start the stream, wait for it to terminate, and return the table."""
        self.start(trigger_interval).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the rows ingested so far."""
        df = self._table.read()
        return self._no_rows if df is None else df

    def follow(self, numbered: str | None = None) -> DataFrame:
        """Stream all past and future ingested rows. ``numbered`` optionally names a column for the batch ID."""
        filesystem.make_folder(self.check.spark, self._table.batches.root)
        stream_df = (
            self._reader()
            .schema(self._no_rows.schema)
            .parquet(self._table.batches.root)
        )
        batch_id_col = F.regexp_extract(
            "_metadata.file_path", r"=(\d+)/[^/]*\z", 1
        ).cast("long")
        return stream_df.withColumn(numbered, batch_id_col) if numbered else stream_df

    def rejected(self) -> DataFrame:
        """Return one row per currently rejected file, with its ``status``, ``reason`` and ``batch``."""
        history_df = self.history()
        latest_df = last_per_key(
            history_df, ["uri"], ["batch"], history_df.drop("uri").columns
        )
        return latest_df.filter(F.col("status") != OK).select(*history_df.columns)

    def history(self) -> DataFrame:
        """Return all validation results for files ever rejected, with ``size`` and ``modified`` as of each check."""
        history_df = self._verdicts.read_all()
        return (
            self._listed(
                [], self.check.spark.createDataFrame([], _FILE_METADATA_SCHEMA), 0
            )
            if history_df is None
            else history_df
        )

    def _listed(
        self, verdicts: Sequence[Verdict], metadata_df: DataFrame, batch_id: int
    ) -> DataFrame:
        report_df = self.check.report(verdicts).drop("rows_loaded", "was_checked")
        batch_id_col = F.lit(batch_id).cast("long").alias("batch")
        return report_df.join(metadata_df, "uri", "left").select(
            *report_df.columns, batch_id_col, "size", "modified"
        )

    def _listing(self, paths: list[str]) -> DataFrame:
        reader = self.check.spark.read.format("binaryFile").options(
            **FILE_OPTIONS, ignoreMissingFiles=True
        )
        return select_file_metadata(reader.load(paths))

    def _states_of(self, files_df: DataFrame) -> DataFrame:
        """Return current metadata for the given files and possibly others, omitting empty or missing files."""
        uris = [uri for (uri,) in files_df.select("uri").take(_SMALL_REJECT_COUNT + 1)]
        if len(uris) <= _SMALL_REJECT_COUNT:
            paths = [
                uri_to_spark_path(uri)
                for uri in uris
                if filesystem.exists(self.check.spark, unquote(uri))
            ]
            try:
                return self._listing(paths)
            except AnalysisException as exc:
                # A file was deleted after the existence check. Only a directory listing tolerates that race.
                if exc.getCondition() != "PATH_NOT_FOUND":
                    raise
        return self._listing([self.check.root])

    def _changed_rejects(self) -> DataFrame:
        """Return current metadata for rejected files that changed since validation, omitting empty or missing files."""
        metadata_col = F.struct("size", "modified")
        rejected_df = self.rejected().select("uri", metadata_col.alias("judged"))
        return (
            self._states_of(rejected_df)
            .join(rejected_df, "uri")
            .filter(metadata_col != F.col("judged"))
            .drop("judged")
        )

    def _announced(self, batch_id: int) -> set[str]:
        """Read a micro-batch's file URIs from the checkpoint, the only record of empty files, which yield no rows."""
        spark = self.check.spark
        checkpoint_dir = join(self.folder, "checkpoint")

        def read_log_offset(target_batch_id: int) -> int:
            *_, file_source_offset, _ = filesystem.read_text(
                spark, join(checkpoint_dir, "offsets", str(target_batch_id))
            ).splitlines()
            return json.loads(file_source_offset)["logOffset"]

        uris = set()
        for log_offset in range(
            read_log_offset(batch_id - 1) + 1 if batch_id else 0,
            read_log_offset(batch_id) + 1,
        ):
            log_path = join(checkpoint_dir, "sources", "0", str(log_offset))
            lines = filesystem.read_text(
                spark,
                (
                    log_path
                    if filesystem.exists(spark, log_path)
                    else f"{log_path}.compact"
                ),
            ).split("\n")
            uris |= {
                plain_uri(entry["path"])
                for entry in map(json.loads, lines[1:])
                if entry["batchId"] == log_offset
            }
        return uris

    def _attempt(
        self, files_df: DataFrame, batch_id: int, attempts: VersionedDataset
    ) -> None:
        """Stage the batch's rows and rejects as one committed attempt. Failed writes are not cleaned up."""

        def write_attempt(df: DataFrame) -> str:
            attempt_dir = attempts.next_path()
            filesystem.make_folder(df.sparkSession, attempt_dir)
            df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
                join(attempt_dir, "rows"), compression="snappy"
            )
            return attempt_dir

        # Capture file metadata before validation, so a file that changes in the meantime is retried.
        new_files = files_df.dropna().toArrow()
        changed_files = (
            self._changed_rejects().toArrow()
            if self._verdicts.exists()
            else new_files.slice(0, 0)
        )
        file_metadata = pa.concat_tables(
            [new_files, changed_files.cast(new_files.schema)]
        )
        uris = set(file_metadata["uri"].to_pylist())
        retried_uris = set(changed_files["uri"].to_pylist())
        # The micro-batch has its own session, so this setting does not affect the caller's session.
        validator = replace(self.check, spark=files_df.sparkSession)
        validator.spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        attempt_dir, verdicts = validator.judge_while_reading(
            sorted(uris), lambda df: write_attempt(self._reduced(df))
        )
        attempt_dir = attempt_dir or write_attempt(self._no_rows)
        verdicts += [
            Verdict(uri, UNREADABLE, reason="It is empty or gone")
            for uri in self._announced(batch_id) - uris
        ]
        if verdicts_to_report := [
            verdict
            for verdict in verdicts
            if verdict.status != OK or verdict.uri in retried_uris
        ]:
            report_df = self._listed(
                verdicts_to_report,
                self.check.spark.createDataFrame(file_metadata, _FILE_METADATA_SCHEMA),
                batch_id,
            )
            report_df.coalesce(1).write.parquet(join(attempt_dir, "rejects"))
        filesystem.write_success_marker(validator.spark, attempt_dir)

    def _take(self, files_df: DataFrame, batch_id: int) -> None:
        spark = self.check.spark
        attempts = VersionedDataset(spark, join(self.folder, "attempts", str(batch_id)))
        if not attempts.exists():
            self._attempt(files_df, batch_id, attempts)
        rows_dir, rejects_dir = (
            join(attempts.path(), name) for name in ("rows", "rejects")
        )
        if filesystem.exists(spark, rejects_dir):
            write_parquet(
                spark.read.parquet(rejects_dir), self._verdicts.folder(batch_id)
            )
        filesystem.move_files(spark, rows_dir, self._table.batches.folder(batch_id))
        filesystem.write_success_marker(spark, self._table.batches.folder(batch_id))
        self._table.bundle(batch_id)
