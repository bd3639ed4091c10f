"""Stream writers that maintain an output table downstream of file ingestion."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from packlens.sources.scratch import materialize
from packlens.streaming.batch_table import COMPACTION_INTERVAL, BatchTable
from packlens.streaming.intake import FileIngestion, start_foreach_batch

_POLL_INTERVAL_SECONDS = 1


class RunningStream(NamedTuple):
    """The file ingestion query and the downstream query that updates the table."""

    intake: StreamingQuery
    updates: StreamingQuery

    def wait(self) -> None:
        """Block until the stream terminates. If either query fails, stop the other and raise the exception."""
        try:
            while not self.updates.awaitTermination(_POLL_INTERVAL_SECONDS):
                if exc := self.intake.exception():
                    raise exc
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self:
            query.stop()


@dataclass(frozen=True)
class DownstreamWriter(ABC):
    """Writes the micro-batches of ``updates``, a stream downstream of ``intake``, checkpointing under ``folder``."""

    intake: FileIngestion
    updates: DataFrame
    folder: str

    def start(self, trigger_interval: str | None = None) -> RunningStream:
        """Start or resume the stream.

        Without an interval such as ``1 minute``, it ingests all pending files first, then processes them and stops.
        """
        ingestion_query = self.intake.start(trigger_interval)
        try:
            if not trigger_interval:
                ingestion_query.awaitTermination()
            return RunningStream(
                ingestion_query,
                start_foreach_batch(
                    self.updates, self._store, self.folder, trigger_interval
                ),
            )
        except BaseException:
            ingestion_query.stop()
            raise

    def run(self, trigger_interval: str | None = None) -> DataFrame:
        """Start the stream, wait for it to terminate, and return the table."""
        self.start(trigger_interval).wait()
        return self.read()

    def rejected(self) -> DataFrame:
        """Return the rejected input files, each with its rejection reason."""
        return self.intake.rejected()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the rows written so far."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, because an interrupted batch is replayed on restart."""


@dataclass(frozen=True)
class TableStreamWriter(DownstreamWriter):
    """Writes ``updates``, a stream downstream of ``intake``, to a ``BatchTable`` in ``folder``.

    ``enrich`` is an optional batch transformation applied to each micro-batch.
    """

    key: Sequence[str] = ()
    enrich: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = COMPACTION_INTERVAL

    @property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.updates.sparkSession, self.folder, self.key, self.compact_every
        )

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        if (df := self._table.read()) is not None:
            return df
        empty_df = self.updates.sparkSession.createDataFrame([], self.updates.schema)
        return self.enrich(empty_df) if self.enrich else empty_df

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(
            self.enrich(materialize(batch_df)) if self.enrich else batch_df, batch_id
        )
