"""A table that is written one micro-batch at a time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.operators.rows import last_per_key
from packlens.sources.filesystem import is_complete
from packlens.sources.parquet_files import write_parquet
from packlens.sources.versions import VersionedDataset

COMPACTION_INTERVAL = 32


@dataclass(frozen=True)
class BatchTable:
    """Stores micro-batch N as version N of ``<folder>/table``.

    With a ``key``, versions are upserts: each batch writes only its changed keys, and a full snapshot is written
    every ``compact_every`` batches, so readers never merge more than that many versions.
    Without a key, the table is append-only and uses tiered compaction: every ``compact_every`` batches are compacted
    into a bundle in ``<folder>/bundles``, that many bundles into a larger one, and so on. The number of folders to
    read therefore grows logarithmically with the number of batches.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str] = ()
    compact_every: int = COMPACTION_INTERVAL

    @property
    def batches(self) -> VersionedDataset:
        return VersionedDataset.named(self.spark, self.folder, "table")

    @property
    def _bundles(self) -> VersionedDataset:
        return VersionedDataset.named(self.spark, self.folder, "bundles")

    def read(self) -> DataFrame | None:
        """Return the table as of the last committed batch, or None if there is none."""
        if (latest_batch_id := self.batches.latest()) is None:
            return None
        return (
            self._merged(self._upserts(latest_batch_id))
            if self.key
            else self._appended(0, latest_batch_id)
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently: a batch replayed after a restart overwrites its previous attempt."""
        if self.key and batch_id > 0 and batch_id % self.compact_every == 0:
            batch_df = self._merged(
                batch_df.withColumn("version", F.lit(batch_id)).unionByName(
                    self._upserts(batch_id - 1)
                )
            )
        write_parquet(batch_df, self.batches.folder(batch_id))
        if not self.key:
            self.bundle(batch_id)

    def bundle(self, batch_id: int) -> None:
        """Write a compacted bundle if one ends at the stored batch ``batch_id``."""
        if (bundle_size := self._bundle_size(batch_id)) > 1:
            bundle_df = self.batches.read(batch_id).unionByName(
                self._appended(batch_id - bundle_size + 1, batch_id - 1)
            )
            write_parquet(bundle_df.hint("rebalance"), self._bundles.folder(batch_id))

    def _upserts(self, batch_id: int) -> DataFrame:
        paths = [
            self.batches.folder(version)
            for version in range(batch_id - batch_id % self.compact_every, batch_id + 1)
        ]
        return self.spark.read.option("basePath", self.batches.root).parquet(*paths)

    def _merged(self, upserts_df: DataFrame) -> DataFrame:
        columns = upserts_df.drop("version").columns
        value_cols = [name for name in columns if name not in self.key]
        return last_per_key(upserts_df, self.key, ["version"], value_cols).select(
            *columns
        )

    def _bundle_size(self, batch_id: int) -> int:
        """Return the number of batches in the largest bundle that ends at ``batch_id``."""
        size = 1
        while (
            self.compact_every > 1 and (batch_id + 1) % (size * self.compact_every) == 0
        ):
            size *= self.compact_every
        return size

    def _appended(self, first_batch_id: int, last_batch_id: int) -> DataFrame:
        """Read an inclusive range of batches, using committed bundles where available."""
        paths = []
        while last_batch_id >= first_batch_id:
            bundle_size = self._bundle_size(last_batch_id)
            is_bundled = bundle_size > 1 and is_complete(
                self.spark, self._bundles.folder(last_batch_id)
            )
            paths.append(
                (self._bundles if is_bundled else self.batches).folder(last_batch_id)
            )
            last_batch_id -= bundle_size if is_bundled else 1
        return self.spark.read.parquet(*paths)
