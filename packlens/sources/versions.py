"""Named datasets stored as numbered, immutable versions."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from packlens.sources import filesystem

NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


@dataclass(frozen=True)
class VersionedDataset:
    """A single-writer dataset stored as ``version=N`` folders.

    A version becomes visible once its write is committed. Partial output from an interrupted run is ignored and
    its version number skipped, so nothing is overwritten and readers never see an incomplete version.
    """

    spark: SparkSession
    root: str

    @classmethod
    def named(
        cls, spark: SparkSession, registry_dir: str, name: str
    ) -> "VersionedDataset":
        """Return the dataset ``name`` under ``registry_dir``."""
        return cls(spark, filesystem.join(registry_dir, name))

    def folder(self, version: int) -> str:
        return filesystem.join(self.root, f"version={version}")

    def _started(self) -> list[int]:
        matches = (
            re.fullmatch("version=([0-9]+)", name)
            for name in filesystem.list_child_names(self.spark, self.root)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _is_complete(self, version: int) -> bool:
        return filesystem.is_complete(self.spark, self.folder(version))

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return list(filter(self._is_complete, self._started()))

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next(filter(self._is_complete, reversed(self._started())), None)

    def exists(self) -> bool:
        return self.latest() is not None

    def path(self, version: int | None = None) -> str:
        """Return the path of a committed version (default: latest)."""
        resolved_version = self.latest() if version is None else version
        if resolved_version is None or not self._is_complete(resolved_version):
            raise FileNotFoundError(
                f"{self.root} has no complete version {version or ''}".strip()
            )
        return self.folder(resolved_version)

    def next_version(self) -> int:
        return max(self._started(), default=0) + 1

    def next_path(self) -> str:
        """Return the output path for the next version."""
        return self.folder(self.next_version())

    def publish(
        self, df: DataFrame, validate_fn: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Write ``df`` as the next Parquet version and return the stored table.

        ``validate_fn`` runs on the stored table before the commit. If it raises, the version never becomes visible.
        """
        version_dir = self.next_path()
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
            version_dir, compression="snappy"
        )
        stored_df = self.spark.read.schema(df.schema).parquet(version_dir)
        if validate_fn is not None:
            validate_fn(stored_df)
        filesystem.write_success_marker(self.spark, version_dir)
        return stored_df

    def read(self, version: int | None = None) -> DataFrame:
        """Read a committed version (default: latest)."""
        return self.spark.read.parquet(self.path(version))

    def read_all(self, since: int = 0) -> DataFrame | None:
        """Union the versions of an append-only dataset from ``since`` onward, or return None if there are none."""
        paths = [
            self.folder(version) for version in self.versions() if version >= since
        ]
        return self.spark.read.parquet(*paths) if paths else None
