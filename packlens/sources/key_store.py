"""A versioned, bucketed table with one row per key that supports lookups without shuffling the stored data."""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from packlens.operators.rows import union_all
from packlens.sources import filesystem
from packlens.sources.scratch import materialize
from packlens.sources.versions import NO_SUCCESS_MARKER_OPTIONS, VersionedDataset

_MANIFEST = "_segments.json"
# Number of segments in a size tier that triggers compaction.
_COMPACTION_FAN_IN = 4
# Spark allows at most 100,000 buckets by default.
_MIN_BUCKETS, _MAX_BUCKETS = 8, 2**16
# Lookups of up to this many keys use an IN filter, which lets Spark prune buckets and pages.
_SMALL_KEY_COUNT = 100


class Segment(NamedTuple):
    """A data directory in the store. Its files are bucketed and sorted by key unless ``buckets`` is 0."""

    folder: str
    rows: int
    buckets: int


class _StoreManifest(NamedTuple):
    schema: StructType
    segments: list[Segment]


def _get_size_tier(row_count: int) -> int:
    return int(math.log(max(row_count, 1), _COMPACTION_FAN_IN))


def select_segments_to_compact(
    stored_segments: Sequence[Segment], new_segment: Segment
) -> list[Segment]:
    """Return the new segment and the stored segments to merge with it under size-tiered compaction.

    At most three segments remain in each tier, and a row is rewritten only when its segment grows by a quarter.
    Both read and write amplification are therefore logarithmic in the size of the store.
    """
    selected = [new_segment]
    while True:
        tier = _get_size_tier(sum(segment.rows for segment in selected))
        candidates = [
            segment
            for segment in stored_segments
            if segment not in selected and _get_size_tier(segment.rows) <= tier
        ]
        if len(candidates) < _COMPACTION_FAN_IN - 1:
            return selected
        selected += candidates


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps its files.
    """
    table_name = f"packlens_segment_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class KeyStore:
    """A file-based table with unique, non-null ``key`` values. Supports only one writer at a time.

    Each write creates a ``version=N`` directory that becomes visible only once committed. It contains the new rows as
    a bucketed table and a manifest of the segments in that version. Compacted segments go to ``merged/version=N``.
    Directories are immutable, so all earlier versions remain readable.
    """

    spark: SparkSession
    root: str
    key: str
    rows_per_bucket: int = 1_000_000

    @property
    def _versions(self) -> VersionedDataset:
        return VersionedDataset(self.spark, self.root)

    def exists(self) -> bool:
        return self._versions.exists()

    def _contents(self, version: int | None = None) -> _StoreManifest:
        manifest_path = filesystem.join(self._versions.path(version), _MANIFEST)
        if filesystem.exists(self.spark, manifest_path):
            manifest = json.loads(filesystem.read_text(self.spark, manifest_path))
            return _StoreManifest(
                StructType.fromJson(manifest["schema"]),
                [Segment(**entry) for entry in manifest["segments"]],
            )
        # Versions without a manifest, such as imported keys, are used as is and bucketed during compaction.
        version_numbers = [
            number
            for number in self._versions.versions()
            if version is None or number <= version
        ]
        unbucketed_dfs = {
            f"version={number}": self._versions.read(number)
            for number in version_numbers
        }
        return _StoreManifest(
            self._versions.read().schema,
            [Segment(folder, df.count(), 0) for folder, df in unbucketed_dfs.items()],
        )

    def _path(self, segment: Segment) -> str:
        return filesystem.to_absolute_path(
            self.spark, filesystem.join(self.root, segment.folder)
        )

    def _scan(self, schema: StructType, segments: Sequence[Segment]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._path, segments))

    def _bucketed_scan(self, schema: StructType, segment: Segment) -> DataFrame:
        location = self._path(segment).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(self.spark) as table_name:
            bucket_clause = (
                f"CLUSTERED BY (`{self.key}`) INTO {segment.buckets} BUCKETS"
            )
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    def read(self, version: int | None = None) -> DataFrame:
        """Read all rows as of the given version, or the latest version by default."""
        return self._scan(*self._contents(version))

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in ``keys_df``, which must have unique keys and is evaluated repeatedly.

        The keys are repartitioned to match each segment's buckets and form the build side of a shuffled hash join, so
        stored rows are streamed without sorting. Pages outside the key range are skipped. A segment is shuffled only
        if it has too few buckets for the number of keys, in which case it is cheaper to shuffle than the keys.
        """
        return self._find(keys_df.select(self.key), *self._contents())

    def _find(
        self, keys_df: DataFrame, schema: StructType, segments: Sequence[Segment]
    ) -> DataFrame:
        key_count, min_key, max_key = keys_df.agg(
            F.count("*"), F.min(self.key), F.max(self.key)
        ).first()
        collected_keys = (
            [key for (key,) in keys_df.take(_SMALL_KEY_COUNT)]
            if key_count <= _SMALL_KEY_COUNT
            else None
        )

        def filter_by_keys(stored_df: DataFrame, join_keys_df: DataFrame) -> DataFrame:
            if collected_keys is not None:
                return stored_df.filter(F.col(self.key).isin(collected_keys))
            in_range_df = stored_df.filter(F.col(self.key).between(min_key, max_key))
            return in_range_df.join(join_keys_df, self.key, "left_semi").select(
                *schema.names
            )

        large_segments = [
            segment
            for segment in segments
            if 0 < key_count <= segment.buckets * self.rows_per_bucket
        ]
        matched_dfs = [
            filter_by_keys(
                self._bucketed_scan(schema, segment),
                keys_df.repartition(segment.buckets, self.key).hint("shuffle_hash"),
            )
            for segment in large_segments
        ]
        if small_segments := [
            segment for segment in segments if segment not in large_segments
        ]:
            matched_dfs.append(
                filter_by_keys(self._scan(schema, small_segments), keys_df)
            )
        return union_all(*matched_dfs) if matched_dfs else self._scan(schema, [])

    def unseen(self, df: DataFrame) -> DataFrame:
        """Materialize the rows whose key is not stored, or all rows if there is no store yet. Keys must be unique."""
        df = materialize(df)
        if not self.exists():
            return df
        return materialize(
            df.join(self.find(df).select(self.key), self.key, "left_anti").select(
                *df.columns
            )
        )

    def _write(self, df: DataFrame, row_count: int, folder: str) -> Segment:
        num_buckets = (
            1 << max(math.ceil(row_count / self.rows_per_bucket) - 1, 0).bit_length()
        )
        segment = Segment(
            folder, row_count, min(max(num_buckets, _MIN_BUCKETS), _MAX_BUCKETS)
        )
        writer = (
            df.repartition(segment.buckets, self.key)
            .write.bucketBy(segment.buckets, self.key)
            .sortBy(self.key)
        )
        with _temporary_table_name(self.spark) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=self._path(segment),
                **NO_SUCCESS_MARKER_OPTIONS,
            )
        return segment

    def _publish(
        self, folder: str, schema: StructType, segments: Sequence[Segment]
    ) -> None:
        manifest = {
            "schema": schema.jsonValue(),
            "segments": [segment._asdict() for segment in segments if segment.rows],
        }
        filesystem.write_text(
            self.spark,
            filesystem.join(self.root, folder, _MANIFEST),
            json.dumps(manifest, indent=2),
        )
        filesystem.write_success_marker(self.spark, filesystem.join(self.root, folder))

    def add(self, df: DataFrame) -> DataFrame:
        """Append rows with new keys (see ``unseen``) and return them as stored. ``df`` is evaluated twice.

        The first call creates the store. After that, adding an empty DataFrame is a no-op.
        """
        row_count = df.count()
        store_exists = self.exists()
        if store_exists and not row_count:
            return df
        schema, segments = (
            self._contents() if store_exists else (df.schema.toNullable(), [])
        )
        folder = f"version={self._versions.next_version()}"
        added_segment = latest_segment = self._write(df.to(schema), row_count, folder)
        if len(to_compact := select_segments_to_compact(segments, added_segment)) > 1:
            latest_segment = self._write(
                self._scan(schema, to_compact),
                sum(segment.rows for segment in to_compact),
                f"merged/{folder}",
            )
        self._publish(
            folder,
            schema,
            [
                *(segment for segment in segments if segment not in to_compact),
                latest_segment,
            ],
        )
        return self._scan(schema, [added_segment])

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing stored rows with the same key. ``df`` must have unique keys and is evaluated repeatedly.

        Only segments that contain a matching key or are due for compaction are rewritten. The commit is atomic.
        """
        if not self.exists():
            self.add(df)
        elif row_count := df.count():
            (schema, segments), keys_df = self._contents(), df.select(self.key)
            match_counts = {
                segment: count
                for segment in segments
                if (count := self._find(keys_df, schema, [segment]).count())
            }
            total_rows = row_count + sum(
                segment.rows - count for segment, count in match_counts.items()
            )
            folder = f"version={self._versions.next_version()}"
            _, *to_compact = select_segments_to_compact(
                [segment for segment in segments if segment not in match_counts],
                Segment(folder, total_rows, 0),
            )
            to_rewrite = [*match_counts, *to_compact]
            unchanged_df = self._scan(schema, to_rewrite).join(
                keys_df, self.key, "left_anti"
            )
            latest_segment = self._write(
                union_all(df.to(schema), unchanged_df),
                total_rows + sum(segment.rows for segment in to_compact),
                folder,
            )
            self._publish(
                folder,
                schema,
                [
                    *(segment for segment in segments if segment not in to_rewrite),
                    latest_segment,
                ],
            )
