"""Hash-partitioned store of merged leaflet sections, in which a revision rewrites only its own partition."""

import json
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.functions.arrow import apply_arrow_udf
from packlens.functions.json_text import array_to_map
from packlens.operators.rows import unnest
from packlens.sources import filesystem
from packlens.sources.versions import NO_SUCCESS_MARKER_OPTIONS, VersionedDataset

_MANIFEST = "_partitions.json"
_STORED_FIELDS = (
    "section_no",
    "title",
    "revision",
    "doc_id",
    "section_text",
    "content",
    "first_seen",
)
_STORED_SECTIONS = """array<struct<
    leaflet_code:string, section_no:int, title:string, revision:int, doc_id:bigint, section_text:string,
    content:string, first_seen:struct<revision:int, doc_id:bigint, section_no:int>>>"""
# A leaflet accumulates titles across revisions, so its stored record is split into pages.
_SECTIONS_PER_PAGE = 500
# The partition count is a power of the growth factor, so a growing store is rarely repartitioned.
_GROWTH, _MIN_PARTITIONS = 4, 16


class _PartitionInfo(NamedTuple):
    """The folder a partition was last written to, and its page count."""

    folder: str
    pages: int


class _Manifest(NamedTuple):
    partitions: int
    parts: dict[int, _PartitionInfo]


def _hash_partition(leaflet_code: Column, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(leaflet_code), num_partitions).alias("part")


def _page_sections(line: str) -> list[dict]:
    page = json.loads(line)
    return [
        {"leaflet_code": page.get("leaflet_code"), **section}
        for section in page["sections"].values()
    ]


@dataclass(frozen=True)
class SectionStore:
    """Single-writer JSON Lines store of ``{leaflet_code, page, sections: {title: ...}}`` records, in section order.

    Leaflets are hash-partitioned by code. Each version contains the ``part=N`` folders it changed and a manifest
    that references the rest, and becomes visible only once committed. Earlier versions remain readable.
    """

    spark: SparkSession
    root: str
    pages_per_partition: int = 10_000

    @property
    def _versions(self) -> VersionedDataset:
        return VersionedDataset(self.spark, self.root)

    def _manifest(self, version: int | None = None) -> _Manifest:
        version_dir = self._versions.path(version)
        if not filesystem.exists(
            self.spark, path := filesystem.join(version_dir, _MANIFEST)
        ):
            # A version without a manifest contains the entire store as a single partition.
            return _Manifest(
                1,
                {
                    0: _PartitionInfo(
                        version_dir.rpartition("/")[2],
                        self.spark.read.text(version_dir).count(),
                    )
                },
            )
        manifest = json.loads(filesystem.read_text(self.spark, path))
        return _Manifest(
            manifest["partitions"],
            {
                int(part_id): _PartitionInfo(*part)
                for part_id, part in manifest["parts"].items()
            },
        )

    def _sections(self, parts: Iterable[_PartitionInfo]) -> DataFrame:
        """Read the sections in the given partitions.

        Parsing uses a UDF because Spark's JSON reader rejects the very long titles caused by unclosed headings.
        """
        lines_df = self.spark.read.text(
            [filesystem.join(self.root, part.folder) for part in parts]
        )
        return unnest(
            lines_df, [], apply_arrow_udf(_page_sections, _STORED_SECTIONS, "value")
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return one row per leaflet and title in a version (default: latest). Corrupt records raise an error."""
        return self._sections(self._manifest(version).parts.values())

    def read_leaflet(self, leaflet_code: str) -> DataFrame:
        """Return the current sections of one leaflet, reading only its partition."""
        num_partitions, parts = self._manifest()
        (part_id,) = (
            self.spark.range(0, 1, 1, 1)
            .select(_hash_partition(F.lit(leaflet_code), num_partitions))
            .first()
        )
        return self._sections([parts[part_id]] if part_id in parts else []).filter(
            F.col("leaflet_code") == leaflet_code
        )

    def rewritten(self, since: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Return the old and new sections of partitions written after version ``since`` (default: second latest)."""
        base_versions = self._versions.versions()[-2:-1] if since is None else [since]
        old_parts = {
            part
            for version in base_versions
            for part in self._manifest(version).parts.values()
        }
        new_parts = set(self._manifest().parts.values())
        return self._sections(old_parts - new_parts), self._sections(
            new_parts - old_parts
        )

    def _write(
        self, sections_df: DataFrame, num_partitions: int, version_dir: str
    ) -> dict[int, _PartitionInfo]:
        page_col = F.floor((F.col("section_no") - 1) / _SECTIONS_PER_PAGE).alias("page")
        sections_by_title = array_to_map(
            F.sort_array(F.collect_list(F.struct(*_STORED_FIELDS))),
            "title",
            lambda section: section,
        )
        pages_df = sections_df.groupBy("leaflet_code", page_col).agg(
            sections_by_title.alias("sections")
        )
        partitioned_df = pages_df.select(
            "*", _hash_partition(F.col("leaflet_code"), num_partitions)
        ).hint("rebalance", "part")
        path = filesystem.join(self.root, version_dir)
        partitioned_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            "part"
        ).json(path)
        part_col = F.regexp_extract("_metadata.file_path", r"=(\d+)/[^/]*\z", 1).cast(
            "int"
        )
        page_counts = self.spark.read.text(path).groupBy(part_col).count().collect()
        return {
            part_id: _PartitionInfo(f"{version_dir}/part={part_id}", num_pages)
            for part_id, num_pages in page_counts
        }

    def update(
        self, codes_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Commit a version that applies ``merge_fn`` to the sections in the given ``leaflet_code``s' partitions.

        The store is fully rewritten only when it would outgrow its partitions, into at least four times as many.
        """
        num_partitions, parts = (
            self._manifest() if self._versions.exists() else (_MIN_PARTITIONS, {})
        )
        leaflets_df = codes_df.select("leaflet_code").distinct()
        affected_counts = dict(
            leaflets_df.groupBy(_hash_partition(F.col("leaflet_code"), num_partitions))
            .count()
            .collect()
        )
        num_pages = max(
            sum(part.pages for part in parts.values()), sum(affected_counts.values()), 1
        )
        required_partitions = max(
            _GROWTH
            ** math.ceil(math.log(num_pages / self.pages_per_partition, _GROWTH)),
            _MIN_PARTITIONS,
        )
        unchanged_parts = {
            part_id: part
            for part_id, part in parts.items()
            if part_id not in affected_counts and required_partitions <= num_partitions
        }
        num_partitions, version_dir = (
            max(num_partitions, required_partitions),
            f"version={self._versions.next_version()}",
        )
        merged_df = merge_fn(
            self._sections(
                part
                for part_id, part in parts.items()
                if part_id not in unchanged_parts
            )
        )
        manifest = _Manifest(
            num_partitions,
            unchanged_parts | self._write(merged_df, num_partitions, version_dir),
        )
        filesystem.write_text(
            self.spark,
            filesystem.join(self.root, version_dir, _MANIFEST),
            json.dumps(manifest._asdict()),
        )
        filesystem.write_success_marker(
            self.spark, filesystem.join(self.root, version_dir)
        )
