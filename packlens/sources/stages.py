"""Checkpointing for multi-stage runs: resume after an interruption and recompute any stage whose inputs changed."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.sources import filesystem
from packlens.sources.versions import VersionedDataset

log = logging.getLogger(__name__)

_INPUTS_FILE = "_inputs.json"


def compute_content_checksum(df: DataFrame) -> str:
    """Return an order-independent checksum of all rows."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def compute_listing_checksum(spark: SparkSession, *paths: str) -> str:
    """Checksum the names, sizes and modification times of the files under ``paths`` without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return compute_content_checksum(files_df.drop("content"))


@dataclass(frozen=True)
class StagedRun:
    """A run folder that stores the versioned attempts of each stage."""

    spark: SparkSession
    folder: str

    def stage(
        self, name: str, write_fn: Callable[[str], object], **inputs: object
    ) -> str:
        """Return a stage's output folder, calling ``write_fn`` unless the latest complete output has the same inputs.

        ``inputs`` must be JSON-serializable: settings, checksums, and the output folders of upstream stages.
        """
        attempts = VersionedDataset.named(self.spark, self.folder, name)
        inputs_json = json.dumps(inputs, sort_keys=True)
        if not attempts.exists() or self._inputs_of(attempts.path()) != inputs_json:
            write_fn(output_dir := attempts.next_path())
            filesystem.write_text(
                self.spark, filesystem.join(output_dir, _INPUTS_FILE), inputs_json
            )
        log.info("Stage output %s is in %s", name, output_dir := attempts.path())
        return output_dir

    def _inputs_of(self, output_dir: str) -> str | None:
        path = filesystem.join(output_dir, _INPUTS_FILE)
        return (
            filesystem.read_text(self.spark, path)
            if filesystem.exists(self.spark, path)
            else None
        )
