"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from packlens.sources.filesystem import join

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="packlens-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return join(_get_scratch_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for results that are reused or built iteratively.

    Spark normally removes upstream shuffle files during a later garbage collection. ``release_shuffles`` removes
    them immediately, which reduces peak disk usage when the next step is also shuffle-heavy.
    """
    spark = rows.sparkSession
    _get_scratch_dir(spark)
    if not release_shuffles:
        return rows.checkpoint()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # The setting is read when a query plan is created, so force a new plan with select("*").
        return rows.select("*").checkpoint()
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
