"""Spark session defaults and library-specific tuning settings."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings that must be applied before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that apply unless overridden by the cluster or ``spark-submit``.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size estimates are far too low for parsed documents, so broadcast only based on AQE runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Use a shuffled hash join, which avoids sorting the lines, if every lookup table partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Text processing is CPU-intensive, so even small inputs benefit from more partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    # Read nanosecond Parquet timestamps as longs, as expected by ``round_to_microseconds``.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Streaming queries keep state for every key seen, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class IntSetting(NamedTuple):
    """An integer setting that can be overridden in the session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skewed keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = IntSetting("spark.packlens.rowsPerSalt", 100_000)
# A lookup table up to this measured size is broadcast; a larger one is shuffled.
MAX_BROADCAST_BYTES = IntSetting("spark.packlens.maxBroadcastBytes", 64 * 1024 * 1024)
# Up to this many abbreviations are inlined into a single regex; larger sets use a join.
MAX_INLINE_ABBREVIATIONS = IntSetting("spark.packlens.maxInlineAbbreviations", 1_000)
# Approximate micro-batch size when a stream processes a backlog.
MAX_BYTES_PER_BATCH = IntSetting("spark.packlens.maxBytesPerBatch", 256 * 1024**3)


def build_session(
    app_name: str = "packlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults; ``settings`` take precedence over them."""
    builder_conf = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=builder_conf).getOrCreate()
    )
    context_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in builder_conf and not context_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to a few independent items, one thread each, so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent callables with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
