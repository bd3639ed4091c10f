"""Helpers for streaming file ingestion and deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from packlens.operators.rows import first_per_key
from packlens.session import MAX_BYTES_PER_BATCH
from packlens.sources.checked_files import FileValidator
from packlens.sources.filesystem import exists, join
from packlens.streaming.intake import FileIngestion


def build_ingestion(
    spark: SparkSession,
    input_path: str,
    schema: StructType,
    output_dir: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    required: Sequence[str] = (),
) -> FileIngestion:
    """Build the ingestion stage of a stream that maintains a table in ``output_dir``.

    Only the result of applying ``reduce_fn`` to each micro-batch is stored for the downstream stateful stage.
    Rejected files are recorded in ``<output_dir>/rejects``.
    """
    if exists(spark, join(output_dir, "checkpoint")) and not exists(
        spark, join(output_dir, "intake")
    ):
        raise FileNotFoundError(
            f"{output_dir} lacks the record of the files taken in; going on would repeat their rows"
        )
    validator = FileValidator(spark, input_path, schema, required)
    ingestion_dir = join(output_dir, "intake")
    rejects_dir = join(output_dir, "rejects")
    # The stateful stage reads each batch only once, so compaction has no benefit.
    return FileIngestion(
        validator,
        ingestion_dir,
        rejects_dir,
        MAX_BYTES_PER_BATCH.get(spark),
        reduce_fn,
        compact_every=1,
    )


def drop_exact_duplicates(
    stream_df: DataFrame, keys: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Keep one row per key, for streams whose duplicates are infrequent and identical. The state stores only keys.

    By default keys never expire, so duplicates are dropped however late they arrive. Set ``state_ttl`` to an
    interval such as ``30 days`` to bound the state. The TTL uses processing time from a key's arrival, so no row is
    dropped as late, but a duplicate that arrives after its key has expired is emitted again.
    """
    if not state_ttl:
        return stream_df.dropDuplicates(list(keys))
    watermarked_df = stream_df.withColumn(
        "_batch_time", F.current_timestamp()
    ).withWatermark("_batch_time", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).select(
        *stream_df.columns
    )


def deduplicate_first_seen(
    stream_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    state_ttl: str | None = None,
) -> DataFrame:
    """Emit each key's first row from the micro-batch in which the key first appears, and drop all later rows.

    ``drop_exact_duplicates`` would shuffle all rows of a hot key to one task. An aggregation combines them before
    the shuffle, and a key is new if and only if its earliest and latest batch times match. This aggregation's state
    cannot expire, so setting ``state_ttl`` falls back to ``drop_exact_duplicates``.
    """
    if state_ttl:
        return drop_exact_duplicates(stream_df, keys, state_ttl)
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    value_cols = [name for name in timestamped_df.columns if name not in keys]
    first_seen_df = first_per_key(
        timestamped_df,
        keys,
        ["_batch_time", *order_by],
        value_cols,
        _latest=F.max("_batch_time"),
    )
    return first_seen_df.filter(F.col("_batch_time") == F.col("_latest")).select(
        *stream_df.columns
    )
