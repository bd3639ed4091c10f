"""Calls a remote service once per row, with bounded concurrency and retries.

Clients raise ``OSError`` for transient failures and ``ValueError`` for permanent ones.
"""

import logging
import math
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from packlens.sources.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)


class RequestRejected(ValueError):
    """The service permanently rejected the request, so it should not be retried."""


@dataclass(frozen=True)
class CallLimits:
    """Concurrency, batching and retry limits for service calls.

    At most ``tasks * threads`` calls run concurrently; size them to fit the service's quota.
    ``rows_per_task`` is the approximate maximum number of calls repeated when a task is retried.
    """

    tasks: int = 8
    threads: int = 8
    rows_per_task: int = 10_000
    attempts: int = 3
    backoff_seconds: float = 1.0


DEFAULT_LIMITS = CallLimits()


def _attempt(
    func: Callable[..., Any], args: tuple, max_attempts: int, backoff_seconds: float
) -> tuple:
    """Call ``func``, retrying transient failures with exponential backoff, and return ``(reply, error)``."""
    for attempt in range(1, max_attempts + 1):
        try:
            return func(*args), None
        except (OSError, ValueError) as exc:
            if attempt == max_attempts or not isinstance(exc, OSError):
                return None, f"{type(exc).__name__}: {exc}"
        time.sleep(backoff_seconds * 2 ** (attempt - 1))
    raise ValueError("At least one attempt is needed")


def call_service(
    df: DataFrame,
    func: Callable[..., Any],
    input_columns: list[str],
    reply_type: str,
    limits: CallLimits,
) -> DataFrame:
    """Call ``func`` with each row's ``input_columns``, and add ``reply`` and ``error`` columns.

    Transient failures are retried with exponential backoff. A row that keeps failing does not affect the
    others. Materialize the result before reusing it, since every evaluation calls the service again.
    """
    result_type = DataType.fromDDL(f"reply {reply_type}, error string")
    arrow_type = to_arrow_type(result_type)
    threads = limits.threads
    attempts = limits.attempts
    backoff_seconds = limits.backoff_seconds

    def process_batch(*arrays: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(threads) as pool:
            rows = zip(*(array.to_pylist() for array in arrays))
            return pa.array(
                pool.map(
                    lambda row: _attempt(func, row, attempts, backoff_seconds), rows
                ),
                arrow_type,
            )

    # Mark the UDF as nondeterministic so that the optimizer does not duplicate or reorder the calls.
    result = F.arrow_udf(process_batch, result_type).asNondeterministic()(
        *input_columns
    )
    repartitioned = df.repartition(limits.tasks, *df.columns)
    return repartitioned.withColumn("_outcome", result).select(
        *df.columns, "_outcome.*"
    )


def _split_into_batches(df: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Split ``df`` into batches of about ``batch_size`` rows. Always yields at least one batch, which may be empty."""
    materialized = materialize(df)
    num_batches = math.ceil(materialized.count() / batch_size)
    if num_batches <= 1:
        yield materialized
        return
    staging_dir = scratch_folder(df.sparkSession, "waves")
    with_batch_id = materialized.withColumn(
        "wave", F.pmod(F.xxhash64(*df.columns), num_batches)
    )
    with_batch_id.hint("rebalance", "wave").write.partitionBy("wave").parquet(
        staging_dir
    )
    staged = df.sparkSession.read.parquet(staging_dir)
    for batch_id in range(num_batches):
        yield staged.where(F.col("wave") == batch_id).drop("wave")


def call_service_in_batches(
    df: DataFrame,
    func: Callable[..., Any],
    input_columns: list[str],
    reply_type: str,
    limits: CallLimits,
) -> Iterator[DataFrame]:
    """Call the service one batch at a time, and yield each materialized batch with ``reply`` and ``error`` columns."""
    for batch in _split_into_batches(df, limits.tasks * limits.rows_per_task):
        yield materialize(call_service(batch, func, input_columns, reply_type, limits))


def store_responses(
    batches: Iterable[DataFrame],
    sink: Callable[[DataFrame], object],
    columns: list[str],
) -> DataFrame:
    """Pass each batch's successful rows to ``sink``, and return ``columns`` and ``error`` for the failed rows.

    Each batch is written before the next is requested, so an interrupted job loses at most one batch.
    """
    failures_dir = None
    for batch in batches:
        sink(batch.where(F.isnull("error")))
        failures_dir = failures_dir or scratch_folder(
            batch.sparkSession, "failed-calls"
        )
        batch.where(F.isnotnull("error")).select(*columns, "error").write.parquet(
            failures_dir, mode="append"
        )
    failed = batch.sparkSession.read.parquet(failures_dir)
    failure_count, sample_error = failed.agg(F.count("error"), F.min("error")).first()
    if failure_count:
        log.warning(
            "%d calls failed and are left for later, for example: %s",
            failure_count,
            sample_error,
        )
    return failed
