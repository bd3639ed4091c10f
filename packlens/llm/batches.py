"""Helpers for running NumPy code over Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from packlens.llm import ragged

Value = TypeVar("Value")

# Intermediate arrays take tens of bytes per character, so texts are processed this many bytes at a time.
SLICE_BYTES = 1 << 20


class PerWorker(Generic[Value]):
    """A value, such as a tokenizer, that each Python worker builds once from broadcast data and then caches.

    The size of the data must not depend on the corpus.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., Value], *data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Value:
        cache = self._shared.value
        if "value" not in cache:
            cache["value"] = self._build(*cache["data"])
        return cache["value"]


def slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return the start row and row count of consecutive slices of about ``target_size`` each. Rows are never split."""
    starts, counts = ragged.runs(
        ragged.flag_run_starts(ragged.sizes_to_offsets(sizes)[:-1] // target_size)
    )
    return zip(starts.tolist(), counts.tolist())


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return sizes.fill_null(0).to_numpy().astype(np.int64)


def apply_sliced_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` as an Arrow UDF, one slice at a time. The first column determines the slice boundaries."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for start, count in slice_bounds(value_sizes(arrays[0]), slice_bytes):
                yield func(*(array.slice(start, count) for array in arrays)).cast(
                    arrow_type
                )

    apply.__name__ = func.__name__.lstrip("_")
    return F.arrow_udf(apply, spark_type)(*columns)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` into batches of about ``target_rows`` rows, keeping each key in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, pending)) >= target_rows:
            same_key_count = pc.sum(
                pc.equal(batch[key], pending[-1][key][-1]), min_count=0
            ).as_py()
            if same_key_count < len(batch):
                yield pa.concat_batches([*pending, batch.slice(0, same_key_count)])
                pending, batch = [], batch.slice(same_key_count)
        if len(batch):
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def to_byte_strings(texts: pa.Array) -> np.ndarray:
    """Convert texts to ``bytes`` objects, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def to_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_byte_strings(texts)]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as one flat array, along with the length of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, np.fromiter(map(len, texts), np.int64, len(texts))


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a byte array into binary values of the given sizes, without copying it."""
    buffers = [None, pa.py_buffer(ragged.sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Split a flat array into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(ragged.sizes_to_offsets(sizes), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
