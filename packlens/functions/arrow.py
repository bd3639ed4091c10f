"""Runs the few sequential per-document helpers, which no Spark expression can state, over Arrow batches."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Python objects take many times the memory of Arrow's, so only this many documents are converted at a time.
_ROWS_PER_SLICE = 64


def apply_arrow_udf(
    helper: Callable[..., Any], return_type: str, *columns: Column | str, **options: Any
) -> Column:
    """The column ``helper(*values, **options)``, of the type that the DDL string ``return_type`` names.

    The columns must not hold a lambda within a lambda, as Spark 4.1 then fails to plan the Python call.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slice(batch: tuple[pa.Array, ...], start: int) -> pa.Array:
        rows = zip(
            *(values.slice(start, _ROWS_PER_SLICE).to_pylist() for values in batch)
        )
        return pa.array([helper(*row, **options) for row in rows], type=arrow_type)

    def apply(*batch: pa.Array) -> pa.Array:
        starts = range(0, len(batch[0]) or 1, _ROWS_PER_SLICE)
        return pa.concat_arrays([apply_to_slice(batch, start) for start in starts])

    apply.__name__ = helper.__name__.lstrip("_")
    return F.arrow_udf(apply, spark_type)(*columns)
