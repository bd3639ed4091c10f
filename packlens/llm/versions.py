"""Compares each document's fingerprint with those of its edited version and of the next document.

The next document is an unrelated-text baseline, so the two scores show how well a fingerprint separates the cases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packlens.functions.arrays import count_at_most
from packlens.llm import fingerprints
from packlens.llm.corpus import (
    get_shuffle_partitions,
    text_or_empty,
    with_surrogate_key,
)
from packlens.operators.skew import spread_out
from packlens.sources.scratch import materialize

_SLICES_PER_TASK = 16


def _partition_into_slices(keyed_df: DataFrame) -> DataFrame:
    """Range-partition documents into ``slice``s, each ending with a ``guest`` copy of the next slice's first row.

    Boundaries come from a bounded sample of the surrogate keys, so finding each successor needs no global window.
    """
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(keyed_df.sparkSession)
    sample_df = (
        keyed_df.select("number").orderBy(F.xxhash64("number")).limit(num_slices)
    )
    starts = sorted(
        {
            row.number
            for row in sample_df.union(keyed_df.agg(F.min("number"))).dropna().collect()
        }
    ) or [0]
    bounds = F.from_json(F.lit(str(starts)), "array<long>")
    bucketed_df = keyed_df.withColumn(
        "home", count_at_most(bounds, F.col("number"), lambda bound: bound) - 1
    )
    slice_offsets = F.when(
        F.get(bounds, "home") == F.col("number"), F.lit([0, 1])
    ).otherwise(F.lit([0]))
    exploded_df = bucketed_df.withColumn("guest", F.explode(slice_offsets))
    return spread_out(
        exploded_df.withColumn(
            "slice", F.pmod(F.col("home") - F.col("guest"), len(starts))
        ),
        ["slice"],
    )


def with_next_document(documents_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``sketch`` with its successor's ``next_text`` and ``next_sketch``.

    Documents are ordered as in ``with_surrogate_key``, wrapping around from the last to the first. Duplicate rows
    share a successor, which is a different document unless there is only one. Null text is treated as empty, other
    columns are dropped, and empty input returns no rows.
    """
    keyed_df, has_duplicates = with_surrogate_key(
        documents_df.select("doc_id", text_or_empty().alias("text")), "number"
    )
    slice_window = Window.partitionBy("slice").orderBy("guest", "number")
    paired_df = (
        fingerprints.with_sketch(
            _partition_into_slices(keyed_df.distinct() if has_duplicates else keyed_df)
        )
        .withColumns(
            {
                f"next_{name}": F.lead(name).over(slice_window)
                for name in ("text", "sketch")
            }
        )
        .filter("guest = 0")
    )
    result_df = (
        keyed_df.select("number").join(materialize(paired_df), "number")
        if has_duplicates
        else paired_df
    )
    return result_df.select("doc_id", "text", "sketch", "next_text", "next_sketch")


def compare_versions(paired_df: DataFrame) -> DataFrame:
    """Compute fingerprints and similarity scores for ``with_next_document`` output with an added ``edited`` column.

    All rows are kept and texts are never truncated. Two texts without words are treated as identical.
    """
    sketch = F.col("sketch")
    edited_sketch = F.col("edited_sketch")
    next_sketch = F.col("next_sketch")
    return fingerprints.with_sketch(paired_df, "edited", "edited_sketch").select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.sketch_to_hex(sketch).alias("fingerprint"),
        fingerprints.sketch_to_hex(edited_sketch).alias("edited_fingerprint"),
        fingerprints.estimate_jaccard(sketch, edited_sketch).alias("near_edited"),
        fingerprints.estimate_jaccard(sketch, next_sketch).alias("near_next"),
        fingerprints.estimate_containment(sketch, edited_sketch).alias(
            "contained_in_edited"
        ),
        fingerprints.distinct_shingles(sketch).alias("distinct_shingles"),
    )
