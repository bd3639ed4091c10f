"""Bottom-k sketches of word shingles, implemented with native Spark expressions.

A sketch is a sorted array of the ``size`` smallest distinct shingle hashes. A sketch with fewer entries contains all
of its text's shingles, so results computed from such sketches are exact. A null sketch is treated as empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlens.functions.arrays import bind_once
from packlens.llm.corpus import text_or_empty
from packlens.operators.rows import unique_column_name

SKETCH_SIZE = 64
SHINGLE_WORDS = 5
_MAX_HASH = 2**63 - 1


def _hashes_or_empty(hashes: Column) -> Column:
    return F.coalesce(hashes, F.array().cast("array<long>"))


def _bottom_k(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(
    text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text, lower-cased and split into words on whitespace.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text gives an empty sketch.
    """

    def hash_shingles(word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(
                    *(
                        F.get(word_hashes, start + offset)
                        for offset in range(shingle_words)
                    )
                ),
                1,
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(word_hashes) - shingle_words, F.lit(0))
        )
        return F.when(F.size(word_hashes) > 0, F.transform(starts, hash_shingle))

    words = F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\S+"), 0)
    return _bottom_k(
        _hashes_or_empty(
            bind_once(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)
        ),
        size,
    )


def merge_sketches(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of both shingle sets."""
    return _bottom_k(F.concat(_hashes_or_empty(left), _hashes_or_empty(right)), size)


def _sketch_threshold(hashes: Column, size: int) -> Column:
    """Return the hash value up to which the sketch contains all of its text's shingles."""
    return F.coalesce(F.get(hashes, size - 1), F.lit(_MAX_HASH))


def distinct_shingles(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the number of distinct shingles."""
    count = F.size(_hashes_or_empty(hashes))
    return F.when(count < size, count).otherwise(
        (size - 1) * float(_MAX_HASH) / _sketch_threshold(hashes, size)
    )


def estimate_jaccard(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    union = merge_sketches(left, right, size)
    intersection = F.array_intersect(
        union, F.array_intersect(_hashes_or_empty(left), _hashes_or_empty(right))
    )
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def estimate_containment(
    part: Column, whole: Column, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``part`` that also occur in ``whole``. Returns 1 if ``part`` is empty.

    Returns null if ``whole`` is so much larger that its sketch threshold is below the smallest hash of ``part``.
    """
    part, whole = _hashes_or_empty(part), _hashes_or_empty(whole)
    comparable_count = bind_once(
        _sketch_threshold(whole, size),
        lambda threshold: F.size(F.filter(part, lambda value: value <= threshold)),
    )
    return F.when(F.size(part) == 0, 1.0).otherwise(
        F.try_divide(F.size(F.array_intersect(part, whole)), comparable_count)
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a lower-case hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(
                _hashes_or_empty(hashes), lambda value: F.lpad(F.hex(value), 16, "0")
            ),
            "",
        )
    )


def with_sketch(
    documents: DataFrame,
    text_column: str = "text",
    sketch_column: str = "sketch",
    size: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add or replace ``sketch_column`` with each text's sketch. Preserves all rows and requires no shuffle."""
    return documents.withColumn(
        sketch_column, sketch(text_or_empty(text_column), size, shingle_words)
    )


def merge_sketches_by_key(
    df: DataFrame,
    keys: Sequence[str],
    sketch_column: str = "sketch",
    size: int = SKETCH_SIZE,
) -> DataFrame:
    """Merge sketches into one per group, such as the pages of a book or the documents of a source.

    Null keys form their own group. Spark keeps only each group's smallest hashes within each task before the
    shuffle, so a skewed group costs no more than a small one.
    """
    rank_col = unique_column_name(df, "_rank")
    bottom_k_df = (
        df.select(*keys, F.explode_outer(sketch_column).alias(sketch_column))
        .distinct()
        .withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(*keys).orderBy(F.asc_nulls_last(sketch_column))
            ),
        )
        .filter(F.col(rank_col) <= size)
    )
    return bottom_k_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(sketch_column)).alias(sketch_column)
    )
