"""Counts unigrams and bigrams in component descriptions."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.functions.arrays import bind_once
from packlens.functions.descriptions import (
    LEMMAS,
    STOP_WORDS,
    bigrams,
    extract_content_terms,
)
from packlens.functions.text import extract_letter_terms
from packlens.operators.rows import count_rows
from packlens.operators.skew import fits_broadcast, lookup_join
from packlens.schemas import DESCRIPTION
from packlens.sources.scratch import materialize


def frequent_terms(
    df: DataFrame,
    group_cols: Sequence[str],
    min_count: int = 10,
    stop_words: Collection[str] = STOP_WORDS,
    lemmas: Mapping[str, str] = LEMMAS,
) -> DataFrame:
    """Return the frequent terms per group; include ``src_file`` in ``group_cols`` to count each file separately.

    A ``unigram`` is counted once per row that contains it. A ``bigram`` is counted on every occurrence.
    """
    terms = extract_content_terms(DESCRIPTION, stop_words, lemmas)
    ngrams = bind_once(
        terms, lambda words: F.concat(F.array_distinct(words), bigrams(words))
    )
    counts = count_rows(
        df.select(*group_cols, F.explode(ngrams).alias("term")),
        [*group_cols, "term"],
        "term_count",
    )
    kind = F.when(F.col("term").contains(" "), "bigram").otherwise("unigram")
    return counts.filter(F.col("term_count") >= min_count).select(
        *group_cols, kind.alias("kind"), "term", "term_count"
    )


def common_words(lines: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return, per source system, the words found in at least ``min_share`` of the lines with a description.

    Each distinct description is tokenized once and weighted by its line count. This is cheaper than feeding every
    line to an approximate sketch, and it makes ``estimated_lines`` exact.
    """
    descriptions = count_rows(
        lines.filter(F.isnotnull(DESCRIPTION)), ["src_sys_cd", DESCRIPTION], "lines"
    )
    # Append an empty sentinel term to every description to compute each system's total in the same aggregation.
    terms = F.array_append(F.array_distinct(extract_letter_terms(DESCRIPTION)), "")
    counts = materialize(
        descriptions.select("src_sys_cd", "lines", F.explode(terms).alias("term"))
        .groupBy("src_sys_cd", "term")
        .agg(F.sum("lines").alias("estimated_lines"))
        .withColumn("_system", F.array("src_sys_cd"))  # Null-safe join key
    )
    is_total = F.col("term") == ""
    totals = counts.filter(is_total).select(
        "_system", F.col("estimated_lines").alias("described_lines")
    )
    return (
        lookup_join(
            counts.filter(~is_total), totals, "_system", "inner", fits_broadcast(totals)
        )
        .filter(F.col("estimated_lines") >= F.col("described_lines") * min_share)
        .select("src_sys_cd", "term", "described_lines", "estimated_lines")
    )
