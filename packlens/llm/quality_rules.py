"""Rule-based document filtering: two fixed base rules, followed by a decision list learned from labels.

All logic uses native Spark expressions. Each text is reduced to counts within its row, so text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.functions.arrays import bind_once
from packlens.functions.text import find_all
from packlens.llm.corpus import checkpoint_to_parquet, text_or_empty
from packlens.llm.decision_list import Rule, SequentialCovering, first_matching_rule
from packlens.operators.rows import named

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_WINDOW_WORDS = 3
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
# Character classes to count. Symbols are characters typical of markup and decoration.
_CHARACTER_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_marks": r"[\p{P}\p{S}]",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_PATTERNS,
)
# Features available to learned rules, as (numerator, denominator) count columns.
RATIO_STATISTICS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(_: Column, position: Column) -> Column:
        # Trailing n-grams are truncated, each to a different length, so they never match another n-gram.
        ngram = F.concat_ws(
            " ", *(F.get(words, position + offset) for offset in range(_WINDOW_WORDS))
        )
        return F.struct(ngram.alias("words"), position.alias("place"))

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.filter(sorted_ngrams, is_duplicate)["place"]

    starts = bind_once(
        F.sort_array(F.transform(words, build_ngram)), find_duplicate_positions
    )
    covered_positions = F.transform(
        starts,
        lambda start: F.array(*(start + offset for offset in range(_WINDOW_WORDS))),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _counts(text: Column) -> Column:
    def build_counts_struct(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in _CHARACTER_PATTERNS.items()
            },
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)
    )
    return bind_once(
        F.struct(
            find_all(text, f"{_WORD_CHAR_PATTERN}+").alias("words"),
            non_blank_lines.alias("lines"),
        ),
        build_counts_struct,
    )


def with_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace the ``COUNT_COLUMNS``, computed over the full text. All rows are preserved.

    Words are split on ASCII whitespace, and blank lines are ignored. ``word_chars`` counts the code points in words,
    ``n_dup_lines`` the lines that duplicate an earlier one, and ``n_repeat_words`` the words covered by a trigram
    that occurs more than once. All counts are 0 for a null or blank text. Processing a text takes about 40 times its
    size in heap memory and runs in near-linear time.
    """
    counts = F.array(_counts(text_or_empty(text_column)))
    # Using a generator ensures the counts are evaluated once, regardless of how many filters reference them.
    return documents.drop(*COUNT_COLUMNS).select("*", F.inline(counts))


def _statistic_columns() -> dict[str, Column]:
    return {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIO_STATISTICS.items()
    }


def _fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def _mean_labels(labels: DataFrame, label_column: str) -> DataFrame:
    label = F.col(label_column).cast("double")
    return (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
    )


def learn_rules(
    counts_df: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    learner: SequentialCovering = SequentialCovering(),
) -> list[Rule]:
    """Learn rules that reject documents labelled 0, training on all labelled documents that pass the base rules.

    Documents with identical statistics are merged into one example, which is low quality if its mean label is below
    0.5. Labels other than 0 and 1, and labels with a null or unmatched id, are ignored. No rules are returned unless
    both classes are present.
    """
    mean_labels = _mean_labels(labels, label_column)
    features = (
        counts_df.filter(~_fails_base_rules())
        .select("doc_id", *named(_statistic_columns()))
        .distinct()
    )
    examples = (
        features.join(mean_labels, "doc_id")
        .groupBy(*RATIO_STATISTICS)
        .agg((F.avg("label") < 0.5).alias("is_positive"))
    )
    return learner.fit(
        checkpoint_to_parquet(examples, "examples"), list(RATIO_STATISTICS)
    )


def apply_quality_rules(counts_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace the ``RATIO_STATISTICS``, ``base_failed``, the first matching learned ``rule``, and ``kept``.

    The base rules reject texts that are too short (including null or empty) or mostly repetitive. The learned rules
    apply to the rest. All rows are preserved, and identical texts get the same result. Empty input returns no rows.
    """
    statistics_df = counts_df.withColumns(
        {**_statistic_columns(), "base_failed": _fails_base_rules()}
    )
    evaluated_df = statistics_df.withColumn(
        "rule", F.when(~F.col("base_failed"), first_matching_rule(rules))
    )
    return evaluated_df.withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))


def build_rule_report(
    evaluated_df: DataFrame, labels: DataFrame, label_column: str = "quality"
) -> DataFrame:
    """Report each rule's coverage and accuracy from ``apply_quality_rules`` output, ideally using held-out labels.

    Returns one row per observed ``reason``: ``too short``, ``repetitive``, a learned rule, or ``kept``. Each row has
    the number of ``documents``, ``words`` and ``labelled`` documents, and ``agreement``, the fraction of labelled
    documents whose label matches the decision (null if there are none). Labels are handled as in ``learn_rules``,
    and duplicate rows are counted individually.
    """
    base_reason = F.when(F.col("n_words") < MIN_WORDS, "too short").when(
        F.col("base_failed"), "repetitive"
    )
    reason = F.coalesce(base_reason, "rule", F.lit("kept")).alias("reason")
    # Pre-aggregate by id so that a hot or null key does not skew the join.
    totals_by_id = evaluated_df.groupBy("doc_id", "kept", reason).agg(
        F.count("*").alias("rows"), F.sum("n_words").alias("words")
    )
    matches_label = F.col("kept") == (F.col("label") >= 0.5)
    n_labelled, n_matching = (
        F.sum(F.when(condition, F.col("rows")).otherwise(0))
        for condition in (matches_label.isNotNull(), matches_label)
    )
    aggregations = {
        "documents": F.sum("rows"),
        "words": F.sum("words"),
        "labelled": n_labelled,
        "agreement": F.try_divide(n_matching, n_labelled),
    }
    return (
        totals_by_id.join(_mean_labels(labels, label_column), "doc_id", "left")
        .groupBy("reason")
        .agg(*named(aggregations))
    )
