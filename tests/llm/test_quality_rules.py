"""Test text counts against a reference implementation, and learned rules against known rules and held-out labels."""

import json
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from packlens.llm import queries
from packlens.llm.decision_list import (
    Condition,
    Rule,
    SequentialCovering,
    first_matching_rule,
    rules_from_json,
    rules_to_json,
)
from packlens.llm.quality_rules import (
    learn_rules,
    build_rule_report,
    with_counts,
    apply_quality_rules,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_labelled_corpus,
    generate_text,
    generate_fuzz_texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    executed_plans,
    create_df,
    get_executed_plan,
    read_records,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
EXAMPLE_SCHEMA = "a double, b double, noise double, is_positive boolean"


def reference_counts(doc_id, text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_for_edge_case_and_very_long_texts(spark):
    rng = random.Random(36)
    unique_words = [f"w{i}" for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(37, 100),
        "a a a",
        "a a a a",
        "x\nx\r\nx\n \n \n#*$%&|<>\nx",
    ]
    texts += [" ".join(rng.choices("ab", k=count)) for count in range(12)]
    texts += [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            unique_words + unique_words[:20],
            unique_words * 2,
        )
    ]
    texts += [generate_text(rng, 200_000), "same " * 200_000, "=" * 2_000_000]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    result_df = apply_quality_rules(
        with_counts(with_conflicting_columns(documents(spark, rows))), []
    )
    assert_same_rows(
        result_df.select(*COUNT_COLUMNS), [reference_counts(*row) for row in rows]
    )


def test_filtering_on_result_computes_counts_once_and_preserves_other_columns(spark):
    rule = Rule((Condition("capital_share", True, 0.5),))
    text = generate_text(random.Random(38), 80)
    df = documents(spark, [(1, text), (2, text.upper()), (3, "SHORT")]).withColumn(
        "meta.lang", F.lit("xx")
    )
    result_df = apply_quality_rules(with_counts(df.repartition(2)), [rule])
    assert get_executed_plan(result_df.where("kept")).count("sort_array") == 1
    expected = [
        ("xx", True, None),
        ("xx", False, "capital_share > 0.5"),
        ("xx", False, None),
    ]
    assert_same_rows(result_df.select("`meta.lang`", "kept", "rule"), expected)


def test_rules_round_trip_and_report_counts_each_row_under_one_reason(spark):
    rules = [
        Rule(
            (
                Condition("capital_share", True, 0.2),
                Condition("word_length", False, 9.0),
            )
        )
    ]
    assert rules_from_json(rules_to_json(rules)) == rules
    text = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, text.upper()),
        (3, text.upper()),
        (4, None),
        (5, "again " * 70),
    ]
    result_df = apply_quality_rules(
        with_counts(with_conflicting_columns(documents(spark, rows))), rules
    )
    labels_df = create_df(
        spark,
        "doc_id long, quality int",
        [(1, 1), (1, 1), (2, 0), (3, 1), (4, None), (5, 0), (None, 0)],
    )
    expected = [
        ("kept", 3, 180, 2, 1.0),
        ("capital_share > 0.2 AND word_length <= 9.0", 2, 120, 2, 0.5),
    ]
    expected += [("too short", 1, 0, 0, None), ("repetitive", 1, 70, 1, 1.0)]
    assert_same_rows(
        build_rule_report(result_df.withColumn("reason", F.lit("own")), labels_df),
        expected,
    )
    assert build_rule_report(result_df.limit(0), labels_df).isEmpty()


@pytest.mark.parametrize(
    "slip",
    [
        {"is_above": "false"},
        {"threshold": "0.2"},
        {"threshold": None},
        {"threshold": math.nan},
        {"above": True},
    ],
)
def test_rules_from_json_rejects_malformed_rules(slip):
    valid_condition = {"statistic": "word_length", "is_above": False, "threshold": 2}
    assert list(map(str, rules_from_json(json.dumps([[valid_condition]])))) == [
        "word_length <= 2.0"
    ]
    for rules in (
        [[valid_condition | slip]],
        [[valid_condition], []],
        [valid_condition],
    ):
        with pytest.raises(ValueError, match="condition"):
            rules_from_json(json.dumps(rules))


def generate_noisy_examples(seed, count, wrong_share=0.0):
    rng = random.Random(seed)
    points = [
        [rng.randrange(10) / 10 for _ in range(2)] + [rng.random()]
        for _ in range(count)
    ]
    return [
        (a, b, c, (a > 0.65 and b < 0.35 or b > 0.85) != (rng.random() < wrong_share))
        for a, b, c in points
    ]


def test_recovers_known_rules_in_order_regardless_of_partitioning(spark):
    examples_df = create_df(spark, EXAMPLE_SCHEMA, generate_noisy_examples(39, 2000))
    rules = SequentialCovering().fit(examples_df, ["a", "b", "noise"])
    assert [set(map(str, rule.conditions)) for rule in rules] == [
        {"b > 0.85"},
        {"a > 0.65", "b <= 0.35"},
    ]
    assert (
        SequentialCovering().fit(examples_df.repartition(5), ["a", "b", "noise"])
        == rules
    )
    sql_predicate = F.expr(" OR ".join(map(str, rules)))
    assert examples_df.where(
        (first_matching_rule(rules).isNotNull() != sql_predicate)
        | (sql_predicate != F.col("is_positive"))
    ).isEmpty()


def test_pruning_drops_conditions_that_overfit_label_noise(spark):
    rules = SequentialCovering(min_support=10).fit(
        create_df(
            spark, EXAMPLE_SCHEMA, generate_noisy_examples(40, 3000, wrong_share=0.03)
        ),
        ["a", "b", "noise"],
    )
    holdout_df = create_df(spark, EXAMPLE_SCHEMA, generate_noisy_examples(41, 3000))
    assert (
        holdout_df.where(
            first_matching_rule(rules).isNotNull() != F.col("is_positive")
        ).count()
        < 30
    )
    assert all(
        len(rule.conditions) < SequentialCovering().max_conditions for rule in rules
    )


@pytest.mark.parametrize("values", [[], [0], [1], [None, 7]])
def test_uninformative_labels_produce_no_rules(spark, values):
    rng = random.Random(42)
    counts_df = with_counts(
        documents(spark, [(doc_id, generate_text(rng, 60)) for doc_id in range(20)])
    )
    labels_df = create_df(
        spark,
        "doc_id long, quality int",
        [(doc_id, value) for doc_id in range(20) for value in values],
    )
    assert learn_rules(counts_df, labels_df) == []


def test_rejects_low_quality_and_keeps_clean_documents_despite_edge_case_rows(
    spark, tmp_path
):
    rows, labels = generate_labelled_corpus(43, 400)
    edge_case_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1000)
    ] + [rows[1], {}]
    corpus_dir = write_corpus(
        tmp_path,
        documents=rows + edge_case_rows,
        labels=labels[:300] + labels[:9] + [{}],
    )
    results = queries.quality_rule_verdicts(spark, corpus_dir).collect()
    assert len(results) == len(rows + edge_case_rows)
    assert all(
        row.kept == (not row.base_failed and row.doc_id % 6 > 0) for row in results
    )


def test_sample_runs_without_python_udfs_and_matches_held_out_labels(spark, sample_dir):
    with executed_plans(spark) as plans:
        results = queries.quality_rule_verdicts(spark, sample_dir).collect()
    assert not re.search("Python|InArrow|InPandas|RDD", "".join(plans))
    expected = [
        reference_counts(row["doc_id"], row["text"])
        for row in read_records(sample_dir, "documents")
    ]
    assert_same_rows([row[:7] for row in results], expected)
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_records(sample_dir, "labels")
    }
    holdout_rows = [
        row
        for row in results
        if row.held_out and row.doc_id in quality_by_id and not row.base_failed
    ]
    assert (
        sum(row.kept == quality_by_id[row.doc_id] for row in holdout_rows)
        >= 0.98 * len(holdout_rows)
        > 30
    )
