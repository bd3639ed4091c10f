"""Check that each query with a reference SQL statement returns the same rows as that statement in DuckDB."""

import inspect
import re

import pytest

from packlens.plans.catalog import all_queries
from packlens.session import (
    MAX_BROADCAST_BYTES,
    MAX_INLINE_ABBREVIATIONS,
    ROWS_PER_SALT,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    run_selected_queries,
    settings,
)

QUERIES = all_queries()
SLOW_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# Queries that have no reference SQL but also join on skewed keys.
JOIN_STRATEGY_QUERIES = (
    "cues_in_sections",
    "locate_spoken_words",
    "resolve_selection_spans",
    "section_listening",
    "selections_outside_cues",
)

# Force the large-input code paths on small tables: disable broadcasts and treat most keys as hot.
LARGE_INPUT_CONF = {
    ROWS_PER_SALT.key: 3,
    MAX_BROADCAST_BYTES.key: 0,
    MAX_INLINE_ABBREVIATIONS.key: 2,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}


def run_with_plan_checks(request, spark, folder):
    """Run the selected queries and check all executed plans for slow operators, including materialization steps."""
    with executed_plans(spark) as plans:
        query_results = run_selected_queries(
            request, lambda name: QUERIES[name](spark, folder)
        )
    assert plans and not [
        plan for plan in plans if re.search(SLOW_OPERATOR_PATTERN, plan)
    ]
    return query_results


@pytest.fixture(scope="module")
def results(request, spark, folder):
    return run_with_plan_checks(request, spark, folder)


@pytest.fixture(scope="module")
def salted_results(request, spark, odd_dir):
    with settings(spark, LARGE_INPUT_CONF):
        return run_with_plan_checks(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_with_plan_checks(request, spark, empty_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, folder, name):
    assert_matches_sql(results(name), folder, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_salted_and_shuffled_query_matches_reference_sql(salted_results, odd_dir, name):
    assert_matches_sql(salted_results(name), odd_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", JOIN_STRATEGY_QUERIES)
def test_salting_and_shuffling_preserve_results(spark, salted_results, odd_dir, name):
    assert_same_rows(salted_results(name).rows, QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_only_summary_rows(empty_results, name):
    expected_row_counts = {
        "mapping_coverage": 1,
        "approx_distinct_keys": 1,
        "confidence_threshold_sweep": 20,
    }
    assert len(empty_results(name).rows) == expected_row_counts.get(name, 0)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cross_joins_or_row_at_a_time_udfs(empty_results, name):
    assert not re.search(SLOW_OPERATOR_PATTERN, empty_results(name).plan)
