"""Tests that compare sketch-based approximate queries with exact results."""

import math
from collections import defaultdict

from packlens.plans.labels import approx_confidence_quantiles
from packlens.plans.lines import approx_distinct_keys
from packlens.schemas import CATEGORY, COMPONENT, DESCRIPTION, LINE_KEY
from tests.support import read_records


def test_distinct_counts_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for line in read_records(folder, "bom_lines"):
        groups[False, line["src_sys_cd"]].append(line)
        groups[True, None].append(line)
    estimates = approx_distinct_keys(spark, folder).collect()
    assert {row[:2]: row.line_count for row in estimates} == {
        group: len(lines) for group, lines in groups.items()
    }
    for row in estimates:
        for name, column in (
            ("line_keys", LINE_KEY),
            ("components", COMPONENT),
            ("descriptions", DESCRIPTION),
        ):
            exact = len({line[column] for line in groups[row[:2]]} - {None})
            assert abs(row[name] - exact) <= max(0.05 * exact, 2)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    scores = defaultdict(list)
    for line in read_records(folder, "bom_lines"):
        label = (line[CATEGORY.label] or "").strip()
        confidence = line[CATEGORY.confidence]
        if (
            label not in ("", "nan", "NaN")
            and confidence is not None
            and not math.isnan(confidence)
        ):
            scores[label].append(confidence)
    estimates = approx_confidence_quantiles(spark, folder).collect()
    assert sorted(row.category for row in estimates) == sorted(scores)
    for row in estimates:
        values = scores[row.category]
        assert (row.line_count, row.low_confidence_lines) == (
            len(values),
            sum(value < 0.6 for value in values),
        )
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)
