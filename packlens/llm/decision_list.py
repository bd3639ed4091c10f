"""Learn an ordered list of interpretable threshold rules by sequential covering, as in IREP* (Cohen, 1995).

Each rule is grown on two thirds of the examples, adding one condition at a time by FOIL information gain until it
covers no negative examples. The remaining third is held out to prune the rule. Covered examples are then removed, and
the next rule is learned from the rest. All aggregation runs in Spark, so only histograms are collected to the driver.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Bin width is about 4% of the value (logarithmic), and constant (linear) below _SMALLEST_SCALE.
_BIN_WIDTH, _SMALLEST_SCALE = 0.04, 0.01
_PRUNING_ONE_IN = 3


class Condition(NamedTuple):
    """A threshold predicate: ``statistic > threshold`` if ``is_above``, otherwise ``statistic <= threshold``."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self) -> Column:
        return (
            F.col(self.statistic) > self.threshold
            if self.is_above
            else F.col(self.statistic) <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold!r}"


class Rule(NamedTuple):
    """A conjunction of conditions. Its string representation is a valid SQL predicate."""

    conditions: tuple[Condition, ...] = ()

    def holds(self) -> Column:
        return reduce(
            lambda acc, condition: acc & condition.holds(), self.conditions, F.lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a single ``CASE`` expression returning the text of the first matching rule, or null if none matches."""
    null_case = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(lambda acc, rule: acc.when(rule.holds(), str(rule)), rules, null_case)


def rules_to_json(rules: Sequence[Rule]) -> str:
    """Serialize rules to JSON so they can be stored, reviewed, edited and applied consistently to later batches."""
    return json.dumps(
        [[condition._asdict() for condition in rule.conditions] for rule in rules],
        indent=2,
    )


def _parse_condition(fields: dict) -> Condition:
    match fields:
        case {
            "statistic": str(statistic),
            "is_above": bool(is_above),
            "threshold": float(threshold),
            **others,
        }:
            if math.isfinite(threshold) and not others:
                return Condition(statistic, is_above, threshold)
    raise ValueError(
        f"A condition has a statistic, is_above as true or false, and a finite threshold, not {fields}"
    )


def rules_from_json(json_text: str) -> list[Rule]:
    """Parse ``rules_to_json`` output, raising on editing errors that would silently reject the wrong rows, or all."""
    rules = [
        Rule(tuple(map(_parse_condition, rule)))
        for rule in json.loads(json_text, parse_int=float)
    ]
    if Rule() in rules:
        raise ValueError(
            f"Rule {rules.index(Rule()) + 1} has no condition, so it would hold for every row"
        )
    return rules


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= tolerance and value < high
        ),
        low,
    )


def _build_histograms(
    examples_df: DataFrame, statistics: Sequence[str]
) -> dict[str, list[Row]]:
    """Return each statistic's non-empty bins in ascending order. The bin count is bounded by the range of a double."""
    values_df = examples_df.select(
        "is_positive", F.posexplode(F.array(*statistics)).alias("statistic", "value")
    )
    bin_index = F.floor(F.asinh(F.col("value") / _SMALLEST_SCALE) / _BIN_WIDTH)
    bins_df = values_df.groupBy("statistic", bin_index.alias("place")).agg(
        F.count_if("is_positive").alias("positives"),
        F.count("*").alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    histograms = defaultdict(list)
    for row in sorted(bins_df.collect()):
        histograms[statistics[row.statistic]].append(row)
    return histograms


def _candidate_splits(
    statistic: str, bins: list[Row]
) -> Iterator[tuple[float, int, Condition]]:
    """Yield ``(FOIL gain, gap width in bins, condition)`` for each split that improves precision."""
    positives = sum(row.positives for row in bins)
    total = sum(row.total for row in bins)
    positives_below = total_below = 0
    for lower, upper in pairwise(bins):
        positives_below = positives_below + lower.positives
        total_below = total_below + lower.total
        side_counts = {
            False: (positives_below, total_below),
            True: (positives - positives_below, total - total_below),
        }
        for is_above, (tp, covered) in side_counts.items():
            if tp * total > positives * covered:
                condition = Condition(
                    statistic, is_above, _round_number_between(lower.high, upper.low)
                )
                yield tp * math.log(
                    tp * total / (covered * positives)
                ), upper.place - lower.place, condition


@dataclass(frozen=True)
class SequentialCovering:
    """Rule learner that stops once a rule covers fewer than ``min_support`` positives or is below ``min_precision``.

    ``max_conditions`` limits rule length to keep rules readable.
    """

    min_support: int = 2
    min_precision: float = 0.9
    max_conditions: int = 4

    def _grow(self, examples_df: DataFrame, statistics: Sequence[str]) -> Rule:
        rule = Rule()
        while len(rule.conditions) < self.max_conditions:
            histograms = _build_histograms(examples_df.filter(rule.holds()), statistics)
            splits = [
                split
                for statistic, bins in histograms.items()
                for split in _candidate_splits(statistic, bins)
            ]
            if not splits:
                break
            rule = Rule((*rule.conditions, max(splits)[-1]))
        return rule

    def _prune(
        self, grown_rule: Rule, examples_df: DataFrame, is_holdout: Column
    ) -> Rule | None:
        """Return the best-scoring rule prefix on the holdout set that meets the support and precision thresholds."""
        prefixes = [
            Rule(grown_rule.conditions[: index + 1])
            for index in range(len(grown_rule.conditions))
        ]
        if not prefixes:
            return None

        def count_coverage(rule: Rule) -> Column:
            masks = (rule.holds(), rule.holds() & is_holdout)
            return F.array(
                *(
                    F.count_if(mask & label)
                    for mask in masks
                    for label in (F.col("is_positive"), True)
                )
            )

        scores = {
            rule: (holdout_tp + 1) / (holdout_covered + 2)
            for rule, (tp, covered, holdout_tp, holdout_covered) in zip(
                prefixes, examples_df.agg(*map(count_coverage, prefixes)).first()
            )
            if tp >= max(self.min_support, self.min_precision * covered)
            and 2 * holdout_tp >= holdout_covered
        }
        return max(scores, key=scores.get, default=None)

    def fit(self, examples_df: DataFrame, statistics: Sequence[str]) -> list[Rule]:
        """Learn rules that predict ``is_positive`` in the materialized ``examples_df`` from finite ``statistics``.

        The result is independent of row order and partitioning.
        """
        is_holdout = F.pmod(F.xxhash64(*statistics), _PRUNING_ONE_IN) == 0
        rules = []
        while rule := self._prune(
            self._grow(examples_df.filter(~is_holdout), statistics),
            examples_df,
            is_holdout,
        ):
            rules.append(rule)
            examples_df = examples_df.filter(~rule.holds())
        return rules
