"""Allows or blocks pages by URL, applying explicit rules first and falling back to host reputation."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.llm.corpus import text_or_empty
from packlens.llm.reputation import COMPOUND_SUFFIXES, compute_host_reputations
from packlens.operators.skew import fits_broadcast, lookup_join
from packlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def with_host_and_path(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host``, which follows the first ``://`` and has A to Z lower-cased, and ``path``, up to ``?`` or ``#``.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def _longest_matching_rule(rules: Sequence[Rule], field: str) -> Column:
    """Return ``field`` of the longest matching rule. Ties prefer the longer host, then block rules."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    ):
        case_expr = case_expr.when(
            rule.fits(F.col("host"), F.col("path")), getattr(rule, field)
        )
    return case_expr


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, the host's reputation, the matching ``rule``, if any, and a ``verdict``.

    Reputations are learned from ``outcomes``, which has a ``url`` and ``is_bad`` for each labelled page. If no rule
    matches, a page is blocked when its host's rate of bad pages exceeds ``max_bad_rate`` with the given confidence.
    URLs without a host share the reputation of the empty host. All rows are preserved, including duplicates, and
    existing columns with the same names are replaced. ``rules`` compile to a single CASE expression, so they are
    best suited to a manually maintained list.
    """
    parsed = with_host_and_path(pages)
    labelled_hosts = with_host_and_path(outcomes).select("host", "is_bad")
    all_hosts = labelled_hosts.unionByName(
        parsed.select("host"), allowMissingColumns=True
    )
    reputations = materialize(
        compute_host_reputations(all_hosts, confidence, compound_suffixes)
    )
    without_reputation = parsed.drop(*reputations.drop("host").columns)
    with_reputation = lookup_join(
        without_reputation, reputations, "host", "left", fits_broadcast(reputations)
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce(_longest_matching_rule(rules, "verdict"), reputation_verdict)
    return with_reputation.withColumns(
        {"rule": _longest_matching_rule(rules, "name"), "verdict": verdict}
    )
