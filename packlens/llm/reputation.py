"""Empirical-Bayes host reputation: estimates the probability that a page from each web host is bad.

The model is hierarchical. A host's rate is drawn from a beta distribution centred on its registered domain's rate,
the domain's on its suffix's, and the suffix's on the global rate. The dispersion of each level is estimated from the
data. Hosts with few labelled pages are shrunk towards related hosts, while those with many rely on their own labels.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.operators.rows import named
from packlens.operators.skew import fits_broadcast, lookup_join
from packlens.sources.scratch import materialize

# Common multi-label public suffixes. Pass a complete list for a real crawl.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.au",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "org.au",
    "org.uk",
)
_LEVELS = ("host", "domain", "suffix", "world")
# Bounds on the intraclass correlation, and the default used when there is too little data to estimate it.
_MIN_CORRELATION = 0.002
_DEFAULT_CORRELATION = 0.1
_MAX_CORRELATION = 0.5


def with_domains(
    hosts: DataFrame, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Add the registered ``domain`` and public ``suffix`` of ``host``, ignoring any userinfo, port or trailing dot.

    An IP address is its own domain and has an empty suffix.
    """
    hostname = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    n_suffix_labels = F.lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        n_suffix_labels = F.when(
            F.substring_index(hostname, ".", -count).isin(list(compound_suffixes)),
            count,
        ).otherwise(n_suffix_labels)
    is_ip_address = hostname.rlike(r"\A([\d.]+\z|\[)")

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    domain = F.when(is_ip_address, hostname).otherwise(
        get_last_labels(n_suffix_labels + 1)
    )
    return hosts.withColumns(
        {
            "domain": domain,
            "suffix": F.when(is_ip_address, "").otherwise(
                get_last_labels(n_suffix_labels)
            ),
        }
    )


def _correlation(counts: DataFrame, parent: str) -> float:
    """Estimate a level's beta-binomial correlation by the method of moments over the children of each parent.

    One standard error is added, because an underestimate would make the posteriors overconfident.
    """
    pages, bad_pages = F.col("pages"), F.col("bad")
    rate = F.sum(bad_pages) / F.sum(pages)
    variance = rate * (1 - rate)
    dof = F.count("*") - 1
    grouped_by_parent = counts.filter(pages > 0).groupBy(parent)
    moments = grouped_by_parent.agg(
        (
            F.sum(bad_pages * bad_pages / pages)
            - F.sum(bad_pages) * rate
            - variance * dof
        ).alias("excess"),
        (variance * (F.sum(pages) - F.sum(pages * pages) / F.sum(pages) - dof)).alias(
            "scale"
        ),
        (2 * variance**2 * dof).alias("noise"),
    )
    excess, scale = (
        moments.filter("noise > 0")
        .agg(F.sum("excess") + F.sqrt(F.sum("noise")), F.sum("scale"))
        .first()
    )
    if scale is None or scale < 1:
        return _DEFAULT_CORRELATION
    return min(max(excess / scale, _MIN_CORRELATION), _MAX_CORRELATION)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta distribution's lower bound at a ``confidence`` above 0.5, using Paulson's approximation."""
    z = NormalDist().inv_cdf(confidence)
    u = 1 / (9 * alpha)
    v = 1 / (9 * F.greatest(beta, F.lit(0.5)))
    root = F.sqrt(
        F.greatest(u * (1 - v) ** 2 + v * (1 - u) ** 2 - z * z * u * v, F.lit(0.0))
    )
    numerator = (1 - u) ** 2 - z * z * u
    odds = (
        F.when(
            (u < 1) & (numerator > 0), numerator / ((1 - u) * (1 - v) + z * root)
        ).otherwise(0.0)
        ** 3
        * v
        / u
    )
    return odds / (1 + odds)


def compute_host_reputations(
    outcomes: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute one reputation row per ``host`` from pages whose ``is_bad`` is true, false or null (unlabelled).

    Each row has ``labelled_pages``, the posterior mean ``bad_rate``, and ``bad_rate_bound``, a lower bound on the
    true rate at the given confidence. If no page is labelled, every host keeps a weak prior centred on 0.5.
    """
    host_counts = outcomes.groupBy("host").agg(
        F.count("is_bad").cast("double").alias("pages"),
        F.count_if("is_bad").cast("double").alias("bad"),
    )
    counts = with_domains(host_counts, compound_suffixes).withColumn("world", F.lit(""))

    # Bottom-up pass: pages within a group are correlated, so only their effective sample size rolls up to the parent.
    levels = []
    for parent_index, (level, parent) in enumerate(zip(_LEVELS, _LEVELS[1:]), 1):
        counts = materialize(counts)
        correlation = _correlation(counts, parent)
        counts = counts.withColumn(
            "weight", 1 / (1 + F.greatest(F.col("pages") - 1, F.lit(0)) * correlation)
        )
        levels.append((level, parent, correlation, counts))
        weighted_sums = (
            F.sum(F.col(name) * F.col("weight")).alias(name)
            for name in ("pages", "bad")
        )
        counts = counts.groupBy(*_LEVELS[parent_index:]).agg(*weighted_sums)

    # Top-down pass: each group's prior is its parent's leave-one-out posterior, widened by the correlation.
    pages = F.col("pages")
    bad_pages = F.col("bad")
    weight = F.col("weight")
    posteriors = counts.select(
        "world", (bad_pages + 1).alias("alpha"), (pages + 2).alias("strength")
    )
    for level, parent, correlation, counts in reversed(levels):
        parent_posteriors = materialize(posteriors.select(parent, "alpha", "strength"))
        joined_df = lookup_join(
            counts,
            parent_posteriors,
            parent,
            "inner",
            fits_broadcast(parent_posteriors),
        )
        leave_one_out_strength = F.col("strength") - pages * weight
        prior_rate = (F.col("alpha") - bad_pages * weight) / leave_one_out_strength
        prior_strength = (
            1 / (correlation + (1 - correlation) / (leave_one_out_strength + 1)) - 1
        )
        posterior_columns = {
            "alpha": prior_rate * prior_strength + bad_pages,
            "strength": prior_strength + pages,
        }
        posteriors = joined_df.select(level, "pages", *named(posterior_columns))
    alpha = F.col("alpha")
    strength = F.col("strength")
    return posteriors.select(
        "host",
        pages.cast("long").alias("labelled_pages"),
        (alpha / strength).alias("bad_rate"),
        beta_lower_bound(alpha, strength - alpha, confidence).alias("bad_rate_bound"),
    )
