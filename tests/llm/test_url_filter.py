"""URL rules and host reputations. All hosts here are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from packlens.llm import queries, reputation
from packlens.llm.reputation import (
    beta_lower_bound,
    compute_host_reputations,
    with_domains,
)
from packlens.llm.url_filter import Rule, classify_urls
from packlens.session import MAX_BROADCAST_BYTES, ROWS_PER_SALT
from tests.llm.corpora import with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, create_df, settings


def test_applies_longest_matching_rule_and_falls_back_to_labels(spark, tmp_path):
    cases = {
        "http://A.Example.NET/en/x?q=/#": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://planet/#http://example.com/de/": ("planet", "/", None, "allow"),
        "http://m.example.com/de/\nb": (
            "m.example.com",
            "/de/\nb",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://É.example.com/de": ("É.example.com", "/de", None, "allow"),
        "http://spam.example.org/fr/": ("spam.example.org", "/fr/", "org/fr/", "allow"),
        "example.net/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    for i in range(300):
        host, verdict = (
            ("spam.example.org", "block")
            if i < 30
            else (f"h{i % 9}.example.org", "allow")
        )
        cases[f"http://{host}/en/{i}.html"] = (host, f"/en/{i}.html", None, verdict)
    pages = [{"page_id": page_id, "url": url} for page_id, url in enumerate(cases)]
    labels = [
        {"doc_id": i, "quality": int(i >= 15), "toxic": int(15 <= i < 30)}
        for i in range(300)
    ]
    verdicts_df = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=pages, labels=labels)
    )
    expected = [(page_id, *case) for page_id, case in enumerate(cases.values())]
    assert_same_rows(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


@pytest.mark.parametrize(
    "options", [{}, {MAX_BROADCAST_BYTES.key: 0, ROWS_PER_SALT.key: 2}]
)
def test_new_hosts_inherit_domain_reputation_and_single_bad_page_does_not_block(
    spark, options
):
    labelled_urls = [(f"http://h{i % 10}.spam.test/", i % 23 > 0) for i in range(300)]
    labelled_urls += [
        (f"http://h{i % 7}.site{i % 6}.test/", i % 19 == 0) for i in range(900)
    ]
    outcomes_df = create_df(
        spark,
        "url string, is_bad boolean",
        [*labelled_urls, ("http://once.site1.test/", True), (None, None)],
    )
    expected = [
        ("http://new.spam.test/", "block"),
        ("http://new.spam.test/", "block"),
        ("http://h1.spam.test/terms", "allow"),
        ("http://once.site1.test/", "allow"),
        ("http://unknown.example/", "allow"),
        (None, "allow"),
    ]
    pages_df = with_conflicting_columns(create_df(spark, "url string", expected))
    with settings(spark, options):
        classified_df = classify_urls(
            pages_df, outcomes_df, [Rule("allow", "spam.test", "/terms")]
        )
        assert_same_rows(
            classified_df.select("url", "verdict", "_salt"),
            [(*row, "mine") for row in expected],
        )


def test_shrinkage_reduces_error_and_bounds_are_calibrated(spark):
    rng = np.random.default_rng(22)
    true_rates = {}
    for domain, rate in enumerate(rng.beta(2, 5, 60)):
        true_rates |= {
            f"h{host}.d{domain}.test": host_rate
            for host, host_rate in enumerate(rng.beta(20 * rate, 20 - 20 * rate, 8))
        }
    samples = {
        host: rng.random(rng.integers(1, 12)) < rate
        for host, rate in true_rates.items()
    }
    outcomes_df = create_df(
        spark,
        "host string, is_bad boolean",
        [(host, bool(is_bad)) for host in samples for is_bad in samples[host]],
    )
    estimates = compute_host_reputations(outcomes_df).collect()
    raw_mse = np.mean(
        [(samples[host].mean() - true_rates[host]) ** 2 for host in true_rates]
    )
    assert (
        np.mean([(row.bad_rate - true_rates[row.host]) ** 2 for row in estimates])
        < raw_mse / 3
    )
    assert (
        0.9
        < np.mean([true_rates[row.host] >= row.bad_rate_bound for row in estimates])
        < 0.995
    )


def test_posteriors_match_reference_message_passing(spark, monkeypatch):
    monkeypatch.setattr(reputation, "_correlation", lambda *_: 0.2)
    host_counts = {
        "a.x.com": (9, 7),
        "b.x.com": (2, 0),
        "a.y.com": (30, 3),
        "a.z.org": (5, 5),
        "new.z.org": (0, 0),
    }
    leaf_counts = {
        tuple(reversed(host.split("."))): np.array(counts, float)
        for host, counts in host_counts.items()
    }

    def compute_evidence(node):
        children = {
            host[: len(node) + 1] for host in leaf_counts if host[: len(node)] == node
        }
        return (
            leaf_counts[node]
            if node in leaf_counts
            else sum(map(compute_upward_message, children))
        )

    def compute_upward_message(node):
        return compute_evidence(node) / (
            1 + max(compute_evidence(node)[0] - 1, 0) * 0.2
        )

    def compute_posterior(node):
        if not node:
            return compute_evidence(node) + [2, 1]
        strength, bad_count = compute_posterior(node[:-1]) - compute_upward_message(
            node
        )
        return np.array([1, bad_count / strength]) * (
            1 / (0.2 + 0.8 / (strength + 1)) - 1
        ) + compute_evidence(node)

    pages = [
        (host, i < bad_count)
        for host, (page_count, bad_count) in host_counts.items()
        for i in range(page_count)
    ]
    reputations_df = compute_host_reputations(
        create_df(spark, "host string, is_bad boolean", [*pages, ("new.z.org", None)])
    )
    expected = {
        host: compute_posterior(node)[1] / compute_posterior(node)[0]
        for host, node in zip(host_counts, leaf_counts)
    }
    assert dict(reputations_df.select("host", "bad_rate").collect()) == pytest.approx(
        expected
    )


def test_long_url_is_classified_without_truncation(spark):
    host = "a." * 100_000 + "example.net"
    path = "/x" * 500_000
    pages_df = create_df(
        spark, "url string, is_bad boolean", [(f"https://{host}{path}?q", False)]
    )
    classified_df = classify_urls(pages_df, pages_df, [Rule("block", "net", "/")])
    assert_same_rows(
        classified_df.select("host", "path", "verdict"), [(host, path, "block")]
    )


def test_beta_lower_bound_approximates_simulated_quantile(spark):
    shapes = [
        (0.01, 3.0),
        (0.5, 0.5),
        (1.0, 1.0),
        (2.0, 9.0),
        (8.0, 1.0),
        (30.0, 5.0),
        (4000.0, 9000.0),
    ]
    bounds_df = create_df(spark, "a double, b double", shapes).select(
        beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    simulated = [
        np.quantile(np.random.default_rng(23).beta(*shape, 100_000), 0.05)
        for shape in shapes
    ]
    assert [bound for (bound,) in bounds_df.collect()] == pytest.approx(
        simulated, abs=0.01
    )


def test_extracts_registered_domains(spark):
    expected = [
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("user@www.example.com.:8080", "example.com", "com"),
        ("192.0.2.7:80", "192.0.2.7", ""),
        ("localhost", "localhost", "localhost"),
        ("", "", ""),
    ]
    assert_same_rows(with_domains(create_df(spark, "host string", expected)), expected)
