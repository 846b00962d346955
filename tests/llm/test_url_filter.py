"""Tests for URL rules on hand-written cases, and host reputation on simulated hosts with known true rates."""

import math
from collections import defaultdict
from statistics import NormalDist

import numpy as np

from panelwright.llm.jobs import URL_RULES, label_pages
from panelwright.llm.public_suffixes import read_suffix_rules, with_domains
from panelwright.llm.url_filter import filter_urls, compute_host_reputation
from panelwright.session import create_small_dataframe
from tests.llm.support import documents, with_clashing_columns
from tests.support import assert_rows_equal

OUTCOMES_SCHEMA = "url string, is_bad boolean"


def labelled(host: str, bad_count: int, good_count: int) -> list[tuple]:
    return [
        (f"http://{host}/", is_bad)
        for is_bad in [True] * bad_count + [False] * good_count
    ]


def reference_prior_strength(counts: dict[tuple, np.ndarray]) -> float:
    """Estimate one level's prior strength from the mean squares between and within the siblings of each parent."""
    counts_by_parent = defaultdict(list)
    for path, node_counts in counts.items():
        counts_by_parent[path[:-1]].append(node_counts)
    between = within = effective_size = 0
    for pages, bad in (
        np.transpose(siblings) for siblings in counts_by_parent.values()
    ):
        between += (pages * (bad / pages - bad.sum() / pages.sum()) ** 2).sum()
        within += (bad * (1 - bad / pages)).sum()
        effective_size += pages.sum() - (pages**2).sum() / pages.sum()
    between_dof = len(counts) - len(counts_by_parent)
    between = between / between_dof
    within = within / sum(pages - 1 for pages, _ in counts.values())
    return (
        min(max(effective_size / between_dof * within / (between - within), 1), 1000)
        if between > within
        else 1000
    )


def reference_priors(
    counts: dict[tuple, np.ndarray],
) -> dict[tuple, tuple[float, float]]:
    """Return the prior mean and strength for each path of domain labels, given all ``(pages, bad)`` counts."""
    if list(counts) == [()]:
        return {(): (0.5, 1.0)}
    strength = reference_prior_strength(counts)
    parent_counts = defaultdict(lambda: np.zeros(2))
    priors = {}
    effective_counts = {
        path: node_counts * (strength + 1) / (strength + node_counts[0])
        for path, node_counts in counts.items()
    }
    for path, node_counts in effective_counts.items():
        parent_counts[path[:-1]] += node_counts
    parent_priors = reference_priors(parent_counts)
    for path, node_counts in effective_counts.items():
        parent_mean, parent_strength = parent_priors[path[:-1]]
        pages, bad = (
            parent_counts[path[:-1]]
            - node_counts
            + (parent_strength, parent_strength * parent_mean)
        )
        priors[path] = bad / pages, strength * pages / (strength + pages + 1)
    return priors


def reference_reputations(counts: dict[tuple, np.ndarray]) -> list[tuple]:
    """Return ``(host, bad_rate, lower_bound)`` rows, computing the bound by bisection."""
    rows = []
    for path, (mean, strength) in reference_priors(counts).items():
        pages, bad = counts[path] + (strength, strength * mean)
        low, high = 0, bad / pages
        for _ in range(50):
            middle = (low + high) / 2
            is_below_bound = bad / pages - middle > NormalDist().inv_cdf(
                0.95
            ) * math.sqrt(middle * (1 - middle) / (pages + 1))
            low, high = (middle, high) if is_below_bound else (low, middle)
        rows.append((".".join(path[::-1]), bad / pages, low))
    return rows


def test_applies_longest_matching_rule_and_falls_back_to_reputation(spark):
    cases = [
        (
            "https://WWW.Example.com/en/a?x=/b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=http://a.net/fr/", "example.com", "", None, "allow"),
        ("x://net/fr/\n1", "net", "/fr/\n1", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (
            "http://a.net/es/" + "x" * 10**6,
            "a.net",
            "/es/" + "x" * 10**6,
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://spam.com/", "spam.com", "/", "com/", "allow"),
        ("http://a.farm.co.uk/", "a.farm.co.uk", "/", None, "block"),
        ("http://new.farm.co.uk:8080/", "new.farm.co.uk:8080", "/", None, "block"),
        ("http://unlucky.news.co.uk/", "unlucky.news.co.uk", "/", None, "allow"),
        ("http://new.news.co.uk/", "new.news.co.uk", "/", None, "allow"),
    ]
    outcomes = (
        labelled("spam.com", 30, 0)
        + labelled("unlucky.news.co.uk", 1, 0)
        + [("http://a.org/", None)]
    )
    for subdomain in "abc":
        outcomes += labelled(f"{subdomain}.farm.co.uk", 19, 1) + labelled(
            f"{subdomain}.news.co.uk", 2, 98
        )
    pages_df = with_clashing_columns(
        create_small_dataframe(
            spark, [(None, case[0]) for case in cases], "page_id long, url string"
        )
    )
    verdicts_df = filter_urls(
        pages_df,
        with_clashing_columns(create_small_dataframe(spark, outcomes, OUTCOMES_SCHEMA)),
        URL_RULES,
    )
    assert_rows_equal(
        verdicts_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )
    assert_rows_equal(
        filter_urls(pages_df, create_small_dataframe(spark, [], OUTCOMES_SCHEMA))
        .select("verdict")
        .distinct(),
        [("allow",)],
    )


def test_shrinkage_outperforms_raw_rates_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rate_by_host = {}
    outcomes = []
    for domain, mean in enumerate(rng.beta(2, 4, 80)):
        for host_index, rate in enumerate(rng.beta(20 * mean, 20 * (1 - mean), 10)):
            host = f"h{host_index}.d{domain}.{'com' if domain % 2 else 'org'}"
            page_count = rng.integers(1, 15)
            true_rate_by_host[host], bad_count = rate, rng.binomial(page_count, rate)
            outcomes += labelled(host, bad_count, page_count - bad_count)
    outcomes = create_small_dataframe(spark, outcomes, OUTCOMES_SCHEMA)
    hosts_pdf = compute_host_reputation(outcomes, outcomes).toPandas()
    true_rates = hosts_pdf["host"].map(true_rate_by_host)
    assert ((hosts_pdf["bad_rate"] - true_rates) ** 2).mean() < 0.3 * (
        (hosts_pdf["bad"] / hosts_pdf["labelled"] - true_rates) ** 2
    ).mean()
    assert 0.88 < (hosts_pdf["lower_bound"] <= true_rates).mean() < 0.99
    counts = defaultdict(lambda: np.zeros(2))
    for url, is_bad in outcomes.collect():
        counts[tuple(url[7:-1].split(".")[::-1])] += (1, is_bad)
    assert_rows_equal(
        hosts_pdf[["host", "bad_rate", "lower_bound"]].to_numpy(),
        reference_reputations(counts),
    )


def test_suffix_rules_of_any_length_with_wildcards_and_exceptions(spark, tmp_path):
    def assert_domains(domain_by_host: dict[str, str], *rules) -> None:
        hosts_df = create_small_dataframe(spark, zip(domain_by_host), "host string")
        assert_rows_equal(
            with_domains(hosts_df, *rules).drop("suffix"), domain_by_host.items()
        )

    assert_domains(
        {
            "www.innocent.com.ar": "innocent.com.ar",
            "me@a.b.org.:80": "b.org",
            "10.0.0.1": "10.0.0.1",
        }
    )
    (tmp_path / "rules").write_text(
        "// comment\n\n*.ck\n!www.ck\nak.us\nk12.ak.us remark\n"
    )
    matched_domains = {
        "x.a.b.ck": "a.b.ck",
        "x.www.ck": "www.ck",
        "x.y.k12.ak.us": "y.k12.ak.us",
        "x.y.ak.us": "y.ak.us",
    }
    assert_domains(
        matched_domains | {"ck": "ck", "": "", "a.com.ar": "com.ar"},
        read_suffix_rules(tmp_path / "rules"),
    )


def test_pages_inherit_labels_from_matching_documents(spark):
    html = "<nav>menu</nav><article><h1>Fish</h1><p>{} &amp; <b>chips</b></p></article><footer>end</footer>"
    pages = [(name, html.format(name)) for name in ("Fish", "Spam", "Eggs")] + [
        ("empty", None)
    ]
    docs_df = documents(
        spark, [(1, "Fish &\nchips"), (2, "Spam & chips"), (3, "Spam & chips"), (4, "")]
    )
    labels_df = create_small_dataframe(
        spark,
        [(1, 1, None), (2, 1, 0), (3, 1, 1), (4, 0, 0)],
        "doc_id long, quality int, toxic int",
    )
    outcomes_df = label_pages(
        create_small_dataframe(spark, pages, "url string, html string"),
        docs_df,
        labels_df,
    )
    assert_rows_equal(outcomes_df, [("Fish", False), ("Spam", True)])
