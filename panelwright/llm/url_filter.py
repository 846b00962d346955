"""URL filtering by explicit allow/block rules, falling back to an empirical Bayes estimate of host reputation.

Labelled pages are counted by host, registered domain and public suffix. Each level's bad-page rate has a beta prior.
The prior mean is the parent level's estimate, excluding the pages being scored, and the prior strength is estimated
from the variance of the rates at that level. A host with few labels is therefore shrunk towards its domain's rate,
while a host with many labels is scored mostly on its own data.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    md5,
    regexp_extract,
    sqrt,
    struct,
    translate,
    unhex,
    when,
)

from panelwright.llm.public_suffixes import DEFAULT_SUFFIX_RULES, with_domains
from panelwright.llm.tables import materialize_lookup_table, store

ALLOW, BLOCK = "allow", "block"

LEVELS = ("suffix", "domain", "host")

# Bounds on prior strength, as a pseudo-count of pages, and the default when no two siblings have labels to compare.
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 10.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to the path, query or fragment, ASCII-lowercased; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding any query string or fragment."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    suffixes: Collection[str] = DEFAULT_SUFFIX_RULES,
) -> DataFrame:
    """Classify each ``(page_id, url)`` row as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``lower_bound``. The longest
    matching rule applies, with ties going to the one listed first. If no rule matches, a page is blocked when its
    host's bad-page rate exceeds ``max_bad_rate`` with the given posterior ``confidence``. See
    :func:`compute_host_reputation` for ``outcomes`` and ``with_domains`` for the ``suffixes`` rules.

    URLs may be of any length. A null or malformed URL has an empty host, which is scored like any other. Ids may be
    null or duplicated, and empty input produces empty output.
    """
    url = col("url")
    parsed_urls = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    reputation = compute_host_reputation(pages, outcomes, confidence, suffixes)
    reputation = materialize_lookup_table(
        reputation.select(_hash_host("host").alias("key"), "bad_rate", "lower_bound"),
        "reputation",
    )
    scored_urls = parsed_urls.join(reputation, _hash_host("host") == col("key"), "left")

    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    rules_by_priority = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    reputation_verdict = when(col("lower_bound") > max_bad_rate, BLOCK).otherwise(ALLOW)
    fallback = struct(
        lit(None).cast("string").alias("name"), reputation_verdict.alias("verdict")
    )
    scored_urls = scored_urls.withColumn(
        "decision", coalesce(*map(match_rule, rules_by_priority), fallback)
    )
    return scored_urls.selectExpr(
        *parsed_urls.columns,
        "decision.name AS rule",
        "decision.verdict",
        "bad_rate",
        "lower_bound",
    )


def _hash_host(host_col: str) -> Column:
    """Hash a host to a fixed 16-byte join key, so that a table's row count bounds its size."""
    return unhex(md5(host_col))


def compute_host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = DEFAULT_SUFFIX_RULES,
) -> DataFrame:
    """Compute the ``labelled`` and ``bad`` page counts and the posterior bad-page rate of each host in either table.

    ``outcomes`` has one ``(url, is_bad)`` row per labelled page; null labels are ignored. The posterior is a beta
    distribution with mean ``bad_rate`` and effective sample size ``evidence``. ``lower_bound`` is its one-sided Wilson
    score bound: the rate that lies z of its own standard deviations below the mean, where z is the normal quantile of
    ``confidence``. If there are no labels at all, every bound is low.
    """
    all_urls = pages.select("url", lit(None).cast("boolean").alias("is_bad")).union(
        outcomes.select("url", "is_bad")
    )
    hosts = all_urls.groupBy(extract_host(col("url")).alias("host"))
    hosts = hosts.agg(
        count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    hosts = store(
        with_domains(hosts, suffixes).withColumn("world", lit(True)), "host-outcomes"
    )

    # Roll up counts, down-weighting each child to its effective sample size so no single child dominates its parent.
    level_df, levels = hosts, []
    for depth in reversed(range(len(LEVELS))):
        parent_keys = ["world", *LEVELS[:depth]]
        strength = _estimate_prior_strength(level_df, parent_keys)
        level_df = level_df.withColumn(
            "weight", (strength + 1) / (strength + col("labelled"))
        )
        levels.append((level_df, parent_keys, strength))
        weighted_counts = [
            F.sum(col("weight") * col(name)).alias(name) for name in ("labelled", "bad")
        ]
        level_df = store(
            level_df.groupBy(*parent_keys).agg(*weighted_counts), "reputation-level"
        )

    priors = level_df.withColumns(
        {"prior_mean": lit(0.5), "prior_strength": lit(_MIN_STRENGTH)}
    )
    for level_df, parent_keys, strength in reversed(levels):
        parents = priors.select(
            *parent_keys,
            struct("labelled", "bad", "prior_mean", "prior_strength").alias("parent"),
        )
        leave_one_out_evidence = expr(
            "parent.prior_strength + parent.labelled - weight * labelled"
        )
        prior_mean = (
            expr(
                "parent.prior_strength * parent.prior_mean + parent.bad - weight * bad"
            )
            / leave_one_out_evidence
        )
        # Uncertainty in the parent's rate widens the prior; this strength matches the combined variance.
        prior_strength = (
            strength * leave_one_out_evidence / (strength + leave_one_out_evidence + 1)
        )
        priors = level_df.join(parents, parent_keys).withColumns(
            {"prior_mean": prior_mean, "prior_strength": prior_strength}
        )

    evidence = col("prior_strength") + col("labelled")
    rate = expr("prior_strength * prior_mean + bad") / evidence
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / (evidence + 1)
    lower_bound = (
        rate + z2_over_n / 2 - sqrt(z2_over_n * rate * (1 - rate) + z2_over_n**2 / 4)
    ) / (1 + z2_over_n)
    posterior = {"bad_rate": rate, "evidence": evidence, "lower_bound": lower_bound}
    return priors.select(
        *LEVELS,
        "labelled",
        "bad",
        *[value.alias(name) for name, value in posterior.items()],
    )


def _estimate_prior_strength(level_df: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate a level's prior strength, in pages, using the ANOVA estimator of beta-binomial correlation."""
    by_parent = level_df.where("labelled > 0").groupBy(*parent_keys)
    parent_stats = by_parent.agg(
        count("*").alias("members"),
        expr("sum(labelled) AS labelled"),
        expr(
            "sum(pow(bad, 2) / labelled) - pow(sum(bad), 2) / sum(labelled) AS between"
        ),
        expr("sum(bad - pow(bad, 2) / labelled) AS within"),
        expr("sum(labelled) - sum(pow(labelled, 2)) / sum(labelled) AS size"),
    )
    sums = [
        F.sum(name) for name in ("members", "labelled", "between", "within", "size")
    ]
    num_parents, num_children, num_labelled, between, within, group_size = (
        parent_stats.agg(count("*"), *sums).first()
    )
    if (
        not num_parents
        or num_children == num_parents
        or num_labelled < num_children + 1
    ):
        return _DEFAULT_STRENGTH
    between_dof = num_children - num_parents
    between = between / between_dof
    group_size = group_size / between_dof
    within = within / (num_labelled - num_children)
    if between <= within:
        return _MAX_STRENGTH
    return min(
        max(group_size * within / (between - within), _MIN_STRENGTH), _MAX_STRENGTH
    )
