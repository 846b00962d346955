"""Extract registered domains using rules in Public Suffix List syntax, such as ``co.uk``, ``*.ck`` and ``!www.ck``."""

from __future__ import annotations

import itertools
import string
from collections.abc import Collection
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    when,
)

from panelwright.operators.partitioning import broadcast_if_small
from panelwright.session import create_small_dataframe

# Common second-level labels under country-code TLDs, and hosting providers that give each user a subdomain.
GENERIC_LABELS = "ac co com edu go gob gov mil ne net or org".split()
SHARED_HOSTS = ("blogspot.com", "github.io")

# An approximation of the full list: every generic label under every two-letter TLD.
DEFAULT_SUFFIX_RULES = (
    *itertools.starmap(
        "{}.{}{}".format,
        itertools.product(GENERIC_LABELS, *[string.ascii_lowercase] * 2),
    ),
    *SHARED_HOSTS,
)


def read_suffix_rules(path: str | Path) -> list[str]:
    """Read the rules from a Public Suffix List file."""
    lines = (
        line.split() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    return [words[0] for words in lines if words and not words[0].startswith("//")]


def with_domains(
    hosts: DataFrame, rules: Collection[str] = DEFAULT_SUFFIX_RULES
) -> DataFrame:
    """Add the public ``suffix`` and the registered ``domain`` (the suffix plus one label) for each distinct ``host``.

    Exception rules take precedence; otherwise the longest match applies. If no rule matches, the last label is the
    suffix. User info and ports are ignored. A host that is itself a suffix or an IP address is its own domain.
    """
    hostname = regexp_replace("host", r"^.*@|\.?:\d*$|\.$", "")
    length = col("length")

    def last_labels(label_count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -label_count)

    max_rule_labels = max((rule.count(".") + 1 for rule in rules), default=1)
    candidates = hosts.select(
        "host", explode(sequence(lit(1), lit(max_rule_labels))).alias("length")
    )
    rule_variants = array(
        last_labels(length),
        concat(lit("*."), last_labels(length - 1)),
        concat(lit("!"), last_labels(length)),
    )
    candidates = candidates.where(length <= size(split(hostname, r"\."))).withColumn(
        "rule", explode(rule_variants)
    )
    rules_df = broadcast_if_small(
        create_small_dataframe(hosts.sparkSession, zip(rules), "rule string"),
        len(rules),
    )
    suffix_length = coalesce(
        F.max(when(col("rule").startswith("!"), length - 1)), F.max(length)
    ).alias("labels")
    matches = (
        candidates.join(rules_df, "rule", "left_semi")
        .groupBy("host")
        .agg(suffix_length)
    )

    is_ip_address = hostname.rlike(r"^[\d.]+$|^\[")
    suffix_length = coalesce("labels", lit(1))
    domain = when(is_ip_address, hostname).otherwise(last_labels(suffix_length + 1))
    suffix = when(is_ip_address, "").otherwise(last_labels(suffix_length))
    return (
        hosts.join(matches, "host", "left")
        .withColumns({"domain": domain, "suffix": suffix})
        .drop("labels")
    )
