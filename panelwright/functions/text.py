"""Column expressions for cleaning, splitting and matching labels."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    nullif,
    replace,
    split,
    when,
)

from panelwright.functions.columns import ColumnOrName, as_column

# All characters with the Unicode White_Space property. Spark's built-in trim removes only ASCII spaces.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def padded(pattern: str) -> str:
    """Anchor ``pattern`` to match the whole string, allowing leading and trailing whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(as_column(text), lit(WHITESPACE))


def clean_text(text: ColumnOrName) -> Column:
    """Remove all double quotes, then trim whitespace."""
    return trim_whitespace(replace(as_column(text), lit('"'), lit("")))


def label_part(label: ColumnOrName, separator: str, index: int = 0) -> Column:
    """Split the label on a literal separator and return the part at zero-based ``index``, or null if out of range."""
    escaped_separator = "".join(f"\\x{{{ord(character):x}}}" for character in separator)
    return get(split(as_column(label), escaped_separator), index)


def first_non_empty_label(*labels: ColumnOrName) -> Column:
    """Clean the labels and return the first that is neither null nor empty."""
    return coalesce(*[nullif(clean_text(label), lit("")) for label in labels])


def map_code(code: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``code`` in a small dictionary, returning null if it is not found."""
    if not mapping:
        return lit(None)
    return coalesce(
        *[when(as_column(code) == key, lit(value)) for key, value in mapping.items()]
    )


def contains_all(substrings: Mapping[str, str]) -> Column:
    """Check whether every named column contains its substring. Null values never match."""
    conditions = [
        as_column(name).contains(substring) for name, substring in substrings.items()
    ]
    return coalesce(reduce(operator.and_, conditions), lit(False))


def first_matching_label(allowed_by_level: Mapping[str, Sequence[str]]) -> Column:
    """Check the hierarchy levels in order and return the first trimmed label that is allowed at its level."""
    labels = {level: trim_whitespace(level) for level in allowed_by_level}
    return coalesce(
        *[
            when(label.isin(*allowed_by_level[level]), label)
            for level, label in labels.items()
        ]
    )
