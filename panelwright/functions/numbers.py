"""Numeric parsing and arithmetic. Throughout the library, missing values are null, never NaN."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nanvl,
    raise_error,
    rint,
    try_divide,
    when,
)

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.functions.text import map_code, padded, trim_whitespace

# Matches a plain decimal. A cast alone would also accept "NaN", "inf" and "12.3f".
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Conversion factors from currency units to won: 천원 is a thousand won.
UNIT_FACTORS = {"천원": 1000}


def is_finite(value: ColumnOrName) -> Column:
    """Return a predicate that filters out null, NaN and infinities. Uses plain comparisons for Parquet pushdown."""
    return (as_column(value) > -math.inf) & (as_column(value) < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null.

    Modulo infinity preserves finite numbers and turns the rest into NaN, while evaluating ``value`` only once.
    """
    return nanvl(as_column(value) % math.inf, lit(None))


def round_float_noise(value: ColumnOrName) -> Column:
    """Round to the nearest multiple of 2^-30 to mask floating-point differences caused by summation order."""
    return coalesce(
        finite_or_null(rint(as_column(value) * 2.0**30) / 2.0**30), as_column(value)
    )


def to_number(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a string as a finite double. Invalid input returns null, or fails the job if ``strict``."""
    cell = as_column(text)
    # Trim only when needed: few cells are padded, and trimming costs more than all other steps combined.
    numeric_text = when(cell.rlike(rf"\A{DECIMAL_PATTERN}\z"), cell).when(
        cell.rlike(padded(DECIMAL_PATTERN)), trim_whitespace(cell)
    )
    number = finite_or_null(numeric_text.try_cast("double"))
    return require_parsed(number, text, "number") if strict else number


def require_parsed(parsed: Column, text: ColumnOrName, type_name: str) -> Column:
    """Return ``parsed``, failing the job if a non-null ``text`` could not be parsed."""
    error = raise_error(concat(lit(f"Not a {type_name}: "), as_column(text)))
    return when(as_column(text).isNotNull(), coalesce(parsed, error))


def to_base_unit(amount: ColumnOrName, unit: ColumnOrName) -> Column:
    """Convert each amount to the base unit using its row's unit. Unknown and null units leave it unchanged."""
    return as_column(amount) * coalesce(map_code(unit, UNIT_FACTORS), lit(1))


def count_non_null(*values: ColumnOrName) -> Column:
    """Count the non-null values in each row."""
    return reduce(
        operator.add, [as_column(value).isNotNull().cast("int") for value in values]
    )


def row_mean(*values: ColumnOrName) -> Column:
    """Return the row-wise mean, ignoring nulls, or null if all values are null."""
    total = reduce(
        operator.add, [coalesce(as_column(value), lit(0.0)) for value in values]
    )
    return try_divide(total, count_non_null(*values))


def percent_change(
    value: ColumnOrName, base: ColumnOrName, zero_tolerance: float = 0.0
) -> Column:
    """Return the percent change from ``base``, or null if ``base`` is within ``zero_tolerance`` of zero."""
    return when(
        F.abs(as_column(base)) > zero_tolerance,
        (try_divide(as_column(value), as_column(base)) - 1) * 100,
    )
