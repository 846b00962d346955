"""Parsers for the period labels in statistical exports.

A period is a year (``2019``), a quarter (``2019.2/4``), a month (``2019.06`` or ``2019.6``) or a day (``2019-06-15``)
between 1900 and 2099. Labels may have surrounding whitespace and a provisional suffix. Each parser returns the first
day of the period, or null if the label does not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    last_day,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.functions.numbers import require_parsed
from panelwright.functions.text import padded, trim_whitespace

# Components of a period label.
PROVISIONAL_SUFFIX = " p)"
_PROVISIONAL_PATTERN = r" p\)"
_YEAR_PATTERN = r"(?<year>(?:19|20)\d\d)"
_QUARTER_PATTERN = _YEAR_PATTERN + r"\.(?<quarter>[1-4])/4"
_MONTH_PATTERN = _YEAR_PATTERN + r"\.(?<month>1[0-2]|0?[1-9])"
_DAY_PATTERN = _YEAR_PATTERN + r"(?<day>-\d\d-\d\d)"


def _full_label_pattern(pattern: str) -> str:
    return padded(f"{pattern}(?:{_PROVISIONAL_PATTERN})?")


def _matches_format(label: ColumnOrName, pattern: str) -> Column:
    return as_column(label).rlike(_full_label_pattern(pattern))


def _reformat_label(label: ColumnOrName, pattern: str, template: str) -> Column:
    """Fill ``template`` with the groups captured by ``pattern``, or return null if the label does not match."""
    return when(
        _matches_format(label, pattern),
        regexp_replace(as_column(label), _full_label_pattern(pattern), template),
    )


def is_provisional(label: ColumnOrName) -> Column:
    """Check whether the trimmed label ends with the provisional suffix. Return false for null."""
    return coalesce(trim_whitespace(label).endswith(PROVISIONAL_SUFFIX), lit(False))


def without_provisional_mark(label: ColumnOrName) -> Column:
    """Trim the label and strip its provisional suffix, if any."""
    return regexp_replace(trim_whitespace(label), rf"{_PROVISIONAL_PATTERN}\z", "")


def strip_duplicate_suffix(label: ColumnOrName) -> Column:
    """Truncate the label at its second dot. Spreadsheet tools rename a duplicate ``2020.01`` to ``2020.01.1``."""
    return substring_index(as_column(label), ".", 2)


def strip_month_suffix(label: ColumnOrName) -> Column:
    """Strip a trailing `` 월`` (month) or duplicate suffix from a month label. Other labels are unchanged."""
    return regexp_replace(
        as_column(label), rf"\A({_MONTH_PATTERN})(?: 월|\.\d+)\z", "$1"
    )


def parse_year(label: ColumnOrName) -> Column:
    """Parse a year label to 1 January of that year."""
    return _reformat_label(label, _YEAR_PATTERN, "${year}").try_cast("date")


def parse_quarter(label: ColumnOrName) -> Column:
    """Parse a quarter label to its start date, e.g. ``2011.2/4`` to 1 April 2011."""
    quarter = _reformat_label(label, _QUARTER_PATTERN, "${quarter}").try_cast("int")
    return add_months(
        _reformat_label(label, _QUARTER_PATTERN, "${year}").try_cast("date"),
        3 * (quarter - 1),
    )


def parse_month(label: ColumnOrName, strict: bool = False) -> Column:
    """Parse a month label to its start date. If ``strict``, an invalid label fails the job."""
    month = _reformat_label(label, _MONTH_PATTERN, "${year}-${month}").try_cast("date")
    return require_parsed(month, label, "month") if strict else month


def parse_day(label: ColumnOrName) -> Column:
    """Parse an ISO date label, returning null for invalid dates."""
    return _reformat_label(label, _DAY_PATTERN, "${year}${day}").try_cast("date")


def parse_period(label: ColumnOrName) -> Column:
    """Parse a period label in any supported format to its start date."""
    return coalesce(
        parse_month(label), parse_year(label), parse_quarter(label), parse_day(label)
    )


def period_kind(label: ColumnOrName) -> Column:
    """Return the label's granularity (``year``, ``quarter``, ``month`` or ``day``), or null if it is not a period."""
    return (
        when(_matches_format(label, _MONTH_PATTERN), "month")
        .when(_matches_format(label, _YEAR_PATTERN), "year")
        .when(_matches_format(label, _QUARTER_PATTERN), "quarter")
        .when(parse_day(label).isNotNull(), "day")
    )


def period_end(start: ColumnOrName, granularity: ColumnOrName) -> Column:
    """Return the last day of the period with the given start date and granularity."""
    start = as_column(start)
    granularity = as_column(granularity)
    return (
        when(granularity == "year", last_day(add_months(start, 11)))
        .when(granularity == "quarter", last_day(add_months(start, 2)))
        .when(granularity == "month", last_day(start))
        .when(granularity == "day", start)
    )


def year_start(year: ColumnOrName) -> Column:
    """Return 1 January of the given year."""
    return make_date(as_column(year), lit(1), lit(1))


def year_end(year: ColumnOrName) -> Column:
    """Return 31 December of the given year."""
    return make_date(as_column(year), lit(12), lit(31))


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the given month, or null if ``month`` is not between 1 and 12."""
    return when(
        as_column(month).between(1, 12),
        add_months(year_start(year), as_column(month) - 1),
    )


def extract_year_month(label: ColumnOrName) -> tuple[Column, Column]:
    """Extract year and month, unvalidated, from the first substring like ``2019.3``. Both are null if none is found."""
    year, month = (
        regexp_extract(as_column(label), r"(\d{4})\.(\d{1,2})", group)
        for group in (1, 2)
    )
    return year.try_cast("int"), month.try_cast("int")
