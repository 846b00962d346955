"""Safe column references and array helpers. Statistical exports often have dotted headers such as ``2020.01``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    flatten,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a name to a Column, quoting it so dots are not parsed as field access. Return a Column unchanged."""
    if isinstance(column, str):
        return col("`" + column.replace("`", "``") + "`")
    return column


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Array functions would otherwise recompute it per element."""
    return transform(array(value), func)[0]


def find_indices(items: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the array elements that satisfy ``predicate``."""
    return array_compact(
        transform(as_column(items), lambda item, index: when(predicate(item), index))
    )


def occurrence_indices(items: ColumnOrName) -> Column:
    """For each array element, count the equal elements before it. Uses a sort to avoid pairwise comparisons."""

    def count_prior_occurrences(sorted_entries: Column) -> Column:
        def get_run_end(entry: Column, index: Column) -> Column:
            next_entry = get(sorted_entries, index + 1)
            return when(
                next_entry.isNull() | ~next_entry["item"].eqNullSafe(entry["item"]),
                index + 1,
            )

        def index_within_runs(ends: Column) -> Column:
            lengths = transform(
                ends, lambda end, run: end - coalesce(get(ends, run - 1), lit(0))
            )
            return flatten(
                transform(lengths, lambda length: sequence(lit(0), length - 1))
            )

        counts = bind_once(
            array_compact(transform(sorted_entries, get_run_end)), index_within_runs
        )
        pairs = zip_with(
            sorted_entries,
            counts,
            lambda entry, count: struct(entry["position"], count.alias("count")),
        )
        return sort_array(pairs)["count"]

    entries = transform(
        as_column(items),
        lambda item, position: struct(item.alias("item"), position.alias("position")),
    )
    return bind_once(sort_array(entries), count_prior_occurrences)
