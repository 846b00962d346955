"""Quantiles for groups of any size.

Spark's exact ``percentile`` holds every distinct value of a group in one task. For groups too large for that, sketches
first find a narrow interval guaranteed to contain the quantile, and values outside it are clamped to its bounds.
Clamping preserves ranks, so the result stays exact while few distinct values remain. Each narrowing pass is a scan with
map-side aggregation; the rows are never sorted or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    try_divide,
    when,
)

from panelwright.functions.columns import ColumnOrName
from panelwright.functions.numbers import finite_or_null
from panelwright.operators.partitioning import get_shuffle_partitions, with_summary

MAX_GROUP_VALUES = 100_000

# A sketch splits an interval's values into equal-frequency buckets ("shares"), with boundaries accurate to a quarter of
# a bucket. With a one-bucket margin on each side, the next interval spans fewer than five buckets.
_MIN_SHARES, _MAX_SHARES = 200, 1000
_ACCURACY_PER_SHARE = 4
_MAX_RETAINED_SHARES = 5

_SKETCHES_PER_PARTITION = 4


def exact_quantiles(
    df: DataFrame,
    column: ColumnOrName,
    levels: Mapping[str, float],
    keys: Sequence[str] = (),
    also: Sequence[Column] = (),
    max_group_values: int = MAX_GROUP_VALUES,
) -> DataFrame:
    """Return one row per group with the linearly interpolated quantiles of its finite values, named as in ``levels``.

    ``also`` lists additional aggregates to compute in the same pass. ``df`` is read more than once.
    """
    df = df.withColumn("_value", finite_or_null(column))
    large_groups = (
        df.groupBy(*keys)
        .agg(count("_value").alias("_size"))
        .where(col("_size") > max_group_values)
    )
    remaining = large_groups.agg(F.max("_size")).first()[0] or 0

    if remaining:
        bounds = {name: (lit(-math.inf), lit(math.inf)) for name in levels}
        bounded_df = with_summary(df, large_groups, keys)
        while remaining > max_group_values:
            num_buckets = min(
                max(
                    _MAX_RETAINED_SHARES * math.ceil(remaining / max_group_values),
                    _MIN_SHARES,
                ),
                _MAX_SHARES,
            )
            bounded_df = with_summary(
                df, _narrow_bounds(bounded_df, keys, levels, bounds, num_buckets), keys
            )
            bounds = {
                name: (col(f"_low_{name}"), col(f"_high_{name}")) for name in levels
            }
            remaining = remaining * _MAX_RETAINED_SHARES // num_buckets
        df = bounded_df.withColumn(
            "_value", _clamp_to_intervals(col("_value"), list(bounds.values()))
        )
    quantiles = percentile("_value", list(levels.values()))
    return df.groupBy(*keys).agg(
        *also, *[quantiles[i].alias(name) for i, name in enumerate(levels)]
    )


def _clamp_to_intervals(
    value: Column, intervals: Sequence[tuple[Column, Column]]
) -> Column:
    """Clamp a value outside all intervals to the nearest upper bound below it or, if none, to the lowest lower bound.

    Small groups have null intervals, so their values are unchanged.
    """
    clamped_down = [when(value >= low, least(value, high)) for low, high in intervals]
    clamped_up = [when(value < low, low) for low, _ in intervals]
    return coalesce(
        greatest(*clamped_down, lit(None)), least(*clamped_up, lit(None)), value
    )


def _narrow_bounds(
    df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, float],
    bounds: Mapping[str, tuple[Column, Column]],
    num_buckets: int,
) -> DataFrame:
    """Narrow the interval around each quantile of each large group."""
    value, size = col("_value"), col("_size")
    probabilities = expr(
        f"array({', '.join(f'{i / num_buckets}D' for i in range(num_buckets + 1))})"
    )
    bound_cols = []
    for name, (low, high) in bounds.items():
        value_in_range = when((value > low) & (value < high), value)
        boundaries = percentile_approx(
            value_in_range, probabilities, _ACCURACY_PER_SHARE * num_buckets
        )
        rank_in_range = (F.max(size) - 1) * levels[name] - count_if(value <= low)
        buckets_per_value = try_divide(lit(num_buckets), count(value_in_range))
        low_idx = floor((rank_in_range - 1) * buckets_per_value) - 1
        high_idx = ceil((rank_in_range + 2) * buckets_per_value) + 1
        new_low = when(
            low_idx >= 0,
            get(boundaries, least(low_idx, lit(num_buckets)).try_cast("int")),
        )
        new_high = when(
            high_idx <= num_buckets,
            get(boundaries, greatest(high_idx, lit(0)).try_cast("int")),
        )
        bound_cols += [
            coalesce(new_low, F.max(low)).alias(f"_low_{name}"),
            coalesce(new_high, F.max(high)).alias(f"_high_{name}"),
        ]
    return (
        limit_sketch_partitions(df.where(size.isNotNull()))
        .groupBy(*keys)
        .agg(F.max(size).alias("_size"), *bound_cols)
    )


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count. One task merges a group's sketches, so their number must not grow with input splits."""
    return df.coalesce(_SKETCHES_PER_PARTITION * get_shuffle_partitions(df))


def approximate_quantiles(
    df: DataFrame,
    column: ColumnOrName,
    levels: Mapping[str, float],
    keys: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row per group with its exact ``value_count`` and quantiles within ``rank_error``, in a single pass."""
    value = finite_or_null(column)
    sketch = percentile_approx(value, list(levels.values()), math.ceil(2 / rank_error))
    estimates = [sketch[i].alias(name) for i, name in enumerate(levels)]
    return df.groupBy(*keys).agg(count(value).alias("value_count"), *estimates)
