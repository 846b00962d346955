"""Mergeable, persistable summaries for estimating quantiles.

A summary is a table of ``(generation, value, weight)`` entries. A batch of values is summarized by evenly spaced
generation-0 entries, whose rank error is at most a fixed fraction of the batch size. Merging only sums weights, so it is
lossless. A generation that grows too large is compacted into the next (after Manku, Rajagopalan and Lindsay, 1998).

A value's weight enters each generation once, and compaction into generation ``g`` targets ``g * (g + 1)`` times the
entries of one batch. The compaction errors therefore have a finite sum: the rank error bound holds deterministically
after any number of batches, which need not be known in advance, and summary size is polylogarithmic in that number.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    shiftright,
    when,
    zeroifnull,
)

from panelwright.functions.columns import ColumnOrName
from panelwright.functions.numbers import finite_or_null
from panelwright.operators.quantiles import limit_sketch_partitions
from panelwright.operators.reshape import append

RANK_ERROR = 0.001

# A generation is compacted once its entry count exceeds this multiple of the target size after compaction.
_COMPACTION_FACTOR = 4


def build_quantile_summary(
    df: DataFrame,
    column: ColumnOrName,
    keys: Sequence[str] = (),
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Summarize each group's finite values in a single pass. The weights sum to exactly the number of values.

    Each entry represents the values from the previous entry up to its own. This uses half of the ``rank_error`` budget,
    and approximating the entries uses a quarter. The last quarter is reserved for :func:`compact_summary`. A group with
    fewer values than entries is stored exactly.
    """
    num_entries = _entries_per_batch(rank_error)
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / num_entries}D' for i in range(num_entries))})"
    )
    value = finite_or_null(column)
    entry_idx = col("mark").cast("long")
    size = col("size")
    sketches = limit_sketch_partitions(df).groupBy(*keys)
    sketches = sketches.agg(
        count(value).alias("size"),
        percentile_approx(value, midpoints, 2 * num_entries).alias("marks"),
    )
    rank, prev_rank = (
        greatest(ceil((idx + 0.5) / num_entries * size), lit(0))
        for idx in (entry_idx, entry_idx - 1)
    )
    weight = when(entry_idx == num_entries - 1, size).otherwise(rank) - prev_rank
    entries = sketches.select(*keys, size, posexplode("marks").alias("mark", "value"))
    return merge(
        [
            entries.select(
                *keys, lit(0).alias("generation"), "value", weight.alias("weight")
            )
        ],
        keys,
    )


def merge(summaries: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge several summaries into one. The result does not depend on their order."""
    entries = append(summaries).where("weight > 0")
    return entries.groupBy(*keys, "generation", "value").agg(
        F.sum("weight").alias("weight")
    )


def compact_summary(
    summary: DataFrame, keys: Sequence[str] = (), rank_error: float = RANK_ERROR
) -> DataFrame:
    """Compact each oversized generation of a merged summary into the next, keeping at most about a quarter of its entries.

    Ranks are rounded to multiples of a step size, which leaves most entries with zero weight. No rank moves by more
    than half a step, the total weight is preserved, and other generations are unchanged. Call it after every merge.
    """
    window = Window.partitionBy(*keys, "generation")
    next_generation = col("generation") + 1
    weight = col("weight")
    total = col("_total")
    step = col("_step")
    target_size = (
        next_generation.cast("long")
        * (next_generation + 1)
        * _entries_per_batch(rank_error)
    )
    ranked = summary.withColumns(
        {
            "_rank": F.sum(weight).over(
                window.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_total": F.sum(weight).over(window),
            "_crowded": count("*").over(window) > _COMPACTION_FACTOR * target_size,
        }
    ).withColumn(
        "_step",
        when(col("_crowded"), call_function("div", total, target_size)).otherwise(1),
    )

    def round_to_step(rank: Column) -> Column:
        offset_rank = rank + shiftright(step, 1)
        return when(rank == total, total).otherwise(
            least(offset_rank - offset_rank % step, total)
        )

    generation = (col("generation") + col("_crowded").cast("int")).alias("generation")
    new_weight = round_to_step(col("_rank")) - round_to_step(col("_rank") - weight)
    return merge(
        [ranked.select(*keys, generation, "value", new_weight.alias("weight"))], keys
    )


def estimate_quantiles(
    summary: DataFrame, levels: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Return each group's exact ``value_count`` and its quantiles, named as in ``levels``. Each is an observed value."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("weight").over(window.orderBy("value")) / F.sum("weight").over(window)
    quantiles = [
        F.min(when(col("share") >= level, col("value"))).alias(name)
        for name, level in levels.items()
    ]
    value_count = zeroifnull(F.sum("weight")).alias("value_count")
    return summary.withColumn("share", cdf).groupBy(*keys).agg(value_count, *quantiles)


def _entries_per_batch(rank_error: float) -> int:
    return math.ceil(2 / rank_error)
