"""Holdout splits and cross-validation folds with exact sizes.

Random splits are ranges over a hash of each row's ``id_cols``. Only the range boundaries are computed; rows are then
labelled by comparing their hash to the boundaries, with no sort or shuffle of the full dataset.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from panelwright.functions.draws import DEFAULT_SEED, random_long
from panelwright.operators.partitioning import (
    join_summary,
    broadcast_if_small,
    count_by_label,
)
from panelwright.operators.timeline import Timeline
from panelwright.session import create_small_dataframe

# The k-th smallest of n uniform draws deviates from k/n by more than _BAND_WIDTH / sqrt(n) with probability below
# 1e-21 (Dvoretzky-Kiefer-Wolfowitz inequality), so only the draws within that narrow band need to be ranked.
_BAND_WIDTH = 5

_LONG_RANGE = 2**64


def is_in_split(name: str) -> Column:
    """Return a predicate for the rows in the named split."""
    return col("split") == name


def _is_in_stratum(stratify: str | None, stratum: object) -> Column:
    return col(stratify).eqNullSafe(stratum) if stratify else lit(True)


def _count_by_stratum(df: DataFrame, stratify: str | None) -> dict:
    return count_by_label(df, stratify) if stratify else {None: df.count()}


def _draw_at_quantile(quantile: float) -> Column:
    return lit(
        min(max(int(quantile * _LONG_RANGE), 0), _LONG_RANGE - 1) - _LONG_RANGE // 2
    ).cast("long")


def _find_kth_smallest_draws(
    df: DataFrame,
    draw: Column,
    stratify: str | None,
    counts: Mapping,
    targets: Sequence[tuple[object, int]],
) -> dict[tuple[object, int], int]:
    """Return the stratum's k-th smallest random draw for each ``(stratum, k)`` in ``targets``."""
    if not targets:
        return {}
    candidates = []
    for target_index, (stratum, rank) in enumerate(targets):
        quantile = rank / counts[stratum]
        margin = _BAND_WIDTH / math.sqrt(counts[stratum])
        entry = struct(
            lit(target_index).alias("search"),
            lit(rank).cast("long").alias("rank"),
            when(
                col("_draw") >= _draw_at_quantile(quantile - margin), col("_draw")
            ).alias("draw_in_band"),
        )
        candidates.append(
            when(
                _is_in_stratum(stratify, stratum)
                & (col("_draw") <= _draw_at_quantile(quantile + margin)),
                entry,
            )
        )
    kth_draws = (
        df.withColumn("_draw", draw)
        .select(inline(array(*candidates)))
        .dropna(subset="search")
        .groupBy("search", "rank", "draw_in_band")
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(Window.partitionBy("search").orderBy("draw_in_band")),
        )
        .where(col("rank").between(col("reached") - col("count") + 1, col("reached")))
    )
    return {targets[row["search"]]: row["draw_in_band"] for row in kth_draws.collect()}


def _assign_random_split(
    df: DataFrame,
    draw: Column,
    stratify: str | None,
    sizes: Mapping[object, Sequence[int]],
) -> Column:
    """Return each row's 0-based split index, dividing every stratum into the given sizes in ``draw`` order."""
    counts = {stratum: sum(split_sizes) for stratum, split_sizes in sizes.items()}
    bounds = [
        (stratum, rank)
        for stratum, split_sizes in sizes.items()
        for rank in itertools.accumulate(split_sizes[:-1])
    ]
    thresholds = _find_kth_smallest_draws(
        df,
        draw,
        stratify,
        counts,
        [bound for bound in dict.fromkeys(bounds) if bound[1]],
    )
    split_index = lit(0)
    for stratum, rank in bounds:
        exceeds_threshold = draw > thresholds[stratum, rank] if rank else lit(True)
        split_index += (_is_in_stratum(stratify, stratum) & exceeds_threshold).cast(
            "int"
        )
    return split_index


def _allocate_proportionally(counts: Mapping, total: int) -> dict:
    """Allocate ``total`` in proportion to ``counts`` using the largest remainder method."""
    count_sum = sum(counts.values()) or 1
    allocations = {
        stratum: count * total // count_sum for stratum, count in counts.items()
    }
    by_remainder = sorted(
        counts, key=lambda stratum: -(counts[stratum] * total % count_sum)
    )
    for stratum in by_remainder[: total - sum(allocations.values())]:
        allocations[stratum] += 1
    return allocations


def with_holdout(
    df: DataFrame,
    id_cols: Sequence[str],
    fraction: float = 0.3,
    stratify: str | None = None,
    seed: int = DEFAULT_SEED,
    held_out: str = "test",
) -> DataFrame:
    """Add a ``split`` column, set to ``held_out`` for ``ceil(fraction * n)`` random rows and ``train`` for the rest.

    If ``stratify`` is given, each class of that column is sampled proportionally.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A holdout share lies between 0 and 1, not {fraction}.")
    counts = _count_by_stratum(df, stratify)
    holdout_counts = _allocate_proportionally(
        counts, math.ceil(Fraction(str(fraction)) * sum(counts.values()))
    )
    sizes = {
        stratum: (holdout_counts[stratum], count - holdout_counts[stratum])
        for stratum, count in counts.items()
    }
    split_index = _assign_random_split(
        df, random_long(id_cols, f"{held_out} holdout", seed), stratify, sizes
    )
    return df.withColumn("split", when(split_index == 0, held_out).otherwise("train"))


def with_holdout_per_group(
    panel: DataFrame,
    id_cols: Sequence[str],
    keys: Sequence[str],
    fraction: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``, holding out ``fraction`` of each group to the nearest row. Suits many calendar-bounded groups."""
    group_window = Window.partitionBy(*keys)
    row_number = F.row_number().over(
        group_window.orderBy(random_long(id_cols, "test holdout", seed), *id_cols)
    )
    is_test = row_number <= F.round(F.count("*").over(group_window) * fraction)
    return panel.withColumn("split", when(is_test, "test").otherwise("train"))


def with_random_folds(
    df: DataFrame,
    id_cols: Sequence[str],
    folds: int = 5,
    stratify: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random 1-based ``fold``. Fold sizes differ by at most one, both overall and within each stratum."""
    sizes, offset = {}, 0
    for stratum, count in _count_by_stratum(df, stratify).items():
        # Assign remainder rows round-robin, continuing from where the previous stratum stopped.
        sizes[stratum] = [
            count // folds + ((fold - offset) % folds < count % folds)
            for fold in range(folds)
        ]
        offset += count
    return df.withColumn(
        "fold",
        _assign_random_split(df, random_long(id_cols, "folds", seed), stratify, sizes)
        + 1,
    )


def with_contiguous_folds(
    panel: DataFrame, keys: Sequence[str], date_col: str = "month_start", folds: int = 5
) -> DataFrame:
    """Add ``row_no``, ordered by ``date_col`` and ``keys``, and a 1-based ``fold`` over contiguous row ranges.

    The first folds each get one remainder row. Rows are numbered per period, then offset by earlier periods' counts.
    """
    counts = count_by_label(panel, date_col)
    total = sum(counts.values())
    offsets = create_small_dataframe(
        panel.sparkSession,
        zip(counts, itertools.accumulate(counts.values(), initial=0)),
        f"{date_col} date, _earlier long",
    )
    timeline = Timeline([date_col], keys or [date_col]).split_sized(
        panel, total, max(counts.values(), default=0)
    )
    numbered = join_summary(
        timeline.number(panel, "row_no"),
        broadcast_if_small(offsets, len(counts)),
        [date_col],
    )
    fold_ends = itertools.accumulate(
        total // folds + (fold < total % folds) for fold in range(folds - 1)
    )
    fold = sum(((col("row_no") > end).cast("int") for end in fold_ends), lit(1))
    return (
        numbered.withColumn("row_no", col("row_no") + col("_earlier"))
        .withColumn("fold", fold)
        .drop("_earlier")
    )


@dataclass(frozen=True)
class TimeFold:
    """A walk-forward validation fold: train on all dates before ``test_first``, then test through ``test_last``."""

    number: int
    test_first: date
    test_last: date

    def trains_on(self, date_col: str) -> Column:
        """Return a predicate for the fold's training rows."""
        return col(date_col) < self.test_first

    def tests_on(self, date_col: str) -> Column:
        """Return a predicate for the fold's test rows."""
        return col(date_col).between(self.test_first, self.test_last)


def plan_expanding_folds(
    panel: DataFrame, date_col: str = "month_start", folds: int = 5
) -> list[TimeFold]:
    """Split the panel's distinct periods into ``folds + 1`` equal blocks, using each after the first as a test set.

    Leftover trailing periods are unused. Returns an empty list if there are fewer periods than blocks.
    """
    periods = [
        period for period in count_by_label(panel, date_col) if period is not None
    ]
    size = len(periods) // (folds + 1)
    if not size:
        return []
    return [
        TimeFold(fold, periods[fold * size], periods[(fold + 1) * size - 1])
        for fold in range(1, folds + 1)
    ]


def with_expanding_folds(
    panel: DataFrame, date_col: str = "month_start", folds: int = 5
) -> DataFrame:
    """Explode each row into one row per walk-forward ``fold`` that includes it, with its ``split`` in that fold."""
    assignments = [
        struct(
            lit(fold.number),
            when(fold.trains_on(date_col), "train").when(
                fold.tests_on(date_col), "test"
            ),
        )
        for fold in plan_expanding_folds(panel, date_col, folds)
    ]
    return panel.select(
        "*", inline(array(*assignments).cast("array<struct<fold:int,split:string>>"))
    ).dropna(subset="split")
