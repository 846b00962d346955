"""Quantile binning of a numeric target into tiers S, A, B and C."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, greatest, lit, percentile, when

from panelwright.functions.columns import as_column
from panelwright.functions.numbers import finite_or_null, is_finite
from panelwright.functions.text import map_code
from panelwright.operators.partitioning import count_by_label, with_summary
from panelwright.operators.quantiles import exact_quantiles

# Tiers from best to worst, and the column names for their lower cutoffs and probabilities.
TIERS = ("S", "A", "B", "C")
CUT_COLUMNS = ("cut_s", "cut_a", "cut_b")
PROBABILITY_COLUMNS = {"S": "p_s", "A": "p_a", "B": "p_b", "C": "p_c"}
PREDICTION_COLUMNS = ("predicted_tier", *PROBABILITY_COLUMNS.values())


@dataclass(frozen=True)
class TierLevels:
    """The minimum target quantile for each tier above C."""

    s: float = 0.85
    a: float = 0.60
    b: float = 0.30

    def __post_init__(self) -> None:
        if not 1 >= self.s >= self.a >= self.b >= 0:
            raise ValueError("Tier levels must fall from S to B, between 1 and 0.")

    def by_cut_column(self) -> dict[str, float]:
        """Return the quantile levels keyed by cutoff column name."""
        return dict(zip(CUT_COLUMNS, map(float, (self.s, self.a, self.b)), strict=True))


STANDARD_LEVELS = TierLevels()


def compute_tier_cuts(
    df: DataFrame,
    target: str,
    keys: Sequence[str] = (),
    levels: TierLevels = STANDARD_LEVELS,
) -> DataFrame:
    """Compute exact tier cutoffs from the finite target values, per group or globally."""
    return exact_quantiles(df, target, levels.by_cut_column(), keys)


def _assign_tier(
    target: str, tolerance: float = 0.0, missing_tier: str | None = None
) -> Column:
    value = as_column(target)
    tier = when(
        ~coalesce(is_finite(value), lit(False)) | col(CUT_COLUMNS[0]).isNull(),
        lit(missing_tier),
    )
    for name, cutoff in zip(TIERS, map(col, CUT_COLUMNS)):
        tier = tier.when(
            cutoff - value < tolerance if tolerance else value >= cutoff, name
        )
    return tier.otherwise(TIERS[-1])


def apply_cuts(
    df: DataFrame,
    target: str,
    cutoffs: DataFrame,
    keys: Sequence[str] = (),
    tolerance: float = 0.0,
    missing_tier: str | None = None,
) -> DataFrame:
    """Add the cutoff columns, which may be computed from another dataset, and the resulting ``tier``.

    A target less than ``tolerance`` below a cutoff counts as meeting it. Non-finite targets get ``missing_tier``.
    """
    return with_summary(df, cutoffs, keys).withColumn(
        "tier", _assign_tier(target, tolerance, missing_tier)
    )


def with_tiers(
    df: DataFrame,
    target: str,
    keys: Sequence[str] = (),
    levels: TierLevels = STANDARD_LEVELS,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add ``tier`` using cutoffs computed from ``df`` itself. Groups may be of any size."""
    return apply_cuts(
        df, target, compute_tier_cuts(df, target, keys, levels), keys, tolerance
    ).drop(*CUT_COLUMNS)


def with_per_entity_tiers(
    panel: DataFrame,
    target: str,
    keys: Sequence[str],
    levels: TierLevels = STANDARD_LEVELS,
    learn_from: Column | None = None,
) -> DataFrame:
    """Add cutoffs and ``tier`` based on each entity's own history, optionally only the rows matching ``learn_from``.

    A panel has one row per entity and period, so group size is bounded by the calendar and one shuffle is enough.
    """
    history = (
        finite_or_null(target)
        if learn_from is None
        else when(learn_from, finite_or_null(target))
    )
    percentiles = percentile(history, list(levels.by_cut_column().values())).over(
        Window.partitionBy(*keys)
    )
    cutoffs = {name: col("_cuts")[index] for index, name in enumerate(CUT_COLUMNS)}
    return (
        panel.withColumn("_cuts", percentiles)
        .withColumns(cutoffs)
        .drop("_cuts")
        .withColumn("tier", _assign_tier(target))
    )


def with_one_hot_columns(
    df: DataFrame, label_col: str = "tier", classes: Sequence[str] = TIERS
) -> DataFrame:
    """One-hot encode the label as one 0/1 column per class, such as ``is_s``."""
    return df.withColumns(
        {f"is_{name.lower()}": (col(label_col) == name).cast("int") for name in classes}
    )


def with_class_weights(df: DataFrame, label_col: str = "tier") -> DataFrame:
    """Add a balanced ``class_weight``: observed classes get equal total weight, summing to the labelled row count."""
    counts = {
        name: count
        for name, count in count_by_label(df, label_col).items()
        if name is not None
    }
    weights = {
        name: sum(counts.values()) / (len(counts) * count)
        for name, count in counts.items()
    }
    return df.withColumn("class_weight", map_code(label_col, weights).cast("double"))


def most_probable_tier() -> Column:
    """Return the tier with the highest probability, breaking ties in favour of the better tier."""
    max_prob = greatest(*PROBABILITY_COLUMNS.values())
    return coalesce(
        *[
            when(col(column) == max_prob, tier)
            for tier, column in PROBABILITY_COLUMNS.items()
        ]
    )
