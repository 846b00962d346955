"""Class balancing by interpolating synthetic rows between nearest neighbours (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from panelwright.functions.columns import as_column
from panelwright.functions.draws import DEFAULT_SEED, random_long, random_uniform
from panelwright.functions.text import map_code
from panelwright.operators.neighbours import nearest_neighbours, neighbour_id_columns
from panelwright.operators.partitioning import count_by_label, partition_for_compute
from panelwright.operators.reshape import append
from panelwright.operators.timeline import Timeline
from panelwright.session import materialize

# Models have many features, so an exact search would visit many cells. Approximate neighbours work just as well here.
BALANCING_SLACK = 1.0

# Base rows are sampled by hash, so their count varies. These extra rows ensure that every class gets enough.
_SPARE_BASES = 100

# The number of pairs under a sampling threshold also varies. This margin, in standard deviations, makes a shortfall
# very rare; if one occurs, all pairs are sorted.
_SPARE_DEVIATIONS = 6

# A pair that must generate more synthetic rows than this is split across several tasks.
_ROWS_PER_PAIR_AND_TASK = 10_000


def generate_synthetic_rows(
    train_df: DataFrame,
    ids: Sequence[str],
    features: Sequence[str],
    label: str = "tier",
    neighbours: int = 5,
    seed: int = DEFAULT_SEED,
    slack: float = 0.0,
    exact: bool = False,
) -> DataFrame:
    """Generate enough rows for each minority class to match the majority class, numbered by ``sample_no`` from 1.

    Each row is interpolated at a random fraction ``gap`` between a base row, whose ``ids`` it carries, and one of that
    row's nearest neighbours in the same class. The only row of a singleton class is its own neighbour. About one base
    row is sampled per row needed, and neighbours are searched for those rows only. Base-neighbour pairs are randomly
    ordered and used round-robin, so none is reused until all have been used. ``slack`` and ``exact`` are passed to
    :func:`nearest_neighbours`. ``train_df`` is read several times.
    """
    counts = count_by_label(train_df, label)
    deficits = {
        name: max(counts.values()) - count
        for name, count in counts.items()
        if count < max(counts.values())
    }
    base_fractions = {
        name: (deficits[name] + _SPARE_BASES) / counts[name] for name in deficits
    }
    is_base = random_uniform(ids, "synthetic bases", seed) < map_code(
        label, base_fractions
    )
    neighbour_cols = neighbour_id_columns(ids)

    minority_df = train_df.where(col(label).isin(list(deficits)))
    singletons = minority_df.where(
        col(label).isin([name for name in deficits if counts[name] == 1])
    )
    pairs = materialize(
        nearest_neighbours(
            minority_df,
            ids,
            features,
            label,
            neighbours,
            slack,
            exact=exact,
            wanted=is_base,
        )
        .drop("neighbour_rank")
        .union(singletons.select(label, *ids, *ids, lit(0.0)))
        .withColumn(
            "_draw", random_long([*ids, *neighbour_cols], "synthetic pairs", seed)
        )
    )
    pair_counts = count_by_label(pairs, label)
    deficit, pair_count = (
        map_code(label, by_class).cast("long") for by_class in (deficits, pair_counts)
    )
    pruned_pairs, pruned_counts = _prune_pairs_by_draw(
        pairs, label, deficits, pair_counts
    )
    random_order = Timeline([label], ["_draw", *ids, *neighbour_cols]).split_sized(
        pruned_pairs,
        sum(pruned_counts.values()),
        max(pruned_counts.values(), default=0),
    )
    selected_pairs = random_order.number(pruned_pairs, "_turn").where(
        col("_turn") <= deficit
    )

    # Many duplicate rows share the same few neighbours. Joining those on the base row's id avoids a hot join key.
    points = minority_df.select(
        struct(*ids).alias("_id"), array(*map(as_column, features)).alias("_point")
    )
    neighbour_id = struct(
        *[
            col(neighbour_col).alias(name)
            for name, neighbour_col in zip(ids, neighbour_cols)
        ]
    )
    for point_col, row_id in (
        ("_from", struct(*ids)),
        ("_to", when(col("distance") == 0, struct(*ids)).otherwise(neighbour_id)),
    ):
        selected_pairs = (
            selected_pairs.withColumn("_id", row_id)
            .join(points, "_id")
            .withColumnRenamed("_point", point_col)
        )

    max_rows_per_pair = max(
        (math.ceil(deficits[name] / pair_counts[name]) for name in deficits), default=1
    )
    stride = pair_count * max(_ROWS_PER_PAIR_AND_TASK, math.isqrt(max_rows_per_pair))
    batches = selected_pairs.withColumn(
        "_first", explode(sequence("_turn", deficit, stride))
    )
    if max_rows_per_pair > _ROWS_PER_PAIR_AND_TASK:
        batches = partition_for_compute(batches, label, "_first")
    sample_numbers = sequence(
        "_first", least(deficit, col("_first") + stride - 1), pair_count
    )

    start, end = col("_from"), col("_to")
    interpolated = [
        (start[i] + col("gap") * (end[i] - start[i])).alias(name)
        for i, name in enumerate(features)
    ]
    return (
        batches.withColumn("sample_no", explode(sample_numbers))
        .withColumn("gap", random_uniform([label, "sample_no"], "synthetic gap", seed))
        .select(label, "sample_no", *ids, *neighbour_cols, "gap", *interpolated)
    )


def _prune_pairs_by_draw(
    pairs: DataFrame, label: str, deficits: Mapping, counts: Mapping
) -> tuple[DataFrame, Mapping]:
    """Return enough of each class's lowest-``_draw`` pairs to cover its deficit (or else all), and their counts.

    The remaining pairs would never be selected, so they need not be sorted.
    """
    fractions = {
        name: (deficit + _SPARE_DEVIATIONS * (math.sqrt(deficit) + 3)) / counts[name]
        for name, deficit in deficits.items()
    }
    if min(fractions.values(), default=1) < 1:
        pruned_pairs = pairs.where(
            col("_draw") / 2.0**64 + 0.5 <= map_code(label, fractions)
        )
        pruned_counts = count_by_label(pruned_pairs, label)
        if all(
            pruned_counts.get(name, 0) >= min(deficit, counts[name])
            for name, deficit in deficits.items()
        ):
            return pruned_pairs, pruned_counts
    return pairs, counts


def balance_classes(
    train_df: DataFrame,
    ids: Sequence[str],
    features: Sequence[str],
    label: str = "tier",
    seed: int = DEFAULT_SEED,
    exact: bool = False,
) -> DataFrame:
    """Append the output of :func:`generate_synthetic_rows` to the training rows. Real rows have a null ``sample_no``."""
    columns = list(map(as_column, [label, *ids, *features]))
    synthetic_df = generate_synthetic_rows(
        train_df, ids, features, label, seed=seed, slack=BALANCING_SLACK, exact=exact
    )
    return append(
        [train_df.select(columns), synthetic_df.select(*columns, "sample_no")]
    )
