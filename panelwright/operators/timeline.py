"""Skew-resistant ordered window operations.

A plain window processes an entire series in one task. A ``Timeline`` can range-partition long series into contiguous
blocks, evaluate the window per block, and pass each block the state it needs from the others: overlapping rows for a
sliding window, the prefix sum for a running total, or the nearest non-null value for a fill. The results are identical
to those of a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.functions.draws import random_uniform
from panelwright.operators.partitioning import join_summary, get_shuffle_partitions
from panelwright.session import materialize

MIN_BLOCK_ROWS = 25_000

# A task buffers its rows once per sort. The task count is raised if the session's shuffle partitions would be larger.
MAX_TASK_ROWS = 500_000

# Block size scales with the table, giving at most about this many blocks per shuffle partition. Every broadcast in
# this module has one entry per block, so its size is bounded by the partition count.
BLOCKS_PER_PARTITION = 4

# Sampled rows between block boundaries. Oversampling evens out block sizes; this is also the minimum rows per block.
SAMPLES_PER_BLOCK = 32

_BLOCK = "_block"
_CUTS = "_cuts"
_BORROWED = "_borrowed"


@dataclass(frozen=True)
class Timeline:
    """A window specification for series: ``keys`` identify a series and ``order`` must be unique within it.

    Uses plain windows by default, which suits panels, where series length is bounded by the calendar. For feeds with
    unbounded series, call :meth:`split_large`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = field(default=None, repr=False)
    most_cuts: int = 0
    split_keys: Sequence[Sequence] = field(default=(), repr=False)
    tasks: int | None = None

    def split_large(
        self, df: DataFrame, min_block_rows: int = MIN_BLOCK_ROWS
    ) -> Timeline:
        """Count the rows per series in ``df`` and compute block boundaries for series too long for one task.

        Duplicate rows do not affect the boundaries, so ``df`` may be the cheaper input from before deduplication.
        """
        total_rows, max_series_rows = (
            df.groupBy(*self.keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        return self.split_sized(
            df, total_rows or 0, max_series_rows or 0, min_block_rows
        )

    def split_sized(
        self,
        df: DataFrame,
        total_rows: int,
        max_series_rows: int,
        min_block_rows: int = MIN_BLOCK_ROWS,
    ) -> Timeline:
        """Like :meth:`split_large`, but takes a precomputed total row count and maximum series length."""
        num_tasks = max(
            get_shuffle_partitions(df), math.ceil(total_rows / MAX_TASK_ROWS)
        )
        timeline = (
            replace(self, tasks=num_tasks)
            if num_tasks > get_shuffle_partitions(df)
            else self
        )
        block_rows = max(
            min_block_rows, total_rows // (BLOCKS_PER_PARTITION * num_tasks)
        )
        if max_series_rows < 2 * block_rows:
            return timeline

        id_cols = [*self.keys, *self.order]
        sample_df = df.select(id_cols).where(
            random_uniform(id_cols, "block cuts") < SAMPLES_PER_BLOCK / block_rows
        )
        sampled = col("sampled")

        def is_block_start(_: Column, index: Column) -> Column:
            return (
                (index > 0)
                & (index % SAMPLES_PER_BLOCK == 0)
                & (index + SAMPLES_PER_BLOCK <= size(sampled))
            )

        boundaries = materialize(
            sample_df.distinct()
            .groupBy(*self.keys)
            .agg(sort_array(collect_list(self._position())).alias("sampled"))
            .where(size(sampled) >= 2 * SAMPLES_PER_BLOCK)
            .select(*self.keys, F.filter(sampled, is_block_start).alias(_CUTS))
        )
        skewed_series = boundaries.select(size(_CUTS), *self.keys).collect()
        if not skewed_series:
            return timeline
        boundary_counts, *values_per_key = zip(*skewed_series)
        return replace(
            timeline,
            cuts=boundaries,
            most_cuts=max(boundary_counts),
            split_keys=values_per_key,
        )

    def together(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Assign blocks once and apply ``transform``, so that the timeline operations within it share a shuffle."""
        if self.cuts is None or _BLOCK in df.columns:
            return transform(df)
        return transform(self._with_block(df)).drop(_BLOCK)

    def slide(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        before: int,
        after: int = 0,
    ) -> DataFrame:
        """Add sliding window columns that read at most ``before`` preceding and ``after`` following rows."""
        if self.cuts is None:
            return self._in_tasks(df).withColumns(build_columns(self._window()))

        def apply_per_block(blocked_df: DataFrame) -> DataFrame:
            padded_df = blocked_df.withColumn(_BORROWED, lit(False))
            for overlap, direction in ((before, 1), (after, -1)):
                if overlap:
                    padded_df = padded_df.unionByName(
                        self._lend(blocked_df, overlap, direction)
                    )
            padded_df = self._in_tasks(padded_df).withColumns(
                build_columns(self._window())
            )
            return padded_df.where(~col(_BORROWED)).drop(_BORROWED)

        return self.together(df, apply_per_block)

    def running_total(
        self, df: DataFrame, amount: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of a non-null ``amount``, including the current row."""
        within_block = F.sum(as_column(amount)).over(_cumulative_window(self._window()))
        if self.cuts is None:
            return self._in_tasks(df).withColumn(output_col, within_block)

        def apply_per_block(blocked_df: DataFrame) -> DataFrame:
            block_totals = self._per_block(
                blocked_df, {"_total": F.sum(as_column(amount))}
            )
            prefix_sums = block_totals.withColumn(
                "_total", F.sum("_total").over(self._other_blocks())
            )
            total = within_block + coalesce("_total", lit(0))
            return (
                self._with_context(blocked_df, prefix_sums)
                .withColumn(output_col, total)
                .drop("_total")
            )

        return self.together(df, apply_per_block)

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each series, as a 64-bit integer."""
        return self.running_total(df, lit(1), output_col)

    def carry(
        self,
        df: DataFrame,
        forward: Mapping[str, ColumnOrName] | None = None,
        backward: Mapping[str, ColumnOrName] | None = None,
    ) -> DataFrame:
        """Add forward-filled (``forward``) and backward-filled (``backward``) columns."""
        fills = [
            (name, as_column(value), False) for name, value in (forward or {}).items()
        ]
        fills += [
            (name, as_column(value), True) for name, value in (backward or {}).items()
        ]
        # Spark rescans an unbounded-following frame for every row, so backward fills reverse the sort order instead.
        within_block = {
            name: last(value, ignorenulls=True).over(
                _cumulative_window(self._window(reverse))
            )
            for name, value, reverse in fills
        }
        if self.cuts is None:
            return self._in_tasks(df).withColumns(within_block)

        edge_aggs = {}
        carry_in_values = {}
        filled_cols = {}
        for index, (name, value, reverse) in enumerate(fills):
            edge_col = f"_edge_{index}"
            edge_aggs[edge_col] = (min_by if reverse else max_by)(
                value, when(value.isNotNull(), self._position())
            )
            carry_in_values[edge_col] = last(edge_col, ignorenulls=True).over(
                self._other_blocks(reverse)
            )
            filled_cols[name] = coalesce(within_block[name], edge_col)

        def apply_per_block(blocked_df: DataFrame) -> DataFrame:
            context_df = self._per_block(blocked_df, edge_aggs).withColumns(
                carry_in_values
            )
            return (
                self._with_context(blocked_df, context_df)
                .withColumns(filled_cols)
                .drop(*edge_aggs)
            )

        return self.together(df, apply_per_block)

    def _position(self) -> Column:
        return struct(*self.order)

    def _partition(self) -> Sequence[str]:
        return self.keys if self.cuts is None else [*self.keys, _BLOCK]

    def _in_tasks(self, df: DataFrame) -> DataFrame:
        """Repartition before a window that needs more tasks than the default. Spark removes redundant shuffles."""
        return (
            df.repartition(self.tasks, *self._partition())
            if self.tasks and self._partition()
            else df
        )

    def _window(self, reverse: bool = False) -> WindowSpec:
        order = [desc(name) if reverse else name for name in self.order]
        return Window.partitionBy(*self._partition()).orderBy(*order)

    def _other_blocks(self, reverse: bool = False) -> WindowSpec:
        """Return a window over the preceding blocks (following blocks if ``reverse``), with the nearest one last."""
        block_window = Window.partitionBy(*self.keys).orderBy(
            desc(_BLOCK) if reverse else _BLOCK
        )
        return block_window.rowsBetween(Window.unboundedPreceding, -1)

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Add each row's block index by binary search over its series' boundaries. Unsplit series get block 0."""
        if self.keys:
            df = join_summary(df, broadcast(self.cuts), self.keys)
        else:
            df = df.withColumn(_CUTS, self.cuts.scalar())
        df = df.withColumn(_BLOCK, lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate_block = col(_BLOCK) + 2**bit
            boundary_reached = get(_CUTS, candidate_block - 1) <= self._position()
            df = df.withColumn(
                _BLOCK, when(boundary_reached, candidate_block).otherwise(col(_BLOCK))
            )
        return df.drop(_CUTS)

    def _split_series(self, blocked_df: DataFrame) -> DataFrame:
        """Filter to the series that span multiple blocks. The per-key predicates are pushed down to the scan."""
        for key, values in zip(map(col, self.keys), self.split_keys, strict=True):
            is_split_key = key.isin([value for value in values if value is not None])
            blocked_df = blocked_df.where(
                is_split_key | key.isNull() if None in values else is_split_key
            )
        return (
            join_summary(blocked_df, broadcast(self.cuts), self.keys, "left_semi")
            if len(self.keys) > 1
            else blocked_df
        )

    def _per_block(
        self, blocked_df: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return (
            self._split_series(blocked_df).groupBy(*self.keys, _BLOCK).agg(*agg_exprs)
        )

    def _with_context(self, blocked_df: DataFrame, context_df: DataFrame) -> DataFrame:
        return join_summary(
            self._in_tasks(blocked_df),
            broadcast(materialize(context_df)),
            [*self.keys, _BLOCK],
        )

    def _lend(self, blocked_df: DataFrame, overlap: int, direction: int) -> DataFrame:
        """Replicate ``overlap`` rows from one edge of each block to the neighbouring blocks whose frames need them."""
        rank_from_edge = row_number().over(self._window(reverse=direction > 0))
        block_offsets = [
            direction * offset
            for offset in range(1, math.ceil(overlap / SAMPLES_PER_BLOCK) + 1)
        ]
        return (
            self._in_tasks(self._split_series(blocked_df))
            .withColumn("_from_edge", rank_from_edge)
            .where(col("_from_edge") <= overlap)
            .withColumn("_hop", explode(lit(block_offsets)))
            .withColumns({_BLOCK: col(_BLOCK) + col("_hop"), _BORROWED: lit(True)})
            .drop("_from_edge", "_hop")
        )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
