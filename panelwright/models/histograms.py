"""Executor-side steps of :mod:`panelwright.models.large_forests`: building histograms and choosing splits.

Node ``n`` has children ``2n + 1`` and ``2n + 2``, and its candidate features are derived from its ID. A tree therefore
does not depend on how its nodes are assigned to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelwright.operators.matrices import matrix_to_list_array, take_unchecked
from panelwright.session import register_module_by_value

register_module_by_value(__name__)

_BIN_BITS = 5
NUM_BINS = 1 << _BIN_BITS

# Batch sizes for rows and node histograms, chosen to fit in the CPU cache.
_ROWS_PER_STEP, _NODES_PER_STEP = 16_000, 400

# The top levels have so few splits that evaluating each on all rows, 64 at a time, is faster than per-row lookups.
_TOP_LEVELS, _ROWS_PER_STRETCH = 6, 24_576

# Maximum number of features whose bins can be bit-packed into one int64.
_MAX_PACKED_FEATURES = 63 // _BIN_BITS

# A gain below this fraction of the node's squared prediction is treated as floating-point error.
_MIN_GAIN = 1e-20

# Poisson(1) frequencies: out of 65,536 draws, how many give a row a bootstrap count of 0, 1, 2 and so on.
_POISSON_FREQUENCIES = np.diff(
    np.rint(np.cumsum([2**16 / math.e / math.factorial(n) for n in range(10)])),
    prepend=0,
).astype(int)


class BootstrapSample(NamedTuple):
    """Training rows for one tree. ``bins`` is indexed by row and feature; ``times`` is each row's bootstrap count."""

    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    times: np.ndarray


class RowBatch(NamedTuple):
    """A cache-sized batch of sampled ``rows``, with each row's ``node`` index and bin lookup ``key``."""

    rows: np.ndarray
    node: np.ndarray
    key: np.ndarray

    def arrived(self) -> RowBatch:
        """Drop rows with node index -1, which reach none of the requested nodes."""
        matched = np.flatnonzero(self.node >= 0)
        return (
            self
            if len(matched) == len(self.rows)
            else self._make(take_unchecked(array, matched) for array in self)
        )


class BinReader:
    """Looks up one feature's bin per row. A row's *key* is its bit-packed bins if they fit, or else their offset."""

    def __init__(self, bins: np.ndarray) -> None:
        self._bins = bins.ravel()
        self._width = bins.shape[1]
        self._packed = None
        if self._width <= _MAX_PACKED_FEATURES:
            self._packed = sum(
                column.astype(np.int64) << i * _BIN_BITS
                for i, column in enumerate(bins.T)
            )

    def keys(self, rows: np.ndarray) -> np.ndarray:
        """Return the keys that identify these rows in :meth:`read`."""
        return (
            rows * self._width
            if self._packed is None
            else take_unchecked(self._packed, rows)
        )

    def offsets(self, features: np.ndarray) -> np.ndarray:
        """Return the offsets that identify these features in :meth:`read`."""
        return features * np.int64(1 if self._packed is None else _BIN_BITS)

    def read(
        self, keys: np.ndarray, offsets: np.ndarray, base: np.ndarray
    ) -> np.ndarray:
        """Return ``base`` plus the bin of each row."""
        if self._packed is None:
            return base + take_unchecked(self._bins, keys + offsets)
        result = keys >> offsets
        result &= NUM_BINS - 1
        result += base
        return result

    def steps(self, rows: np.ndarray, node_indices: np.ndarray) -> Iterator[RowBatch]:
        """Yield batches of rows that are already assigned to nodes."""
        for start in range(0, len(rows), _ROWS_PER_STEP):
            batch_slice = slice(start, start + _ROWS_PER_STEP)
            yield RowBatch(
                rows[batch_slice],
                node_indices[batch_slice],
                self.keys(rows[batch_slice]),
            )


class BinnedBlock(BinReader):
    """A block's bins, with every candidate split precomputed as a row bitmap that all trees share."""

    def __init__(self, bins: np.ndarray) -> None:
        super().__init__(bins)
        self._beyond = []
        for start in range(0, len(bins), _ROWS_PER_STRETCH):
            chunk = bins[start : start + _ROWS_PER_STRETCH]
            columns = np.ascontiguousarray(
                np.pad(chunk, [(0, -len(chunk) % 64), (0, 0)]).T
            )
            split_bins = np.arange(NUM_BINS, dtype=np.uint8)[:, None]
            self._beyond.append(
                np.vstack(
                    [np.packbits(column > split_bins, axis=1) for column in columns]
                ).view(np.uint64)
            )

    def paths(
        self, splits_by_level: list[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's start row and its rows' decision paths, where bit ``l`` means going right at level ``l``.

        ``splits_by_level`` is indexed by level and path prefix. Each split is encoded as its feature times
        ``NUM_BINS`` plus the last bin that goes left.
        """
        node_masks = np.empty((0, 0), np.uint64)
        for chunk_index, split_masks in enumerate(self._beyond):
            if node_masks.shape[1] != split_masks.shape[1]:
                node_masks = np.empty(
                    (1 << len(splits_by_level), split_masks.shape[1]), np.uint64
                )
            node_masks[0], right_masks, path = (
                ~np.uint64(0),
                [],
                np.zeros(64 * split_masks.shape[1], np.uint8),
            )
            for level_splits in splits_by_level:
                left = node_masks[: len(level_splits)]
                right = node_masks[len(level_splits) : 2 * len(level_splits)]
                split_masks.take(level_splits, axis=0, out=right, mode="wrap")
                right &= left
                if level_splits is not splits_by_level[-1]:
                    left ^= right
                right_masks.append(np.bitwise_or.reduce(right))
            for right_mask in reversed(right_masks):
                path += path
                path += np.unpackbits(right_mask.view(np.uint8))
            yield chunk_index * _ROWS_PER_STRETCH, path


class PartialTree(NamedTuple):
    """A tree in training: its stopping criteria and its ``splits`` so far.

    ``splits`` has rows of (node ID, feature, last bin that goes left), sorted by node ID. If ``twin_of`` is set, the
    tree uses the same bootstrap sample and candidate features as that tree.
    """

    tree: int
    max_depth: int
    min_split: int
    min_leaf: int
    splits: np.ndarray
    twin_of: int | None = None

    @property
    def draw(self) -> int:
        """The ID that seeds this tree's random sampling."""
        return self.tree if self.twin_of is None else self.twin_of

    def place(
        self, block: BinnedBlock, sample_counts: np.ndarray, nodes: np.ndarray
    ) -> Iterator[RowBatch]:
        """Return batches of the block's sampled rows that reach one of the unsplit ``nodes``, in row order."""
        return map(
            RowBatch.arrived,
            _RowRouter(self.splits, nodes, block).of_sample(sample_counts),
        )

    def agrees(self, other: PartialTree, nodes: np.ndarray) -> np.ndarray:
        """Return, for each of this tree's ``nodes``, whether ``other`` has the same splits at all its ancestors."""
        split_keys, other_split_keys = (
            tree.splits.astype(np.int64) @ [1 << 32, NUM_BINS, 1]
            for tree in (self, other)
        )
        differing_nodes = self.splits[~np.isin(split_keys, other_split_keys), 0]
        is_match = np.ones(len(nodes), bool)
        while len(differing_nodes) and nodes.max() > 0:
            nodes = (nodes - 1) >> 1
            is_match &= ~np.isin(nodes, differing_nodes)
        return is_match


class _RowRouter:
    """Routes a block's rows through ``splits`` to an index into the unsplit ``nodes``, or -1 if they reach none."""

    def __init__(
        self, splits: np.ndarray, nodes: np.ndarray, block: BinnedBlock
    ) -> None:
        split_nodes, split_features, split_bins = splits.astype(np.int64).T
        all_nodes = np.append(0, 2 * split_nodes[:, None] + [1, 2])
        # Adding a row's bin to a node's transition value carries into the right child if the bin exceeds the split bin.
        transitions = np.arange(len(all_nodes)) * NUM_BINS
        features = np.zeros(len(all_nodes), np.int64)
        split_indices = np.searchsorted(all_nodes, split_nodes)
        transitions[split_indices], features[split_indices] = (
            2 * np.arange(len(split_nodes)) + 2
        ) * NUM_BINS - 1 - split_bins, split_features
        self._block = block
        self._step = transitions
        self._feature = features
        self._offset = block.offsets(features)
        self._depth = int(nodes.max() + 1).bit_length() - 1
        self._position = np.full(len(all_nodes), -1)
        self._position[np.searchsorted(all_nodes, nodes)] = np.arange(len(nodes))

    def of_sample(self, sample_counts: np.ndarray) -> Iterator[RowBatch]:
        """Route all rows with a nonzero bootstrap count."""
        splits_by_level = []
        path_to_node = np.zeros(1, np.int64)
        for _ in range(min(self._depth, _TOP_LEVELS)):
            left, num_right_bins = np.divmod(self._step[path_to_node], NUM_BINS)
            splits_by_level.append(
                (self._feature[path_to_node] + 1) * NUM_BINS - 1 - num_right_bins
            )
            path_to_node = np.append(left, left + (num_right_bins > 0))
        remaining_levels = self._depth - len(splits_by_level)
        path_to_node = (
            path_to_node if remaining_levels else self._position[path_to_node]
        )
        for start, path in self._block.paths(splits_by_level):
            rows = np.flatnonzero(sample_counts[start : start + _ROWS_PER_STRETCH] > 0)
            node_indices = take_unchecked(path_to_node, take_unchecked(path, rows))
            rows += start
            batch = RowBatch(rows, node_indices, self._block.keys(rows))
            yield self._descend(batch, remaining_levels) if remaining_levels else batch

    def of_rows(self, rows: np.ndarray) -> Iterator[RowBatch]:
        """Route only the given rows, in time proportional to their number."""
        return (
            self._descend(batch, self._depth)
            for batch in self._block.steps(rows, np.zeros_like(rows))
        )

    def _descend(self, batch: RowBatch, num_levels: int) -> RowBatch:
        rows, node_indices, keys = batch
        for _ in range(num_levels):
            node_indices = self._block.read(
                keys,
                take_unchecked(self._offset, node_indices),
                take_unchecked(self._step, node_indices),
            )
            node_indices >>= _BIN_BITS
        return RowBatch(rows, take_unchecked(self._position, node_indices), keys)


@dataclass(frozen=True)
class Splitter:
    """Finds the splits that most reduce Gini impurity, or variance if ``classes`` is 0.

    ``thresholds`` holds the upper bin edges of each feature, and ``tried`` is the number of candidate features per
    node. A histogram is indexed by candidate feature, statistic, bin and node. The statistics are the weight of each
    class (classification) or the weighted label sum and the weight (regression), followed by the row count if the
    rows are ``weighted``.
    """

    thresholds: np.ndarray
    classes: int
    tried: int
    weighted: bool
    seed: int

    def bootstrap(self, seed_id: int, block: int, num_rows: int) -> np.ndarray:
        """Return a tree's Poisson bootstrap count for each row of a block."""
        draws = (
            np.random.PCG64([self.seed, seed_id, block])
            .random_raw(num_rows // 4 + 1)
            .view("<u2")[:num_rows]
        )
        lookup_table = np.arange(len(_POISSON_FREQUENCIES), dtype=np.uint8).repeat(
            _POISSON_FREQUENCIES
        )
        sample_counts = np.empty(num_rows, np.uint8)
        for start in range(0, num_rows, _ROWS_PER_STRETCH):
            sample_counts[start : start + _ROWS_PER_STRETCH] = take_unchecked(
                lookup_table, draws[start : start + _ROWS_PER_STRETCH]
            )
        return sample_counts

    def count(
        self,
        seed_id: int,
        nodes: np.ndarray,
        sample: BootstrapSample,
        rows: np.ndarray,
        node_indices: np.ndarray,
    ) -> np.ndarray:
        """Build the histogram of the given sample ``rows``. ``node_indices`` holds each row's index into ``nodes``."""
        reader = BinReader(sample.bins)
        return self.count_steps(
            seed_id, nodes, sample, reader, reader.steps(rows, node_indices)
        )

    def count_steps(
        self,
        seed_id: int,
        nodes: np.ndarray,
        sample: BootstrapSample,
        reader: BinReader,
        batches: Iterable[RowBatch],
    ) -> np.ndarray:
        """Like :meth:`count`, but for row ``batches``, so each is accumulated while it is still in the CPU cache.

        Rows with node index -1 are excluded. When there are few, adding them to a dummy node is faster than filtering.
        """
        offsets = reader.offsets(self._features(seed_id, nodes))
        shape = (self.tried, -1, len(nodes) + 1, NUM_BINS)
        # Store both regression sums in one complex number to accumulate them in a single pass.
        dtype = complex if not self.classes else float if self.weighted else np.int32
        class_stride = (len(nodes) + 1) * NUM_BINS
        sums = np.zeros((self.tried, (self.classes or 1) * class_stride), dtype)
        counts = np.zeros((self.tried, self.weighted * sums.shape[1]))
        for batch in batches:
            rows, node_indices, keys = (
                batch.arrived()
                if np.count_nonzero(batch.node < 0) > len(batch.node) // 4
                else batch
            )
            sample_counts = take_unchecked(sample.times, rows).astype(sums.real.dtype)
            labels = take_unchecked(sample.label, rows)
            increments = (
                sample_counts * take_unchecked(sample.weight, rows)
                if self.weighted
                else sample_counts
            )
            base_indices = node_indices << _BIN_BITS
            if self.classes:
                # Blocks are sorted by class, so most batches contain a single class.
                base_indices += (
                    labels if (labels != labels[:1]).any() else labels[:1]
                ) * np.int64(class_stride)
            else:
                increments = (
                    np.column_stack([increments * labels, increments])
                    .view(complex)
                    .ravel()
                )
            for candidate, offset in enumerate(offsets):
                is_same_feature = self.tried == self.width or len(nodes) == 1
                cells = reader.read(
                    keys,
                    (
                        offset[0]
                        if is_same_feature
                        else take_unchecked(offset, node_indices)
                    ),
                    base_indices,
                )
                np.add.at(sums[candidate], cells, increments)
                if self.weighted:
                    np.add.at(counts[candidate], cells, sample_counts)
        statistics = [
            stat.reshape(shape)
            for stat in ([sums] if self.classes else [sums.real, sums.imag])
        ]
        statistics += (
            [counts.reshape(shape).sum(axis=1, keepdims=True)] if self.weighted else []
        )
        return np.hstack(
            [
                stat[:, :, :-1].swapaxes(2, 3).reshape(self.tried, -1)
                for stat in statistics
            ]
        )

    def count_twins(
        self,
        sample: BootstrapSample,
        block: BinnedBlock,
        trees_with_nodes: Sequence[tuple[PartialTree, np.ndarray]],
    ) -> list[np.ndarray]:
        """Build histograms for the given nodes of one or more trees that share a random seed.

        A node has the same rows as the first tree's node with that ID, unless different stopping criteria led to
        different splits above it. Matching nodes reuse the first tree's histogram; only the rest are recomputed.
        """
        (first_tree, nodes), *others = trees_with_nodes
        batches = _RowRouter(first_tree.splits, nodes, block).of_sample(sample.times)
        batches = list(batches) if others else batches
        histograms = [self.count_steps(first_tree.draw, nodes, sample, block, batches)]
        for tree, tree_nodes in others:
            is_shared = np.isin(tree_nodes, nodes) & tree.agrees(first_tree, tree_nodes)
            histogram = (
                histograms[0]
                .reshape(-1, len(nodes))
                .take(nodes.searchsorted(tree_nodes), axis=1, mode="clip")
            )
            if len(unshared_nodes := tree_nodes[~is_shared]):
                needs_rerouting = np.append(
                    ~np.isin(nodes, tree_nodes[is_shared]), True
                )
                rows = np.concatenate(
                    [
                        take_unchecked(
                            batch.rows,
                            np.flatnonzero(take_unchecked(needs_rerouting, batch.node)),
                        )
                        for batch in batches
                    ]
                )
                rerouted_batches = _RowRouter(
                    tree.splits, unshared_nodes, block
                ).of_rows(rows)
                recomputed = self.count_steps(
                    tree.draw, unshared_nodes, sample, block, rerouted_batches
                )
                histogram[:, ~is_shared] = recomputed.reshape(-1, len(unshared_nodes))
            histograms.append(histogram.reshape(self.tried, -1))
        return histograms

    def condense(self, histogram: np.ndarray) -> list[np.ndarray]:
        """Compress a histogram losslessly into a bitmap of its nonzero cells and their values.

        Regression statistics all populate the same cells, so they share one bitmap, but each has its own dtype.
        """
        statistics = (
            [histogram]
            if self.classes
            else np.split(histogram, 2 + self.weighted, axis=1)
        )
        is_nonzero = statistics[-1] != 0
        cells = np.flatnonzero(is_nonzero)
        values = [stat.take(cells) for stat in statistics]
        if not (self.classes and self.weighted):
            values[-1] = values[-1].astype(
                np.min_scalar_type(int(values[-1].max(initial=0)))
            )
        return [np.packbits(is_nonzero), *values]

    def add_up(self, sparse_histograms: Sequence[Sequence[np.ndarray]]) -> np.ndarray:
        """Sum histograms compressed by :meth:`condense`, in the given order."""
        statistics = np.zeros(
            (len(sparse_histograms[0]) - 1, 8 * len(sparse_histograms[0][0]))
        )
        for bitmap, *values in sparse_histograms:
            cells = np.flatnonzero(np.unpackbits(bitmap).view(bool))
            for total, stat in zip(statistics, values, strict=True):
                np.add.at(total, cells, stat.astype(float, copy=False))
        return np.hstack(statistics.reshape(len(statistics), self.tried, -1))

    def split(
        self, tree: PartialTree, nodes: np.ndarray, histogram: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return columns for ``nodes`` with their best splits, followed by their children. Overwrites ``histogram``."""
        left_stats, node_indices = histogram.reshape(
            self.tried, -1, NUM_BINS, len(nodes)
        ).swapaxes(0, 1), np.arange(len(nodes))
        for i in range(1, NUM_BINS):
            left_stats[:, :, i] += left_stats[:, :, i - 1]
        right_stats = left_stats[:, :, -1:] - left_stats
        (left_sums, left_weight, left_counts), (
            right_sums,
            right_weight,
            right_counts,
        ) = self._parts(left_stats), self._parts(right_stats)
        gains = sum(
            np.square(left_sum * right_weight - right_sum * left_weight)
            for left_sum, right_sum in zip(left_sums, right_sums, strict=True)
        )
        gains *= np.minimum(left_counts, right_counts) >= tree.min_leaf
        gains /= np.maximum(
            left_weight * right_weight * (left_weight + right_weight),
            np.finfo(float).tiny,
        )
        candidate, split_bin = np.divmod(
            gains.reshape(-1, len(nodes)).argmax(axis=0), NUM_BINS
        )

        (sums, weight, row_counts), best_gain = (
            self._parts(left_stats[:, 0, -1]),
            gains[candidate, split_bin, node_indices],
        )
        is_split = (
            best_gain * weight > _MIN_GAIN * np.square(sums).sum(axis=0)
        ) & self._may_split(tree, nodes, row_counts)
        candidate, split_bin, node_indices = (
            candidate[is_split],
            split_bin[is_split],
            node_indices[is_split],
        )
        feature = self._features(tree.draw, nodes)[candidate, node_indices]
        child_stats = np.stack(
            [
                left_stats[:, candidate, split_bin, node_indices],
                right_stats[:, candidate, split_bin, node_indices],
            ],
            axis=2,
        ).reshape(len(left_stats), -1)
        sums, weight, row_counts = self._parts(
            np.hstack([left_stats[:, 0, -1], child_stats])
        )
        node_ids = np.append(nodes, 2 * nodes[node_indices, None] + [1, 2])
        is_impure = np.count_nonzero(sums, axis=0) > 1 if self.classes else True

        def build_split_column(values: np.ndarray, fill_value: float) -> np.ndarray:
            column = np.full(len(node_ids), fill_value)
            column[node_indices] = values
            return column

        return {
            "tree": np.full(len(node_ids), tree.tree, np.int32),
            "id": node_ids.astype(np.int32),
            "left": build_split_column(2 * nodes[node_indices] + 1, np.int32(-1)),
            "right": build_split_column(2 * nodes[node_indices] + 2, np.int32(-1)),
            "feature": build_split_column(feature, np.int32(-1)),
            "threshold": build_split_column(self.thresholds[feature, split_bin], 0.0),
            "rows": row_counts.astype(np.int64),
            "weight": weight,
            "vote": (sums / np.maximum(weight, np.finfo(float).tiny)).T,
            "gain": build_split_column(best_gain[node_indices], 0.0),
            "cut": build_split_column(split_bin, np.int32(-1)),
            "is_open": (np.arange(len(node_ids)) >= len(nodes))
            & is_impure
            & self._may_split(tree, node_ids, row_counts),
        }

    def finish(
        self, tree: PartialTree, sample: BootstrapSample, subtree_roots: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        """Grow subtrees down to their leaves, given all their rows and each row's node ID in ``subtree_roots``."""
        stack = [
            (
                *np.unique(subtree_roots.astype(np.int64), return_inverse=True),
                np.arange(len(subtree_roots)),
            )
        ]
        reader = BinReader(sample.bins)
        while stack:
            nodes, node_indices, rows = stack.pop()
            if len(nodes) > _NODES_PER_STEP:
                mid = len(nodes) // 2
                low = np.flatnonzero(node_indices < mid)
                high = np.flatnonzero(node_indices >= mid)
                stack += [
                    (nodes[:mid], node_indices[low], rows[low]),
                    (nodes[mid:], node_indices[high] - mid, rows[high]),
                ]
            elif len(nodes):
                histogram = self.count_steps(
                    tree.draw, nodes, sample, reader, reader.steps(rows, node_indices)
                )
                level = self.split(tree, nodes, histogram.astype(float, copy=False))
                yield level
                is_split = level["left"] >= 0
                is_open = level["is_open"]
                child_indices = np.full((len(is_split), 2), -1)
                child_indices[is_split] = np.where(is_open, is_open.cumsum() - 1, -1)[
                    len(nodes) :
                ].reshape(-1, 2)
                row_bins = take_unchecked(
                    sample.bins.ravel(),
                    rows * self.width + take_unchecked(level["feature"], node_indices),
                )
                node_indices = take_unchecked(
                    child_indices.ravel(),
                    2 * node_indices
                    + (row_bins > take_unchecked(level["cut"], node_indices)),
                )
                active = np.flatnonzero(node_indices >= 0)
                stack.append(
                    (
                        level["id"][is_open].astype(np.int64),
                        take_unchecked(node_indices, active),
                        take_unchecked(rows, active),
                    )
                )

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.thresholds)

    def _may_split(
        self, tree: PartialTree, nodes: np.ndarray, row_counts: np.ndarray
    ) -> np.ndarray:
        return (nodes < 2**tree.max_depth - 1) & (
            row_counts >= max(tree.min_split, 2 * tree.min_leaf)
        )

    def _parts(
        self, statistics: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack statistics into the class weights or weighted label sum, the total weight and the row count."""
        sums = statistics[: self.classes or 1]
        weight = sums.sum(axis=0) if self.classes else statistics[1]
        return sums, weight, statistics[-1] if self.weighted else weight

    def _features(self, seed_id: int, nodes: np.ndarray) -> np.ndarray:
        """Return the candidate features of each node, with one column per node."""
        if self.tried == self.width:
            return np.broadcast_to(
                np.arange(self.width)[:, None], (self.width, len(nodes))
            )
        hashes = nodes.astype(np.uint64)[:, None] + np.random.PCG64(
            [self.seed, seed_id, 0, 1]
        ).random_raw(self.width)
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes = (hashes ^ hashes >> 30) * np.uint64(multiplier)
        return np.ascontiguousarray(hashes.argsort(axis=1)[:, : self.tried].T)


def to_node_table(columns: dict[str, np.ndarray]) -> pa.Table:
    """Convert the output of :meth:`Splitter.split` to an Arrow table."""
    return pa.table(columns | {"vote": matrix_to_list_array(columns["vote"])})
