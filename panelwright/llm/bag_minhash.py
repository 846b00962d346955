"""Batch computation of word shingle bags and their BagMinHash signatures (Ertl, 2018).

Each weight level ``1, 2, ...`` of an element has a unit-rate Poisson process whose points are assigned to random
signature slots. A slot keeps the minimum point over all levels covered by the bag's weights. The probability that two
bags agree on a slot is therefore exactly their weighted Jaccard similarity.

Levels are not enumerated. A single process represents a range of levels and is split only while its point is below the
signature's maximum, so the cost is logarithmic in the weight.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelwright.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_words,
)
from panelwright.session import register_module_by_value

register_module_by_value(__name__)

# Weights must be less than half of this value.
_MAX_LEVEL = 1 << 32

_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_POINTS_PER_ROUND = 1 << 14


class WeightedBags(NamedTuple):
    """The distinct elements of each row and their integer weights, sorted by row."""

    row: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def numbered(self) -> np.ndarray:
        """Return one hash per element occurrence, so that set intersection is equivalent to bag intersection."""
        occurrence = concat_ranges(np.zeros_like(self.weight), self.weight).view(
            np.uint64
        )
        return splitmix64(
            np.repeat(self.element, self.weight) + occurrence * _SPLITMIX_INCREMENT
        ).view(np.int64)


def shingle_bags(texts: pa.Array, shingle_size: int) -> WeightedBags:
    """Count each text's shingles of ``shingle_size`` lowercased words. A shorter or empty text yields one shingle."""
    words, word_counts = split_words(pc.utf8_lower(texts))
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    padded_lengths = np.maximum(word_counts, shingle_size)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    padded_hashes[concat_ranges(starts, word_counts)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    rolling_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for position in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * _SPLITMIX_INCREMENT
            + padded_hashes[position : position + len(rolling_hashes)]
        )
    shingle_counts = padded_lengths - shingle_size + 1
    shingles = splitmix64(rolling_hashes[concat_ranges(starts, shingle_counts)])
    rows = np.repeat(np.arange(len(texts)), shingle_counts)
    for row_shingles in np.split(shingles, np.cumsum(shingle_counts)[:-1]):
        row_shingles.sort()
    run_starts, weights = find_runs(rows, shingles)
    return WeightedBags(rows[run_starts], shingles[run_starts], weights)


class _PoissonProcesses(NamedTuple):
    """Poisson processes over levels ``low + 1`` to ``high``, each with its current point and that point's hash mark."""

    item: np.ndarray
    low: np.ndarray
    high: np.ndarray
    point: np.ndarray
    mark: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(column[indices] for column in self))

    def plus(self, other: _PoissonProcesses) -> _PoissonProcesses:
        return _PoissonProcesses(*map(np.concatenate, zip(self, other, strict=True)))


def compute_signatures(
    bags: WeightedBags, row_count: int, num_slots: int
) -> np.ndarray:
    """Return ``num_slots`` slots per row, each holding the 64-bit mark of its minimum point. Empty rows get zeros."""
    min_points = np.full(row_count * num_slots, np.inf)
    signatures = np.zeros(row_count * num_slots, np.uint64)

    def update_slots(item: np.ndarray, point: np.ndarray, mark: np.ndarray) -> None:
        slots = (
            bags.row[item] * num_slots
            + ((mark & 0xFFFFFF) * num_slots >> 24).view(np.int64)
        ).ravel()
        np.minimum.at(min_points, slots, point.ravel())
        min_indices = np.flatnonzero(min_points[slots] == point.ravel())
        signatures[slots[min_indices]] = mark.ravel()[min_indices]

    items = np.arange(len(bags.row))
    marks = splitmix64(bags.element)
    multi_level = _PoissonProcesses(
        items,
        np.zeros_like(items),
        np.full_like(items, _MAX_LEVEL),
        _to_exponential(marks) / _MAX_LEVEL,
        marks,
    )
    single_level = multi_level.where(np.zeros(0, bool))
    while len(multi_level.item) or len(single_level.item):
        # Draw more points per process as fewer single-level processes remain. Their marks now serve as RNG counters.
        num_draws = min(
            num_slots, max(1, _POINTS_PER_ROUND // max(1, len(single_level.item)))
        )
        counters = (
            single_level.mark[:, None]
            + np.arange(1, num_draws + 1, dtype=np.uint64) * _SPLITMIX_INCREMENT
        )
        marks = splitmix64(counters)
        points = single_level.point[:, None] + _to_exponential(marks).cumsum(axis=1)
        update_slots(single_level.item[:, None], points, marks)
        single_level = single_level._replace(point=points[:, -1], mark=counters[:, -1])

        halves = _split_processes(multi_level, bags)
        covered = halves.where(halves.high <= bags.weight[halves.item])
        update_slots(covered.item, covered.point, covered.mark)

        row_max = min_points.reshape(row_count, num_slots).max(axis=1)
        is_active = halves.point < row_max[bags.row[halves.item]]
        is_single = halves.high - halves.low == 1
        single_level = single_level.where(
            single_level.point < row_max[bags.row[single_level.item]]
        ).plus(halves.where(is_active & is_single))
        multi_level = halves.where(is_active & ~is_single)
    return signatures.reshape(row_count, num_slots)


def _split_processes(
    parent: _PoissonProcesses, bags: WeightedBags
) -> _PoissonProcesses:
    """Split each process in two and return the halves that contain a level at or below the element's weight.

    One half inherits the point, with probability proportional to its rate; the other draws a later point. The top range
    is split at 1, 2, 4, ..., so typical small weights need few splits.
    """
    split_level = np.where(
        parent.high == _MAX_LEVEL,
        np.maximum(1, 2 * parent.low),
        (parent.low + parent.high) >> 1,
    )
    salt = split_level.view(np.uint64) * _SPLITMIX_INCREMENT
    lower_inherits = (
        _to_uniform(splitmix64(parent.mark ^ salt)) * (parent.high - parent.low)
        < split_level - parent.low
    )
    new_marks = splitmix64(bags.element[parent.item] + salt)

    def build_half(
        low: np.ndarray, high: np.ndarray, inherits: np.ndarray
    ) -> _PoissonProcesses:
        is_relevant = low < bags.weight[parent.item]
        child = _PoissonProcesses(
            parent.item,
            low,
            high,
            parent.point,
            np.where(inherits, parent.mark, new_marks),
        ).where(is_relevant)
        return child._replace(
            point=child.point
            + ~inherits[is_relevant]
            * _to_exponential(child.mark)
            / (child.high - child.low)
        )

    return build_half(parent.low, split_level, lower_inherits).plus(
        build_half(split_level, parent.high, ~lower_inherits)
    )


def _to_uniform(marks: np.ndarray) -> np.ndarray:
    """Map the upper 40 bits of each mark to a uniform value in (0, 1). The lower 24 bits select the slot."""
    return ((marks >> 24).view(np.int64) + 0.5) * 2.0**-40


def _to_exponential(marks: np.ndarray) -> np.ndarray:
    return -np.log(_to_uniform(marks))
