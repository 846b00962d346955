"""Non-recursive suffix array construction by Lyndon grouping (Baier, 2016), vectorized over many short texts.

Each text occupies one lane. Every step of the algorithm runs on all lanes at once, so the inner loops execute in NumPy.
Positions and suffix array slots are indexed globally across lanes, and a group's id is the index of its first slot.
"""

from __future__ import annotations

import numpy as np

from panelwright.llm.arrays import concat_ranges, find_runs
from panelwright.session import register_module_by_value

register_module_by_value(__name__)


def build_suffix_arrays(texts: np.ndarray) -> np.ndarray:
    """Return the suffix array of each row of a byte matrix: its suffix start positions in lexicographic order."""
    num_lanes, length = texts.shape
    # Pad each lane with the two smallest symbols as sentinels, so every suffix has a smaller one on either side.
    symbols = np.empty((num_lanes, length + 2), np.uint16)
    symbols[:, 0], symbols[:, 1:-1], symbols[:, -1] = 0, texts.astype(np.uint16) + 2, 1
    lane_offsets = np.arange(num_lanes) * (length + 2)
    suffix_array = _sort_lyndon_groups(
        *_build_lyndon_groups(symbols, lane_offsets), lane_offsets, length
    )
    return suffix_array.reshape(num_lanes, -1)[:, 2:] - (lane_offsets[:, None] + 1)


def _build_lyndon_groups(
    symbols: np.ndarray, lane_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group suffixes by longest Lyndon prefix. Return each suffix's group id and previous and next smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. The prefixes of the
    unprocessed suffixes partition the text, so they form a linked list. Processing a suffix appends its prefix to that
    of its previous smaller suffix, which then moves to a new group above its old one. The more copies of the prefix
    were appended, the higher the new group ranks.
    """
    total_size = symbols.size
    lane_width = symbols.shape[1]
    # Append-only buffer of each group's members in text order. Entries that have since changed group are skipped on read.
    member_buffer = np.empty(2 * total_size, np.int32)
    member_buffer[:total_size] = (
        np.argsort(symbols, axis=1, kind="stable") + lane_offsets[:, None]
    ).ravel()
    group_ids, group_sizes, buffer_offsets, buffer_lengths, group_by_last_slot = (
        np.zeros(total_size, np.int32) for _ in range(5)
    )

    def create_groups(
        ids: np.ndarray, sizes: np.ndarray, offsets: np.ndarray, members: np.ndarray
    ) -> None:
        group_ids[members] = np.repeat(ids, sizes)
        (
            group_sizes[ids],
            buffer_lengths[ids],
            buffer_offsets[ids],
            group_by_last_slot[ids + sizes - 1],
        ) = (sizes, sizes, offsets, ids)

    starts, sizes = find_runs(symbols.ravel()[member_buffer[:total_size]])
    create_groups(starts, sizes, starts, member_buffer[:total_size])
    prev_smaller = np.arange(-1, total_size - 1, dtype=np.int32)
    next_smaller = np.arange(1, total_size + 1, dtype=np.int32)
    buffer_end = total_size
    cursors = lane_offsets + lane_width - 1
    while len(cursors := cursors[cursors % lane_width > 1]):
        current_groups = group_by_last_slot[cursors].astype(np.intp)
        members = member_buffer[
            concat_ranges(
                buffer_offsets[current_groups], buffer_lengths[current_groups]
            )
        ].astype(np.intp)
        members = members[
            group_ids[members]
            == np.repeat(current_groups, buffer_lengths[current_groups])
        ]

        # A run of adjacent members shares the previous smaller suffix of its first member.
        predecessors = prev_smaller[members].astype(np.intp)
        run_bounds = np.flatnonzero(
            np.concatenate([[True], predecessors[1:] != members[:-1], [True]])
        )
        parents = predecessors[run_bounds[:-1]]
        run_lengths = run_bounds[1:] - run_bounds[:-1]
        successors = next_smaller[members[run_bounds[1:] - 1]]
        prev_smaller[members] = np.repeat(parents, run_lengths)
        next_smaller[parents], prev_smaller[successors] = successors, parents

        sort_keys = group_ids[parents].astype(np.int64) * lane_width + run_lengths
        order = np.argsort(sort_keys, kind="stable")
        parents = parents[order]
        sort_keys = sort_keys[order]
        parent_groups = sort_keys // lane_width
        group_starts, moved_counts = find_runs(parent_groups)
        old_groups = parent_groups[group_starts]
        group_sizes[old_groups] = remaining_counts = (
            group_sizes[old_groups] - moved_counts
        )
        group_by_last_slot[
            (old_groups + remaining_counts - 1)[remaining_counts > 0]
        ] = old_groups[remaining_counts > 0]
        starts, sizes = find_runs(sort_keys)
        create_groups(
            concat_ranges(old_groups + remaining_counts, moved_counts)[starts],
            sizes,
            buffer_end + starts,
            parents,
        )
        member_buffer[buffer_end : buffer_end + len(parents)] = parents
        buffer_end = buffer_end + len(parents)
        cursors = current_groups - 1
    return group_ids, prev_smaller, next_smaller


def _sort_lyndon_groups(
    group_ids: np.ndarray,
    prev_smaller: np.ndarray,
    next_smaller: np.ndarray,
    lane_offsets: np.ndarray,
    length: int,
) -> np.ndarray:
    """Sort the suffixes within each group. They share a prefix, so their next smaller suffixes determine their order.

    The suffix array is scanned in ascending order as it is filled. The suffixes whose prefix ends at the current suffix
    are its left neighbour and that neighbour's chain of previous smaller suffixes; each is inserted into the next free
    slot of its group.
    """
    suffix_array = np.zeros(len(group_ids), np.int32)
    next_free_slot = np.arange(len(group_ids), dtype=np.int32)
    cursors = lane_offsets + 1
    suffix_array[cursors] = current_suffixes = lane_offsets + length + 1
    candidates = current_suffixes - 1
    for _ in range(2 * length):
        should_insert = next_smaller[candidates] == current_suffixes
        to_insert = candidates[should_insert]
        target_groups = group_ids[to_insert].astype(np.intp)
        slots = next_free_slot[target_groups]
        suffix_array[slots], next_free_slot[target_groups] = to_insert, slots + 1
        cursors += ~should_insert
        current_suffixes = suffix_array[cursors]
        candidates = np.where(
            should_insert, prev_smaller[candidates], current_suffixes - 1
        ).astype(np.intp)
    return suffix_array
