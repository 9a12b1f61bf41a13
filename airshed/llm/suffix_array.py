"""Suffix array construction by grouping (GSACA), without recursion or lexicographic renaming.

See Baier, "Linear-time suffix sorting: a new approach for suffix array construction", 2016. The first phase sorts
the suffixes into groups that share their longest Lyndon prefix, and the second sorts within each group. Both are
sequential, so the work is vectorised across texts: every NumPy call advances all of them by one step.
"""

import numpy as np

from airshed.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts delimited by ``offsets`` in the byte array ``data``."""
    # Terminate each text with a sentinel that sorts below all bytes. An extra sentinel (an empty text) comes first.
    bounds = np.append(0, offsets + np.arange(1, len(offsets) + 1))
    symbols = np.insert(data.astype(np.int16) + 1, offsets, 0)
    text_ids = offsets_to_parent_indices(bounds)
    order = _sort_within_groups(
        *_build_lyndon_groups(text_ids * 257 + symbols, bounds, symbols == 0), bounds
    )
    return np.delete(order - text_ids, bounds[:-1])


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is the first slot it will occupy in the suffix array."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.of = np.empty(size, np.int32)
        self.end, self.ending_at, self.list_start, self.list_length = np.zeros(
            (4, size + 1), np.int32
        )
        # Member lists of all groups. Deletion is lazy: a moved suffix stays in its old list and is skipped on read.
        self.lists = np.empty(2 * size, np.int32)
        self.used = 0
        keys, positions = np.divmod(np.sort(symbols * size + np.arange(size)), size)
        offsets = run_offsets(keys)
        self._create(offsets[:-1], positions, offsets)

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes of ``groups``, in text order within each group, and the group id of each suffix."""
        lengths = self.list_length.take(groups)
        suffixes = self.lists.take(concat_ranges(self.list_start.take(groups), lengths))
        groups = groups.repeat(lengths)
        current = np.flatnonzero(self.of.take(suffixes) == groups)
        return suffixes[current].astype(np.int64), groups[current]

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Split suffixes off the upper end of their groups, creating one new group per rank."""
        position_bits = len(self.of).bit_length()
        rank_bits = int(ranks.max()).bit_length()
        if 2 * position_bits + rank_bits > 63:
            raise ValueError("These texts are too long to be sorted in one call.")
        keys = np.sort(
            (self.of[suffixes].astype(np.int64) << rank_bits | ranks) << position_bits
            | suffixes
        )
        offsets = run_offsets(keys >> position_bits)
        old_groups = keys[offsets[:-1]] >> position_bits + rank_bits
        splits = run_offsets(old_groups)
        new_groups = (
            self.end[old_groups]
            + offsets[:-1]
            - offsets[splits[1:]].repeat(splits[1:] - splits[:-1])
        )
        old_groups = old_groups[splits[:-1]]
        shrunk_end = new_groups[splits[:-1]]
        non_empty = np.flatnonzero(shrunk_end > old_groups)
        self.end[old_groups], self.ending_at[shrunk_end[non_empty]] = (
            shrunk_end,
            old_groups[non_empty],
        )
        self._create(new_groups, keys & (1 << position_bits) - 1, offsets)

    def _create(
        self, groups: np.ndarray, suffixes: np.ndarray, offsets: np.ndarray
    ) -> None:
        sizes = offsets[1:] - offsets[:-1]
        self.of[suffixes] = groups.repeat(sizes)
        self.end[groups], self.ending_at[groups + sizes] = groups + sizes, groups
        self.list_start[groups], self.list_length[groups] = (
            self.used + offsets[:-1],
            sizes,
        )
        self.lists[self.used : self.used + len(suffixes)] = suffixes
        self.used += len(suffixes)


def _build_lyndon_groups(
    symbols: np.ndarray, bounds: np.ndarray, is_sentinel: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's final group and the end of its Lyndon prefix, which is its next smaller suffix.

    Groups are processed in descending order. Each member appends its prefix to that of its previous smaller suffix,
    which is then promoted within its own group, ranked by the number of members appended to it.
    """
    groups = _SuffixGroups(symbols)
    previous_smaller = np.arange(len(symbols)) - 1
    next_smaller = np.arange(len(symbols), dtype=np.int32) + 1
    lower_bounds = bounds[:-1] + 1
    cursors = bounds[1:]
    while (active := cursors > lower_bounds).any():
        lower_bounds = lower_bounds[active]
        cursors = groups.ending_at.take(cursors[active])
        members, limits = groups.members(cursors)
        pending = members
        while len(pending):
            pointers = previous_smaller[pending]
            unresolved = np.flatnonzero(groups.of[pointers] >= limits)
            pending = pending[unresolved]
            limits = limits[unresolved]
            previous_smaller[pending] = previous_smaller[pointers[unresolved]]
        parents = previous_smaller[members]
        sibling_offsets = run_offsets(parents)
        non_sentinel = np.flatnonzero(~is_sentinel[parents[sibling_offsets[:-1]]])
        if len(non_sentinel):
            first = sibling_offsets[non_sentinel]
            last = sibling_offsets[non_sentinel + 1] - 1
            next_smaller[parents[first]] = next_smaller[members[last]]
            groups.promote(parents[first], last - first)
    return groups.of, np.where(is_sentinel, len(symbols), next_smaller)


def _sort_within_groups(
    group_ids: np.ndarray, next_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sort the suffixes of each group by the suffix that follows their shared Lyndon prefix.

    The array is scanned left to right. Each entry places the suffixes whose prefix ends at it in the next free slots
    of their groups.
    """
    size = len(group_ids)
    dependents = np.sort(next_smaller.astype(np.int64) * size + np.arange(size)) % size
    dependent_offsets = lengths_to_offsets(np.bincount(next_smaller, minlength=size))
    order = np.empty(size, np.int64)
    next_free_slot = np.arange(size, dtype=np.int32)
    cursors, ends = bounds[:-1], bounds[1:]
    order[cursors] = ends - 1
    while len(cursors):
        placed = order[cursors]
        starts = dependent_offsets[placed]
        ready = dependents[
            concat_ranges(starts, dependent_offsets[placed + 1] - starts)
        ]
        target_groups = group_ids[ready].astype(np.int64)
        target_slots = next_free_slot[target_groups]
        order[target_slots], next_free_slot[target_groups] = ready, target_slots + 1
        active = cursors + 1 < ends
        cursors, ends = cursors[active] + 1, ends[active]
    return order
