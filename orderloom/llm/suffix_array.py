"""Suffix array construction by Lyndon grouping, after Baier, "Linear-time Suffix Sorting" (2016).

A suffix's Lyndon prefix extends to the next smaller suffix. Phase one sorts suffixes into groups
with equal Lyndon prefixes, processing the groups in descending order. Phase two processes them in
ascending order and sorts each group by the rank of the suffix that follows the prefix. The
algorithm needs no symbol renaming or recursion. Each step handles one group from every text in the
batch to amortize NumPy overhead.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    parent_indices,
    concat_ranges,
    runs_from_breaks,
    sum_by_group,
)

TERMINATOR = 0


def build_suffix_arrays(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of each concatenated text's suffixes, in ascending suffix order.

    Symbols range from 0 to 511. Each text must end with a terminator and may contain others.
    Terminators sort before all other symbols, with ties broken by position.
    """
    groups = _SuffixGroups(symbols, sizes)
    steps = list(groups.descend())
    rank = groups.group_of
    while steps:
        step = steps.pop()
        sort_key = (step.repeat_class.astype(np.int64) << 32) | rank[step.smaller_after]
        rank[step.members[sort_key.argsort(kind="stable")]] = concat_ranges(
            step.groups, step.sizes
        )
    order = np.empty(len(symbols), np.int32)
    order[rank] = np.arange(len(symbols), dtype=np.int32)
    return order


class _GroupingStep(NamedTuple):
    """Finalized groups, one per text. Each member is its prefix repeated, then a smaller suffix."""

    groups: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    repeat_class: np.ndarray
    smaller_after: np.ndarray


class _SuffixGroups:
    """Suffixes grouped by the part of their Lyndon prefix that is known so far.

    A group covers a range of ranks, and its id is the lowest of them. Its members are stored in
    text order in the append-only `roll` buffer. A suffix that changes group is appended again, and
    its stale entry is skipped on read.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray):
        n_symbols = len(symbols)
        text_idx = parent_indices(sizes)
        packed_keys = np.sort(
            (text_idx << 40) | (symbols.astype(np.int64) << 31) | np.arange(n_symbols)
        )
        members = packed_keys & (2**31 - 1)
        group_keys = packed_keys >> 31
        breaks = (group_keys[1:] != group_keys[:-1]) | (
            symbols[members[:-1]] == TERMINATOR
        )
        groups, group_sizes = runs_from_breaks(breaks, n_symbols)

        self.roll = np.empty(2 * n_symbols, np.int32)
        self.roll_size = 0
        self.group_of, self.end, self.listed_at, self.listed = np.empty(
            (4, n_symbols), np.int32
        )
        self.ending_at = np.empty(n_symbols + 1, np.int32)
        self._found(groups, group_sizes, members, groups)
        self.text_ends = sizes_to_offsets(sizes)[1:]
        self.floors = self.text_ends - sum_by_group(
            text_idx, symbols != TERMINATOR, len(sizes)
        )

    def descend(self) -> Iterator[_GroupingStep]:
        """Finalize groups in descending order, appending each prefix to those that precede it.

        Unprocessed suffixes form a doubly linked list. Members of the highest group that are
        adjacent in the list repeat the same prefix, and the entry before such a run is their
        previous smaller suffix.
        """
        positions = np.arange(len(self.group_of), dtype=np.int32)
        prev_link = np.roll(positions, 1)
        next_link = positions + 1
        upper_bounds = self.text_ends
        lower_bounds = self.floors
        while (active := upper_bounds > lower_bounds).any():
            upper_bounds = upper_bounds[active]
            lower_bounds = lower_bounds[active]
            groups = self.ending_at[upper_bounds].astype(np.int64)
            members, group_ids = self._members(groups)
            predecessors = prev_link[members]
            heads, repeats = runs_from_breaks(
                predecessors[1:] != members[:-1], len(members)
            )
            tails = heads + repeats - 1
            previous_smaller = predecessors[heads]
            next_smaller = next_link[members[tails]]
            next_link[previous_smaller], prev_link[next_smaller] = (
                next_smaller,
                previous_smaller,
            )
            self._promote(previous_smaller, repeats)

            repeat_class = group_ids + tails.repeat(repeats) - np.arange(len(members))
            yield _GroupingStep(
                groups,
                upper_bounds - groups,
                members,
                repeat_class,
                next_smaller.repeat(repeats),
            )
            upper_bounds = groups

    def _members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.listed[groups]
        entries = self.roll[concat_ranges(self.listed_at[groups], counts)].astype(
            np.int64
        )
        group_ids = self.group_of[entries]
        is_current = group_ids == groups.repeat(counts)
        return entries[is_current], group_ids[is_current]

    def _promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes whose prefix grew into new groups at the top of their old rank range.

        Longer prefixes get higher ranks.
        """
        sort_key = (self.group_of[suffixes].astype(np.int64) << 32) | repeats
        order = sort_key.argsort(kind="stable")
        sort_key = sort_key[order]
        offsets, sizes = find_equal_runs(sort_key)
        parent_groups = sort_key[offsets] >> 32
        split_starts, split_counts = find_equal_runs(parent_groups)
        split_groups = parent_groups[split_starts]
        ends = self.end[split_groups] - np.add.reduceat(sizes, split_starts)
        self.end[split_groups] = ends
        non_empty = ends > split_groups
        self.ending_at[ends[non_empty]] = split_groups[non_empty]
        self._found(
            (ends - offsets[split_starts]).repeat(split_counts) + offsets,
            sizes,
            suffixes[order],
            offsets,
        )

    def _found(
        self,
        groups: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        ends = groups + sizes
        self.end[groups], self.ending_at[ends] = ends, groups
        self.listed_at[groups], self.listed[groups] = self.roll_size + offsets, sizes
        self.group_of[members] = groups.repeat(sizes)
        self.roll[self.roll_size : self.roll_size + len(members)] = members
        self.roll_size += len(members)
