"""Vectorized enhanced suffix arrays (Abouelhoda, Kurtz and Ohlebusch, 2004), without an explicit suffix tree.

The input must begin and end with a sentinel that occurs nowhere else, so that comparisons terminate without bounds
checks. All functions use O(n) memory and O(log n) passes for n symbols.
"""

from typing import NamedTuple

import numpy as np

# Maximum number of comparisons per vectorized step, in addition to one per pair.
STEP_CELLS = 1 << 20


class ChildIntervals(NamedTuple):
    """Child intervals ``[start, end)`` of the suffix array, with the bounds and ``depth`` of each parent LCP interval."""

    start: np.ndarray
    end: np.ndarray
    parent_start: np.ndarray
    parent_end: np.ndarray
    depth: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the rank of each suffix, using prefix doubling. Each pass sorts only tied suffixes."""
    suffix_array = np.arange(len(symbols))
    ranks = np.zeros(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = symbols
    prefix_length = 1
    while len(tied):
        key_order = keys.argsort()
        suffix_array[tied] = suffixes = suffix_array[tied[key_order]]
        is_group_start = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start[:-1], tied, 0))
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = (
            ranks[suffix_array[tied]] * len(symbols)
            + ranks[suffix_array[tied] + prefix_length]
        )
        prefix_length = 2 * prefix_length
    return suffix_array, ranks


def longest_common_extension(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, direction: int = 1
) -> np.ndarray:
    """Return the match length from each ``left``/``right`` position pair, scanning backwards if ``direction`` is -1."""
    lengths = (symbols[left] == symbols[right]).astype(np.int64)
    active, width = np.flatnonzero(lengths), 1
    while len(active):
        offsets = direction * (lengths[active, None] + np.arange(width))
        left_symbols, right_symbols = (
            symbols.take(positions[active, None] + offsets, mode="clip")
            for positions in (left, right)
        )
        n_matched = np.logical_and.accumulate(
            left_symbols == right_symbols, axis=1
        ).sum(axis=1)
        lengths[active] += n_matched
        active = active[n_matched == width]
        width = min(2 * width, 1 + STEP_CELLS // max(len(active), 1))
    return lengths


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each suffix in ``suffix_array`` and its predecessor, plus a final 0.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes starting
    one position earlier. Only the remaining, irreducible values are computed by direct comparison
    (Kärkkäinen, Manzini and Puglisi, 2009), and their sum is O(n log n).
    """
    positions = np.arange(len(symbols))
    predecessors = suffix_array[ranks - 1]
    irreducible = np.flatnonzero(symbols[positions - 1] != symbols[predecessors - 1])
    match_ends = np.zeros(len(symbols), np.int64)
    match_ends[irreducible] = irreducible + longest_common_extension(
        symbols, irreducible, predecessors[irreducible]
    )
    return np.append((np.maximum.accumulate(match_ends) - positions)[suffix_array], 0)


def _find_first_at_most(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is at most its limit, recursing on pairwise minima."""
    indices = starts.copy()
    unresolved = np.flatnonzero(values[starts] > limits)
    if len(unresolved):
        minima = np.minimum.reduceat(values, np.arange(0, len(values), 2))
        pair_indices = _find_first_at_most(
            minima, (starts[unresolved] + 1) // 2, limits[unresolved]
        )
        indices[unresolved] = 2 * pair_indices + (
            values[2 * pair_indices] > limits[unresolved]
        )
    return indices


def _find_last_at_most(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    return (
        len(values)
        - 1
        - _find_first_at_most(values[::-1], len(values) - 1 - starts, limits)
    )


def find_smaller_children(lcp: np.ndarray) -> ChildIntervals:
    """Return the children of all LCP intervals of positive depth, except each interval's heavy child, if it has one.

    A heavy child covers at least half of its parent; at most one is omitted per interval. Each positive entry of
    ``lcp`` separates two children of the interval with that depth. A suffix lies in at most log2(n) of the returned
    children, because each is at most half the size of its parent.
    """
    splits = np.flatnonzero(lcp)
    depth = lcp[splits]
    left_start = _find_last_at_most(lcp, splits - 1, depth)
    right_end = _find_first_at_most(lcp, splits + 1, depth)
    parent_start = _find_last_at_most(lcp, left_start, depth - 1)
    parent_end = _find_first_at_most(lcp, right_end, depth - 1)
    first_children = np.flatnonzero(
        (left_start == parent_start)
        & (2 * (splits - left_start) < parent_end - parent_start)
    )
    other_children = np.flatnonzero(
        2 * (right_end - splits) <= parent_end - parent_start
    )
    selected = np.append(first_children, other_children)
    child_bounds = np.append(
        left_start[first_children], splits[other_children]
    ), np.append(splits[first_children], right_end[other_children])
    return ChildIntervals(
        *child_bounds, parent_start[selected], parent_end[selected], depth[selected]
    )
