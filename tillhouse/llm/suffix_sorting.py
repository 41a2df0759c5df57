"""Linear-time, non-recursive suffix array construction by Lyndon prefix grouping (Baier, 2016).

The Lyndon prefix of a suffix extends to the next smaller suffix. The first phase refines groups of
suffixes with the same first symbol into groups with the same Lyndon prefix. The second sorts each
group by the suffixes that follow those prefixes, which are smaller and therefore already sorted.
"""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import find_run_offsets


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, for symbols of any sortable dtype."""
    group_ids, prev_smaller = _group_by_lyndon_prefix(symbols)
    return np.array(_order_groups(group_ids, prev_smaller), np.int64)


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return the group id and the previous smaller suffix of each suffix.

    A group's id is its start index in the suffix array. Groups are processed in descending order.
    Each suffix's prefix is appended to that of its previous smaller suffix, which then moves to a
    new group immediately after its old one.
    """
    order = np.argsort(symbols, stable=True)
    offsets = find_run_offsets(symbols[order])
    initial_groups = np.empty(len(order), np.int64)
    initial_groups[order] = np.repeat(offsets[:-1], np.diff(offsets))
    group_ids = initial_groups.tolist()
    prev_smaller = [-1] * len(order)
    suffixes = tuple(order.tolist())
    group_members = [()] * len(order)
    group_sizes = [0] * len(order)
    for start, end in pairwise(offsets.tolist()):
        group_members[start], group_sizes[start] = suffixes[start:end], end - start

    for group_id in range(len(order) - 1, -1, -1):
        extended_suffixes = []
        for suffix in group_members[group_id]:
            # Skip stale entries: a suffix that has moved is still listed in its old group.
            if group_ids[suffix] == group_id:
                prev_suffix = suffix - 1
                while prev_suffix >= 0 and group_ids[prev_suffix] >= group_id:
                    prev_suffix = prev_smaller[prev_suffix]
                prev_smaller[suffix] = prev_suffix
                if prev_suffix >= 0 and group_sizes[group_ids[prev_suffix]] > 1:
                    extended_suffixes.append(prev_suffix)
        if extended_suffixes:
            for old_group, subgroup in _split_extended_suffixes(
                extended_suffixes, group_ids
            ):
                group_sizes[old_group] -= len(subgroup)
                new_group = old_group + group_sizes[old_group]
                group_members[new_group], group_sizes[new_group] = subgroup, len(
                    subgroup
                )
                for suffix in subgroup:
                    group_ids[suffix] = new_group
    return group_ids, prev_smaller


def _split_extended_suffixes(
    suffixes: list[int], group_ids: list[int]
) -> list[tuple[int, list[int]]]:
    """Partition suffixes by group id and extension count, highest count first."""
    if len(suffixes) == 1:
        return [(group_ids[suffixes[0]], suffixes)]
    subgroups = defaultdict(list)
    for suffix, count in Counter(suffixes).items():
        subgroups[-count, group_ids[suffix]].append(suffix)
    return [
        (old_group, subgroup) for (_, old_group), subgroup in sorted(subgroups.items())
    ]


def _order_groups(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Build the suffix array by ordering each group's suffixes by their next smaller suffix."""
    n_suffixes = len(group_ids)
    order = [0] * n_suffixes
    next_free = list(range(n_suffixes))
    is_placed = bytearray(n_suffixes)
    next_smaller = n_suffixes
    for rank in range(n_suffixes):
        suffix = next_smaller - 1
        while suffix >= 0 and not is_placed[suffix]:
            is_placed[suffix] = True
            group_id = group_ids[suffix]
            order[next_free[group_id]] = suffix
            next_free[group_id] += 1
            suffix = prev_smaller[suffix]
        next_smaller = order[rank]
    return order
