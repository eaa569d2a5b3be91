"""Bin-pack pieces into sequences using only a histogram of piece lengths.

A *layout* gives the number of pieces of each length in one sequence, and a *plan* gives the number
of sequences that use each layout. Time and memory depend on sequence capacity, not corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb

import numpy as np

Layout = tuple[tuple[int, int], ...]
PackingPlan = list[tuple[Layout, int]]

_MAX_FILL_PIECES = 3


def plan_sequences(counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Fill sequences exactly where possible, and pack the remaining pieces by best fit.

    Exact fits can consume short pieces that would have fitted in the slack next to long ones. If
    that requires more sequences, which only happens for unusual length distributions, fall back to
    best fit for all pieces.
    """
    exact_plan, residual = pack_exact_fit(counts, capacity)
    plans = exact_plan + pack_best_fit(residual, capacity), pack_best_fit(
        counts, capacity
    )
    return min(plans, key=lambda plan: sum(num_sequences for _, num_sequences in plan))


def pack_exact_fit(
    counts: Mapping[int, int], capacity: int
) -> tuple[PackingPlan, dict[int, int]]:
    """Pack pieces into full sequences, longest first. Return the plan and the leftover counts."""
    inventory = _PieceInventory(counts, capacity)
    plan, residual = [], {}
    for longest in sorted(counts, reverse=True):
        while inventory.counts[longest]:
            if pieces := inventory.complete(longest):
                plan.append(
                    (
                        tuple(sorted(pieces.items(), reverse=True)),
                        inventory.take_all(pieces),
                    )
                )
            else:
                residual[longest] = inventory.take_all(Counter([longest]))
    return plan, residual


def pack_best_fit(counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Pack pieces by best-fit decreasing, handling sequences with the same layout as one group."""
    groups: list[tuple[int, Layout, int]] = []
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            index = bisect_left(groups, (length,))
            empty_group = capacity, (), remaining
            gap, layout, group_size = (
                groups.pop(index) if index < len(groups) else empty_group
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(group_size, remaining // per_sequence)
            remaining -= per_sequence * num_filled
            insort(
                groups,
                (
                    gap - per_sequence * length,
                    (*layout, (length, per_sequence)),
                    num_filled,
                ),
            )
            if layout and num_filled < group_size:
                insort(groups, (gap, layout, group_size - num_filled))
    return [(layout, num_sequences) for _, layout, num_sequences in groups]


class _PieceInventory:
    """Counts of unassigned pieces, with a subset-sum index of the gaps that up to three can fill.

    ``_ways[k, gap]`` counts the ordered k-tuples of available lengths that sum to ``gap``, so a sum
    is looked up by direct indexing. These counts are the coefficients of the k-th power of the
    polynomial with one term per available length, so they can be updated with the binomial theorem
    when a length is exhausted.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_FILL_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.counts[length] = count
            self._update_index(length, int(count > 0))

    def complete(self, longest: int) -> Counter | None:
        """Find available pieces that fill a sequence exactly, including one of length ``longest``.

        Greedily add the longest piece that fits until at most three pieces can fill the remaining
        gap. Return None if no exact fit is found.
        """
        selected = Counter([longest])
        gap = self._capacity - longest
        while gap:
            for num_pieces in range(1, _MAX_FILL_PIECES + 1):
                for lengths in self._complements(gap, num_pieces):
                    if all(
                        self.counts[n] >= selected[n] + lengths.count(n)
                        for n in lengths
                    ):
                        return selected + Counter(lengths)
            candidate_lengths = map(int, np.flatnonzero(self.counts[: gap + 1])[::-1])
            length = next(
                (n for n in candidate_lengths if self.counts[n] > selected[n]), None
            )
            if length is None:
                return None
            num_available = int(self.counts[length]) - selected[length]
            num_added = min(num_available, max(gap // length - _MAX_FILL_PIECES, 1))
            selected[length] += num_added
            gap -= num_added * length
        return selected

    def take_all(self, pieces: Counter) -> int:
        """Remove as many copies of ``pieces`` as are available, and return the number of copies."""
        num_copies = min(
            int(self.counts[length]) // count for length, count in pieces.items()
        )
        for length, count in pieces.items():
            self.counts[length] -= count * num_copies
            if not self.counts[length]:
                self._update_index(length, -1)
        return num_copies

    def _complements(self, gap: int, num_pieces: int) -> Iterator[tuple[int, ...]]:
        """Yield available lengths that sum to ``gap``, even splits first to save short pieces."""
        if not self._ways[num_pieces, gap]:
            return
        if num_pieces == 1:
            yield (gap,)
            return
        min_lengths = np.arange(gap // num_pieces, 0, -1)
        is_feasible = (self._ways[1, min_lengths] > 0) & (
            self._ways[num_pieces - 1, gap - min_lengths] > 0
        )
        for length in min_lengths[is_feasible].tolist():
            yield from (
                (length, *rest)
                for rest in self._complements(gap - length, num_pieces - 1)
            )

    def _update_index(self, length: int, delta: int) -> None:
        for num_pieces in range(_MAX_FILL_PIECES, 0, -1):
            for multiplicity in range(1, min(num_pieces, self._capacity // length) + 1):
                shift = multiplicity * length
                factor = comb(num_pieces, multiplicity) * delta**multiplicity
                self._ways[num_pieces, shift:] += (
                    factor * self._ways[num_pieces - multiplicity, :-shift]
                )
