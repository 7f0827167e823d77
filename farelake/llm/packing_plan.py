"""Plan sequence packing from a histogram of piece lengths.

The number of distinct lengths is bounded by the sequence capacity, and each pattern is applied as
many times as possible in one step, so planning a billion pieces takes no longer than a million.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from math import comb

import numpy as np

_MAX_COMBINATION_SIZE = 3

# Padding tolerances: prefer one piece to several if it leaves at most this fraction of a sequence empty.
_THRIFT = (0, 1 / 256, 1 / 32)

_FillStrategy = Callable[[list[int]], list[int] | None]


@dataclass(frozen=True)
class PackingPattern:
    """A combination of piece `lengths` shared by `repeats` sequences."""

    lengths: list[int]
    repeats: int


class _PieceInventory:
    """Counts of unassigned pieces, with a lookup table of the sums their lengths can reach.

    `ways[k, total]` is the number of k-tuples of available lengths that sum to `total`.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int, tolerance: float):
        self.capacity = capacity
        self.near_enough = tolerance * capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self.ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for size in range(1, _MAX_COMBINATION_SIZE + 1):
            self.ways[size] = np.convolve(self.ways[size - 1], self.counts > 0)[
                : capacity + 1
            ]

    def _forget(self, length: int) -> None:
        """Remove all tuples containing `length` from the lookup table."""
        for size in range(1, _MAX_COMBINATION_SIZE + 1):
            for occurrences in range(1, min(size, self.capacity // length) + 1):
                remainder_ways = self.ways[size - occurrences, : -occurrences * length]
                self.ways[size, occurrences * length :] -= (
                    comb(size, occurrences) * remainder_ways
                )

    def take(self, lengths: list[int]) -> PackingPattern:
        """Allocate a combination as many times as the inventory allows and return its pattern."""
        required = Counter(lengths)
        repeats = int(
            min(self.counts[length] // count for length, count in required.items())
        )
        for length, count in required.items():
            self.counts[length] -= repeats * count
            if not self.counts[length]:
                self._forget(length)
        return PackingPattern(lengths, repeats)

    def _spare(self, selected: list[int]) -> np.ndarray:
        """Return the lengths that still fit and are available after `selected`, in ascending order."""
        gap = self.capacity - sum(selected)
        selected_counts = np.bincount(selected, minlength=gap + 1)
        return np.flatnonzero(self.counts[: gap + 1] > selected_counts[: gap + 1])

    def complement(self, selected: list[int], size: int) -> list[int] | None:
        """Return `selected` plus `size` pieces that fill the sequence exactly, or None if impossible.

        Prefers pieces of similar length, which saves the short ones for small gaps.
        """
        gap = self.capacity - sum(selected)
        if not self.ways[size, gap]:
            return None
        if not size:
            return selected
        candidates = self._spare(selected)
        for longest in candidates[
            (candidates * size >= gap) & (self.ways[size - 1, gap - candidates] > 0)
        ]:
            if combination := self.complement([*selected, int(longest)], size - 1):
                return combination
        return None

    def best_fit(self, selected: list[int]) -> list[int]:
        """Greedily add the longest piece that fits until the gap can be filled exactly or none fits."""
        while len(candidates := self._spare(selected)):
            within_tolerance = (
                self.capacity - sum(selected) - candidates[-1] <= self.near_enough
            )
            for size in range(1, 1 if within_tolerance else _MAX_COMBINATION_SIZE + 1):
                if combination := self.complement(selected, size):
                    return combination
            selected = [*selected, int(candidates[-1])]
        return selected

    def exact_fit(self, selected: list[int]) -> list[int] | None:
        """Return the `best_fit` result if it fills the sequence exactly, otherwise None."""
        combination = self.best_fit(selected)
        return combination if sum(combination) == self.capacity else None

    def consume(
        self, threshold: int, strategy: _FillStrategy
    ) -> Iterator[PackingPattern]:
        """Start sequences from pieces longer than `threshold`, longest first, while `strategy` succeeds."""
        for length in range(self.capacity, threshold, -1):
            while self.counts[length] and (combination := strategy([length])):
                yield self.take(combination)


def _build_patterns(inventory: _PieceInventory) -> list[PackingPattern]:
    patterns = list(
        inventory.consume(0, lambda selected: inventory.complement(selected, 1))
    )
    for threshold in (inventory.capacity // 2, 0):
        patterns += inventory.consume(threshold, inventory.exact_fit)
        patterns += inventory.consume(threshold, inventory.best_fit)
    return patterns


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly `counts[length]` pieces of each length from 1 to `capacity`.

    Gaps are first filled exactly with one, two or three pieces, and the rest is packed by best fit.
    Both passes prioritize pieces over half the capacity, since each needs a separate sequence.

    When short pieces are scarce, using several on a gap that one piece nearly fills adds padding later.
    Unless a plan reaches the lower bound, higher tolerances are tried and the shortest plan is used.
    """
    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    plans_by_size = {}
    for tolerance in _THRIFT:
        patterns = _build_patterns(_PieceInventory(counts, capacity, tolerance))
        plans_by_size.setdefault(sum(pattern.repeats for pattern in patterns), patterns)
        if lower_bound in plans_by_size:
            break
    return plans_by_size[min(plans_by_size)]
