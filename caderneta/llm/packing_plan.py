"""Compute repeat counts for packing patterns using non-negative least squares (Krell et al., 2021).

Planning operates on a length histogram, so its cost is independent of corpus size.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]


def plan_patterns(histogram: np.ndarray, max_depth: int) -> Counter[Pattern]:
    """Return patterns and repeat counts that pack exactly `histogram[n]` items of each length n >= 1.

    A pattern's lengths sum to at most the capacity, `len(histogram) - 1`. Exact-fit patterns of up to `max_depth` items
    get their counts from least squares. Items remaining after rounding are packed greedily, with no depth limit.
    """
    capacity = len(histogram) - 1
    patterns = list(enumerate_exact_patterns(capacity, max_depth, capacity))
    lengths = np.array(
        [pattern + (0,) * (max_depth - len(pattern)) for pattern in patterns]
    )
    # Weight residuals by length, so that longer items cost more to leave unpacked.
    repeats = solve_repeat_counts(
        lengths, histogram, weights=np.arange(capacity + 1) / capacity
    )

    remaining = histogram.astype(np.int64)
    plan = Counter()
    remaining[0] = 0
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        _apply_pattern(patterns[index], remaining, plan, most=int(repeats[index] + 0.5))
    while remaining.any():
        _apply_pattern(
            _build_greedy_pattern(remaining), remaining, plan, most=int(remaining.max())
        )
    return +plan


def enumerate_exact_patterns(
    capacity: int, max_depth: int, max_length: int
) -> Iterator[Pattern]:
    """Yield every descending tuple of at most `max_depth` lengths, each up to `max_length`, that sums to `capacity`."""
    if capacity == 0:
        yield ()
    elif max_depth > 0:
        for first in range(min(capacity, max_length), (capacity - 1) // max_depth, -1):
            yield from (
                (first, *rest)
                for rest in enumerate_exact_patterns(
                    capacity - first, max_depth - 1, first
                )
            )


def solve_repeat_counts(
    lengths: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Find x >= 0 minimising |weights * (A x - histogram)|, where column j of A is the histogram of `lengths[j]`.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are lengths, which keeps the
    counts large enough not to be lost in rounding.
    """
    target = weights * histogram
    tolerance = 1e-7 * max(target.max(), 1)
    lengths_by_slot = np.ascontiguousarray(lengths.T)
    basis = _Basis(target)
    active, counts = np.zeros(0, int), np.zeros(0)
    for _ in range(10 * len(histogram)):
        gains = (weights * (target - counts @ basis.columns))[lengths_by_slot].sum(
            axis=0
        )
        gains[active] = 0
        best = int(gains.argmax())
        if gains[best] <= tolerance or not basis.add(
            weights * np.bincount(lengths[best], minlength=len(weights))
        ):
            break
        active = np.append(active, best)
        counts = np.append(counts, 0)
        while (negative := np.flatnonzero((unconstrained := basis.solve()) < 0)).size:
            step_sizes = counts[negative] / (counts[negative] - unconstrained[negative])
            blocking_index = negative[step_sizes.argmin()]
            counts = np.delete(
                counts + step_sizes.min() * (unconstrained - counts), blocking_index
            ).clip(min=0)
            active = np.delete(active, blocking_index)
            basis.remove(blocking_index)
        counts = unconstrained
    repeats = np.zeros(len(lengths))
    repeats[active] = counts
    return repeats


class _Basis:
    """Incremental least-squares solver that updates the inverse Gram matrix as columns are added and removed."""

    def __init__(self, target: np.ndarray):
        self.columns = np.zeros((0, len(target)))
        self._wanted = target
        self._inverse = np.zeros((0, 0))

    def add(self, column: np.ndarray) -> bool:
        """Add a column, or return False and leave the basis unchanged if it is linearly dependent."""
        coefficients = self._inverse @ (self.columns @ column)
        squared_residual = np.square(column - coefficients @ self.columns).sum()
        if squared_residual <= 1e-14:
            return False
        border = np.append(coefficients, -1)
        self._inverse = np.pad(self._inverse, (0, 1)) + np.outer(
            border, border / squared_residual
        )
        self.columns = np.vstack([self.columns, column])
        return True

    def remove(self, index: int) -> None:
        border = self._inverse[index]
        keep_mask = np.arange(len(self.columns)) != index
        self._inverse = (self._inverse - np.outer(border, border / border[index]))[
            keep_mask
        ][:, keep_mask]
        self.columns = self.columns[keep_mask]

    def solve(self) -> np.ndarray:
        estimate = self._inverse @ (self.columns @ self._wanted)
        return estimate + self._inverse @ (
            self.columns @ (self._wanted - estimate @ self.columns)
        )


def _apply_pattern(
    pattern: Pattern, remaining: np.ndarray, plan: Counter[Pattern], most: int
) -> None:
    length_counts = Counter(pattern)
    repeats = min(
        most,
        *(int(remaining[length]) // count for length, count in length_counts.items()),
    )
    for length, count in length_counts.items():
        remaining[length] -= count * repeats
    plan[pattern] += repeats


def _build_greedy_pattern(remaining: np.ndarray) -> Pattern:
    available = remaining.copy()
    free_space = len(remaining) - 1
    pattern = []
    while (candidates := np.flatnonzero(available[: free_space + 1])).size:
        pattern.append(int(candidates[-1]))
        available[pattern[-1]] -= 1
        free_space -= pattern[-1]
    return tuple(pattern)
