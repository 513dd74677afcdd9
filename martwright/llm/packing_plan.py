"""Plan sequence packing from a length histogram (based on Krell et al., 2021).

The plan gives a repeat count for each layout of piece lengths. Its size depends on the capacity, not the corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """Ordered ``(length, copies)`` runs shared by ``repeats`` sequences."""

    runs: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def filled(self) -> int:
        """The number of tokens in each sequence."""
        return sum(length * copies for length, copies in self.runs)


class _UnplacedPieces:
    """Counts of pieces not yet assigned to a sequence, keyed by length."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = dict(histogram)
        self._lengths = sorted(histogram)

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        idx = bisect_left(self._lengths, max_length + 1)
        return self._lengths[idx - 1] if idx else 0

    def change(self, length: int, delta: int) -> None:
        if not self.counts[length]:
            insort(self._lengths, length)
        self.counts[length] += delta
        if not self.counts[length]:
            del self._lengths[bisect_left(self._lengths, length)]


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    num_buckets: int = 64,
    max_depth: int = 6,
) -> list[Layout]:
    """Return layouts that place every piece exactly once, given a histogram of lengths from 1 to ``capacity``.

    Lengths are quantized into at most ``num_buckets`` buckets. All patterns of up to ``max_depth`` buckets that fill a
    sequence are enumerated. Their repeat counts are fitted to the histogram by non-negative least squares and rounded
    down. Leftover pieces, and those in sequences that are underfilled at exact lengths, are packed best-fit decreasing.
    """
    fitted_layouts, unplaced_counts = fit_patterns(
        histogram, capacity, min(num_buckets, capacity), max_depth
    )
    residuals = Counter(unplaced_counts)
    for layout in fitted_layouts:
        if layout.filled < capacity:
            residuals.update(
                {length: copies * layout.repeats for length, copies in layout.runs}
            )
    return [
        layout for layout in fitted_layouts if layout.filled == capacity
    ] + _best_fit_decreasing(residuals, capacity)


def fit_patterns(
    histogram: Mapping[int, int], capacity: int, num_buckets: int, max_depth: int
) -> tuple[list[Layout], dict[int, int]]:
    """Fit packing patterns and return the resulting layouts and a histogram of the unplaced pieces."""
    width = capacity / num_buckets
    bucket_counts = np.zeros(num_buckets + 1)
    for length, count in histogram.items():
        bucket_counts[math.ceil(length / width - 0.5)] += count
    patterns = list(_generate_patterns(num_buckets, num_buckets, max_depth))
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=num_buckets + 1) for pattern in patterns], float
    ).T
    repeats = np.floor(
        non_negative_least_squares(packing_matrix[1:], bucket_counts[1:]) + 1e-6
    )

    unplaced, layouts = _UnplacedPieces(histogram), []
    for idx in np.flatnonzero(repeats):
        bounds = [
            (math.floor((size - 0.5) * width), math.floor((size + 0.5) * width))
            for size in patterns[idx]
        ]
        layouts += _instantiate_pattern(bounds, int(repeats[idx]), unplaced, capacity)
    return layouts, {
        length: count for length, count in unplaced.counts.items() if count
    }


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimizes ``|matrix @ x - target|`` using the Lawson-Hanson active set method.

    The solution has at most as many positive entries as the matrix has rows, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, int)
    norms = np.linalg.norm(matrix, axis=0)
    tolerance = 1e-10 * max(np.abs(target).max(), 1)
    error = math.inf
    while True:
        residual = target - matrix[:, passive_set] @ solution[passive_set]
        gains = residual @ matrix / norms
        if gains.max() <= tolerance or residual @ residual >= error:
            return solution
        error = residual @ residual
        passive_set = np.append(passive_set, gains.argmax())
        while (trial := np.linalg.lstsq(matrix[:, passive_set], target)[0]).min(
            initial=0
        ) < 0:
            # Step toward the trial solution until a variable reaches zero, then remove it from the passive set.
            current = solution[passive_set]
            negative_indices = np.flatnonzero(trial < 0)
            steps = current[negative_indices] / (
                current[negative_indices] - trial[negative_indices]
            )
            solution[passive_set] = np.maximum(
                current + steps.min() * (trial - current), 0
            )
            solution[passive_set[negative_indices[steps.argmin()]]] = 0
            passive_set = np.delete(passive_set, negative_indices[steps.argmin()])
        solution[passive_set] = trial


def _generate_patterns(
    total: int, max_part: int, max_depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield integer partitions of ``total`` with up to ``max_depth`` non-increasing parts, none above ``max_part``."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_part), math.ceil(total / max_depth) - 1, -1):
        for rest in _generate_patterns(total - first, first, max_depth - 1):
            yield first, *rest


def _instantiate_pattern(
    bounds: list[tuple[int, int]],
    repeats: int,
    unplaced: _UnplacedPieces,
    capacity: int,
) -> Iterator[Layout]:
    """Fill a pattern's slots with unplaced pieces until ``repeats`` is reached or a length bucket is exhausted.

    Exact lengths differ from their bucket's nominal length, so the last slot takes the best fit for the free space.
    """
    while repeats:
        selected, free_space = Counter(), capacity
        for lower, upper in bounds[:-1] or bounds:
            if (length := unplaced.longest(min(upper, free_space))) <= lower:
                for length, copies in selected.items():
                    unplaced.change(length, copies)
                return
            unplaced.change(length, -1)
            selected[length], free_space = selected[length] + 1, free_space - length
        if length := unplaced.longest(free_space):
            unplaced.change(length, -1)
            selected[length] += 1
        extra_repeats = min(
            repeats - 1,
            *(unplaced.counts[length] // copies for length, copies in selected.items()),
        )
        for length, copies in selected.items():
            unplaced.change(length, -extra_repeats * copies)
        repeats -= 1 + extra_repeats
        yield Layout(tuple(selected.items()), 1 + extra_repeats)


def _best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack each piece, longest first, into the fullest sequence it fits. Identical sequences are filled in bulk."""
    bins: list[tuple[int, Layout]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            idx = bisect_left(bins, (length,))
            free_space, layout = (
                bins.pop(idx) if idx < len(bins) else (capacity, Layout((), count))
            )
            copies = min(free_space // length, count)
            num_sequences = min(layout.repeats, count // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    Layout((*layout.runs, (length, copies)), num_sequences),
                ),
            )
            if layout.runs and num_sequences < layout.repeats:
                insort(
                    bins,
                    (free_space, Layout(layout.runs, layout.repeats - num_sequences)),
                )
            count -= num_sequences * copies
    return [layout for _, layout in bins]
