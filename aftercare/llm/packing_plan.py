"""Plan which chunk lengths to pack into each sequence, using only the length histogram.

The histogram has at most one entry per token of the context length, so the planning cost does not
depend on the corpus size. The method follows Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021).
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from operator import itemgetter

import numpy as np

N_SIZE_CLASSES = 256
MAX_DEPTH = 4

# The chunks of one sequence as (length, count) pairs, and the number of sequences that use this layout.
Layout = tuple[tuple[tuple[int, int], ...], int]


def plan_layouts(
    histogram: Mapping[int, int], context_length: int, max_depth: int = MAX_DEPTH
) -> list[Layout]:
    """Return layouts that together contain exactly the chunks in the histogram.

    Lengths are rounded up to size classes. Non-negative least squares determines how often to use each
    combination of up to ``max_depth`` classes that fills the context length. The counts are rounded,
    and the remaining chunks are packed greedily by exact length.
    """
    class_width = -(-context_length // N_SIZE_CLASSES)
    remaining = Counter(histogram)
    lengths_by_class = defaultdict(list)
    for length in sorted(remaining):
        lengths_by_class[-(-length // class_width)].append(length)

    def count_remaining(size_class: int) -> int:
        return sum(remaining[length] for length in lengths_by_class[size_class])

    n_classes = context_length // class_width
    combinations = filling_combinations(n_classes, max_depth)
    repeats = np.rint(
        solve_repeat_counts(
            combinations,
            np.array(list(map(count_remaining, range(n_classes + 1))), float),
        )
    )
    layouts = []
    for combination_idx in np.flatnonzero(repeats):
        required = Counter(filter(None, combinations[combination_idx].tolist()))
        count = min(
            int(repeats[combination_idx]),
            *(count_remaining(size_class) // n for size_class, n in required.items()),
        )
        layouts += _zip_into_layouts(
            [
                _take_chunks(remaining, lengths_by_class[size_class], count)
                for size_class in required.elements()
            ]
        )
    return layouts + best_fit_decreasing(+remaining, context_length)


@cache
def filling_combinations(total: int, max_depth: int) -> np.ndarray:
    """Return all integer partitions of ``total`` into ``max_depth`` descending terms, allowing zeros."""

    def iter_partitions(
        remainder: int, n_terms: int, max_term: int
    ) -> Iterator[tuple[int, ...]]:
        if n_terms == 1:
            yield (remainder,)
            return
        for first in range(min(remainder, max_term), -(-remainder // n_terms) - 1, -1):
            for rest in iter_partitions(remainder - first, n_terms - 1, first):
                yield first, *rest

    return np.array(list(iter_partitions(total, max_depth, total)))


def solve_repeat_counts(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts of the combinations that best match the tokens per class in ``counts``.

    This is Lawson and Hanson's active-set method. It uses no more combinations than there are
    classes, so rounding the result leaves few chunks unassigned.
    """
    sizes = np.arange(len(counts), dtype=float)
    target = counts * sizes
    classes_by_slot = np.ascontiguousarray(combinations.T)
    tolerance = 1e-9 * (target * sizes).max()
    active = np.zeros(0, int)
    columns = np.zeros((0, len(counts)))
    repeats = np.zeros(0)
    error = np.inf
    while (residual := target - repeats @ columns) @ residual < error:
        error = residual @ residual
        gains = (residual * sizes).take(classes_by_slot).sum(axis=0)
        if gains[best_idx := gains.argmax()] <= tolerance:
            break
        active = np.append(active, best_idx)
        repeats = np.append(repeats, 0.0)
        columns = np.vstack(
            [
                columns,
                np.bincount(combinations[best_idx], minlength=len(counts)) * sizes,
            ]
        )
        while (
            (unconstrained := np.linalg.solve(columns @ columns.T, columns @ target))
            < 0
        ).any():
            # Step towards the unconstrained solution until a repeat count reaches zero, then drop it from the active set.
            step_sizes = np.divide(
                repeats,
                repeats - unconstrained,
                out=np.full(len(unconstrained), np.inf),
                where=unconstrained < 0,
            )
            keep_mask = np.arange(len(unconstrained)) != step_sizes.argmin()
            active = active[keep_mask]
            columns = columns[keep_mask]
            repeats = (repeats + step_sizes.min() * (unconstrained - repeats))[
                keep_mask
            ]
        repeats = unconstrained
    return np.bincount(active, repeats, len(combinations))


def best_fit_decreasing(
    histogram: Mapping[int, int], context_length: int
) -> list[Layout]:
    """Run best-fit decreasing bin packing, batching chunks of equal length and sequences with the same layout."""
    groups: list[tuple[int, tuple, int]] = []

    def add_group(free_space: int, chunks: tuple, count: int) -> None:
        if count:
            insort(groups, (free_space, chunks, count), key=itemgetter(0))

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            best_fit_idx = bisect_left(groups, length, key=itemgetter(0))
            is_new = best_fit_idx == len(groups)
            free_space, chunks, count = (
                (context_length, (), n_remaining)
                if is_new
                else groups.pop(best_fit_idx)
            )
            n_per_sequence = min(free_space // length, n_remaining)
            n_filled = min(count, n_remaining // n_per_sequence)
            add_group(
                free_space - n_per_sequence * length,
                (*chunks, (length, n_per_sequence)),
                n_filled,
            )
            add_group(free_space, chunks, 0 if is_new else count - n_filled)
            n_remaining -= n_filled * n_per_sequence
    return [(chunks, count) for _, chunks, count in groups]


def _take_chunks(remaining: Counter, lengths: list[int], count: int) -> list[list[int]]:
    """Remove ``count`` chunks of a size class from ``remaining``, longest first, and return them as [length, count] runs."""
    runs = []
    for length in reversed(lengths):
        if n_taken := min(remaining[length], count):
            runs.append([length, n_taken])
            remaining[length] -= n_taken
            count -= n_taken
    return runs


def _zip_into_layouts(runs_by_slot: list[list[list[int]]]) -> Iterator[Layout]:
    """Zip the chunks taken for each slot of a combination into layouts. All slots must have the same number of chunks."""
    while runs_by_slot[0]:
        count = min(runs[-1][1] for runs in runs_by_slot)
        yield tuple((runs[-1][0], 1) for runs in runs_by_slot), count
        for runs in runs_by_slot:
            runs[-1][1] -= count
            if not runs[-1][1]:
                runs.pop()
