"""Plan sequence packing from a histogram of piece lengths.

This is the cutting-stock problem. Its linear program (LP) has one row per length class and one column per pattern,
a way to fill one sequence. Column generation adds patterns by solving a knapsack problem over the dual prices
(Gilmore and Gomory, 1961). The cost depends only on the capacity, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Number of length classes in the LP. Lengths are rounded up to a class boundary.
LENGTH_CLASSES = 256

# Stop when the sequence count is within this relative gap of the lower bound.
OPTIMALITY_GAP = 1e-3

_MAX_PRICING_ROUNDS = 2_000
_TOLERANCE = 1e-9


class PackingPattern(NamedTuple):
    """The piece lengths in one sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    repeats: int


class SlotRange(NamedTuple):
    """Slots for ``count`` pieces of the same length, starting at rank ``first``.

    Slots are token offsets into the concatenated sequences. They start at ``place`` and are ``stride`` apart.
    """

    length: int
    first: int
    count: int
    place: int
    stride: int


def padded_length(length: int, capacity: int) -> int:
    """Return the sequence length after padding: unchanged if it is a power of two, otherwise ``capacity``."""
    return length if length.bit_count() == 1 else capacity


def plan_slots(
    piece_counts: Mapping[int, int], capacity: int, max_padding: float
) -> list[SlotRange]:
    """Assign a slot to each piece in a length histogram. Ranks are 1-based within each length.

    Some histograms can't be packed tightly, e.g. when every piece is just over half the capacity. While padding
    exceeds the fraction ``max_padding`` of all tokens, the most heavily padded sequences are unpacked and their
    pieces are concatenated at the end, crossing sequence boundaries.
    """

    def count_padding(pattern: PackingPattern) -> int:
        return padded_length(sum(pattern.lengths), capacity) - sum(pattern.lengths)

    patterns = sorted(
        build_exact_patterns(piece_counts, capacity), key=count_padding, reverse=True
    )
    padding_budget = max_padding * sum(
        length * count for length, count in piece_counts.items()
    )
    excess = (
        sum(count_padding(pattern) * pattern.repeats for pattern in patterns)
        - padding_budget
    )
    slots = []
    assigned_counts = Counter()
    position = 0
    for pattern in patterns:
        num_unpacked = (
            min(pattern.repeats, int(-(-excess // count_padding(pattern))))
            if excess > 0
            else 0
        )
        excess -= num_unpacked * count_padding(pattern)
        if repeats := pattern.repeats - num_unpacked:
            for length, offset in zip(
                pattern.lengths, np.cumsum((0, *pattern.lengths)).tolist()
            ):
                slots.append(
                    SlotRange(
                        length,
                        assigned_counts[length] + 1,
                        repeats,
                        position + offset,
                        capacity,
                    )
                )
                assigned_counts[length] += repeats
            position += repeats * capacity
    for length, count in sorted(
        (Counter(piece_counts) - assigned_counts).items(), reverse=True
    ):
        slots.append(
            SlotRange(length, assigned_counts[length] + 1, count, position, length)
        )
        position += count * length
    return slots


def build_exact_patterns(
    piece_counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Solve over length classes and yield patterns of actual lengths that pack each piece once, without splitting."""
    num_classes = min(capacity, LENGTH_CLASSES)
    demand = np.zeros(num_classes + 1, np.int64)
    for length, count in piece_counts.items():
        demand[-(-length * num_classes // capacity)] += count

    remaining = Counter(piece_counts)
    for sizes, pending_repeats in solve_integer_patterns(demand):
        while pending_repeats:
            selected = Counter()
            for size in sizes:
                candidate_lengths = range(size * capacity // num_classes, 0, -1)
                selected[
                    next(
                        length
                        for length in candidate_lengths
                        if remaining[length] > selected[length]
                    )
                ] += 1
            repeats = min(
                pending_repeats,
                *(remaining[length] // n for length, n in selected.items()),
            )
            remaining.subtract({length: n * repeats for length, n in selected.items()})
            pending_repeats -= repeats
            yield PackingPattern(tuple(selected.elements()), repeats)


def solve_integer_patterns(demand: np.ndarray) -> Iterator[PackingPattern]:
    """Yield patterns with integer repeat counts that meet ``demand[size]`` exactly; the last index is the capacity.

    Round the LP solution down, round up where the remaining demand allows, then re-solve for the residual demand.
    """
    remaining = demand.copy()

    def allocate(pattern: np.ndarray, max_repeats: int) -> list[PackingPattern]:
        sizes = np.flatnonzero(pattern)[::-1]
        repeats = int((remaining[sizes] // pattern[sizes]).min(initial=max_repeats))
        remaining[sizes] -= repeats * pattern[sizes]
        return (
            [PackingPattern(tuple(np.repeat(sizes, pattern[sizes]).tolist()), repeats)]
            if repeats
            else []
        )

    while remaining.any():
        patterns, solution = solve_relaxation(remaining)
        floored = np.floor(solution + 1e-3).astype(np.int64)
        round_up_order = [
            i
            for i in np.argsort(floored - solution, kind="stable")
            if solution[i] - floored[i] > 1e-2
        ]
        candidates = [
            *zip(patterns, floored),
            *((patterns[i], 1) for i in round_up_order),
        ]
        allocations = [
            alloc
            for pattern, max_repeats in candidates
            for alloc in allocate(pattern, max_repeats)
        ]
        # If no pattern fits, fall back to the most used one, clipped to the remaining demand.
        yield from allocations or allocate(
            np.minimum(patterns[solution.argmax()], remaining), 1
        )


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns (rows of counts by size) and their fractional repeat counts.

    Uses the revised simplex method. Knapsack pricing generates one column per size, and columns enter by steepest edge.
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demand slightly to prevent cycling on degenerate pivots.
    solution = basis_inverse @ (demand[sizes] + 1e-6 * np.sqrt(sizes))
    lower_bound = demand[sizes] @ sizes / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = basis_inverse.sum(axis=0)
        columns = find_best_patterns(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, solution.sum() / (columns @ dual_prices).max())
        if solution.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        columns = columns[columns @ dual_prices > 1]
        directions = columns @ basis_inverse.T
        for _ in columns:
            gains = directions.sum(axis=1) - 1
            if gains.max() <= _TOLERANCE:
                break
            entering = (gains / np.sqrt(1 + np.vecdot(directions, directions))).argmax()
            direction = directions[entering]
            leaving = np.divide(
                solution,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > 1e-7,
            ).argmin()
            pivot_update = direction / direction[leaving]
            pivot_update[leaving] -= 1 / direction[leaving]
            basis_inverse -= np.outer(pivot_update, basis_inverse[leaving])
            directions -= np.outer(directions[:, leaving], pivot_update)
            solution = np.maximum(solution - pivot_update * solution[leaving], 0)
            basis[leaving] = columns[entering]

    patterns = np.zeros((len(sizes), capacity + 1), np.int64)
    patterns[:, sizes] = basis
    return patterns, solution


def find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each size, by unbounded knapsack. ``sizes`` must be ascending."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for budget, num_feasible in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    ):
        if num_feasible:
            candidate_values = (
                values[budget - sizes[:num_feasible]] + dual_prices[:num_feasible]
            )
            if candidate_values[best_idx := candidate_values.argmax()] > 0:
                values[budget], patterns[budget] = (
                    candidate_values[best_idx],
                    patterns[budget - sizes[best_idx]],
                )
                patterns[budget, best_idx] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))
