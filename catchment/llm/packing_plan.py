"""Bin packing planner that works on a length histogram, whose size is independent of the corpus size.

The algorithm is linear grouping (Fernandez de la Vega and Lueker, "Bin Packing Can Be Solved within
1 + ε in Linear Time", 1981), with column generation as in Gilmore and Gomory, "A Linear
Programming Approach to the Cutting-Stock Problem" (1961).
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# The configuration LP solver stops once it is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 2e-4
_TOLERANCE = 1e-9


class PackingPattern(NamedTuple):
    """The chunk `lengths` packed into one sequence, and the number of `sequences` that use this layout."""

    sequences: int
    lengths: tuple[int, ...]


def plan_packing(
    length_counts: Mapping[int, int], capacity: int, num_groups: int, small_length: int
) -> list[PackingPattern]:
    """Return patterns that pack exactly `length_counts[length]` chunks of each length into few sequences of `capacity`.

    Lengths above `small_length` are rounded up within `num_groups` equal-sized groups of chunks. The
    few resulting sizes are packed near-optimally and then replaced with the actual lengths.
    Small chunks, and those left over from rounding down the LP solution, are packed by best fit.
    """
    large_counts = {
        length: count
        for length, count in length_counts.items()
        if small_length < length < capacity
    }
    groups = _build_linear_groups(large_counts, num_groups)
    sizes = np.array(list(groups), np.int64)
    demands = np.array(
        [sum(count for _, count in queue) for queue in groups.values()], np.int64
    )
    patterns = []
    for num_sequences, configuration in _solve_configuration_lp(
        sizes, demands, capacity
    ):
        patterns += _expand_configuration(
            num_sequences, [groups[size] for size in np.repeat(sizes, configuration)]
        )
    remaining_counts = Counter(
        {
            length: count
            for length, count in length_counts.items()
            if length not in large_counts
        }
    )
    for queue in groups.values():
        for length, count in queue:
            remaining_counts[length] += count
    return _pack_best_fit_decreasing(patterns, remaining_counts, capacity)


def _build_linear_groups(
    length_counts: Mapping[int, int], num_groups: int
) -> dict[int, deque]:
    """Map each rounded size, in descending order, to a queue of the (length, count) pairs rounded up to it."""
    queue = deque(sorted(length_counts.items(), reverse=True))
    groups = defaultdict(deque)
    per_group = -(-sum(length_counts.values()) // num_groups)
    while queue:
        groups[queue[0][0]].extend(_dequeue_items(queue, per_group))
    return groups


def _dequeue_items(queue: deque, limit: int) -> list[tuple[int, int]]:
    """Remove and return up to `limit` chunks from the front of a queue of (length, count) pairs."""
    dequeued = []
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        dequeued.append((length, min(count, limit)))
        limit -= dequeued[-1][1]
    return dequeued


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[int, np.ndarray]]:
    """Solve the configuration LP by the simplex method. Return (count, configuration) pairs with counts rounded down."""
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands by a fraction of a chunk, since equal demands would make most pivots degenerate.
    solution = basis_inverse @ (
        demands + np.random.default_rng(0).uniform(0, 0.01, len(sizes))
    )
    lower_bound = sizes @ demands / capacity
    while solution.sum() > lower_bound * (1 + _OPTIMALITY_GAP):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound, solution.sum() / (candidates @ dual_prices).max()
        )
        while (
            candidate_values := candidates @ basis_inverse.sum(axis=0)
        ).max() > 1 + _OPTIMALITY_GAP / 2:
            entering = candidates[candidate_values.argmax()]
            direction = basis_inverse @ entering
            ratios = np.divide(
                solution,
                direction,
                out=np.full(len(solution), np.inf),
                where=direction > _TOLERANCE,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - direction * ratios[leaving], 0)
            basis[leaving], basis_inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )
    return [
        (int(count), configuration)
        for count, configuration in zip(solution, basis)
        if count >= 1
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-value configuration that contains it."""
    best_values = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for index, (size, price) in enumerate(zip(sizes.tolist(), dual_prices.tolist())):
        while (
            is_better := (candidate_values := best_values[:-size] + price)
            > best_values[size:] + _TOLERANCE
        ).any():
            np.copyto(best_values[size:], candidate_values, where=is_better)
            np.copyto(choice[size:], index, where=is_better)
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active := np.flatnonzero(choice[free_space] >= 0)):
        size_idx = choice[free_space[active]]
        configurations[active, size_idx] += 1
        free_space[active] -= sizes[size_idx]
    return configurations


def _expand_configuration(
    num_sequences: int, slot_queues: list[deque]
) -> list[PackingPattern]:
    """Fill each slot of a configuration from its group's queue, starting a new pattern when a length is exhausted."""
    patterns = [PackingPattern(num_sequences, ())]
    for queue in slot_queues:
        extended = []
        for pattern in patterns:
            dequeued = _dequeue_items(queue, pattern.sequences)
            extended += [
                PackingPattern(count, (*pattern.lengths, length))
                for length, count in dequeued
            ]
            if num_unfilled := pattern.sequences - sum(count for _, count in dequeued):
                extended.append(PackingPattern(num_unfilled, pattern.lengths))
        patterns = extended
    return [pattern for pattern in patterns if pattern.lengths]


def _pack_best_fit_decreasing(
    patterns: list[PackingPattern], length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each chunk, longest first, to the fullest sequence it fits in. Identical sequences are filled in bulk."""
    by_free_space = [[] for _ in range(capacity + 1)]

    def add_pattern(num_sequences: int, lengths: tuple[int, ...]) -> None:
        if num_sequences and lengths:
            by_free_space[capacity - sum(lengths)].append(
                PackingPattern(num_sequences, lengths)
            )

    for pattern in patterns:
        add_pattern(*pattern)
    for length, remaining in sorted(length_counts.items(), reverse=True):
        free_space = length
        while remaining:
            while free_space < capacity and not by_free_space[free_space]:
                free_space += 1
            num_sequences, lengths = (
                by_free_space[free_space].pop()
                if by_free_space[free_space]
                else (remaining, ())
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            add_pattern(num_filled, lengths + (length,) * per_sequence)
            add_pattern(num_sequences - num_filled, lengths)
            remaining -= num_filled * per_sequence
    return [pattern for bucket in by_free_space for pattern in bucket]
