"""The configuration linear program for bin packing (Gilmore and Gomory, 1961), over a histogram of lengths.

A pattern is a multiset of lengths that fits in one sequence. The LP minimizes the number of sequences needed
to cover the demand for every length. Its size depends only on the capacity, not on the size of the corpus.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[tuple[int, int], ...]
"""``(length, copies)`` pairs, sorted by descending length."""

# Maximum fraction of a length's demand covered in one step.
_STEP_SIZE = 1 / 64
# Covering a length's full demand multiplies its weight by exp(-_DECAY_RATE).
_DECAY_RATE = 2.0
# Patterns from a pricing round are used while their value is at least this fraction of the best value.
_NEAR_BEST_RATIO = 0.98


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences to pack with each pattern so that the demand for every length is met exactly.

    The fractional solution is rounded, starting with the patterns that contain the longest items, and capped
    by the remaining demand. Items left over after rounding are packed with best-fit decreasing.
    """
    demand, plan = +Counter(histogram), Counter()
    solution = solve_relaxation(demand, capacity)
    for pattern in sorted(
        solution, key=lambda pattern: (-pattern[0][0], -solution[pattern])
    ):
        plan[pattern] = min(
            round(solution[pattern]),
            *(demand[length] // copies for length, copies in pattern)
        )
        demand.subtract({length: copies * plan[pattern] for length, copies in pattern})
    return _add_by_best_fit(+plan, +demand, capacity)


def solve_relaxation(demand: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Compute a fractional cover using multiplicative weights (Plotkin, Shmoys and Tardos, 1995; Young, 2001).

    Each length's weight is initialized to its fraction of the capacity. Each step adds a small amount of a
    pattern with near-maximum weight and decays the weights of the lengths it covers. A weight is set to zero
    once its demand is met.
    """
    weights = [
        length / capacity if demand.get(length) else 0.0
        for length in range(capacity + 1)
    ]
    unmet_demand, solution = dict(demand), Counter()
    while any(weights):
        for pattern, min_value in _solve_pricing_problem(np.array(weights)):
            if sum(weights[length] * copies for length, copies in pattern) < min_value:
                continue
            amount = min(
                min(unmet_demand[length], _STEP_SIZE * demand[length]) / copies
                for length, copies in pattern
            )
            solution[pattern] += amount
            for length, copies in pattern:
                unmet_demand[length] -= amount * copies
                weights[length] *= math.exp(
                    -_DECAY_RATE * amount * copies / demand[length]
                )
                if unmet_demand[length] <= 1e-12 * demand[length]:
                    unmet_demand[length] = weights[length] = 0.0
    return +solution


def _solve_pricing_problem(weights: np.ndarray) -> Iterator[tuple[Pattern, float]]:
    """Solve the unbounded knapsack for every capacity, and yield the best pattern containing each length if near-optimal."""
    capacity = len(weights) - 1
    best_value = np.zeros(capacity + 1)
    chosen_length = [0] * (capacity + 1)
    for free_space in range(1, capacity + 1):
        candidate_values = best_value[:free_space] + weights[free_space:0:-1]
        remainder = int(candidate_values.argmax())
        best_value[free_space], chosen_length[free_space] = (
            candidate_values[remainder],
            free_space - remainder,
        )
    value_by_length = np.where(weights > 0, weights + best_value[::-1], 0)
    min_value = _NEAR_BEST_RATIO * best_value[capacity]
    for first_length in np.flatnonzero(value_by_length >= min_value)[::-1].tolist():
        lengths, free_space = [first_length], capacity - first_length
        while free_space:
            lengths.append(chosen_length[free_space])
            free_space -= chosen_length[free_space]
        yield _make_pattern(
            Counter(length for length in lengths if weights[length])
        ), min_value


def _add_by_best_fit(
    plan: Counter[Pattern], demand: Counter[int], capacity: int
) -> Counter[Pattern]:
    """Pack the remaining items, longest first, into the sequences with the least free space that fits them."""
    by_free_space: list[Counter[Pattern]] = [Counter() for _ in range(capacity + 1)]
    for pattern, count in plan.items():
        by_free_space[capacity - sum(length * copies for length, copies in pattern)][
            pattern
        ] = count
    by_free_space[capacity][()] = demand.total()
    for length, remaining in sorted(demand.items(), reverse=True):
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            pattern, available = by_free_space[free_space].popitem()
            copies = min(remaining, free_space // length)
            count = min(available, remaining // copies)
            if count < available:
                by_free_space[free_space][pattern] = available - count
            by_free_space[free_space - copies * length][
                _make_pattern(Counter(dict(pattern)) + Counter({length: copies}))
            ] += count
            remaining -= copies * count
    return Counter(
        {
            pattern: count
            for patterns in by_free_space[:capacity]
            for pattern, count in patterns.items()
        }
    )


def _make_pattern(length_counts: Counter[int]) -> Pattern:
    return tuple(sorted(length_counts.items(), reverse=True))
