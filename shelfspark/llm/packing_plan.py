"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

A *configuration* is a multiset of lengths that fits one sequence. The configuration linear program
(Gilmore and Gomory, 1961) minimises the total usage of configurations while covering the count of
every length. It is solved by multiplicative weights (Young, 1995) and then rounded. The running
time depends on the sequence length and not on the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

Configuration = tuple[int, ...]

# Approximate number of solver iterations, and the decay of a length's weight per full step.
SOLVER_STEPS = 4000
DISCOUNT = 0.003
# Maximum relative gap between a configuration read from a stale knapsack table and its bound.
PRICING_TOLERANCE = 0.002
COVERAGE_TOLERANCE = 1e-6
ROUNDING_TOLERANCE = 1e-12


def plan_sequences(counts: np.ndarray) -> dict[Configuration, int]:
    """Return configurations, with their sequence counts, that hold exactly the given pieces.

    `counts[n]` is the number of pieces of length n, for n from 0 to the sequence length.
    """
    return _round_solution(solve_covering(counts), counts)


def solve_covering(counts: np.ndarray) -> dict[Configuration, float]:
    """Return a fractional solution (usage per configuration) that covers the counts.

    Each length's weight is initialised to the length itself. Each iteration adds the maximum-weight
    configuration containing the highest-priority length, and decays the covered lengths' weights.
    """
    capacity = len(counts) - 1
    demand = counts.astype(float)
    step_sizes = np.maximum(demand * np.count_nonzero(counts) / SOLVER_STEPS, 1)
    weights = np.where(counts > 0, np.arange(capacity + 1.0), 0)
    bounds = solve_unbounded_knapsack(weights)
    solution: dict[Configuration, float] = defaultdict(float)
    while weights.any():
        priority_length = _select_priority_length(weights)
        room = capacity - priority_length
        fill_lengths = _backtrack_knapsack(weights, bounds, room)
        gap = bounds[room] - weights[fill_lengths].sum()
        if gap > PRICING_TOLERANCE * (weights[priority_length] + bounds[room]):
            bounds[: room + 1] = solve_unbounded_knapsack(weights[: room + 1])
            fill_lengths = _backtrack_knapsack(weights, bounds, room)
        length_counts = Counter([priority_length, *fill_lengths])
        usage = min(
            min(step_sizes[n], demand[n]) / count for n, count in length_counts.items()
        )
        solution[tuple(sorted(length_counts.elements(), reverse=True))] += usage
        for n, count in length_counts.items():
            demand[n] -= usage * count
            weights[n] *= (1 - DISCOUNT) ** (usage * count / step_sizes[n]) * (
                demand[n] > COVERAGE_TOLERANCE
            )
    return solution


def solve_unbounded_knapsack(weights: np.ndarray) -> np.ndarray:
    """Return the maximum total weight for each capacity, allowing lengths to repeat.

    Lengths are processed shortest first; those dominated by shorter lengths are skipped.
    """
    best = np.zeros(len(weights))
    while (improves := weights > best * (1 + ROUNDING_TOLERANCE)).any():
        length = int(improves.argmax())
        weight = weights[length]
        while length < len(best):
            best[length:] = np.maximum(best[length:], best[:-length] + weight)
            length, weight = 2 * length, 2 * weight
    return best


def _select_priority_length(weights: np.ndarray) -> int:
    """Return the longest length if it exceeds half the capacity, else the least covered one."""
    lengths = np.flatnonzero(weights)
    if 2 * lengths[-1] < len(weights):
        densities = weights[lengths] / lengths
        lengths = lengths[densities > densities.max() * (1 - DISCOUNT / 2)]
    return int(lengths[-1])


def _backtrack_knapsack(
    weights: np.ndarray, bounds: np.ndarray, room: int
) -> list[int]:
    """Recover the selected lengths from a knapsack table, preferring longer ones on ties."""
    lengths = []
    while (candidate_weights := weights[room:0:-1]).any():
        values = (candidate_weights + bounds[:room]) * (candidate_weights > 0)
        lengths.append(
            room - int(np.argmax(values >= values.max() * (1 - ROUNDING_TOLERANCE)))
        )
        room -= lengths[-1]
    return lengths


def _round_solution(
    solution: dict[Configuration, float], counts: np.ndarray
) -> dict[Configuration, int]:
    """Round each usage to the nearest feasible integer, then pack the remaining pieces."""
    remaining = counts.tolist()
    plan = {}
    for configuration, usage in sorted(solution.items(), key=lambda item: -item[1]):
        length_counts = Counter(configuration)
        if n_sequences := min(
            round(usage), *(remaining[n] // count for n, count in length_counts.items())
        ):
            plan[configuration] = n_sequences
            for n in configuration:
                remaining[n] -= n_sequences
    return _pack_best_fit(plan, remaining)


def _pack_best_fit(
    plan: dict[Configuration, int], remaining: list[int]
) -> dict[Configuration, int]:
    """Return the plan with the remaining pieces added by best-fit decreasing."""
    capacity = len(remaining) - 1
    bins = sorted(
        (capacity - sum(lengths), lengths, n_sequences)
        for lengths, n_sequences in plan.items()
    )
    bins.append((capacity, (), sum(remaining)))
    for n in range(capacity, 0, -1):
        while remaining[n]:
            room, lengths, n_sequences = bins.pop(bisect_left(bins, (n,)))
            per_sequence = min(room // n, remaining[n])
            n_filled = min(n_sequences, remaining[n] // per_sequence)
            remaining[n] -= n_filled * per_sequence
            insort(
                bins, (room - n * per_sequence, lengths + (n,) * per_sequence, n_filled)
            )
            if n_filled < n_sequences:
                insort(bins, (room, lengths, n_sequences - n_filled))
    final_plan: dict[Configuration, int] = Counter()
    for _, lengths, n_sequences in bins:
        final_plan[tuple(sorted(lengths, reverse=True))] += n_sequences
    del final_plan[()]
    return final_plan
