"""Plan sequence packing from a length histogram by solving a cutting stock problem with column generation.

A pattern lists the lengths packed into one sequence. The LP relaxation assigns each pattern a
fractional count so that the demand is met with the fewest sequences. Its dual prices give each
length a value, and a knapsack subproblem finds patterns whose value exceeds their cost of one sequence.
Time and memory depend on the square of the capacity, not on the size of the corpus.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

OPTIMALITY_GAP = 1e-4
MAX_PRICING_ROUNDS = 200
PIVOTS_PER_PRICING = 64
EPSILON = 1e-7

Pattern = tuple[int, ...]


def _greedy_patterns(
    demand: Mapping[int, float], capacity: int, whole: bool
) -> Iterator[tuple[Pattern, float]]:
    """Yield greedy patterns and their counts, which are integers if ``whole``. Otherwise each exhausts exactly one length."""
    remaining = {length: count for length, count in sorted(demand.items()) if count}
    while remaining:
        lengths, free_space, packed = list(remaining), capacity, Counter()
        index = len(lengths)
        while index := bisect_right(lengths, free_space, hi=index):
            index -= 1
            length = lengths[index]
            packed[length] = (
                min(free_space // length, remaining[length])
                if whole
                else free_space // length
            )
            free_space -= length * packed[length]
        bottleneck = min(packed, key=lambda length: remaining[length] / packed[length])
        usage = (
            remaining[bottleneck] // packed[bottleneck]
            if whole
            else remaining[bottleneck] / packed[bottleneck]
        )
        yield tuple(packed.elements()), usage
        for length, count in packed.items():
            remaining[length] = max(remaining[length] - usage * count, 0)
            if remaining[length] == 0 if whole else length == bottleneck:
                del remaining[length]


def price_patterns(
    lengths: Sequence[int], prices: np.ndarray, capacity: int
) -> tuple[float, list[Pattern]]:
    """Solve the pricing knapsack. Return the maximum pattern value and each length's best improving pattern, if any."""
    values = np.zeros(capacity + 1)
    best_values = np.zeros(capacity + 1)
    values[lengths] = np.maximum(prices, 0)
    best_patterns: list[Pattern] = [()]
    for size in range(1, capacity + 1):
        totals = best_values[:size] + values[size:0:-1]
        remainder = int(totals.argmax())
        best_values[size] = totals[remainder]
        best_patterns.append(
            (size - remainder, *best_patterns[remainder])
            if values[size - remainder]
            else best_patterns[remainder]
        )
    improving_lengths = (
        length
        for length in lengths
        if values[length]
        and values[length] + best_values[capacity - length] > 1 + EPSILON
    )
    return best_values[capacity], [
        (length, *best_patterns[capacity - length]) for length in improving_lengths
    ]


def solve_lp_relaxation(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, float]]:
    """Solve the LP relaxation with the revised simplex method, starting from a greedy basis.

    Stops within ``OPTIMALITY_GAP``, or one sequence, of a proven lower bound, or after ``MAX_PRICING_ROUNDS``.
    Every intermediate basis is feasible.
    """
    lengths = sorted(demand)
    length_to_row = np.cumsum(np.bincount(lengths)) - 1
    # Perturb the demand slightly so that the simplex method does not stall on degenerate pivots.
    rhs = np.array([demand[length] for length in lengths]) + np.random.default_rng(
        0
    ).uniform(0, 1e-4, len(lengths))
    basis = [
        pattern
        for pattern, _ in _greedy_patterns(
            dict(zip(lengths, rhs)), capacity, whole=False
        )
    ]
    basis_inv = np.linalg.inv(
        np.stack(
            [
                np.bincount(length_to_row[list(pattern)], minlength=len(lengths))
                for pattern in basis
            ]
        )
    )
    usage = np.maximum(rhs @ basis_inv, 0)
    lower_bound = rhs @ lengths / capacity

    for _ in range(MAX_PRICING_ROUNDS):
        prices = basis_inv.sum(axis=1)
        max_value, columns = price_patterns(lengths, prices, capacity)
        lower_bound = max(lower_bound, rhs @ np.maximum(prices, 0) / max_value)
        if not columns or usage.sum() - lower_bound <= max(
            1, OPTIMALITY_GAP * lower_bound
        ):
            break
        rows = length_to_row[np.concatenate(columns)]
        starts = np.cumsum([0, *map(len, columns[:-1])])
        # Accumulate each pivot's rank-one update to the basis inverse, then apply them in one matrix product.
        update_cols, update_rows = np.zeros((2, PIVOTS_PER_PRICING, len(lengths)))
        for pivot in range(PIVOTS_PER_PRICING):
            gains = np.add.reduceat(prices[rows], starts) - 1
            entering = columns[gains.argmax()]
            if gains.max() <= EPSILON:
                break
            entering_rows = length_to_row[list(entering)]
            direction = (
                basis_inv[entering_rows].sum(axis=0)
                - update_cols[:pivot, entering_rows].sum(axis=1) @ update_rows[:pivot]
            )
            blocking = np.flatnonzero(direction > EPSILON)
            leaving = blocking[np.argmin(usage[blocking] / direction[blocking])]
            step_size = usage[leaving] / direction[leaving]
            update_cols[pivot] = (
                basis_inv[:, leaving]
                - update_rows[:pivot, leaving] @ update_cols[:pivot]
            ) / direction[leaving]
            direction[leaving] -= 1
            update_rows[pivot], basis[leaving] = direction, entering
            usage = np.maximum(usage - step_size * direction, 0)
            prices -= gains.max() * update_cols[pivot]
        basis_inv -= update_cols.T @ update_rows
    return list(zip(basis, usage.tolist()))


def solve_cutting_stock(demand: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern that exactly meets the demand for each length.

    Fractional counts are first rounded down. Patterns are then rounded up, largest fractional part first,
    while the remaining demand allows, and the few leftover items are packed greedily.
    """
    remaining, plan = +Counter(demand), Counter()
    if not remaining:
        return plan
    lp_solution = sorted(
        solve_lp_relaxation(remaining, capacity), key=lambda entry: -(entry[1] % 1)
    )
    rounded_down = [(pattern, int(usage)) for pattern, usage in lp_solution]
    rounded_up = [(pattern, 1) for pattern, usage in lp_solution if usage % 1 > 0.1]
    for pattern, usage in rounded_down + rounded_up:
        length_counts = Counter(pattern)
        usage = min(
            usage,
            *(remaining[length] // count for length, count in length_counts.items()),
        )
        remaining.subtract(
            {length: usage * count for length, count in length_counts.items()}
        )
        plan[tuple(sorted(pattern, reverse=True))] += usage
    for pattern, usage in _greedy_patterns(remaining, capacity, whole=True):
        plan[pattern] += usage
    return +plan
