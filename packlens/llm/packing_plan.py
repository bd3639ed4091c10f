"""Plans sequence packing from the histogram of piece lengths, whose size is independent of the corpus size.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program (LP) minimizes the
fractional number of sequences that cover the histogram. It is solved by multiplicative weights with column generation:
under-covered lengths rise in price, configurations valued above one sequence gain usage, and a knapsack finds new
configurations at the current prices. The solution is rounded down, and best-fit decreasing packs the few remaining
pieces. The dual prices also give a lower bound on the sequence count, and the search stops once a plan is close to it.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, compress, islice

import numpy as np

from packlens.llm import ragged

log = logging.getLogger(__name__)

# (length, piece count) pairs in descending order of length.
Configuration = tuple[tuple[int, int], ...]

# Accept a plan that exceeds the lower bound by at most this fraction plus one sequence.
_OPTIMALITY_GAP = 1e-5
_PRICINGS_PER_PLAN = 20
# Stop early after this many plans without improvement, if the gap is within this fraction or within the
# rounding loss of one sequence per distinct length.
_PATIENCE, _SETTLED_GAP = 5, 1e-3
# Safety limit in case the search does not converge.
MAX_PLANS = 150
_UPDATES_PER_PRICING = 40
# Good configurations differ in value by only thousandths, so usage takes large steps and prices take small ones.
_USAGE_STEP, _PRICE_STEP = 300.0, 1 / 3000
_TOLERANCE = 1e-3
# A new configuration starts with this fraction of the demand for the length it was generated for.
_INITIAL_SHARE = 0.01
_NEGLIGIBLE_SHARE = 1e-4
_MIN_AMOUNT = 1e-9
_ROUND_UP_TOLERANCE = 0.05


def _add_to_configuration(
    configuration: Configuration, length: int, count: int = 1
) -> Configuration:
    counts = dict(configuration)
    counts[length] = counts.get(length, 0) + count
    return tuple(sorted(counts.items(), reverse=True))


def _filled(configuration: Configuration) -> int:
    return sum(length * count for length, count in configuration)


def _find_best_configurations(
    prices: np.ndarray, lengths: np.ndarray
) -> dict[Configuration, float]:
    """Find the highest-value configuration containing each length, using unbounded knapsack dynamic programming."""
    capacity = len(prices) - 1
    values = np.zeros(capacity + 1)
    configurations = [()] * (capacity + 1)
    for space in range(lengths[0], capacity + 1):
        feasible_lengths = lengths[: np.searchsorted(lengths, space, "right")][::-1]
        totals = prices[feasible_lengths] + values[space - feasible_lengths]
        best_length = int(feasible_lengths[totals.argmax()])
        values[space], configurations[space] = totals.max(), _add_to_configuration(
            configurations[space - best_length], best_length
        )
    return {
        _add_to_configuration(configurations[capacity - length], length): prices[length]
        + values[capacity - length]
        for length in lengths.tolist()
    }


def _update_usage_and_prices(
    usage: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> dict[Configuration, float]:
    """Return the updated usage, dropping configurations with negligible usage. Updates ``prices`` in place."""
    columns = ragged.owners([len(configuration) for configuration in usage])
    lengths, counts = np.array(
        [slot for configuration in usage for slot in configuration]
    ).T
    demand_fractions = counts / demand[lengths]
    amounts = np.array(list(usage.values()))

    def compute_shortfall() -> np.ndarray:
        return -np.log(
            np.bincount(lengths, demand_fractions * amounts[columns], len(demand))
            + (demand == 0)
        )

    previous_shortfall = compute_shortfall()
    for _ in range(_UPDATES_PER_PRICING):
        values = np.bincount(columns, counts * prices[lengths])
        amounts = np.maximum(amounts * values**_USAGE_STEP, _MIN_AMOUNT)
        shortfall = compute_shortfall()
        # The derivative term damps oscillation between prices and usage.
        prices *= np.exp(
            _PRICE_STEP * shortfall + (shortfall - previous_shortfall) / _USAGE_STEP
        )
        previous_shortfall = shortfall
    is_used = np.bincount(columns, demand_fractions) * amounts > _NEGLIGIBLE_SHARE
    return dict(compress(zip(usage, amounts.tolist()), is_used))


def _martello_toth_bound(demand: np.ndarray) -> float:
    """Compute the Martello and Toth (1990) lower bound, which accounts for space only the shortest pieces can use."""
    capacity = len(demand) - 1
    cum_pieces = ragged.sizes_to_offsets(demand)
    cum_tokens = ragged.sizes_to_offsets(demand * np.arange(capacity + 1))
    small_cutoffs = np.arange(capacity // 2 + 1)
    large_cutoffs = capacity - small_cutoffs + 1
    volume_bounds = (
        cum_pieces[-1]
        - cum_pieces[large_cutoffs]
        + (cum_tokens[large_cutoffs] - cum_tokens[small_cutoffs]) / capacity
    )
    half_capacity_bound = (
        cum_pieces[-1]
        - (cum_pieces[capacity // 2 + 1] + cum_pieces[(capacity + 1) // 2]) / 2
    )
    return max(volume_bounds.max(), half_capacity_bound)


def iter_fractional_solutions(
    demand: np.ndarray,
) -> Iterator[tuple[dict[Configuration, float], float]]:
    """Yield successively refined fractional sequence counts per configuration, each with a lower bound on their sum.

    Prices at which no configuration is valued above one sequence are feasible for the dual LP, which gives the bound.
    """
    lengths = np.flatnonzero(demand)
    lower_bound = _martello_toth_bound(demand)
    prices = np.arange(len(demand)) / (len(demand) - 1)
    usage: dict[Configuration, float] = {}
    while True:
        candidates = _find_best_configurations(prices, lengths)
        is_first_iteration = not usage
        lower_bound = max(lower_bound, demand @ prices / max(candidates.values()))
        uncovered_lengths = set(lengths.tolist()).difference(
            length for configuration in usage for length, _ in configuration
        )
        for configuration, value in candidates.items():
            if value >= 1 - _TOLERANCE or any(
                length in uncovered_lengths for length, _ in configuration
            ):
                max_usage = min(
                    demand[length] / count for length, count in configuration
                )
                usage.setdefault(
                    configuration,
                    max_usage * (0.5 if is_first_iteration else _INITIAL_SHARE),
                )
        usage = _update_usage_and_prices(usage, prices, demand)
        yield usage, lower_bound


def _best_fit_decreasing(initial_plan: Counter, demand: np.ndarray) -> Counter:
    """Add pieces, longest first, to the fullest sequence they fit in. Identical sequences are processed as a batch."""
    capacity = len(demand) - 1
    by_free_space = defaultdict(list)
    for configuration, count in initial_plan.items():
        by_free_space[capacity - _filled(configuration)].append((configuration, count))
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            configuration, count = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_used = min(count, remaining // per_sequence)
            if configuration and num_used < count:
                by_free_space[free_space].append((configuration, count - num_used))
            by_free_space[free_space - per_sequence * length].append(
                (_add_to_configuration(configuration, length, per_sequence), num_used)
            )
            remaining -= num_used * per_sequence
    plan = Counter()
    for configuration, count in chain.from_iterable(by_free_space.values()):
        plan[configuration] += count
    return plan


def _round_solution(usage: dict[Configuration, float], demand: np.ndarray) -> Counter:
    remaining_demand, plan = demand.copy(), Counter()
    for configuration in sorted(usage, key=_filled, reverse=True):
        max_sequences = min(
            int(remaining_demand[length]) // count for length, count in configuration
        )
        plan[configuration] = min(
            int(usage[configuration] + _ROUND_UP_TOLERANCE), max_sequences
        )
        for length, count in configuration:
            remaining_demand[length] -= count * plan[configuration]
    return _best_fit_decreasing(+plan, remaining_demand)


def plan_sequences(demand: np.ndarray, max_plans: int = MAX_PLANS) -> Counter:
    """Return the number of sequences per configuration, such that every piece has exactly one slot.

    ``demand[length]`` is the number of pieces of each length, from 1 to the capacity, which is the last index. If the
    search has not converged after ``max_plans`` plans, return the best one and log a warning with the optimality gap.
    """
    if not demand.any():
        return Counter()
    solutions = islice(
        iter_fractional_solutions(demand),
        _PRICINGS_PER_PLAN - 1,
        None,
        _PRICINGS_PER_PLAN,
    )
    best_plan = _best_fit_decreasing(Counter(), demand)
    best_iteration = 0
    for iteration, (usage, lower_bound) in enumerate(islice(solutions, max_plans)):
        if (plan := _round_solution(usage, demand)).total() < best_plan.total():
            best_plan, best_iteration = plan, iteration
        gap = best_plan.total() - math.ceil(lower_bound * (1 - 1e-12))
        has_converged = iteration - best_iteration >= _PATIENCE and gap <= max(
            _SETTLED_GAP * lower_bound, np.count_nonzero(demand)
        )
        if gap <= _OPTIMALITY_GAP * lower_bound + 1 or has_converged:
            return best_plan
    log.warning(
        "The packing plan has %d sequences, which may be up to %d too many",
        best_plan.total(),
        gap,
    )
    return best_plan
