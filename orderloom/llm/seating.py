"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Prediction needs only the table count of each dish, not the full seating arrangement. Given a
restaurant's auxiliary variable and the parent's probability of a dish, that dish's c customers
occupy t tables with probability proportional to S(c, t) * weight^t, where the generalized Stirling
number S sums over all such arrangements (Buntine and Hutter, "A Bayesian View of the
Poisson-Dirichlet Process", 2012). All customers of a dish can therefore be resampled in one draw,
independently of other dishes.
"""

import numpy as np

from orderloom.llm.arrays import find_equal_runs, splitmix64

# Above this count, sample from an approximation that matches the saddle-point mean and variance.
MAX_TABULATED_CUSTOMERS = 128
NEWTON_STEPS = 30


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables for each dish, given its customer count."""
    tables = np.minimum(customers, 1)
    exact_idx = ((customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS)).nonzero()[0]
    exact_idx = exact_idx[customers[exact_idx].astype(np.uint16).argsort(kind="stable")]
    log_stirling = log_stirling_numbers(discount)
    for start, count in zip(*find_equal_runs(customers[exact_idx])):
        dishes = exact_idx[start : start + count]
        support = np.arange(1, customers[exact_idx[start]] + 1)
        log_probs = log_stirling[support[-1], support, None] + support[
            :, None
        ] * np.log(weights[dishes])
        cumulative = np.exp(log_probs - log_probs.max(axis=0)).cumsum(axis=0)
        tables[dishes] = 1 + (cumulative < random.random(count) * cumulative[-1]).sum(
            axis=0
        )
    use_approx = customers > MAX_TABULATED_CUSTOMERS
    tables[use_approx] = _sample_approx_table_counts(
        customers[use_approx], weights[use_approx], discount, random
    )
    return tables


def log_stirling_numbers(discount: float) -> np.ndarray:
    """Tabulate log S(c, t) by recurrence: each new customer opens a table or joins one of the t."""
    counts = np.arange(MAX_TABULATED_CUSTOMERS + 1)
    log_stirling = np.full((len(counts), len(counts)), -np.inf)
    log_stirling[1, 1] = 0
    for c in counts[1:-1]:
        log_join = log_stirling[c, : c + 1] + np.log(c - discount * counts[: c + 1])
        log_stirling[c + 1, 1:] = log_stirling[c, :-1]
        log_stirling[c + 1, : c + 1] = np.logaddexp(
            log_stirling[c + 1, : c + 1], log_join
        )
    return log_stirling


def sample_keyed_gamma(shapes: np.ndarray, keys: np.ndarray, seed: int) -> np.ndarray:
    """Sample gamma variates determined by shape, key and seed, so all tasks get the same values.

    Uses the rejection method of Marsaglia and Tsang (2000). A shape of 0 returns 0.
    """

    def sample_uniform(states: np.ndarray, counter: int) -> np.ndarray:
        return ((splitmix64(states, counter) >> 12) + 0.5) / 2**52

    samples = np.zeros(len(keys))
    states = splitmix64(keys, seed)
    pending, counter = (shapes > 0).nonzero()[0], 0
    while len(pending):
        u_radius, u_angle, u_accept, u_boost = (
            sample_uniform(states[pending], counter + i) for i in range(4)
        )
        normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
        scale = shapes[pending] + 2 / 3
        cube = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-100) ** 3
        samples[pending] = scale * cube * u_boost ** (1 / shapes[pending])
        rejected = np.log(u_accept) >= normal**2 / 2 + scale * (1 - cube + np.log(cube))
        pending, counter = pending[rejected], counter + 4
    return samples


def _sample_approx_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample table counts as the first customer's table plus a moment-matched binomial draw.

    Seating arrangements have the generating function
    exp(weight * (1 - (1 - z)^discount) / discount). Its saddle point satisfies
    weight * z * (1 - z)^(discount - 1) = customers, which is solved here for the log odds of z.
    """
    n_remaining = customers - 1
    target = np.log(n_remaining / weights)
    log_odds = target.copy()
    for _ in range(NEWTON_STEPS):
        log_z = -np.logaddexp(0, -log_odds)
        log_1mz = -np.logaddexp(0, log_odds)
        log_odds -= (log_z + (discount - 1) * log_1mz - target) / (
            1 - discount * np.exp(log_z)
        )
    mean = -weights * np.expm1(discount * log_1mz) / discount
    explained_var = n_remaining * np.exp(log_1mz) / (1 - discount * np.exp(log_z))
    trials = np.ceil(
        np.minimum(
            mean**2 / np.maximum(explained_var, mean**2 / n_remaining), n_remaining
        )
    ).clip(1)
    return 1 + random.binomial(trials.astype(np.int64), (mean / trials).clip(0, 1))
