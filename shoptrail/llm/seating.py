"""Sample per-dish table counts in a Pitman-Yor Chinese restaurant process.

Given a new-table weight x, the probability that c customers occupy t tables is proportional to
S(c, t) x^t, where S is the generalised Stirling number for the discount (Teh 2006).
"""

import numpy as np

from shoptrail.llm.arrays import run_offsets

# Sampling is exact up to this customer count. Above it, an approximation matches mean and variance.
MAX_EXACT_CUSTOMERS = 256


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Compute log S(c, t) for all c and t up to `max_customers`."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for num_customers in range(max_customers):
        table_counts = np.arange(1, num_customers + 1)
        existing_table_terms = np.append(
            log_s[num_customers, table_counts]
            + np.log(num_customers - discount * table_counts),
            -np.inf,
        )
        log_s[num_customers + 1, 1 : num_customers + 2] = np.logaddexp(
            log_s[num_customers, : num_customers + 1], existing_table_terms
        )
    return log_s


def sample_table_counts(
    customer_counts: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count for each dish, between 1 and its customer count."""
    log_s = log_stirling(
        min(customer_counts.max(initial=1), MAX_EXACT_CUSTOMERS), discount
    )
    table_counts = np.ones(len(customer_counts), np.int64)
    exact_idx = np.flatnonzero(
        (customer_counts > 1) & (customer_counts <= MAX_EXACT_CUSTOMERS)
    )
    exact_idx = exact_idx[
        np.argsort(customer_counts[exact_idx].astype(np.int16), kind="stable")
    ]
    group_offsets = run_offsets(customer_counts[exact_idx])
    for start, end in zip(group_offsets, group_offsets[1:]):
        group_idx = exact_idx[start:end]
        num_customers = customer_counts[exact_idx[start]]
        candidate_counts = np.arange(1, num_customers + 1)[:, None]
        log_weights = log_s[
            num_customers, candidate_counts
        ] + candidate_counts * np.log(new_table_weights[group_idx])
        cumulative_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
            axis=0
        )
        table_counts[group_idx] += (
            cumulative_weights < rng.random(len(group_idx)) * cumulative_weights[-1]
        ).sum(axis=0)
    approx_idx = np.flatnonzero(customer_counts > MAX_EXACT_CUSTOMERS)
    table_counts[approx_idx] += _sample_additional_tables(
        customer_counts[approx_idx] - 1, new_table_weights[approx_idx], discount, rng
    )
    return table_counts


def _sample_additional_tables(
    remaining_customers: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first from a binomial fitted at the saddle point."""

    def expected_customers_at_other_tables(odds: np.ndarray) -> np.ndarray:
        return new_table_weights * odds * (1 + odds) ** -discount

    low = np.full(len(remaining_customers), -40.0)
    high = np.log(remaining_customers / (1 - discount))
    for _ in range(40):
        mid = (low + high) / 2
        exceeds_target = (1 - discount) * np.exp(
            mid
        ) + expected_customers_at_other_tables(np.exp(mid)) > remaining_customers
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    odds = np.exp(high)
    mean = -new_table_weights * np.expm1(-discount * np.log1p(odds)) / discount
    customer_variance = (1 - discount) * odds * (
        1 + odds
    ) + expected_customers_at_other_tables(odds) * (1 + (1 - discount) * odds)
    trials = np.clip(
        np.round(
            mean**2 * customer_variance / expected_customers_at_other_tables(odds) ** 2
        ),
        1,
        remaining_customers,
    )
    return rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
