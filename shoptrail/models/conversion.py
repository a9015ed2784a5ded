"""Confidence intervals for conversion rates, and attribution to discovery methods.

Spark aggregates the events into sufficient statistics for each model (a few dozen counts), and the
model is fitted to those on the driver.
"""

from collections import Counter
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.values import funnel_step_in
from shoptrail.plans.actions import filter_action_hits, filter_known_visits
from shoptrail.plans.paths import BOUGHT, LOST, START, build_path_transitions
from shoptrail.reports.funnel import steps_reached
from shoptrail.sources.frames import create_small_dataframe
from shoptrail.vocabulary import DISCOVERY_METHODS, PURCHASE, VISIT_KEY


def bootstrap_intervals(
    journey: DataFrame, num_resamples: int = 100_000, seed: int = 0
) -> DataFrame:
    """Return each discovery method's view-to-purchase session rate with a 95% bootstrap interval.

    When n sessions are sampled with replacement, the number of conversions is binomial. Each
    resample therefore needs one random draw instead of a pass over the sessions.
    """
    counts = (
        steps_reached(journey, "disco_action")
        .filter("pdp_sessions = 1")
        .groupBy("disco_action")
        .agg(F.count("*"), F.sum("purchase_sessions"))
    )
    rows = []
    for method, sessions, conversions in counts.collect():
        rate = conversions / sessions
        resampled_rates = (
            np.random.default_rng(seed).binomial(sessions, rate, num_resamples)
            / sessions
        )
        low, high = np.quantile(resampled_rates, [0.025, 0.975])
        rows.append(
            (method, sessions, conversions, rate, min(low, rate), max(high, rate))
        )
    return create_small_dataframe(
        journey.sparkSession,
        rows,
        "disco_action string, pdp_sessions long, converted long, "
        "rate double, low double, high double",
    )


def estimate_odds_ratios(hits: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Estimate the visit-level purchase odds ratio for each discovery method.

    Fits a logistic regression on the methods used up to the first purchase. `l2_penalty` weights
    the squared coefficients relative to the mean log loss.
    """
    first_purchase_time = F.min(F.when(funnel_step_in(PURCHASE), F.col("hit_time")))
    method_flags = []
    for method in DISCOVERY_METHODS:
        first_use_time = F.min(
            F.when(F.col("disco_action") == method, F.col("hit_time"))
        )
        is_exposed = first_use_time <= F.coalesce(first_purchase_time, first_use_time)
        method_flags.append(F.coalesce(is_exposed, F.lit(False)).alias(method))
    counts_df = (
        filter_known_visits(filter_action_hits(hits))
        .groupBy(*VISIT_KEY)
        .agg(*method_flags, first_purchase_time.isNotNull().alias("bought"))
        .groupBy(*DISCOVERY_METHODS, F.lit(True).alias("intercept"), "bought")
        .count()
    )
    terms = counts_df.columns[:-2]
    table = np.array(counts_df.collect(), dtype=np.int64).reshape(
        -1, len(counts_df.columns)
    )
    features = table[:, :-2]
    labels = table[:, -2]
    visit_counts = table[:, -1]
    odds_ratios = [None] * len(terms)
    if len(set(labels)) == 2:
        odds_ratios = np.exp(
            _fit_logistic(
                features, labels, visit_counts / visit_counts.sum(), l2_penalty
            )
        )
    return create_small_dataframe(
        hits.sparkSession,
        zip(terms, odds_ratios, visit_counts @ features),
        "term string, odds_ratio double, visits long",
    )


def compute_removal_effects(hits: DataFrame) -> DataFrame:
    """Compute each discovery method's removal effect on conversion and its attributed buyers.

    Visitor paths are modeled as a first-order Markov chain (Anderl et al. 2016).
    """
    transition_rows = (
        build_path_transitions(hits).groupBy("state", "next_state").count().collect()
    )
    transitions = {
        (state, next_state): count for state, next_state, count in transition_rows
    }
    num_buyers = sum(
        count for (_, next_state), count in transitions.items() if next_state == BOUGHT
    )
    base_rate = _conversion_probability(transitions)
    rates_after_removal = {
        state: _conversion_probability(transitions, state)
        for state, _ in transitions
        if state != START
    }
    total_rate_drop = sum(base_rate - rate for rate in rates_after_removal.values())
    rows = [
        (
            method,
            float(base_rate),
            float(rate),
            float(1 - rate / base_rate) if base_rate else None,
            (
                float(num_buyers * (base_rate - rate) / total_rate_drop)
                if total_rate_drop
                else None
            ),
        )
        for method, rate in sorted(rates_after_removal.items())
    ]
    return create_small_dataframe(
        hits.sparkSession,
        rows,
        "disco_action string, base_rate double, rate_without double, "
        "removal_effect double, credited_buyers double",
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit by Newton's method with step halving. The last feature is the unpenalized intercept."""
    ridge = np.append(np.full(features.shape[1] - 1, 2 * l2_penalty), 0)

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + ridge @ coefficients**2 / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(200):
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (weights * (probs - labels)) + ridge * coefficients
        hessian = features.T * (weights * probs * (1 - probs)) @ features + np.diag(
            ridge
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients) + 1e-12:
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-10:
            break
    return coefficients


def _conversion_probability(
    transitions: Mapping[tuple[str, str], int], removed_state: str | None = None
) -> Fraction:
    """Compute the probability of reaching BOUGHT from START by eliminating intermediate states."""
    edges_by_state = {state: Counter() for state in (START, *DISCOVERY_METHODS)}
    for (state, next_state), count in transitions.items():
        edges_by_state[state][
            LOST if next_state == removed_state else next_state
        ] += count
    for method in DISCOVERY_METHODS:
        outgoing = edges_by_state.pop(method)
        outgoing.pop(method, None)
        for edges in edges_by_state.values():
            incoming_weight = Fraction(edges.pop(method, 0))
            for next_state, count in (+outgoing).items():
                edges[next_state] += incoming_weight * count / outgoing.total()
    return Fraction(edges_by_state[START][BOUGHT]) / (
        edges_by_state[START].total() or 1
    )
