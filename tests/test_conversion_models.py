"""Test the conversion models against values computed from individual visits and paths."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from shoptrail.models import conversion, queries
from shoptrail.plans.actions import build_hits
from shoptrail.vocabulary import DISCOVERY_METHODS, PRODUCT_VIEW, PURCHASE
from tests.builders import to_dataframe, make_event, make_landing
from tests.results import assert_rows_equal, run_reference_query, collect_sorted_rows


def get_touches_and_outcomes(data_dir: str, *keys: str) -> list[tuple[list[str], bool]]:
    """Return each key's discovery methods up to its first purchase, and whether it converted."""
    actions = defaultdict(set)
    for row in run_reference_query(data_dir, "action_log").to_pylist():
        key = tuple(row[name] for name in keys)
        if None not in key:
            actions[key].add(
                (row["hit_time"], row["disco_action"] or row["funnel_action"])
            )
    results = []
    for timeline in map(sorted, actions.values()):
        purchase_times = [time for time, label in timeline if label == PURCHASE]
        cutoff = purchase_times[0] if purchase_times else timeline[-1][0]
        touches = [
            label
            for time, label in timeline
            if label in DISCOVERY_METHODS and time <= cutoff
        ]
        results.append((touches, bool(purchase_times)))
    return results


def test_odds_ratios_minimise_regularised_loss(spark, mixed_dir):
    visits = get_touches_and_outcomes(mixed_dir, "user_pseudo_id", "session_id")
    features = np.array(
        [[m in touches for m in DISCOVERY_METHODS] + [1] for touches, _ in visits]
    )
    labels = np.array([outcome for _, outcome in visits])

    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(queries.conversion_drivers(spark, mixed_dir))
    }
    odds_ratios, counts = zip(
        *(actual[term] for term in (*DISCOVERY_METHODS, "intercept"))
    )
    coefficients = np.log(odds_ratios)
    probabilities = 1 / (1 + np.exp(-features @ coefficients))
    gradient = features.T @ (probabilities - labels) / len(visits) + 0.001 * np.append(
        coefficients[:-1], 0
    )
    assert np.abs(gradient).max() < 1e-9
    assert list(counts) == features.sum(axis=0).tolist()


def test_removal_effects_match_markov_chain_solution(spark, mixed_dir):
    paths = get_touches_and_outcomes(mixed_dir, "user_pseudo_id")
    transitions = Counter(
        pair
        for touches, outcome in paths
        for pair in pairwise(["start", *touches, outcome])
    )
    outgoing = Counter(state for state, _ in transitions.elements())
    conversions = sum(converted for _, converted in paths)

    def conversion_rate_without(removed_method):
        states = [
            state for state in ("start", *DISCOVERY_METHODS) if state != removed_method
        ]
        transition_matrix = np.array(
            [[transitions[a, b] / outgoing[a] for b in states] for a in states]
        )
        conversion_probs = [
            transitions[state, True] / outgoing[state] for state in states
        ]
        return float(
            np.linalg.solve(np.eye(len(states)) - transition_matrix, conversion_probs)[
                0
            ]
        )

    base_rate = conversions / len(paths)
    effects = {
        method: 1 - conversion_rate_without(method) / base_rate
        for method in DISCOVERY_METHODS
    }
    assert_rows_equal(
        queries.markov_attribution(spark, mixed_dir),
        [
            (
                method,
                base_rate,
                conversion_rate_without(method),
                effect,
                conversions * effect / sum(effects.values()),
            )
            for method, effect in effects.items()
        ],
    )


def test_odds_ratios_and_removal_effects_are_null_without_purchases(spark):
    hits = build_hits(
        to_dataframe(
            spark, [make_landing(0), make_event("view_item", 1, "A", user="u2")]
        )
    )
    visit_counts = {"landPLP": 1, "intercept": 2}
    assert_rows_equal(
        conversion.estimate_odds_ratios(hits),
        [
            (term, None, visit_counts.get(term, 0))
            for term in (*DISCOVERY_METHODS, "intercept")
        ],
    )
    assert_rows_equal(
        conversion.compute_removal_effects(hits), [("landPLP", 0.0, 0.0, None, None)]
    )
