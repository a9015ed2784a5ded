"""Test the trained models on holdout data from after the training cutoff."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from shoptrail import Table
from shoptrail.functions.times import DAY, HOUR
from shoptrail.models import propensity, queries, recommendations, segments
from shoptrail.settings import DEFAULTS
from shoptrail.sources.frames import create_small_dataframe
from shoptrail.sources.scratch import staged
from tests.builders import BASE_TIME, to_dataframe, make_event, write_data_dir
from tests.results import (
    assert_rows_equal,
    run_reference_query,
    collect_dicts,
    collect_sorted_rows,
)

CUTOFF = 31 * DAY


def test_propensity_beats_training_base_rate_on_holdout(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    visits = run_reference_query(
        data_dir,
        "visit_events",
        """user_pseudo_id, session_id, min(hit_time) FILTER (event_name = 'view_item') AS viewed,
        coalesce(max(hit_time) FILTER (event_name = 'purchase') > viewed, false) AS bought""",
        "GROUP BY ALL HAVING viewed IS NOT NULL",
    )
    is_holdout = visits["viewed"].to_numpy() >= np.datetime64(DEFAULTS.cutoff)
    scores_df = queries.purchase_propensity(spark, data_dir, output_dir=tmp_path)
    assert_rows_equal(
        scores_df.drop("probability"), collect_sorted_rows(visits.filter(is_holdout))
    )

    scores_pdf = pd.DataFrame(collect_dicts(scores_df))
    labels = scores_pdf.purchased
    num_positives = scores_pdf.purchased.sum()

    def log_loss(probability):
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    roc_auc = (
        scores_pdf.probability.rank()[labels].mean() - (num_positives + 1) / 2
    ) / (~labels).sum()
    base_rate = visits["bought"].to_numpy()[~is_holdout].mean()
    assert len(scores_pdf) >= 2000 and roc_auc >= 0.58
    assert log_loss(scores_pdf.probability) < log_loss(base_rate)
    metrics = Table(spark, tmp_path / "propensity_quality").read().first()
    assert metrics.roc_area == pytest.approx(roc_auc, abs=0.002)
    assert metrics.log_loss == pytest.approx(log_loss(scores_pdf.probability))


def test_propensity_features_and_training_labels_do_not_leak_future_data(spark):
    events = [
        make_event("view_search_results", CUTOFF - 3),
        make_event("view_item", CUTOFF - 3, "A", device={"category": "Mobile"}),
        make_event("select_promotion", CUTOFF - 2),
        make_event(
            "view_item",
            CUTOFF - 1,
            "A",
            device={"category": "desktop"},
            user_id="account",
        ),
        make_event("purchase", CUTOFF, "A"),
    ]
    visit = propensity.build_visit_features(
        to_dataframe(spark, events), DEFAULTS.cutoff
    ).first()
    assert (visit.is_training, visit.searched, visit.device) == (True, True, "mobile")
    assert not (visit.clicked_promotion or visit.is_signed_in or visit.purchased)


def test_propensity_falls_back_to_base_rate_for_single_class_training_data(
    spark, tmp_path
):
    events = [
        make_event("view_item", 0),
        make_event("purchase", 1),
        make_event("view_item", CUTOFF, session=2),
    ]
    scores_df = queries.purchase_propensity(
        spark, write_data_dir(tmp_path, web_events=events)
    )
    assert_rows_equal(
        scores_df.select("session_id", "purchased", "probability"), [(2, False, 1.0)]
    )


def get_products_by_visitor(data_dir: str, cutoff_operator: str) -> dict[str, set[str]]:
    interactions = run_reference_query(
        data_dir,
        "product_actions",
        "user_pseudo_id, list(sku)",
        f"""WHERE user_pseudo_id IS NOT NULL AND funnel_action <> '1.impression'
        AND hit_time {cutoff_operator} DATE '{DEFAULTS.cutoff}' GROUP BY 1""",
    )
    return {visitor: set(skus) for visitor, skus in collect_sorted_rows(interactions)}


def validate_recommendations(
    result_df, seen_skus: dict[str, set[str]]
) -> dict[str, set[str]]:
    """Assert that recommendations are unseen, ranked and complete; return the SKUs per visitor."""
    catalogue = set().union(*seen_skus.values())
    rows_by_visitor = defaultdict(list)
    for visitor, *entry in collect_sorted_rows(result_df):
        rows_by_visitor[visitor].append(entry)
    assert set(rows_by_visitor) == {
        visitor for visitor, skus in seen_skus.items() if skus != catalogue
    }
    recommended_skus = {}
    for visitor, rows in rows_by_visitor.items():
        ranks, skus, scores = zip(*sorted(rows))
        unseen_skus = catalogue - seen_skus[visitor]
        assert ranks == tuple(range(1, min(10, len(unseen_skus)) + 1))
        assert len(unseen_skus.intersection(skus)) == len(skus)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
        recommended_skus[visitor] = set(skus)
    return recommended_skus


def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    seen_skus = get_products_by_visitor(data_dir, "<")
    holdout_skus = get_products_by_visitor(data_dir, ">=")
    result_df = queries.product_recommendations(spark, data_dir, output_dir=tmp_path)
    recommended_skus = validate_recommendations(result_df, seen_skus)

    visitor_counts = Counter(sku for skus in seen_skus.values() for sku in skus)
    popularity_ranking = sorted(
        visitor_counts, key=lambda sku: (-visitor_counts[sku], sku)
    )
    eval_visitors = [
        visitor
        for visitor in seen_skus
        if holdout_skus.get(visitor, set()) - seen_skus[visitor]
    ]
    baseline_skus = {
        v: set([sku for sku in popularity_ranking if sku not in seen_skus[v]][:10])
        for v in eval_visitors
    }
    hits = sum(
        bool(recommended_skus[visitor] & holdout_skus[visitor])
        for visitor in eval_visitors
    )
    baseline_hits = sum(
        bool(baseline_skus[visitor] & holdout_skus[visitor])
        for visitor in eval_visitors
    )
    assert len(eval_visitors) >= 250 and hits >= 0.75 * baseline_hits
    assert any(
        recommended_skus[visitor] != baseline_skus[visitor] for visitor in eval_visitors
    )
    assert_rows_equal(
        Table(spark, tmp_path / "recommendation_quality").read(),
        [
            (
                len(eval_visitors),
                hits / len(eval_visitors),
                baseline_hits / len(eval_visitors),
            )
        ],
    )


def test_top_candidates_match_brute_force_ranking_of_full_catalogue(spark):
    rng = random.Random(9)
    category_by_sku = {
        f"P{i:02}": rng.choice(["a", "a", "b", "c", None]) for i in range(80)
    }
    seen_skus = {
        f"u{i}": set(
            rng.choices(list(category_by_sku), range(80, 0, -1), k=sample_size)
        )
        for i, sample_size in enumerate([1, 2, 5, 20] * 10 + [300])
    }
    rows = [
        (visitor, sku, category_by_sku[sku])
        for visitor, skus in seen_skus.items()
        for sku in skus
    ]
    visitor_counts = Counter(row[1] for row in rows)
    category_counts = Counter(row[2] for row in rows)

    def score(visitor, sku):
        seen_in_category = sum(
            category_by_sku[seen_sku] == category_by_sku[sku]
            for seen_sku in seen_skus[visitor]
        )
        affinity = seen_in_category / category_counts[
            category_by_sku[sku]
        ] + recommendations.DEFAULT_PRIOR_WEIGHT / len(rows)
        return visitor_counts[sku] * affinity

    def get_expected_top_k(visitor):
        ranked = sorted(
            (-score(visitor, sku), sku)
            for sku in set(visitor_counts) - seen_skus[visitor]
        )
        return [
            (visitor, rank, sku, -neg_score)
            for rank, (neg_score, sku) in enumerate(ranked[:10], 1)
        ]

    history_df = staged(
        create_small_dataframe(
            spark, rows, "user_pseudo_id string, sku string, category string"
        )
    )
    top_k_df = recommendations.select_top_candidates(
        recommendations.candidates(history_df), "score"
    )
    assert_rows_equal(
        top_k_df, [row for visitor in seen_skus for row in get_expected_top_k(visitor)]
    )


def test_prior_weight_is_tuned_only_on_pre_cutoff_data(spark):
    # Synthetic data: two visitors view only a niche category that has none of the popular products.
    def make_item_view(user: str, day: int, sku: str) -> dict:
        return make_event(
            "view_item",
            day * DAY,
            user=user,
            items=[{"item_id": sku, "item_category": sku[0]}],
        )

    history = [
        make_item_view(f"u{n}", 0, f"B{sku}") for n in range(30) for sku in range(10)
    ]
    history += [make_item_view("collector", 0, f"N{sku}") for sku in range(6)] + [
        make_item_view("fan", 0, "N0")
    ]
    for day, expected_weight in ((25, 1), (35, recommendations.DEFAULT_PRIOR_WEIGHT)):
        events = to_dataframe(spark, [*history, make_item_view("fan", day, "N1")])
        assert recommendations.tune_prior_weight(events) == expected_weight


def test_small_catalogue_recommends_all_unseen_products(spark, awkward_dir):
    seen_skus = get_products_by_visitor(awkward_dir, "<")
    assert validate_recommendations(
        queries.product_recommendations(spark, awkward_dir), seen_skus
    )


def assert_valid_segments(visitors_pdf: pd.DataFrame) -> None:
    shares = visitors_pdf[list(segments.SHARE_COLUMNS.values())]
    segment_sizes = visitors_pdf.segment.value_counts().sort_index()
    assert list(segment_sizes.index) == list(
        range(min(4, len(shares.drop_duplicates())))
    )
    assert segment_sizes.is_monotonic_decreasing

    centroids = shares.groupby(visitors_pdf.segment).mean().to_numpy()
    distances = np.linalg.norm(shares.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(shares)), visitors_pdf.segment]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.02
    baseline_residuals = shares - shares.groupby(shares.idxmax(axis=1)).transform(
        "mean"
    )
    assert (assigned_distances**2).sum() <= 1.1 * (
        baseline_residuals.to_numpy() ** 2
    ).sum() + 1e-12


def test_visitor_segments(spark, mixed_dir, tmp_path):
    select_clause = "DISTINCT user_pseudo_id, hit_time, disco_action"
    actions_pdf = run_reference_query(
        mixed_dir, "discovery_actions", select_clause
    ).to_pandas()
    expected_shares = pd.crosstab(
        actions_pdf.user_pseudo_id, actions_pdf.disco_action, normalize="index"
    )
    result_df = queries.visitor_segments(spark, mixed_dir, output_dir=tmp_path)
    assert_rows_equal(
        result_df.drop("segment"),
        expected_shares[list(segments.SHARE_COLUMNS)].itertuples(name=None),
    )

    visitors_pdf = pd.DataFrame(collect_dicts(result_df))
    assert_valid_segments(visitors_pdf)
    assert_rows_equal(
        Table(spark, tmp_path / "segment_centres").read(),
        [
            (
                segment_id,
                len(members),
                *members[list(segments.SHARE_COLUMNS.values())].mean(),
            )
            for segment_id, members in visitors_pdf.groupby("segment")
        ],
    )


@pytest.mark.parametrize(
    "searching", [[0.0], [0.0, 0.0, 0.25], [0.0, 0.1, 0.2, 0.3, 0.4, 0.4]]
)
def test_no_empty_segments_when_all_visitors_prefer_same_method(spark, searching):
    schema = ", ".join(f"{name} double" for name in segments.SHARE_COLUMNS.values())
    shares_df = create_small_dataframe(
        spark, [(1 - share, 0.0, 0.0, share) for share in searching], schema
    )
    assigned_df = segments.assign_segments(shares_df, segments.fit_segments(shares_df))
    assert_valid_segments(pd.DataFrame(collect_dicts(assigned_df)))


def test_policy_learns_best_method_per_device(spark, tmp_path):
    # Synthetic data: search converts best on mobile, and promotions convert best on desktop.
    best_event_by_device = {
        "mobile": "view_search_results",
        "desktop": "select_promotion",
    }
    rng, events = random.Random(7), []
    for i in range(400):
        device = rng.choice(list(best_event_by_device))
        for session in range(8):
            visit = {
                "user": f"u{i}",
                "session": session,
                "device": {"category": device},
            }
            first_event_name = rng.choice(list(best_event_by_device.values()))
            time = session * 6 * DAY
            events.append(make_event(first_event_name, time, **visit))
            if rng.random() < (
                0.4 if first_event_name == best_event_by_device[device] else 0.1
            ):
                events.append(make_event("purchase", time + HOUR, "A", **visit))
    events.append(
        make_event("select_promotion", CUTOFF, user="new", device={"category": "tv"})
    )

    data_dir = write_data_dir(tmp_path / "data", web_events=events)
    policy_df = queries.personalization_policy(spark, data_dir, output_dir=tmp_path)
    assert policy_df.dropna().count() == 401
    assert_rows_equal(
        policy_df.where("device != 'tv'").select("device", "featured").distinct(),
        [("mobile", "search"), ("desktop", "clicked_promotion")],
    )
    metrics = Table(spark, tmp_path / "policy_quality").read().first()
    assert (metrics.observed_rate, metrics.policy_rate) == pytest.approx(
        (0.25, 0.4), abs=0.06
    )


def test_dominant_method_is_featured_for_every_visitor(spark, tmp_path):
    # Synthetic experiment: featuring search converts best on every device.
    rng = random.Random(8)
    events = [make_event("scroll", 0, user="idle", session=None)]
    feature_log = []
    for i in range(3000):
        day = i % 50
        method = rng.choice(["search", "landPLP", "navigation"])
        visit = {
            "user": f"u{i}",
            "device": {"category": rng.choice(["mobile", "desktop"])},
        }
        events.append(make_event("page_view", day * DAY, **visit))
        if rng.random() < (0.5 if method == "search" else 0.1):
            events.append(make_event("purchase", day * DAY + HOUR, **visit))
        assignment = {
            "shown_at": BASE_TIME + timedelta(day),
            "method": method,
            "probability": 1 / 3,
        }
        feature_log.append(
            {"decision_id": i, "user_pseudo_id": f"u{i}", "session_id": 1} | assignment
        )

    data_dir = write_data_dir(
        tmp_path / "data", web_events=events, feature_log=feature_log
    )
    policy_df = queries.personalization_policy(spark, data_dir, output_dir=tmp_path)
    assert_rows_equal(
        policy_df.groupBy("featured", "uplift").count(), [("search", 0.0, 3001)]
    )
    metrics = Table(spark, tmp_path / "policy_quality").read().first()
    assert (metrics.constant_method, metrics.policy_rate) == (
        "search",
        metrics.constant_rate,
    )
    assert metrics.constant_rate == pytest.approx(0.5, abs=3 * metrics.constant_error)
    assert metrics.constant_error == pytest.approx(
        math.sqrt(0.25 / (metrics.trials / 3)), rel=0.1
    )


def test_policy_beats_best_constant_method_on_holdout(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    policy_df = queries.personalization_policy(spark, data_dir, output_dir=tmp_path)
    visitors = run_reference_query(
        data_dir, "flat_events", "DISTINCT user_pseudo_id"
    ).drop_null()
    assert_rows_equal(
        policy_df.dropna().select("user_pseudo_id"), collect_sorted_rows(visitors)
    )
    metrics = Table(spark, tmp_path / "policy_quality").read().first()
    assert metrics.policy_rate - metrics.constant_rate > 2 * metrics.gain_error
