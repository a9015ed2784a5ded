"""Test that estimates stay within their stated error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoptrail.estimates import audiences, items, queries
from shoptrail.sources.export import read_events
from shoptrail.vocabulary import CLICK, LISTING_LANDING, SEARCH
from tests.results import run_reference_query, collect_dicts, collect_sorted_rows


def assert_near(estimate: int, exact: int, scale: int | None = None) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_rolling_reach(spark, mixed_dir):
    select = "DISTINCT hit_time::DATE, funnel_action, user_pseudo_id"
    activity = collect_sorted_rows(
        run_reference_query(
            mixed_dir, "funnel_actions", select, "WHERE user_pseudo_id IS NOT NULL"
        )
    )
    actual = collect_sorted_rows(queries.approx_rolling_reach(spark, mixed_dir))
    assert sorted(row[:2] for row in actual) == sorted({row[:2] for row in activity})
    for day, step, *estimates in actual:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            users = {
                user
                for date, action, user in activity
                if action == step and 0 <= (day - date).days < window_days
            }
            assert_near(estimate, len(users))


def assert_overlaps(result, users_by_method: dict[str, set]) -> None:
    actual = collect_sorted_rows(result)
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(users_by_method), 2)
    )
    for method_a, method_b, *estimates in actual:
        a = users_by_method[method_a]
        b = users_by_method[method_b]
        for estimate, members in zip(estimates, (a, b, a & b, a | b), strict=True):
            assert_near(estimate, len(members), scale=len(a | b))


def test_discovery_overlap(spark, mixed_dir):
    users_by_method = defaultdict(set)
    for action in run_reference_query(mixed_dir, "discovery_actions").to_pylist():
        users_by_method[action["disco_action"]] |= {action["user_pseudo_id"]} - {None}
    assert_overlaps(queries.approx_discovery_overlap(spark, mixed_dir), users_by_method)


def test_overlap_when_audiences_far_exceed_sketch_size(spark):
    def make_hits(method, visitor_ids):
        return spark.range(visitor_ids.start, visitor_ids.stop).selectExpr(
            "string(id) AS user_pseudo_id",
            "id AS session_id",
            "timestamp_micros(id) AS hit_time",
            "'session_start' AS event_name",
            f"'{method}' AS disco_action",
        )

    landing_ids = range(300_000)
    search_ids = range(200_000, 400_000)
    assert_overlaps(
        audiences.estimate_audience_overlap(
            make_hits(LISTING_LANDING, landing_ids).union(make_hits(SEARCH, search_ids))
        ),
        {LISTING_LANDING: set(landing_ids), SEARCH: set(search_ids)},
    )


def test_price_quantiles(spark, mixed_dir):
    exact = run_reference_query(
        mixed_dir,
        "item_entries",
        "event_name, entry.item_category, count(*), list(entry.price ORDER BY entry.price)",
        f"WHERE isfinite(entry.price) AND event_name IN {items.PRICED_EVENTS} GROUP BY ALL",
    )
    prices_by_group = {row[:3]: row[3] for row in collect_sorted_rows(exact)}
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(queries.approx_price_quantiles(spark, mixed_dir))
    }
    assert actual.keys() == prices_by_group.keys()
    for group, prices in prices_by_group.items():
        margin = 0.005 * len(prices) + 1
        for quantile, price in zip((0.1, 0.5, 0.9, 0.99), actual[group], strict=True):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - margin <= quantile * len(prices) <= max_rank + margin
            )


def assert_heavy_hitters(result, exact_counts: Counter) -> None:
    step_totals = Counter(step for step, _ in exact_counts.elements())
    actual = {
        (step, sku): (estimate, total)
        for step, sku, estimate, total in collect_sorted_rows(result)
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * step_totals[key[0]]
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        assert total == step_totals[key[0]]
        assert (
            exact_counts[key] >= 0.004 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_dominant_skus(spark, mixed_dir):
    exact_counts = Counter(
        collect_sorted_rows(
            run_reference_query(mixed_dir, "product_actions", "funnel_action, sku")
        )
    )
    assert_heavy_hitters(queries.approx_dominant_skus(spark, mixed_dir), exact_counts)


def test_dominant_skus_when_cardinality_far_exceeds_sketch_size(spark):
    hits = spark.range(300_000).selectExpr(
        "'u1' AS user_pseudo_id",
        "id AS session_id",
        "timestamp_micros(id) AS hit_time",
        "'select_item' AS event_name",
        f"'{CLICK}' AS funnel_action",
        "array(string(floor(exp(pmod(xxhash64(id), 1000000) / 60000)))) AS skus",
    )
    exact_counts = Counter(
        collect_sorted_rows(hits.selectExpr("funnel_action", "skus[0]"))
    )
    assert len(exact_counts) > 50_000
    assert_heavy_hitters(items.find_frequent_products(hits), exact_counts)


def test_sample_keeps_all_events_of_sampled_visitors(spark, mixed_dir, tmp_path):
    select = "user_pseudo_id, count(*), count(*) FILTER (event_name = 'purchase')"
    clauses = "WHERE user_pseudo_id IS NOT NULL GROUP BY 1"
    all_visitors = set(
        collect_sorted_rows(
            run_reference_query(mixed_dir, "flat_events", select, clauses)
        )
    )
    sampled_visitors = set(
        collect_sorted_rows(queries.visitor_sample(spark, mixed_dir, tmp_path))
    )
    assert set() < sampled_visitors < all_visitors
    sampled_events = read_events(spark, f"{tmp_path}/sampled_events")
    assert sampled_events.count() == sum(
        event_count for _, event_count, _ in sampled_visitors
    )


def test_samples_match_rate_are_nested_and_depend_on_seed(spark):
    events = spark.range(40_000).select(
        F.col("id").cast("string").alias("user_pseudo_id")
    )

    def sample_ids(rate, seed=0):
        sample = audiences.sample_visitors(events, rate, seed)
        return {row["user_pseudo_id"] for row in collect_dicts(sample)}

    assert abs(len(sample_ids(0.1)) - 4000) <= 1.5 * math.sqrt(40_000) + 1
    assert (
        sample_ids(0) < sample_ids(0.05) < sample_ids(0.1)
        and len(sample_ids(1)) == 40_000
    )
    assert 300 < len(sample_ids(0.1) & sample_ids(0.1, seed=1)) < 500
    with pytest.raises(ValueError):
        sample_ids(1.5)
