"""Distinct visitor and session counts from mergeable sketches, and deterministic visitor sampling.

Each task aggregates its rows into one fixed-size sketch per group, so ids are never shuffled.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import utc_day
from shoptrail.plans.actions import (
    get_discovery_actions,
    get_funnel_events,
    filter_known_visitors,
)
from shoptrail.vocabulary import DISCOVERY_METHODS

# 2 ** 14 buckets per sketch give a standard error of 0.8%, so a 5% error is six standard errors.
SKETCH_LG_K = 14

REACH_WINDOW_DAYS = (1, 7, 28)


def estimate_funnel_audiences(journey: DataFrame) -> DataFrame:
    """Count actions and estimate sessions and visitors per discovery method, step and device."""
    return journey.groupBy("disco_action", "funnel_action", "category").agg(
        F.count("*").alias("actions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", SKETCH_LG_K)).alias(
            "sessions"
        ),
        F.hll_sketch_estimate(F.hll_sketch_agg(_visitor_hash(), SKETCH_LG_K)).alias(
            "users"
        ),
    )


def build_daily_sketches(hits: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of visitors per UTC day and funnel step."""
    return (
        filter_known_visitors(get_funnel_events(hits))
        .groupBy(utc_day("hit_time").alias("day"), "funnel_action")
        .agg(F.hll_sketch_agg(_visitor_hash(), SKETCH_LG_K).alias("sketch"))
    )


def estimate_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate visitors over each day's trailing windows from `build_daily_sketches` output."""
    age = F.col("age")
    reach_columns = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < window_days, F.col("sketch")))
        ).alias(f"users_{window_days}d")
        for window_days in REACH_WINDOW_DAYS
    )
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(REACH_WINDOW_DAYS) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("day"), "funnel_action")
        .agg(*reach_columns, F.min(age).alias("age"))
        .filter(age == 0)
        .drop("age")
    )


def estimate_audience_overlap(hits: DataFrame) -> DataFrame:
    """Estimate audience sizes, intersection and union for each pair of discovery methods."""
    audiences = (
        filter_known_visitors(get_discovery_actions(hits))
        .groupBy("disco_action")
        .agg(F.theta_sketch_agg(_visitor_hash(), SKETCH_LG_K).alias("sketch"))
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("disco_action", "sketch"))
            ).alias("of")
        )
    )
    pairs = (
        F.struct(F.lit(a).alias("label_a"), F.lit(b).alias("label_b"))
        for a, b in combinations(sorted(DISCOVERY_METHODS), 2)
    )
    a = F.try_element_at("of", "label_a")
    b = F.try_element_at("of", "label_b")
    return (
        audiences.select("of", F.inline(F.array(*pairs)))
        .filter(a.isNotNull() & b.isNotNull())
        .select(
            "label_a",
            "label_b",
            F.theta_sketch_estimate(a).alias("users_a"),
            F.theta_sketch_estimate(b).alias("users_b"),
            F.theta_sketch_estimate(F.theta_intersection(a, b)).alias("users_both"),
            F.theta_sketch_estimate(F.theta_union(a, b, SKETCH_LG_K)).alias(
                "users_either"
            ),
        )
    )


def sample_visitors(events: DataFrame, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a sampled fraction of visitors.

    A visitor's hash bucket depends only on the id and seed, so the sample is reproducible on other
    shards and a lower rate yields a subset.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the rate must lie between 0 and 1, got {rate}")
    num_buckets = 2**53
    bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("long"), "user_pseudo_id"), F.lit(num_buckets)
    )
    return filter_known_visitors(events).filter(bucket < int(rate * num_buckets))


def _visitor_hash() -> Column:
    """Hash non-null visitor ids, because sketches would otherwise ignore an empty-string id."""
    return F.when(F.isnotnull("user_pseudo_id"), F.xxhash64("user_pseudo_id"))
