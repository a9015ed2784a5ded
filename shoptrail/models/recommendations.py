"""Product recommendations based on each visitor's category affinity and product popularity.

A visitor is modelled as picking a category, then a product by its popularity in that category.
Affinity is the category distribution of their history, smoothed towards the global distribution.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import vocabulary as V
from shoptrail.functions.events import select_item_fields, event_name_in
from shoptrail.functions.times import day_start_micros
from shoptrail.functions.values import max_columns, is_valid_id
from shoptrail.operators.joins import explode_range, skew_safe_join
from shoptrail.operators.ranking import top_k, with_global_row_number
from shoptrail.plans.actions import filter_known_visitors, filter_reporting_period
from shoptrail.settings import DEFAULTS, Settings
from shoptrail.sources.scratch import staged

NUM_RECOMMENDATIONS = 10

# Smoothing pseudo-count: the global category distribution counts as this many products per visitor.
DEFAULT_PRIOR_WEIGHT = 3

# Weights evaluated on the validation period just before the cutoff. Ties go to the first listed.
PRIOR_WEIGHT_GRID = (DEFAULT_PRIOR_WEIGHT, 1, 10, 30, 100)
VALIDATION_PERIOD = timedelta(days=21)

_USER_ITEM_KEYS = ["user_pseudo_id", "sku"]


def build_interactions(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per visitor and product they clicked, viewed, saved or bought.

    `is_training` marks pairs first seen before the cutoff, and only these have a `category`. The
    remaining products were still unseen by the visitor at the cutoff.
    """
    interaction_event_names = (
        name for name, step in V.EVENT_TO_STEP.items() if step != V.IMPRESSION
    )
    is_before_cutoff = F.col("event_timestamp") < day_start_micros(settings.cutoff)
    return (
        filter_known_visitors(filter_reporting_period(events, settings))
        .filter(event_name_in(*interaction_event_names))
        .select(
            "*",
            F.inline(select_item_fields("item_id", "item_category")).alias(
                "sku", "category"
            ),
        )
        .filter(is_valid_id("sku"))
        .groupBy(*_USER_ITEM_KEYS)
        .agg(
            F.bool_or(is_before_cutoff).alias("is_training"),
            F.max(F.when(is_before_cutoff, F.col("category"))).alias("category"),
        )
    )


def tune_prior_weight(events: DataFrame, settings: Settings = DEFAULTS) -> int:
    """Return the prior weight with the best hit rate in the validation period before the cutoff."""
    pre_cutoff_events = events.filter(
        F.col("event_timestamp") < day_start_micros(settings.cutoff)
    )
    interactions = staged(
        build_interactions(
            pre_cutoff_events,
            replace(settings, cutoff=settings.cutoff - VALIDATION_PERIOD),
        )
    )
    train_df = interactions.filter("is_training")
    validation_df = interactions.filter("NOT is_training")
    validation_users = validation_df.select("user_pseudo_id").distinct()
    candidates_df = skew_safe_join(
        candidates(train_df, prior=0),
        validation_users,
        _USER_ITEM_KEYS[:1],
        "left_semi",
    )
    prior_score = (
        F.col("prior") * F.col("popularity") / train_df.agg(F.count("*")).scalar()
    )
    recs = top_k(
        candidates_df.withColumn("prior", F.explode(F.lit(list(PRIOR_WEIGHT_GRID)))),
        ["prior", "user_pseudo_id"],
        [(F.col("score") + prior_score).desc(), "sku"],
        NUM_RECOMMENDATIONS,
    )
    hits_by_prior = recs.join(validation_df, _USER_ITEM_KEYS, "left_semi").groupBy(
        "prior"
    )
    hit_counts = dict(hits_by_prior.agg(F.count_distinct("user_pseudo_id")).collect())
    return max(PRIOR_WEIGHT_GRID, key=lambda prior: hit_counts.get(prior, 0))


def candidates(interactions: DataFrame, prior: int = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """Generate each visitor's best unseen products, with `popularity` and `score`.

    Expects the staged output of `build_interactions`. Within a category, scores are proportional to
    popularity, so a recommended product must be near the top of either the global ranking or the
    ranking of a category in the visitor's history. Scanning each ranking down to ten unseen
    products gives the exact top ten over the catalogue without cross joining visitors and products.
    """
    rankings = _rank_by_popularity(interactions)
    ranking_stats = rankings.groupBy("chart").agg(
        F.min("position").alias("top"),
        F.max("position").alias("bottom"),
        F.sum("popularity").alias("chart_popularity"),
    )
    user_counts = (
        skew_safe_join(interactions, rankings, ["sku"], "inner")
        .groupBy("user_pseudo_id", "chart")
        .count()
    )
    max_position = F.least(
        F.col("top") + F.col("count") + (NUM_RECOMMENDATIONS - 1), "bottom"
    )
    positions = explode_range(
        skew_safe_join(user_counts, ranking_stats, ["chart"], nulls_match=True),
        F.col("top"),
        max_position,
        "position",
    )

    user_affinity = F.when(F.isnull("chart"), 0).otherwise(
        F.col("count") / F.col("chart_popularity")
    )
    prior_affinity = prior / interactions.agg(F.count("*")).scalar()
    score = F.col("popularity") * (user_affinity + prior_affinity)
    scored_df = skew_safe_join(
        positions, rankings.drop("chart"), ["position"], "inner"
    ).select(*_USER_ITEM_KEYS, "popularity", score.alias("score"))
    return (
        scored_df.unionByName(
            interactions.select(*_USER_ITEM_KEYS), allowMissingColumns=True
        )
        .groupBy(*_USER_ITEM_KEYS)
        .agg(
            *max_columns("popularity", "score"),
            F.bool_or(F.isnull("score")).alias("is_known")
        )
        .filter("NOT is_known")
        .drop("is_known")
    )


def select_top_candidates(candidates_df: DataFrame, score_col: str) -> DataFrame:
    """Return each visitor's top `candidates`, ranked by `score_col` (score or popularity)."""
    recs = top_k(
        candidates_df,
        ["user_pseudo_id"],
        [F.desc(score_col), "sku"],
        NUM_RECOMMENDATIONS,
    )
    return recs.select("user_pseudo_id", "position", "sku", score_col)


def compute_hit_rates(
    recs: DataFrame, candidates_df: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Return one row of holdout hit rates for the recommendations and a popularity baseline."""
    train_df = interactions.filter("is_training")
    holdout_df = interactions.filter("NOT is_training")
    test_df = skew_safe_join(
        holdout_df,
        train_df.select("user_pseudo_id").distinct(),
        _USER_ITEM_KEYS[:1],
        "left_semi",
    )
    holdout_users = holdout_df.select("user_pseudo_id").distinct()
    baseline = select_top_candidates(
        skew_safe_join(candidates_df, holdout_users, _USER_ITEM_KEYS[:1], "left_semi"),
        "popularity",
    )
    user_hits = (
        test_df.join(recs.drop("position"), _USER_ITEM_KEYS, "left")
        .join(baseline.drop("position"), _USER_ITEM_KEYS, "left")
        .groupBy("user_pseudo_id")
        .agg(*max_columns("score", "popularity"))
    )
    return user_hits.agg(
        F.count("*").alias("testable_users"),
        F.try_divide(F.count("score"), F.count("*")).alias("hit_rate"),
        F.try_divide(F.count("popularity"), F.count("*")).alias("popular_hit_rate"),
    )


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    """Rank products by popularity, both within their category and globally.

    `chart` holds the category, or null for the global ranking. `position` is numbered consecutively
    across all rankings.
    """
    category = F.coalesce(F.mode("category", deterministic=True), F.lit(""))
    products = interactions.groupBy("sku").agg(
        F.count("*").alias("popularity"), F.array(category, F.lit(None)).alias("chart")
    )
    ranking_entries = products.withColumn("chart", F.explode("chart"))
    return staged(
        with_global_row_number(ranking_entries, ["chart", F.desc("popularity"), "sku"])
    )
