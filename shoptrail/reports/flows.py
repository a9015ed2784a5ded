"""Flow, ordered funnel and action sequence reports within visits."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import vocabulary as V
from shoptrail.functions.events import event_name_in
from shoptrail.functions.times import SECOND
from shoptrail.functions.values import funnel_step_in
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import MEDIAN, cumulative_counts, quantile
from shoptrail.operators.sequences import count_patterns, build_timelines
from shoptrail.operators.timeline import after_current_row, with_running
from shoptrail.plans.actions import (
    filter_action_hits,
    filter_known_sessions,
    filter_known_visits,
    product_actions,
    visit_events,
)
from shoptrail.plans.last_touch import forward_fill_last_touch, with_last_touch
from shoptrail.sources.scratch import staged

EXIT = "exit"


def count_flow_transitions(hits: DataFrame) -> DataFrame:
    """Count transitions between (last touch, funnel step) nodes within visits."""
    sort_cols = ["hit_time", "funnel_action"]
    timeline = (
        filter_known_sessions(filter_action_hits(hits))
        .select(*V.VISIT_KEY, *sort_cols, "disco_action")
        .distinct()
    )
    node = F.concat_ws(" ", "disco_action", "funnel_action").alias("from_node")
    visit_nodes = staged(
        forward_fill_last_touch(timeline).select(*V.VISIT_KEY, *sort_cols, node)
    )
    next_node = after_current_row(F.min, F.struct(*sort_cols, "from_node"))
    nodes_with_next = with_running(visit_nodes, V.VISIT_KEY, sort_cols, next=next_node)
    transitions = (
        nodes_with_next.withColumn("to_node", F.coalesce("next.from_node", F.lit(EXIT)))
        .filter("from_node != to_node")
        .groupBy("from_node", "to_node", *V.VISIT_KEY)
        .count()
        .groupBy("from_node", "to_node")
        .agg(F.sum("count").alias("moves"), F.count("*").alias("visits"))
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_node"))
    return transitions.withColumn("share", F.col("moves") / outgoing_total)


def build_view_to_purchase_funnel(hits: DataFrame) -> DataFrame:
    """Count (visit, product) pairs in the ordered view, basket, purchase funnel by last touch."""
    visit_product_key = [*V.VISIT_KEY, "sku"]
    # Per visit and product: one row per basket addition, plus one for all views and purchases.
    step_times = staged(
        product_actions(
            filter_known_sessions(hits), V.PRODUCT_VIEW, V.BASKET, V.PURCHASE
        )
        .groupBy(*visit_product_key, _step_time(V.BASKET).alias("added_at"))
        .agg(
            F.min(_step_time(V.PRODUCT_VIEW)).alias("hit_time"),
            F.max(_step_time(V.PURCHASE)).alias("bought_at"),
        )
    )
    first_views = step_times.dropna(subset="hit_time").drop("added_at")
    additions = step_times.dropna(subset="added_at").select(
        *visit_product_key, "added_at"
    )
    added_after_view = (
        skew_safe_join(
            additions, first_views, visit_product_key, "inner", nulls_match=True
        )
        .filter("added_at >= hit_time")
        .groupBy(*visit_product_key, "hit_time")
        .agg(
            F.lit(True).alias("added"),
            F.expr("bool_or(added_at <= bought_at) AS bought"),
        )
    )
    stages = ("viewed", "added", "bought")
    stage_counts = (
        first_views.withColumn("viewed", F.lit(True))
        .unionByName(added_after_view, allowMissingColumns=True)
        .groupBy(*V.VISIT_KEY, "hit_time")
        .agg(*(F.count_if(stage).alias(stage) for stage in stages))
    )
    return (
        with_last_touch(stage_counts, hits)
        .groupBy("disco_action")
        .agg(*(F.sum(stage).alias(stage) for stage in stages))
        .withColumn("conversion_rate", F.col("bought") / F.col("viewed"))
    )


def build_checkout_funnel(events: DataFrame) -> DataFrame:
    """Count visits at each step of the ordered basket, checkout, purchase funnel.

    Visits are grouped by the device `category` of their first basket addition, with ties broken
    by the smallest category.
    """
    event_time = F.col("event_timestamp")
    addition = F.struct(event_time.alias("time"), "device.category")
    # Per visit: one row per checkout, plus one for all basket additions and purchases.
    step_times = staged(
        visit_events(
            events.filter(event_name_in("add_to_cart", "begin_checkout", "purchase"))
        )
        .groupBy(
            *V.VISIT_KEY,
            F.when(event_name_in("begin_checkout"), event_time).alias("began_at"),
        )
        .agg(
            F.min(F.when(event_name_in("add_to_cart"), addition)).alias("added"),
            F.max(F.when(event_name_in("purchase"), event_time)).alias("bought_at"),
        )
    )
    baskets = step_times.dropna(subset="added").select(
        *V.VISIT_KEY, "added.*", "bought_at"
    )
    checkouts = step_times.dropna(subset="began_at").select(*V.VISIT_KEY, "began_at")
    checkout_visits = (
        skew_safe_join(checkouts, baskets, V.VISIT_KEY, "inner")
        .filter("began_at >= time")
        .groupBy(*V.VISIT_KEY, "category")
        .agg(F.count_if(F.col("began_at") <= F.col("bought_at")).alias("completed"))
    )
    return (
        baskets.unionByName(checkout_visits, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            F.count("time").alias("basket_visits"),
            F.count("completed").alias("checkout_visits"),
            F.count_if(F.col("completed") > 0).alias("purchase_visits"),
        )
        .withColumn(
            "completion_rate", F.try_divide("purchase_visits", "checkout_visits")
        )
    )


def compute_time_to_purchase(hits: DataFrame) -> DataFrame:
    """Compute exact time-to-purchase statistics by last touch.

    Time to purchase is measured from a visit's first action to its first purchase.
    """
    visits = (
        filter_known_sessions(filter_action_hits(hits))
        .groupBy(*V.VISIT_KEY)
        .agg(
            F.min("hit_time").alias("began"),
            F.min(_step_time(V.PURCHASE)).alias("hit_time"),
        )
        .dropna(subset="hit_time")
    )
    delay = F.unix_micros("hit_time") - F.unix_micros("began")
    delays = with_last_touch(visits, hits).select("disco_action", delay.alias("delay"))
    metrics = {
        "mean_seconds": F.sum(F.col("delay").cast("double") * F.col("count"))
        / F.sum("count"),
        "p50_seconds": quantile("delay", MEDIAN),
        "p90_seconds": quantile("delay", Fraction(9, 10)),
        "max_seconds": F.max("delay"),
    }
    return (
        cumulative_counts(delays, ["disco_action"], "delay")
        .groupBy("disco_action")
        .agg(
            F.sum("count").alias("visits"),
            *((micros / SECOND).alias(name) for name, micros in metrics.items()),
        )
    )


def find_frequent_action_sequences(
    hits: DataFrame, min_support: Fraction = Fraction(2, 100), max_length: int = 5
) -> DataFrame:
    """Find sequences of two or more actions that occur in at least `min_support` of visits."""
    symbols = [*V.DISCOVERY_METHODS, *V.STEP_COLUMNS]
    actions = filter_known_visits(filter_action_hits(hits)).select(
        *V.VISIT_KEY,
        F.unix_micros("hit_time").alias("time"),
        F.coalesce("disco_action", "funnel_action").alias("symbol"),
    )
    timelines = staged(build_timelines(actions, V.VISIT_KEY, symbols, max_length))
    total_visits = timelines.agg(F.sum("count")).scalar()
    is_frequent = (
        F.col("count") * min_support.denominator >= total_visits * min_support.numerator
    )
    return (
        count_patterns(timelines, symbols, max_length)
        .filter((F.size("pattern") > 1) & is_frequent)
        .select(
            F.array_join("pattern", " > ").alias("pattern"),
            F.size("pattern").alias("length"),
            F.col("count").alias("visits"),
            (F.col("count") / total_visits).alias("support"),
        )
    )


def _step_time(step: str) -> Column:
    return F.when(funnel_step_in(step), F.col("hit_time"))
