"""Order attribution reports under different attribution models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, floor_to
from shoptrail.functions.values import max_columns, sum_columns, total
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.timeline import by_time, up_to_current_row, with_running
from shoptrail.plans.actions import (
    get_discovery_actions,
    get_funnel_events,
    filter_known_visitors,
    materialize_action_hits,
)
from shoptrail.plans.attribution import label_funnel_events
from shoptrail.plans.last_touch import with_last_touch
from shoptrail.sources.scratch import staged
from shoptrail.vocabulary import DISCOVERY_METHODS, NAVIGATION, VISIT_KEY

LOOKBACK = 30 * DAY
HALF_LIFE = 7 * DAY


def compare_attribution_rules(hits: DataFrame) -> DataFrame:
    """Count journey actions by funnel step, exact-timestamp label and last-touch label."""
    exact_label_cols = ["funnel_action", "exact_label"]
    actions = materialize_action_hits(hits)
    actions_by_time = staged(
        label_funnel_events(get_funnel_events(actions), get_discovery_actions(actions))
        .withColumnRenamed("disco_action", "exact_label")
        .groupBy(*VISIT_KEY, "hit_time", *exact_label_cols)
        .agg(F.sum(F.size("skus")).alias("actions"))
    )
    label_counts = (
        with_last_touch(actions_by_time, actions)
        .groupBy(*exact_label_cols, F.col("disco_action").alias("last_touch_label"))
        .agg(*sum_columns("actions"), F.count_distinct("session_id").alias("sessions"))
    )
    return label_counts.withColumn(
        "share",
        F.col("actions") / F.sum("actions").over(Window.partitionBy(*exact_label_cols)),
    )


def aggregate_revenue_by_last_touch(orders: DataFrame, hits: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, average order value and revenue per unit by last touch."""
    has_revenue_and_units = F.isnotnull("revenue") & F.isnotnull("units")
    metrics = {
        "orders": F.count("*"),
        "revenue": F.sum("revenue"),
        "units": F.sum("units"),
        "priced_orders": F.count("revenue"),
        "paired_revenue": F.sum(F.when(has_revenue_and_units, F.col("revenue"))),
        "paired_units": F.sum(F.when(has_revenue_and_units, F.col("units"))),
    }
    orders_by_time = orders.groupBy(
        *VISIT_KEY, F.col("order_time").alias("hit_time")
    ).agg(*(metric.alias(name) for name, metric in metrics.items()))
    grouped_by_method = with_last_touch(orders_by_time, hits).groupBy("disco_action")
    return grouped_by_method.agg(*sum_columns(*metrics)).select(
        "disco_action",
        "orders",
        "revenue",
        "units",
        F.try_divide("revenue", "priced_orders").alias("average_order_value"),
        F.try_divide("paired_revenue", "paired_units").alias("revenue_per_unit"),
    )


def compute_multi_touch_attribution(orders: DataFrame, hits: DataFrame) -> DataFrame:
    """Attribute orders and revenue to discovery methods under four attribution models."""
    orders_by_time = orders.groupBy(
        "user_pseudo_id", F.unix_micros("order_time").alias("time")
    ).agg(F.count("*").alias("orders"), total("revenue").alias("revenue"))
    # Each order has one row per discovery method. With no touches, all are credited to navigation.
    touch_stats = _aggregate_lookback_touches(
        orders_by_time, _get_distinct_touches(hits), ["user_pseudo_id"]
    )
    order_window = Window.partitionBy("user_pseudo_id", "time")
    total_touches = F.sum("touches").over(order_window)
    has_touches = F.col("touches") > 0
    first_touch_key = F.when(has_touches, F.struct("first_touch", "disco_action"))
    last_touch_key = F.when(has_touches, F.struct("last_touch", "disco_action"))
    models = {
        "first": (first_touch_key == F.min(first_touch_key).over(order_window)).cast(
            "double"
        ),
        "last": (last_touch_key == F.max(last_touch_key).over(order_window)).cast(
            "double"
        ),
        "linear": F.col("touches") / total_touches,
        "time_decay": F.col("weight") / F.sum("weight").over(order_window),
    }
    is_unattributed = total_touches.isNull()
    credits = touch_stats.select(
        F.when(is_unattributed, NAVIGATION)
        .otherwise(F.col("disco_action"))
        .alias("disco_action"),
        "orders",
        "revenue",
        *(
            F.when(is_unattributed, 1 / len(DISCOVERY_METHODS))
            .otherwise(credit)
            .alias(model)
            for model, credit in models.items()
        ),
    )
    return (
        credits.unpivot(
            ["disco_action", "orders", "revenue"], list(models), "model", "credit"
        )
        .filter("credit > 0")
        .groupBy("model", "disco_action")
        .agg(
            *(
                F.sum(F.col("credit") * F.col(name)).alias(name)
                for name in ("orders", "revenue")
            )
        )
    )


def compute_person_attribution(
    orders: DataFrame, hits: DataFrame, persons: DataFrame
) -> DataFrame:
    """Attribute each order using touches from all of the buyer's browsers.

    Returns one row per order and contributing discovery method. Touches are counted both per
    person (null `browser`) and per browser.
    """
    persons = staged(persons.select("user_pseudo_id", "person_id"))
    orders = staged(skew_safe_join(orders, persons, ["user_pseudo_id"]))
    orders = orders.withColumn("time", F.unix_micros("order_time"))
    keys = ["person_id", "browser"]
    browser = F.explode(F.array("user_pseudo_id", F.lit(None)))
    touches = skew_safe_join(
        _get_distinct_touches(hits), persons, ["user_pseudo_id"]
    ).withColumn("browser", browser)
    order_times = (
        filter_known_visitors(orders)
        .withColumn("browser", browser)
        .select(*keys, "time")
    )
    touches = touches.groupBy(*keys, "time", "disco_action").agg(*sum_columns("copies"))
    touch_stats = staged(
        _aggregate_lookback_touches(order_times.distinct(), touches, keys).filter(
            "touches > 0"
        )
    )

    order_window = Window.partitionBy("person_id", "time")
    first_touch_key, last_touch_key = (
        F.struct(name, "disco_action") for name in ("first_touch", "last_touch")
    )
    person_credits = touch_stats.filter("browser IS NULL").withColumns(
        {
            "credit": F.col("touches") / F.sum("touches").over(order_window),
            "first_touch": first_touch_key == F.min(first_touch_key).over(order_window),
            "last_touch": last_touch_key == F.max(last_touch_key).over(order_window),
        }
    )
    browser_touches = touch_stats.selectExpr(
        "browser AS user_pseudo_id", "time", "disco_action", "touches AS own"
    )
    attributed = skew_safe_join(orders, person_credits, ["person_id", "time"])
    attributed = skew_safe_join(
        attributed, browser_touches, ["user_pseudo_id", "time", "disco_action"]
    )
    defaults = {
        "disco_action": NAVIGATION,
        "credit": 1.0,
        "first_touch": True,
        "last_touch": True,
    }
    return attributed.fillna(defaults | {"touches": 0, "own": 0}).selectExpr(
        "transaction_id",
        "user_pseudo_id",
        "order_time",
        "person_id",
        "disco_action",
        "touches",
        "touches - own AS other_browser_touches",
        "credit",
        "credit * revenue AS revenue",
        "first_touch",
        "last_touch",
    )


def _get_distinct_touches(hits: DataFrame) -> DataFrame:
    """Return the distinct discovery actions of known visitors."""
    return (
        filter_known_visitors(get_discovery_actions(hits))
        .select(
            "user_pseudo_id", F.unix_micros("hit_time").alias("time"), "disco_action"
        )
        .distinct()
        .withColumn("copies", F.lit(1))
    )


def _within_reach(
    touches: DataFrame, order_times: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep touches from `LOOKBACK` before each key's first order through its last order."""
    time_bounds = order_times.groupBy(*keys).agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    is_in_range = F.col("time").between(F.col("first") - LOOKBACK, F.col("last"))
    buyer_touches = skew_safe_join(
        touches, time_bounds, keys, "inner", nulls_match=True
    )
    return buyer_touches.filter(is_in_range).drop("first", "last")


def _aggregate_lookback_touches(
    order_times: DataFrame, touches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate touches in the lookback window per order timestamp and discovery method.

    Returns the touch count, time-decay weight, and first and last touch times.

    To avoid a range join between orders and touches, time is split into blocks of length
    `LOOKBACK`. Each lookback window then covers the start of one block and the end of the previous
    one. Emitting each touch twice, in ascending order for its own block and in descending order
    for the next, lets both parts be computed as running aggregates.
    """
    block_start = floor_to(F.col("time"), LOOKBACK)
    offset = F.col("time") - block_start
    # Compute weights relative to the start of the order's block to keep them in a small range.
    age = F.when(F.col("backwards"), LOOKBACK - offset).otherwise(-offset)
    order_methods = order_times.withColumn(
        "disco_action", F.explode(F.lit(list(DISCOVERY_METHODS)))
    )
    is_touch = F.isnotnull("copies")
    timeline = (
        order_methods.unionByName(
            _within_reach(touches, order_times, keys), allowMissingColumns=True
        )
        .withColumn("backwards", F.explode(F.lit([False, True])))
        .withColumns(
            {
                "block": block_start
                + F.when(is_touch & F.col("backwards"), LOOKBACK).otherwise(0),
                "place": F.when(F.col("backwards"), -offset).otherwise(offset),
            }
        )
    )
    partition_cols = [*keys, "disco_action", "block", "backwards"]
    # Repartition by time slice: tasks were sized before the order rows were exploded eightfold.
    running_stats = with_running(
        timeline.repartition(*partition_cols, by_time(F.col("place"))),
        partition_cols,
        ["place"],
        touches=up_to_current_row(F.sum, F.col("copies")),
        weight=up_to_current_row(F.sum, F.col("copies") * F.pow(0.5, age / HALF_LIFE)),
        first_touch=up_to_current_row(F.min, F.when(is_touch, F.col("time"))),
        last_touch=up_to_current_row(F.max, F.when(is_touch, F.col("time"))),
    )
    return (
        running_stats.filter(~is_touch)
        .groupBy(*keys, "time", "disco_action")
        .agg(
            *max_columns(*order_times.drop(*keys, "time").columns, "last_touch"),
            *sum_columns("touches", "weight"),
            F.min("first_touch").alias("first_touch"),
        )
    )
