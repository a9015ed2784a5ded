"""Reports comparing discovery methods, based on a stored or freshly built journey table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import utc_week
from shoptrail.functions.values import funnel_step_in, max_columns, sum_columns
from shoptrail.reports.funnel import conversion_rate, funnel_counts, steps_reached
from shoptrail.vocabulary import PURCHASE

# Session dimensions that the dashboard filters by, in addition to the discovery method.
CUBE_DIMENSIONS = ("category", "region", "source_medium")


def volume(journey: DataFrame, weight: str = "1") -> DataFrame:
    """Count actions, sessions and visitors per discovery method, with action share and rank.

    `weight` is a SQL expression for the number of actions each row represents.
    """
    visit_counts = journey.groupBy("disco_action", "session_id", "user_pseudo_id").agg(
        F.sum(F.expr(weight)).alias("count")
    )
    method_counts = visit_counts.groupBy("disco_action").agg(
        F.sum("count").alias("actions"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
    )
    share = F.col("actions") / F.sum("actions").over(Window.partitionBy())
    return method_counts.withColumns(
        {"action_share": share, "volume_rank": _rank_by("actions")}
    )


def step_sessions(journey: DataFrame) -> DataFrame:
    """Count sessions at each funnel step per discovery method. Steps are counted independently."""
    return funnel_counts(journey, "disco_action").drop("sessions", "actions")


def conversion(journey: DataFrame) -> DataFrame:
    """Compute and rank the view-to-purchase conversion rate of each discovery method."""
    rates = funnel_counts(journey, "disco_action").select(
        "disco_action", "pdp_sessions", "purchase_sessions", conversion_rate()
    )
    return rates.withColumn("conversion_rank", _rank_by("conversion_rate"))


def revenue_per_unit(journey: DataFrame) -> DataFrame:
    """Compute purchase revenue per unit and per purchasing session for each discovery method."""
    totals = (
        journey.filter(funnel_step_in(PURCHASE))
        .groupBy("disco_action")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("items").alias("units"),
            F.count_distinct("session_id").alias("purchase_sessions"),
        )
    )
    return totals.withColumns(
        {
            "revenue_per_unit": F.try_divide("revenue", "units"),
            "revenue_per_session": F.try_divide("revenue", "purchase_sessions"),
        }
    )


def weekly_trend(journey: DataFrame) -> DataFrame:
    """Compute conversion per UTC week and discovery method, with the previous week's rate."""
    weekly = journey.withColumn("week_start", utc_week("hit_time"))
    rates = funnel_counts(weekly, "week_start", "disco_action").select(
        "week_start",
        "disco_action",
        "pdp_sessions",
        "purchase_sessions",
        conversion_rate(),
    )
    week_window = Window.partitionBy("disco_action").orderBy(F.unix_date("week_start"))
    return rates.withColumns(
        {
            "previous_rate": F.max("conversion_rate").over(
                week_window.rangeBetween(-7, -7)
            ),
            "purchase_sessions_to_date": F.sum("purchase_sessions").over(week_window),
        }
    )


def filter_cube(journey: DataFrame) -> DataFrame:
    """Compute exact funnel counts for all 16 combinations of the dashboard's four filters.

    A session has one value per session dimension, so counts are additive across those dimensions.
    Sessions only need deduplicating across discovery methods, which doubles the session rows
    instead of copying every journey row 16 times. `rolled_up` is a bitmask of the filters that a
    row aggregates over.

    In a user-scoped journey, a shared session id counts once per combination of dimension values.
    """
    step_cols = ["pdp_sessions", "atb_sessions", "purchase_sessions"]
    sessions = (
        steps_reached(journey, "disco_action", *CUBE_DIMENSIONS)
        .withColumn("disco_action", F.explode(F.array("disco_action", F.lit(None))))
        .groupBy("disco_action", *CUBE_DIMENSIONS, "session_id")
        .agg(
            *sum_columns("actions"),
            F.lit(1).alias("sessions"),
            *max_columns(*step_cols)
        )
    )
    totals = sum_columns("actions", "sessions", *step_cols)
    base_counts = sessions.groupBy("disco_action", *CUBE_DIMENSIONS).agg(*totals)
    cube = base_counts.cube("disco_action", *CUBE_DIMENSIONS).agg(
        F.grouping_id().alias("rolled_up"), *totals
    )
    all_methods_bit = 1 << len(CUBE_DIMENSIONS)
    rolled_up = F.col("rolled_up") + F.when(
        F.isnull("disco_action"), all_methods_bit
    ).otherwise(0)
    return cube.filter(F.col("rolled_up") < all_methods_bit).select(
        rolled_up.cast("int").alias("rolled_up"), *base_counts.columns
    )


def _rank_by(col_name: str) -> Column:
    """Rank the five discovery methods by `col_name`, descending. Null values get a null rank."""
    return F.when(
        F.isnotnull(col_name),
        F.rank().over(Window.orderBy(F.desc(col_name))).cast("long"),
    )
