"""Measure event arrival lag and the changes introduced by re-exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import events as E
from shoptrail.functions.values import sum_columns
from shoptrail.jobs.shards import newer_exports
from shoptrail.quality.collection import EVENT_IDENTITY


def compute_arrival_lags(events: DataFrame) -> DataFrame:
    """Count events by event date and the number of days until they landed in a daily shard.

    `share_arrived` is the cumulative fraction of the day's events, which shows how long a report
    should wait for late-arriving data. Rows whose shard or event date is not a valid date are
    dropped.
    """
    event_date, shard_date = (
        F.try_to_date(name, "yyyyMMdd") for name in ("event_date", "shard")
    )
    matches_date_format = F.concat_ws(" ", "event_date", "shard").rlike(
        r"\A[0-9]{8} [0-9]{8}\z"
    )
    lags = (
        events.groupBy("event_date", "shard")
        .agg(F.count("*").alias("events"))
        .select(
            F.when(matches_date_format, event_date).alias("day"),
            F.when(matches_date_format, F.datediff(shard_date, event_date)).alias(
                "days_late"
            ),
            "events",
        )
        .dropna(subset="days_late")
    )
    # Each window partition has only one row per shard.
    day_window = Window.partitionBy("day")
    cumulative_events = F.sum("events").over(day_window.orderBy("days_late"))
    return lags.withColumn(
        "share_arrived", cumulative_events / F.sum("events").over(day_window)
    )


def diff_restated_exports(events: DataFrame, restated: DataFrame) -> DataFrame:
    """Compare each re-exported shard's row count and revenue before and after its latest export.

    Exports share no primary key, so rows are matched one-to-one by content, including duplicates.
    Unmatched new rows count as `added` and unmatched old rows as `dropped`.
    """
    export_times, latest_exports = newer_exports(restated, held={})
    is_new = F.col("exported_at").isNotNull()
    revenue = F.when(E.event_name_in("purchase"), F.col(E.REVENUE_COLUMN))
    matched = (
        events.filter(F.col("shard").isin(list(export_times)))
        .unionByName(latest_exports, allowMissingColumns=True)
        .groupBy("shard", *EVENT_IDENTITY)
        .agg(
            F.count_if(~is_new).alias("events_before"),
            F.count_if(is_new).alias("events_after"),
            F.sum(F.when(~is_new, revenue)).alias("revenue_before"),
            F.sum(F.when(is_new, revenue)).alias("revenue_after"),
        )
    )
    count_delta = F.col("events_after") - F.col("events_before")
    return matched.groupBy("shard").agg(
        *sum_columns("events_before", "events_after"),
        F.sum(F.greatest(count_delta, F.lit(0))).alias("added"),
        F.sum(F.greatest(-count_delta, F.lit(0))).alias("dropped"),
        *sum_columns("revenue_before", "revenue_after"),
    )
