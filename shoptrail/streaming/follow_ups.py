"""Conversion and abandonment tracking within an hour of a promotion click or basket addition."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import events as E
from shoptrail.functions.times import HOUR, WEEK, floor_to
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.timeline import (
    from_current_row,
    after_current_row,
    with_running,
)
from shoptrail.plans.actions import filter_known_visitors
from shoptrail.sources.tables import Table
from shoptrail.sources.upserts import KeyedTable
from shoptrail.streaming.job import ITEM_IDS, StreamJob, lacks_batch

FOLLOW_UP_WINDOW = HOUR

_VISITOR_HOUR_KEY = ["user_pseudo_id", "hour"]


class FollowUpTracker(StreamJob):
    """Maintains `signals` (purchases and one trigger event type) and their `outcomes`.

    An outcome depends only on the visitor's next hour of events. However late a signal arrives,
    the job recomputes just two hourly buckets for its visitor: its own and the previous one.
    """

    event_name: str
    outcomes_name: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.signals = Table(spark, f"{folder}/signals", "week", sort_by=["time"])
        self.outcomes = KeyedTable(
            spark, f"{folder}/{self.outcomes_name}", _VISITOR_HOUR_KEY, ["time"]
        )

    @abstractmethod
    def detail(self) -> Column:
        """Return the extra column to store alongside a signal's visitor, time and type."""

    @abstractmethod
    def outcomes_of(self, signals: DataFrame) -> DataFrame:
        """Compute the outcomes of `signals`. Each row must include its visitor and `time`."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        signal = F.struct(
            "user_pseudo_id",
            F.col("event_timestamp").alias("time"),
            E.event_name_in("purchase").alias("is_purchase"),
            self.detail(),
            floor_to(F.col("event_timestamp"), WEEK).alias("week"),
        )
        is_signal = E.event_name_in(self.event_name, "purchase") & F.isnotnull(
            "user_pseudo_id"
        )
        return stream.select(
            F.when(is_signal, signal).alias("signal"), "event_timestamp"
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        """Deduplicate signals; reduce other events to one null-visitor row with their max time."""
        deduplicated = batch.groupBy("signal").agg(
            F.max("event_timestamp").alias("clock")
        )
        return deduplicated.select("signal.*", "clock")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        new_signals = filter_known_visitors(batch).drop("clock")
        if lacks_batch(self.signals, batch_id):
            self.signals.append(new_signals, batch_id=batch_id)

        max_event_time = F.greatest(F.max("clock"), F.lit(self.clock()))
        bounds = batch.agg(
            F.collect_set("week"), F.min("time") - 2 * FOLLOW_UP_WINDOW, max_event_time
        )
        weeks, cutoff, high_watermark = bounds.first()
        candidates = self.signals.read(
            {str(week + n * WEEK) for week in weeks for n in (-1, 0, 1)}
        )
        recent = candidates.filter(F.col("time") >= F.lit(cutoff))
        context = _filter_by_visitor_hours(
            recent, _get_visitor_hours(new_signals, -1, 0, 1)
        )
        affected_hours = _get_visitor_hours(new_signals, -1, 0)
        self.outcomes.upsert(
            _filter_by_visitor_hours(self.outcomes_of(context), affected_hours),
            affected_hours,
            clock=high_watermark,
        )
        self.after_redoing(_filter_by_visitor_hours(recent, affected_hours))

    def after_redoing(self, signals: DataFrame) -> None:
        """Hook called after the outcomes of `signals` have been recomputed."""

    def clock(self) -> int | None:
        """Return the high watermark: the latest event time seen across all event types."""
        return self.outcomes.note("clock")


class PromotionPurchases(FollowUpTracker):
    """Matches each promotion click with the visitor's next purchase within one hour."""

    columns = ("event_timestamp", "user_pseudo_id", "event_name", "ecommerce")
    event_name = "select_promotion"
    outcomes_name = "promotion_purchases"
    result_columns = (
        "user_pseudo_id",
        "timestamp_micros(time) AS click_time",
        "timestamp_micros(purchase.time) AS purchase_time",
        "purchase.revenue",
    )

    def detail(self) -> Column:
        return F.when(E.event_name_in("purchase"), F.col(E.REVENUE_COLUMN)).alias(
            "revenue"
        )

    def outcomes_of(self, signals: DataFrame) -> DataFrame:
        purchase = F.when(F.col("has_purchase"), F.struct("time", "revenue"))
        clicks = with_running(
            _aggregate_by_timestamp(signals, F.max("revenue").alias("revenue")),
            ["user_pseudo_id"],
            ["time"],
            purchase=from_current_row(F.min, purchase),
        ).filter("has_other")
        matched_purchase = F.when(
            _is_in_follow_up_window("purchase.time"), F.col("purchase")
        )
        return clicks.select(
            "user_pseudo_id", "time", matched_purchase.alias("purchase")
        )

    def result(self) -> DataFrame:
        return self.outcomes.read().selectExpr(*self.result_columns)

    def expose(self, database: str) -> None:
        self.outcomes.expose(database, self.result_columns)


class AbandonedBaskets(FollowUpTracker):
    """Flags basket additions with no purchase or further addition in the following hour.

    The outcomes are all additions with no follow-up so far. Those whose window has expired are
    copied to `abandoned_baskets`, so that table holds exactly the current flags.
    """

    columns = ("event_timestamp", "user_pseudo_id", "event_name", ITEM_IDS)
    event_name = "add_to_cart"
    outcomes_name = "open_baskets"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.flags = KeyedTable(
            spark, f"{folder}/abandoned_baskets", ["user_pseudo_id", "added_at"]
        )

    def detail(self) -> Column:
        return F.when(
            E.event_name_in(self.event_name), F.array_min("items.item_id")
        ).alias("sku")

    def outcomes_of(self, signals: DataFrame) -> DataFrame:
        additions = with_running(
            _aggregate_by_timestamp(signals, F.min("sku").alias("sku")),
            ["user_pseudo_id"],
            ["time"],
            purchase=from_current_row(
                F.min, F.when(F.col("has_purchase"), F.col("time"))
            ),
            addition=after_current_row(
                F.min, F.when(F.col("has_other"), F.col("time"))
            ),
        ).filter("has_other")
        has_follow_up = F.coalesce(
            _is_in_follow_up_window("purchase") | _is_in_follow_up_window("addition"),
            F.lit(False),
        )
        return additions.filter(~has_follow_up).select("user_pseudo_id", "time", "sku")

    def after_redoing(self, signals: DataFrame) -> None:
        """Update the flags for `signals`, and flag additions whose window has newly expired."""
        min_time = signals.agg(F.min("time")).first()[0]
        previous_cutoff = F.lit(self.flags.note("due_before"))
        cutoff = None if self.clock() is None else self.clock() - FOLLOW_UP_WINDOW
        is_pending = previous_cutoff.isNull() | (F.col("time") >= previous_cutoff)
        expired = self.outcomes.read().filter(F.col("time") < F.lit(cutoff))
        previously_expired = expired.filter(
            ~is_pending & (F.col("time") >= F.lit(min_time))
        )
        revised = _filter_by_visitor_hours(
            previously_expired, _get_visitor_hours(signals, 0)
        )
        flag_columns = (
            "user_pseudo_id",
            F.timestamp_micros("time").alias("added_at"),
            "sku",
        )
        flags = expired.filter(is_pending).unionByName(revised).select(*flag_columns)
        retractions = signals.filter(~F.col("is_purchase") & ~is_pending).select(
            *flag_columns
        )
        self.flags.upsert(flags, retractions, due_before=cutoff)

    def result(self) -> DataFrame:
        return self.flags.read()

    def expose(self, database: str) -> None:
        self.flags.expose(database)


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", floor_to(F.col("time"), FOLLOW_UP_WINDOW))


def _get_visitor_hours(signals: DataFrame, *offsets: int) -> DataFrame:
    """Return the distinct (visitor, hour) keys at the given hour offsets from each signal."""
    hours = F.array(*(F.col("hour") + offset * FOLLOW_UP_WINDOW for offset in offsets))
    return (
        _with_hour(signals)
        .select("user_pseudo_id", F.explode(hours).alias("hour"))
        .distinct()
    )


def _filter_by_visitor_hours(df: DataFrame, visitor_hours: DataFrame) -> DataFrame:
    return skew_safe_join(_with_hour(df), visitor_hours, _VISITOR_HOUR_KEY, "left_semi")


def _aggregate_by_timestamp(signals: DataFrame, detail_agg: Column) -> DataFrame:
    return signals.groupBy("user_pseudo_id", "time").agg(
        F.bool_or("is_purchase").alias("has_purchase"),
        F.bool_or(~F.col("is_purchase")).alias("has_other"),
        detail_agg,
    )


def _is_in_follow_up_window(time_column: str) -> Column:
    return F.col(time_column) - F.col("time") <= FOLLOW_UP_WINDOW
