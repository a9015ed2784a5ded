"""Sessionization by inactivity timeout, independent of the collected session id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import event_name_in
from shoptrail.functions.times import MINUTE, floor_to
from shoptrail.functions.values import sum_columns
from shoptrail.operators.joins import skew_safe_join
from shoptrail.plans.actions import filter_known_visitors
from shoptrail.sources.scratch import staged
from shoptrail.sources.upserts import KeyedTable
from shoptrail.streaming.job import StreamJob, lacks_batch

# An inactivity gap longer than this ends a session.
SESSION_TIMEOUT = 30 * MINUTE

COUNTED_EVENTS = {
    "searches": "view_search_results",
    "product_views": "view_item",
    "purchases": "purchase",
}

OUTPUT_COLUMNS = (
    "user_pseudo_id",
    "timestamp_micros(first) AS start_time",
    "timestamp_micros(last) AS end_time",
    "events",
    *COUNTED_EVENTS,
)


class ActivitySessions(StreamJob):
    """Maintains `activity_sessions`. A late event can extend a session or merge two sessions."""

    columns = ("event_timestamp", "user_pseudo_id", "event_name")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sessions = KeyedTable(
            spark,
            f"{folder}/activity_sessions",
            ["user_pseudo_id", "first"],
            sort_by=["last"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_known_visitors(stream).select(
            "user_pseudo_id",
            F.col("event_timestamp").alias("first"),
            F.col("event_timestamp").alias("last"),
            F.lit(1).alias("events"),
            *(
                event_name_in(event).cast("int").alias(name)
                for name, event in COUNTED_EVENTS.items()
            ),
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate each visitor's events into 30-minute tumbling windows.

        Events in one window always share a session. This yields at most 48 rows per visitor a day.
        """
        return _aggregate_intervals(
            batch.withColumn("span", floor_to(F.col("first"), SESSION_TIMEOUT))
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if not lacks_batch(self.sessions, batch_id):
            return
        reopened = (
            self._within_reach(batch) if self.sessions.exists() else batch.limit(0)
        )
        self.sessions.upsert(
            _merge_intervals(batch.unionByName(reopened)), reopened, batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self.sessions.read().selectExpr(*OUTPUT_COLUMNS)

    def expose(self, database: str) -> None:
        self.sessions.expose(database, OUTPUT_COLUMNS)

    def _within_reach(self, intervals: DataFrame) -> DataFrame:
        """Return stored sessions that had not timed out by their visitor's earliest new event."""
        cutoffs = intervals.groupBy("user_pseudo_id").agg(
            (F.min("first") - SESSION_TIMEOUT).alias("reach")
        )
        # A literal cutoff enables predicate pushdown, skipping sessions that ended before it.
        min_cutoff = intervals.agg(F.min("first") - SESSION_TIMEOUT).first()[0]
        recent = self.sessions.read().filter(F.col("last") >= F.lit(min_cutoff))
        candidates = skew_safe_join(recent, cutoffs, ["user_pseudo_id"], "inner")
        return staged(candidates.filter("last >= reach").drop("reach"))


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each visitor's intervals that overlap or are at most the session timeout apart."""
    window = Window.partitionBy("user_pseudo_id").orderBy("first")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "opens", F.col("first") - previous_end > SESSION_TIMEOUT
    )
    return _aggregate_intervals(
        flagged.withColumn("span", F.count_if("opens").over(window))
    )


def _aggregate_intervals(intervals: DataFrame) -> DataFrame:
    """Aggregate intervals to one row per visitor and `span`."""
    merged = intervals.groupBy("user_pseudo_id", "span").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *sum_columns("events", *COUNTED_EVENTS),
    )
    return merged.drop("span")
