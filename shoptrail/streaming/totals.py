"""Streaming funnel counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import events as E
from shoptrail.functions.times import HOUR, floor_to
from shoptrail.functions.values import total
from shoptrail.sources.upserts import KeyedTable
from shoptrail.streaming.job import ITEM_IDS, StreamJob
from shoptrail.vocabulary import EVENT_TO_STEP

# Events whose upload delay exceeds this are counted separately.
MAX_LATENESS = 72 * HOUR


class HourlyFunnel(StreamJob):
    """Maintains `hourly_funnel`: event and item counts per hour, funnel step and device category.

    The counts are a streaming aggregation whose state grows by a few dozen rows per hour,
    regardless of traffic. Each micro-batch upserts the counts that changed.
    """

    columns = (
        "event_timestamp",
        "event_name",
        ITEM_IDS,
        "device",
        "event_server_timestamp_offset",
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = KeyedTable(
            spark,
            f"{folder}/hourly_funnel",
            ["hour_start", "funnel_action", "category"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = F.coalesce(
            F.col("event_server_timestamp_offset") > MAX_LATENESS, F.lit(False)
        )
        return (
            stream.filter(E.event_name_in(*EVENT_TO_STEP))
            .groupBy(
                F.timestamp_micros(floor_to(F.col("event_timestamp"), HOUR)).alias(
                    "hour_start"
                ),
                E.funnel_step().alias("funnel_action"),
                F.col("device.category").alias("category"),
            )
            .agg(
                F.count_if(~is_late).alias("events"),
                total(F.when(~is_late, E.item_count())).alias("item_entries"),
                F.count_if(is_late).alias("too_late"),
            )
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch, replaced=batch)

    def result(self) -> DataFrame:
        return self.counts.read()

    def expose(self, database: str) -> None:
        self.counts.expose(database)
