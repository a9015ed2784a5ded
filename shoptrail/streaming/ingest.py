"""Streaming ingestion of JSON export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import item_count
from shoptrail.functions.json_events import LOADED
from shoptrail.jobs.lines import IngestionStore, classify_lines
from shoptrail.sources import schemas
from shoptrail.streaming.job import StreamJob, lacks_batch


class LineIngest(StreamJob):
    """Appends each incoming line to its daily shard or to the quarantine table, exactly once."""

    schema = schemas.EXPORT_LINES
    columns = tuple(schema.names)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = IngestionStore(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return classify_lines(stream)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        for table, df in self.store.destinations(batch):
            if lacks_batch(table, batch_id):
                table.append(df, batch_id=batch_id)

    def result(self) -> DataFrame:
        """Count lines per file and status, with the item count and latest time of loaded lines."""
        return (
            self.store.outcomes()
            .groupBy("file_name", "status")
            .agg(
                F.count("*").alias("lines"),
                F.sum(F.when(F.col("status") == LOADED, item_count())).alias(
                    "item_entries"
                ),
                F.max("event_timestamp").alias("last_timestamp"),
            )
        )

    def expose(self, database: str) -> None:
        self.store.events.expose(database)
        self.store.quarantine.expose(database)
