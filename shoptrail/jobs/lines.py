"""Load JSON export lines into daily event shards and quarantine bad records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.json_events import LOADED, parse_lines
from shoptrail.jobs.shards import event_table
from shoptrail.sources.scratch import scratch_scope, staged
from shoptrail.sources.tables import Table

# Identifies the source line. Loaded events keep these columns so that no line is loaded twice.
LINEAGE_COLUMNS = ["file_name", "line_id"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines, keeping the raw text only for those to be quarantined."""
    return parse_lines(lines).withColumn(
        "line", F.when(F.col("status") != LOADED, F.col("line"))
    )


class IngestionStore:
    """The `events` and `quarantine` tables in a folder. Each line is written to one of them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.events = event_table(spark, f"{folder}/events")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def load(self, lines: DataFrame) -> None:
        """Append the lines that are not already in either table."""
        with scratch_scope():
            for table, df in self.destinations(
                staged(classify_lines(self._unseen(lines)))
            ):
                table.append(df)

    def destinations(self, parsed: DataFrame) -> list[tuple[Table, DataFrame]]:
        """Split the output of `classify_lines` into (target table, rows) pairs."""
        is_loaded = F.col("status") == LOADED
        shard = F.col("event.event_date").alias("shard")
        return [
            (
                self.events,
                parsed.filter(is_loaded).select(shard, "event.*", *LINEAGE_COLUMNS),
            ),
            (
                self.quarantine,
                parsed.filter(~is_loaded).select(*LINEAGE_COLUMNS, "status", "line"),
            ),
        ]

    def outcomes(self) -> DataFrame:
        """Return one row per stored line with its lineage, status and, if loaded, event fields."""
        loaded = self.events.read().withColumn("status", F.lit(LOADED))
        return loaded.unionByName(self.quarantine.read(), allowMissingColumns=True)

    def _unseen(self, lines: DataFrame) -> DataFrame:
        """Drop already ingested lines, comparing only against stored lines from the same files."""
        tables = [table for table in (self.events, self.quarantine) if table.exists()]
        if not tables:
            return lines
        stored = reduce(
            DataFrame.union, (table.read().select(*LINEAGE_COLUMNS) for table in tables)
        )
        files = staged(lines.select("file_name").distinct())
        return lines.join(
            stored.join(files, "file_name", "left_semi"), LINEAGE_COLUMNS, "left_anti"
        )
