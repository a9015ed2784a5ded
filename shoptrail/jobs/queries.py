"""Entry points for running batch jobs on a data directory. Each returns its output or a summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import events as E
from shoptrail.functions.json_events import LOADED
from shoptrail.jobs import products
from shoptrail.jobs.lines import IngestionStore
from shoptrail.settings import DEFAULTS, Settings
from shoptrail.sources import export
from shoptrail.sources.tables import Table, resolve_output_folder, resolve_output_path


def load_export_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON lines into `events` or `quarantine` and return the outcome of each.

    A line is `malformed` unless it is a single JSON object, and `invalid` if it does not match the
    event schema. Both are quarantined with their raw text. Lines ingested by an earlier run are
    skipped.
    """
    store = IngestionStore(spark, resolve_output_folder(spark, output_dir))
    store.load(export.export_lines(spark, data_dir))
    return store.outcomes().select(
        "line_id",
        "status",
        "event_date",
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        E.session_id().alias("session_id"),
        F.when(F.col("status") == LOADED, E.item_count()).alias("item_count"),
        E.REVENUE_COLUMN,
    )


def product_feed_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the catalogue's change log into `products` in batches and return the current products.

    The revision with the latest effective time is kept, regardless of arrival order. If it is a
    deletion, the product is excluded.
    """
    table = Table(spark, resolve_output_path(spark, output_dir, "products"))
    products.apply_change_feed(table, export.product_feed(spark, data_dir))
    return products.read_products(table)
