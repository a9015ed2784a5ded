"""Query entry points for data quality audits and repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import events as E
from shoptrail.plans.actions import read_hits
from shoptrail.quality import commerce, delivery
from shoptrail.settings import DEFAULTS, Settings
from shoptrail.sources.export import (
    product_feed,
    promotion_flights,
    restated_events,
    web_events,
)
from shoptrail.sources.scratch import staged
from shoptrail.sources.tables import (
    resolve_output_folder,
    resolve_output_path,
    save_table,
)


def shard_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days it takes for all of a day's events to land in a shard.

    Returns one row per event date and lag in days. Intraday shards are excluded.
    """
    return delivery.compute_arrival_lags(web_events(spark, data_dir))


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the events and revenue that each re-export would add or drop when merged.

    Compares each shard with its latest export. An event with only a revenue correction counts as
    neither added nor dropped.
    """
    return delivery.diff_restated_exports(
        web_events(spark, data_dir), restated_events(spark, data_dir)
    )


def sku_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for unknown SKUs and price mismatches against the catalogue as of each event.

    Every line item in every shard gets the first finding that applies: `missing_sku`, `unknown`,
    `not_yet_listed`, `deleted`, `no_price`, `price_differs` or `ok`.
    """
    return commerce.validate_items_against_catalogue(
        web_events(spark, data_dir), product_feed(spark, data_dir)
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase events whose order fields are missing or do not match their items.

    Returns one row per event and problem, with the reported totals alongside the item-level sums.
    Amounts are compared with a tolerance of half a cent.
    """
    return commerce.validate_orders(web_events(spark, data_dir))


def promotion_flight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promotion views and clicks inside and outside the booked flights.

    A flight's start is inclusive and its end is exclusive. Promotions that were shown without a
    booking, or booked but never shown, are also included.
    """
    return commerce.compute_flight_coverage(
        web_events(spark, data_dir), promotion_flights(spark, data_dir)
    )
