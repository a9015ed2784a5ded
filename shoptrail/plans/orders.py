"""Deduplicate purchase events into orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import events as E
from shoptrail.functions.values import is_valid_id
from shoptrail.plans.actions import filter_reporting_period
from shoptrail.settings import DEFAULTS, Settings


def build_orders(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build one row per order in the reporting period.

    Purchase events are deduplicated by transaction id, falling back to visitor id and microsecond
    timestamp. The visitor, session and order time come from the earliest event. Revenue and units
    are the maximum reported values.
    """
    purchases = filter_reporting_period(events, settings).filter(
        E.event_name_in("purchase")
    )
    has_id = is_valid_id("ecommerce.transaction_id")
    origin = F.struct(
        E.event_time().alias("order_time"),
        F.isnull("user_pseudo_id").alias("lacks_user"),
        "user_pseudo_id",
        F.isnull(E.session_id()).alias("lacks_session"),
        E.session_id().alias("session_id"),
    )
    orders = purchases.groupBy(
        F.when(has_id, F.col("ecommerce.transaction_id")).alias("transaction_id"),
        F.when(~has_id, F.struct("user_pseudo_id", "event_timestamp")).alias(
            "stand_in_id"
        ),
    ).agg(
        F.min(origin).alias("origin"),
        F.max("ecommerce.purchase_revenue").alias("revenue"),
        F.max("ecommerce.total_item_quantity").alias("units"),
        F.count("*").alias("reports"),
    )
    return orders.select(
        "transaction_id",
        "origin.user_pseudo_id",
        "origin.order_time",
        "origin.session_id",
        "revenue",
        "units",
        "reports",
    )
