"""Reconcile collected items, orders and promotions with the shop's own records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import events as E
from shoptrail.functions.times import ntz_to_micros
from shoptrail.functions.values import total, is_valid_id
from shoptrail.operators.history import as_of_join
from shoptrail.plans.catalogue import DELETED, build_price_history

# Amounts that differ by at most half a cent are treated as equal.
MONEY_TOLERANCE = 0.005


def validate_items_against_catalogue(events: DataFrame, feed: DataFrame) -> DataFrame:
    """Validate line items against the catalogue as of event time, grouped by SKU and finding."""
    line_items = events.select(
        "event_timestamp", F.inline(E.select_item_fields("item_id", "price"))
    )
    finding = (
        F.when(~is_valid_id("item_id"), "missing_sku")
        .when(F.isnull("first_since"), "unknown")
        .when(F.isnull("since"), "not_yet_listed")
        .when(F.col("status") == DELETED, "deleted")
        .when(F.isnull("price") | F.isnull("list_price"), "no_price")
        .when(_amounts_differ("price", "list_price"), "price_differs")
        .otherwise("ok")
    )
    return (
        as_of_join(line_items, build_price_history(feed), "item_id", "event_timestamp")
        .groupBy("item_id", finding.alias("finding"))
        .agg(
            F.count("*").alias("entries"),
            F.min(E.event_time()).alias("first_time"),
            F.max(E.event_time()).alias("last_time"),
        )
    )


def validate_orders(events: DataFrame) -> DataFrame:
    """Return one row per purchase event and field that is missing or inconsistent with its items."""
    purchases = events.filter(E.event_name_in("purchase")).select(
        "user_pseudo_id",
        "event_timestamp",
        "ecommerce.*",
        E.item_count().alias("entries"),
        _sum_item_field("item_revenue", "double").alias("item_revenue"),
        _sum_item_field("quantity", "long").alias("item_quantity"),
    )
    checks = {
        "no_transaction_id": ~is_valid_id("transaction_id"),
        "no_items": F.col("entries") == 0,
        "no_revenue": F.isnull("purchase_revenue"),
        "no_quantity": F.isnull("total_item_quantity"),
        "revenue_differs": _amounts_differ("purchase_revenue", "item_revenue"),
        "quantity_differs": F.col("total_item_quantity") != F.col("item_quantity"),
    }
    problems = F.array(
        *(F.when(condition, problem) for problem, condition in checks.items())
    )
    return purchases.select(
        "user_pseudo_id",
        "event_timestamp",
        "transaction_id",
        F.explode(problems).alias("problem"),
        "purchase_revenue",
        "item_revenue",
        "total_item_quantity",
        "item_quantity",
    ).dropna(subset="problem")


def compute_flight_coverage(events: DataFrame, flights: DataFrame) -> DataFrame:
    """Count each promotion's booked flights, and its views and clicks inside and outside them."""
    promotion_items = (
        events.filter(E.event_name_in("view_promotion", "select_promotion"))
        .withColumn("promotion_name", F.explode("items.promotion_name"))
        .select("event_name", "event_timestamp", "promotion_name")
        .dropna(subset="promotion_name")
    )
    joined = as_of_join(
        promotion_items,
        _count_active_flights(flights),
        "promotion_name",
        "event_timestamp",
    )
    is_covered = F.coalesce(F.col("running") > 0, F.lit(False))
    bookings = flights.select("promotion_name", F.lit(1).alias("flights"))
    return (
        joined.unionByName(bookings, allowMissingColumns=True)
        .groupBy("promotion_name")
        .agg(
            total("flights").alias("flights"),
            F.count_if(E.event_name_in("view_promotion") & is_covered).alias(
                "views_inside"
            ),
            F.count_if(E.event_name_in("view_promotion") & ~is_covered).alias(
                "views_outside"
            ),
            F.count_if(E.event_name_in("select_promotion") & is_covered).alias(
                "clicks_inside"
            ),
            F.count_if(E.event_name_in("select_promotion") & ~is_covered).alias(
                "clicks_outside"
            ),
        )
    )


def _count_active_flights(flights: DataFrame) -> DataFrame:
    """Count each promotion's active flights (`running`) as of every flight start or end."""
    deltas = (
        flights.filter("ends_at IS NULL OR ends_at > starts_at")
        .selectExpr(
            "promotion_name", "stack(2, starts_at, 1, ends_at, -1) AS (moment, change)"
        )
        .dropna(subset="moment")
        .groupBy("promotion_name", ntz_to_micros("moment").alias("since"))
        .agg(F.sum("change").alias("change"))
    )
    active_count = F.sum("change").over(
        Window.partitionBy("promotion_name").orderBy("since")
    )
    return deltas.select("promotion_name", "since", active_count.alias("running"))


def _amounts_differ(left_column: str, right_column: str) -> Column:
    return F.abs(F.col(left_column) - F.col(right_column)) > MONEY_TOLERANCE


def _sum_item_field(field: str, data_type: str) -> Column:
    """Sum a field over an event's items, returning null if no item has a value."""
    return F.aggregate(
        f"items.{field}",
        F.lit(None).cast(data_type),
        lambda acc, value: F.coalesce(acc + value, acc, value),
    )
