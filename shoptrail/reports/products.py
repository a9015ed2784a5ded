"""Product and category drill-downs, and product co-occurrence reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import event_name_in
from shoptrail.functions.times import DAY
from shoptrail.functions.values import funnel_step_in, is_valid_id
from shoptrail.operators.cooccurrence import (
    by_cosine,
    by_count,
    cosine_similarity,
    top_cooccurring_items,
)
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import top_k
from shoptrail.operators.timeline import from_current_row, with_running
from shoptrail.plans.actions import filter_known_visits, product_actions, visit_events
from shoptrail.reports.funnel import STEP_SESSIONS, conversion_rate, funnel_counts
from shoptrail.sources.scratch import staged
from shoptrail.vocabulary import BASKET, PURCHASE, VISIT_KEY, WISHLIST

UNKNOWN_CATEGORY = "(unknown)"

# A saved item counts as recovered if it is bought in another session within this time.
RECOVERY_WINDOW = 7 * DAY


def funnel_by_product(journey: DataFrame) -> DataFrame:
    """Count sessions at each funnel step per product and discovery method."""
    return funnel_counts(
        journey.filter(is_valid_id("sku")), "sku", "disco_action"
    ).select("sku", "disco_action", *STEP_SESSIONS.values(), conversion_rate())


def build_category_funnel(journey: DataFrame, products: DataFrame) -> DataFrame:
    """Build the funnel for the top two category levels. A null `level_2` marks a subtotal."""
    category_levels = products.select(
        F.col("item_id").alias("sku"),
        _category_level(0).alias("level_1"),
        _category_level(1).alias("level_2"),
    )
    categorized = (
        skew_safe_join(journey, category_levels, ["sku"])
        .fillna(UNKNOWN_CATEGORY, ["level_1", "level_2"])
        .withColumn("level_2", F.explode(F.array("level_2", F.lit(None))))
    )
    group_cols = ["disco_action", "level_1", "level_2"]
    return funnel_counts(categorized, *group_cols).select(
        *group_cols,
        "actions",
        "pdp_sessions",
        "atb_sessions",
        "purchase_sessions",
        conversion_rate(),
    )


def best_sellers(journey: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by purchasing sessions for each discovery method.

    `sku_share` is the method's share of the product's purchasing sessions.
    """
    purchases = journey.filter(funnel_step_in(PURCHASE) & is_valid_id("sku"))
    sku_total = F.sum("sessions").over(Window.partitionBy("sku"))
    sales = funnel_counts(purchases, "disco_action", "sku").withColumn(
        "sku_share", F.col("sessions") / sku_total
    )
    return top_k(sales, ["disco_action"], [F.desc("sessions"), "sku"], k).select(
        "disco_action",
        "position",
        "sku",
        F.col("sessions").alias("purchase_sessions"),
        "sku_share",
    )


def find_co_purchased_products(events: DataFrame, k: int = 5) -> DataFrame:
    """Find each product's `k` most frequently co-purchased products, with confidence and lift."""
    purchases = events.filter(
        event_name_in("purchase") & is_valid_id("ecommerce.transaction_id")
    )
    order_items = _get_basket_items(purchases, F.col("ecommerce.transaction_id"))
    total_orders = order_items.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("shared") / F.col("item_baskets")
    return top_cooccurring_items(order_items, k, by_count).select(
        F.col("item").alias("sku"),
        "position",
        "partner",
        F.col("shared").alias("orders_together"),
        confidence.alias("confidence"),
        (confidence * total_orders / F.col("partner_baskets")).alias("lift"),
    )


def find_co_viewed_products(events: DataFrame, k: int = 5) -> DataFrame:
    """Find each product's `k` nearest neighbours by cosine similarity of visit-level views."""
    viewed_items = _get_basket_items(
        visit_events(events.filter(event_name_in("view_item"))), F.struct(*VISIT_KEY)
    )
    return top_cooccurring_items(viewed_items, k, by_cosine).select(
        F.col("item").alias("sku"),
        "position",
        "partner",
        F.col("shared").alias("shared_visits"),
        cosine_similarity().alias("similarity"),
    )


def count_saved_item_outcomes(hits: DataFrame) -> DataFrame:
    """Count bought, recovered and abandoned wishlist and basket additions per product."""
    is_purchase = funnel_step_in(PURCHASE)
    hit_micros = F.unix_micros("hit_time")
    action_times = staged(
        product_actions(filter_known_visits(hits), WISHLIST, BASKET, PURCHASE)
        .groupBy(
            *VISIT_KEY,
            "sku",
            "funnel_action",
            F.when(is_purchase, hit_micros).alias("bought_at"),
        )
        .agg(F.min(hit_micros).alias("time"))
    )
    saved_items = with_running(
        action_times,
        ["user_pseudo_id", "sku"],
        ["time"],
        next_purchase=from_current_row(F.min, F.col("bought_at")),
    ).filter(~is_purchase)
    last_purchases = (
        action_times.filter(is_purchase)
        .groupBy(*VISIT_KEY, "sku")
        .agg(F.max("time").alias("last"))
    )
    outcome = (
        F.when(F.col("last") >= F.col("time"), "bought")
        .when(F.col("next_purchase") - F.col("time") <= RECOVERY_WINDOW, "recovered")
        .otherwise("abandoned")
    )
    return (
        skew_safe_join(saved_items, last_purchases, [*VISIT_KEY, "sku"])
        .groupBy("sku", "funnel_action")
        .agg(
            F.count("*").alias("saves"),
            *(
                F.count_if(outcome == o).alias(o)
                for o in ("bought", "recovered", "abandoned")
            ),
        )
    )


def _category_level(index: int) -> Column:
    return F.nullif(F.get(F.split("category_path", "/"), index), F.lit(""))


def _get_basket_items(events: DataFrame, basket_key: Column) -> DataFrame:
    basket_items = events.select(
        basket_key.alias("basket"), F.explode("items.item_id").alias("item")
    )
    return staged(basket_items.filter(is_valid_id("item")).distinct())
