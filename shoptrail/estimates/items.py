"""Price quantiles and frequent products, each computed in one pass with a small sketch per group."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import select_item_fields, event_name_in
from shoptrail.plans.actions import product_actions
from shoptrail.vocabulary import STEP_COLUMNS, EVENT_TO_STEP

# The funnel events whose items are products with a price.
PRICED_EVENTS = tuple(name for name in EVENT_TO_STEP if name != "view_promotion")

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_price_quantiles(
    events: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate item price quantiles per event name and item category.

    Each quantile is an observed price whose rank is off by at most `rank_error` * group size.
    """
    accuracy = math.ceil(1 / rank_error)
    price_stats = (
        events.filter(event_name_in(*PRICED_EVENTS))
        .select("event_name", F.inline(select_item_fields("item_category", "price")))
        .filter(F.abs("price") < math.inf)
        .groupBy("event_name", "item_category")
        .agg(
            F.count("*").alias("entries"),
            F.percentile_approx(
                "price", list(PRICE_QUANTILES.values()), accuracy
            ).alias("prices"),
        )
    )
    quantiles = {
        name: F.col("prices")[index] for index, name in enumerate(PRICE_QUANTILES)
    }
    return price_stats.withColumns(quantiles).drop("prices")


def find_frequent_products(hits: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return products with at least `min_share` of a funnel step's actions, with estimated counts.

    The count error is below a tenth of that threshold, so there are no false negatives and no
    product below 80% of the threshold is returned.
    """
    max_error = min_share / 10
    cutoff = min_share - max_error
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    top_k = F.expr(
        f"approx_top_k(sku, {math.ceil(2 / cutoff)}, {math.ceil(4 / max_error)})"
    )
    return (
        product_actions(hits, *STEP_COLUMNS)
        .groupBy("funnel_action")
        .agg(top_k.alias("leaders"), F.count("*").alias("step_actions"))
        .select(
            "funnel_action", F.inline("leaders").alias("sku", "actions"), "step_actions"
        )
        .filter(F.col("actions") >= cutoff * F.col("step_actions"))
    )
