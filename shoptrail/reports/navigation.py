"""Site navigation reports: page graph metrics and product list click-through rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import select_item_fields, event_name_in, page_url
from shoptrail.functions.values import sum_columns, total, is_valid_id
from shoptrail.operators.columns import with_pushdown_barrier
from shoptrail.operators.graphs import page_rank, shortest_paths
from shoptrail.operators.joins import skew_safe_join, with_group_share
from shoptrail.operators.timeline import up_to_current_row, with_running
from shoptrail.plans.actions import visit_events
from shoptrail.settings import HOME_PAGE
from shoptrail.sources.scratch import staged
from shoptrail.vocabulary import VISIT_KEY


def transitions(events: DataFrame, home_page: str = HOME_PAGE) -> DataFrame:
    """Count internal page transitions, with each one's share of its source page's total."""
    edges = _build_page_graph(events, home_page).toDF("from_page", "to_page", "moves")
    return with_group_share(edges, ["from_page"], "moves", "share")


def compute_page_importance(events: DataFrame, home_page: str = HOME_PAGE) -> DataFrame:
    """Compute each page's PageRank and its incoming and outgoing transition counts."""
    edges = _build_page_graph(events, home_page)
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, moves_in, moves_out)"
    )
    traffic = endpoints.groupBy("node").agg(*sum_columns("moves_in", "moves_out"))
    return page_rank(edges).join(traffic, "node").withColumnRenamed("node", "page")


def compute_click_depth(events: DataFrame, home_page: str = HOME_PAGE) -> DataFrame:
    """Compute each page's click depth from the home page and its shortest-path predecessor."""
    depths = shortest_paths(_build_page_graph(events, home_page), home_page)
    return depths.withColumnRenamed("node", "page")


def count_clicks_by_position(events: DataFrame) -> DataFrame:
    """Count impressions and clicks per product list and 1-based position.

    Each click is attributed to the product's most recent impression in the visit, or dropped if
    there is none. Timestamp ties are broken by the greatest list name, then the greatest position.
    """
    visit_product_key = [*VISIT_KEY, "item_id"]
    placement_cols = ["item_list_name", "position"]
    impressions = _explode_list_items(events, "view_item_list")
    clicks = staged(
        _explode_list_items(events, "select_item")
        .groupBy(*visit_product_key, "event_timestamp")
        .agg(F.count("*").alias("clicks"))
    )
    # Most products are never clicked, so filter out their impressions before the window.
    matched_impressions = skew_safe_join(
        impressions,
        clicks.select(*visit_product_key).distinct(),
        visit_product_key,
        "left_semi",
    )
    timeline = clicks.unionByName(
        matched_impressions.distinct(), allowMissingColumns=True
    )
    impression = F.when(
        F.isnull("clicks"), F.struct("event_timestamp", *placement_cols)
    )
    attributed_clicks = (
        with_running(
            timeline,
            visit_product_key,
            ["event_timestamp"],
            seen=up_to_current_row(F.max, impression),
        )
        .dropna(subset=["clicks", "seen"])
        .select("seen.item_list_name", "seen.position", "clicks")
    )
    return (
        impressions.select(*placement_cols)
        .unionByName(attributed_clicks, allowMissingColumns=True)
        .groupBy(*placement_cols)
        .agg(
            F.count_if(F.isnull("clicks")).alias("impressions"),
            total("clicks").alias("clicks"),
        )
        .withColumn("click_rate", F.col("clicks") / F.col("impressions"))
    )


def _explode_list_items(events: DataFrame, event_name: str) -> DataFrame:
    exploded = visit_events(events.filter(event_name_in(event_name))).select(
        *VISIT_KEY,
        "event_timestamp",
        F.posexplode(select_item_fields("item_id", "item_list_name"))
    )
    list_items = exploded.selectExpr(
        *VISIT_KEY, "event_timestamp", "col.*", "pos + 1 AS position"
    )
    return list_items.filter(is_valid_id("item_id"))


def _build_page_graph(events: DataFrame, home_page: str) -> DataFrame:
    """Build edges weighted by transition count, after deduplicating page views."""
    source, target = F.col("source"), F.col("target")
    views = events.filter(event_name_in("page_view")).select(
        page_url("page_referrer").alias("source"),
        page_url("page_location").alias("target"),
        "user_pseudo_id",
        "event_timestamp",
    )
    is_transition = (
        source.startswith(home_page) & target.startswith(home_page) & (source != target)
    )
    page_transitions = (
        with_pushdown_barrier(views, "source", "target")
        .filter(is_transition)
        .distinct()
    )
    return staged(
        page_transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
