"""Performance reports for channels, campaigns, landing pages, promotions and search terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import events as E
from shoptrail.functions.values import funnel_step_in, max_columns, sum_columns
from shoptrail.operators.joins import skew_safe_join, with_group_share
from shoptrail.operators.timeline import after_current_row, with_running
from shoptrail.plans.actions import filter_known_sessions, is_funnel_event, visit_events
from shoptrail.reports.funnel import conversion_rate, funnel_counts
from shoptrail.sources.scratch import staged
from shoptrail.vocabulary import (
    LISTING_LANDING,
    PRODUCT_LANDING,
    PROMOTION,
    PURCHASE,
    VISIT_KEY,
)

LANDINGS = (LISTING_LANDING, PRODUCT_LANDING)


def count_landings_by_channel(hits: DataFrame) -> DataFrame:
    """Count sessions that land on listing and product pages per channel and campaign."""
    channel_cols = ["source_medium", "campaign_name"]
    landings = [
        F.when(F.bool_or(F.col("disco_action") == landing), landing)
        for landing in LANDINGS
    ]
    sessions = (
        filter_known_sessions(hits)
        .groupBy("session_id")
        .agg(
            F.array(*landings).alias("landings"),
            F.bool_or(is_funnel_event() & funnel_step_in(PURCHASE)).alias("purchased"),
            *max_columns(*channel_cols),
        )
    )
    counts = staged(
        sessions.withColumn("disco_action", F.explode("landings"))
        .dropna(subset="disco_action")
        .groupBy("disco_action", *channel_cols)
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("purchased").alias("purchase_sessions"),
        )
    )
    return with_group_share(
        counts, ["disco_action"], "sessions", "landing_share"
    ).withColumn("conversion_rate", F.col("purchase_sessions") / F.col("sessions"))


def promotion_conversion_by_campaign(journey: DataFrame) -> DataFrame:
    """Compare each campaign's conversion rate after a promotion click with the overall rate."""
    promotion_actions = journey.filter(F.col("disco_action") == PROMOTION)
    session_steps = staged(
        promotion_actions.select(
            "campaign_name", "session_id", "funnel_action"
        ).distinct()
    )
    campaign_rates = funnel_counts(session_steps, "campaign_name").select(
        "campaign_name",
        "sessions",
        "pdp_sessions",
        "purchase_sessions",
        conversion_rate(),
    )
    # Campaign counts are not additive: in a user-scoped journey, a session id can span campaigns.
    overall_rate = funnel_counts(session_steps).select(conversion_rate())
    is_underperforming = F.col("conversion_rate") < F.col("overall_rate")
    return campaign_rates.withColumn("overall_rate", overall_rate.scalar()).withColumn(
        "underperforming", F.coalesce(is_underperforming, F.lit(False))
    )


def summarize_landing_pages(events: DataFrame) -> DataFrame:
    """Aggregate visits, bounces, purchasing visits and revenue per landing page."""
    landing = F.struct("event_timestamp", E.page_url("page_location").alias("page"))
    is_landing = E.event_name_in("session_start") & E.param("page_location").isNotNull()
    # Per visit: one row per purchase timestamp, plus one for all other events.
    partial_aggregates = (
        visit_events(
            events.filter(E.event_name_in("session_start", "page_view", "purchase"))
        )
        .groupBy(*VISIT_KEY, _event_time("purchase").alias("bought_at"))
        .agg(
            F.min(F.when(is_landing, landing))["page"].alias("landing_page"),
            (F.min(_event_time("page_view")) < F.max(_event_time("page_view"))).alias(
                "moved_on"
            ),
            F.max(F.when(E.event_name_in("purchase"), F.col(E.REVENUE_COLUMN))).alias(
                "revenue"
            ),
        )
    )
    visits = partial_aggregates.groupBy(*VISIT_KEY).agg(
        *max_columns("landing_page", "moved_on", "bought_at"), *sum_columns("revenue")
    )
    return (
        visits.dropna(subset="landing_page")
        .groupBy("landing_page")
        .agg(
            F.count("*").alias("visits"),
            (F.count("*") - F.count_if("moved_on")).alias("bounces"),
            F.count("bought_at").alias("purchase_visits"),
            *sum_columns("revenue"),
        )
        .withColumn("conversion_rate", F.col("purchase_visits") / F.col("visits"))
    )


def summarize_promotions(events: DataFrame) -> DataFrame:
    """Count visits with a view, a click and a post-click purchase for each promotion."""
    interactions = (
        visit_events(
            events.filter(E.event_name_in("view_promotion", "select_promotion"))
        )
        .withColumn("promotion_name", F.explode("items.promotion_name"))
        .dropna(subset="promotion_name")
        .groupBy(*VISIT_KEY, "promotion_name")
        .agg(
            F.min(_event_time("view_promotion")).alias("first_view"),
            F.min(_event_time("select_promotion")).alias("first_click"),
        )
    )
    counts = (
        _with_last_event_times(interactions, events, "purchase")
        .groupBy("promotion_name")
        .agg(
            F.count("first_view").alias("view_visits"),
            F.count("first_click").alias("click_visits"),
            F.count_if(F.col("last_purchase") >= F.col("first_click")).alias(
                "purchase_visits"
            ),
        )
    )
    return counts.withColumns(
        {
            "click_rate": F.try_divide("click_visits", "view_visits"),
            "conversion_rate": F.try_divide("purchase_visits", "click_visits"),
        }
    )


def summarize_search_terms(events: DataFrame) -> DataFrame:
    """Count searches and visits with a subsequent product view or purchase per search term.

    Terms are normalized for case and spacing.
    """
    searches = (
        visit_events(events.filter(E.event_name_in("view_search_results")))
        .withColumn("term", _normalized_search_term())
        .filter(F.col("term") != "")
        .groupBy(*VISIT_KEY, "term")
        .agg(
            F.count_distinct("event_timestamp").alias("searches"),
            F.min("event_timestamp").alias("first_search"),
        )
    )
    return (
        _with_last_event_times(searches, events, "view_item", "purchase")
        .groupBy("term")
        .agg(
            *sum_columns("searches"),
            F.count("*").alias("visits"),
            F.count_if(F.col("last_view_item") >= F.col("first_search")).alias(
                "view_visits"
            ),
            F.count_if(F.col("last_purchase") >= F.col("first_search")).alias(
                "purchase_visits"
            ),
        )
        .withColumn("conversion_rate", F.col("purchase_visits") / F.col("visits"))
    )


def find_search_refinements(events: DataFrame) -> DataFrame:
    """Find consecutive, different search terms in a visit with no product click or view between.

    Timestamp ties are broken by putting searches first, in alphabetical order.
    """
    sort_cols = ["event_timestamp", "is_product", "term"]
    is_product = E.event_name_in("select_item", "view_item")
    timeline = (
        visit_events(events.filter(E.event_name_in("view_search_results") | is_product))
        .withColumns(
            {
                "is_product": is_product,
                "term": F.when(~is_product, _normalized_search_term()),
            }
        )
        .filter("is_product OR term != ''")
        .select(*VISIT_KEY, *sort_cols)
        .distinct()
    )
    return (
        with_running(
            timeline,
            VISIT_KEY,
            sort_cols,
            next=after_current_row(F.min, F.struct(*sort_cols)),
        )
        .filter("term != next.term")
        .groupBy("term", F.col("next.term").alias("next_term"))
        .agg(
            F.count("*").alias("refinements"),
            F.count_distinct(*VISIT_KEY).alias("visits"),
        )
    )


def _normalized_search_term() -> Column:
    return F.regexp_replace(F.trim(F.lower(E.param("search_term"))), " +", " ")


def _event_time(event_name: str) -> Column:
    return F.when(E.event_name_in(event_name), F.col("event_timestamp"))


def _with_last_event_times(
    df: DataFrame, events: DataFrame, *event_names: str
) -> DataFrame:
    """Add a `last_<name>` column with the visit's latest timestamp for each event name."""
    last_event_times = (
        visit_events(events.filter(E.event_name_in(*event_names)))
        .groupBy(*VISIT_KEY)
        .agg(*(F.max(_event_time(name)).alias(f"last_{name}") for name in event_names))
    )
    return skew_safe_join(df, last_event_times, VISIT_KEY)
