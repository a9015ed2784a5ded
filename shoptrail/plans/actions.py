"""Flatten nested events and build the timeline of discovery and funnel actions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import vocabulary as V
from shoptrail.functions import events as E
from shoptrail.functions.values import is_valid_id
from shoptrail.operators.columns import with_pushdown_barrier
from shoptrail.settings import DEFAULTS, Settings
from shoptrail.sources.export import web_events
from shoptrail.sources.scratch import staged

DIMENSION_COLUMNS = ("category", "region", "city", "source_medium", "campaign_name")


def filter_reporting_period(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter events to the reporting period. In strict mode, reading an ambiguous event raises."""
    in_range = settings.shards.contains()
    if not settings.strict:
        return events.filter(in_range)
    is_ambiguous = E.has_duplicate_param(E.SESSION_PARAM) | (
        E.event_name_in("session_start")
        & (E.has_duplicate_param("page_title") | E.has_duplicate_param("page_location"))
    )
    error_message = F.format_string(
        "parameter key sent twice on %s at %d in shard %s",
        "event_name",
        "event_timestamp",
        "shard",
    )
    is_valid = F.when(in_range & is_ambiguous, F.raise_error(error_message)).otherwise(
        True
    )
    return events.filter(in_range & is_valid)


def explode_items(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Explode events to one row per item, repeating the order-level totals on each row."""
    per_event = filter_reporting_period(events, settings).select(
        "event_date",
        E.event_time().alias("event_timestamp"),
        "user_pseudo_id",
        E.session_id().alias("session_id"),
        "event_name",
        E.select_item_fields("item_id", "promotion_name").alias("pairs"),
        "ecommerce",
    )
    return per_event.select(
        *per_event.columns[:5],
        F.inline("pairs"),
        F.col("ecommerce.purchase_revenue").alias("revenue"),
        F.col("ecommerce.total_item_quantity").alias("items"),
    )


def flatten_events(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flatten each event to one row, including the landing page for session starts."""
    dimensions = {
        name: value.alias(name) for name, value in E.session_dimensions().items()
    }
    return filter_reporting_period(events, settings).select(
        "event_date",
        E.event_time().alias("event_timestamp"),
        "user_pseudo_id",
        dimensions["category"],
        dimensions["region"],
        dimensions["city"],
        E.session_id().alias("session_id"),
        E.session_start_param("page_title").alias("page_title"),
        E.session_start_param("page_location").alias("page_location"),
        "event_name",
        dimensions["source_medium"],
        dimensions["campaign_name"],
    )


def build_hits(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build one classified row per event in the period, with all the columns journeys need.

    Items stay in an array so that joins and windows shuffle events rather than items. Each consumer
    reads only the nested fields required by the columns it uses.
    """
    return filter_reporting_period(events, settings).select(
        "shard",
        "user_pseudo_id",
        E.session_id().alias("session_id"),
        E.event_time().alias("hit_time"),
        "event_name",
        E.discovery_method(settings).alias("disco_action"),
        E.funnel_step().alias("funnel_action"),
        F.col("items.item_id").alias("skus"),
        "ecommerce.purchase_revenue",
        "ecommerce.total_item_quantity",
        *(value.alias(name) for name, value in E.session_dimensions().items()),
    )


def read_hits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the web events in `data_dir` and convert them to hits."""
    return build_hits(web_events(spark, data_dir), settings)


def is_funnel_event() -> Column:
    """Return whether a hit is a funnel event with at least one item."""
    return E.event_name_in(*V.EVENT_TO_STEP) & (F.size("skus") > 0)


def filter_action_hits(hits: DataFrame) -> DataFrame:
    """Filter hits to discovery actions and funnel events."""
    candidates = hits.filter(E.event_name_in(*V.DISCOVERY_EVENTS) | is_funnel_event())
    return with_pushdown_barrier(candidates, "disco_action").filter(
        "disco_action IS NOT NULL OR funnel_action IS NOT NULL"
    )


def materialize_action_hits(hits: DataFrame, **extra_columns: Column) -> DataFrame:
    """Materialize a flat copy of the action hits to avoid repeated scans of the export."""
    return staged(
        filter_action_hits(hits)
        .drop("shard", *DIMENSION_COLUMNS)
        .withColumns(extra_columns)
    )


def get_discovery_actions(hits: DataFrame) -> DataFrame:
    """Return one row per discovery action."""
    candidates = with_pushdown_barrier(
        hits.filter(E.event_name_in(*V.DISCOVERY_EVENTS)), "disco_action"
    )
    return candidates.filter("disco_action IS NOT NULL").select(
        "user_pseudo_id", "session_id", "hit_time", "disco_action"
    )


def get_funnel_events(hits: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per funnel event, keeping its SKUs in an array."""
    return hits.filter(is_funnel_event()).select(
        "user_pseudo_id",
        "session_id",
        "hit_time",
        "funnel_action",
        "skus",
        *extra_columns,
    )


def filter_known_sessions(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null session id."""
    return with_pushdown_barrier(df, "session_id").filter("session_id IS NOT NULL")


def filter_known_visitors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null visitor id."""
    return df.filter(F.col("user_pseudo_id").isNotNull())


def filter_known_visits(df: DataFrame) -> DataFrame:
    """Keep rows where both the visitor id and the session id are non-null."""
    return filter_known_sessions(filter_known_visitors(df))


def explode_skus(df: DataFrame) -> DataFrame:
    """Explode the `skus` array into a `sku` column, with one row per element."""
    return df.withColumn("sku", F.explode("skus")).drop("skus")


def product_actions(hits: DataFrame, *steps: str) -> DataFrame:
    """Return one row per item with a valid SKU at any of the given funnel steps."""
    event_names = [name for name, step in V.EVENT_TO_STEP.items() if step in steps]
    return explode_skus(
        get_funnel_events(hits.filter(E.event_name_in(*event_names)))
    ).filter(is_valid_id("sku"))


def action_log(hits: DataFrame) -> DataFrame:
    """Build one timeline of discovery and funnel actions in a single pass over the events.

    Columns that do not apply to a row are set to the empty string.
    """
    empty_string = F.lit("")
    skus = F.when(F.col("disco_action").isNull(), F.col("skus")).otherwise(
        F.array(empty_string)
    )
    return explode_skus(
        filter_action_hits(hits).select(
            "user_pseudo_id",
            "session_id",
            "hit_time",
            F.coalesce("disco_action", empty_string).alias("disco_action"),
            F.coalesce("funnel_action", empty_string).alias("funnel_action"),
            skus.alias("skus"),
        )
    )


def visit_events(events: DataFrame) -> DataFrame:
    """Add `session_id` and keep the events that belong to a visit, across all shards."""
    return filter_known_visits(events.withColumn("session_id", E.session_id()))
