"""Build the journey table: item actions with discovery method, session attributes and purchases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import event_name_in
from shoptrail.functions.times import utc_day
from shoptrail.functions.values import funnel_step_in, max_columns
from shoptrail.operators.joins import skew_safe_join
from shoptrail.plans.actions import (
    DIMENSION_COLUMNS,
    filter_action_hits,
    get_discovery_actions,
    get_funnel_events,
    filter_known_sessions,
    explode_skus,
    read_hits,
    materialize_action_hits,
    build_hits,
)
from shoptrail.plans.attribution import SESSION_KEY, label_funnel_events
from shoptrail.settings import DEFAULTS, Settings
from shoptrail.sources.export import web_events
from shoptrail.sources.scratch import staged
from shoptrail.vocabulary import PURCHASE, STEP_COLUMNS, VISIT_KEY

TABLE_NAME = "journey_grouped"
SORT_COLUMNS = ("session_id", "hit_time")


def aggregate_session_attributes(
    hits: DataFrame, session_key: Sequence[str] = SESSION_KEY
) -> DataFrame:
    """Return the maximum of each attribute per session. Values may come from different events."""
    return hits.groupBy(*session_key).agg(*max_columns(*DIMENSION_COLUMNS))


def aggregate_purchase_totals(
    hits: DataFrame, session_key: Sequence[str] = SESSION_KEY
) -> DataFrame:
    """Aggregate purchases per session and item, as stored in the journey table.

    `revenue` adds the full order revenue once per line item, and `items` counts the line items
    whose order has a non-null quantity. See `plans.orders` for totals that count each order once.
    """
    return (
        explode_skus(hits.filter(event_name_in("purchase")))
        .groupBy(*session_key, F.col("sku").alias("item_id"))
        .agg(
            F.sum("purchase_revenue").alias("revenue"),
            F.count("total_item_quantity").alias("items"),
        )
    )


def build_journey(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the journey rows for the reporting period from raw events."""
    hits = build_hits(events, settings)
    actions = materialize_action_hits(hits)
    return assemble_journey(
        hits, actions, get_discovery_actions(actions), settings.user_scoped
    )


def build_sorted_journey(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the journey rows, sorted by session and time.

    A unique row id breaks ties so that the sort can spread a heavily duplicated event over many
    tasks. The id is materialized with the actions, which keeps it stable across task retries.
    """
    hits = build_hits(events, settings)
    actions = materialize_action_hits(hits, serial=F.monotonically_increasing_id())
    journey = assemble_journey(
        hits, actions, get_discovery_actions(actions), settings.user_scoped, ["serial"]
    )
    return journey.orderBy(*SORT_COLUMNS, "serial").drop("serial")


def read_journey(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the web events in `data_dir` and build the journey rows."""
    return build_journey(web_events(spark, data_dir), settings)


def read_labelled_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return journey rows for `data_dir` without step columns, attributes or purchase totals."""
    actions = materialize_action_hits(read_hits(spark, data_dir, settings))
    session_key = _get_session_key(settings.user_scoped)
    return explode_skus(
        label_funnel_events(
            get_funnel_events(actions), get_discovery_actions(actions), session_key
        )
    )


def read_labelled_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per funnel event and label, with session attributes and an item count.

    The item count, `entries`, is enough to count sessions or actions without storing or shuffling
    any SKUs.
    """
    hits = read_hits(spark, data_dir, settings)
    actions = staged(
        filter_action_hits(hits).select(
            *VISIT_KEY,
            "hit_time",
            "disco_action",
            "funnel_action",
            F.size("skus").alias("entries"),
        )
    )
    funnel_events = actions.filter("funnel_action IS NOT NULL").drop("disco_action")
    discoveries = actions.filter("disco_action IS NOT NULL")
    labelled = label_funnel_events(
        funnel_events, discoveries, _get_session_key(settings.user_scoped)
    )
    return _with_session_attributes(labelled, hits, settings.user_scoped)


def assemble_journey(
    hits: DataFrame,
    actions: DataFrame,
    discoveries: DataFrame,
    user_scoped: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Assemble the journey rows for a set of sessions.

    Session attributes and purchase totals are unique per join key, so Spark prunes their scans and
    joins from any query that does not use their columns.

    Args:
        hits: All hits in the sessions, used to derive session attributes.
        actions: At least the funnel events among those hits.
        discoveries: The full discovery history of the sessions' visitors.
        extra_columns: Additional columns of `actions` to keep.
    """
    session_key = _get_session_key(user_scoped)
    labelled = label_funnel_events(
        get_funnel_events(actions, *extra_columns), discoveries, session_key
    )
    enriched = _with_session_attributes(labelled, hits, user_scoped)
    purchase_totals = aggregate_purchase_totals(actions, session_key)
    sku_totals = purchase_totals.withColumnRenamed("item_id", "sku").dropna(
        subset="sku"
    )
    joined = skew_safe_join(
        explode_skus(enriched),
        sku_totals,
        [*session_key, "sku"],
        nulls_match=user_scoped,
    )
    step_columns = (
        F.when(funnel_step_in(step), F.col("session_id")).alias(name)
        for step, name in STEP_COLUMNS.items()
    )
    return joined.select(
        "session_id",
        "user_pseudo_id",
        "hit_time",
        *DIMENSION_COLUMNS,
        "disco_action",
        "funnel_action",
        *step_columns,
        "sku",
        "revenue",
        "items",
        *extra_columns,
    )


def find_non_purchase_revenue(journey: DataFrame) -> DataFrame:
    """Return non-purchase rows that have revenue and would inflate a naive sum."""
    return journey.filter(
        F.col("revenue").isNotNull() & ~funnel_step_in(PURCHASE)
    ).drop(*DIMENSION_COLUMNS, *STEP_COLUMNS.values())


def _get_session_key(user_scoped: bool) -> Sequence[str]:
    return VISIT_KEY if user_scoped else SESSION_KEY


def _with_session_attributes(
    events: DataFrame, hits: DataFrame, user_scoped: bool
) -> DataFrame:
    """Add session attributes, joining on session and day to reduce skew from long sessions."""
    session_key = _get_session_key(user_scoped)
    attributes = _build_daily_session_attributes(hits, session_key)
    return skew_safe_join(
        _with_day(events), attributes, [*session_key, "day"], nulls_match=user_scoped
    )


def _build_daily_session_attributes(
    hits: DataFrame, session_key: Sequence[str]
) -> DataFrame:
    """Return session-level attributes, repeated for each day on which the session has events."""
    daily_attributes = aggregate_session_attributes(
        _with_day(filter_known_sessions(hits)), [*session_key, "day"]
    )
    session_window = Window.partitionBy(*session_key)
    return daily_attributes.withColumns(
        {name: F.max(name).over(session_window) for name in DIMENSION_COLUMNS}
    )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_day("hit_time"))
