"""Query entry points for the core tables and their intermediate steps."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import actions, attribution, journey
from shoptrail.plans.last_touch import last_touch_journey
from shoptrail.plans.orders import build_orders
from shoptrail.settings import DEFAULTS, Settings
from shoptrail.sources.export import web_events
from shoptrail.sources.tables import save_named_table, save_table


def journey_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write `journey_grouped`: every item action with its attributed discovery method.

    Each row is one item of a funnel event that has a session id. It includes the label from the
    same-microsecond rule (see `plans.attribution`), the session's device, location and channel,
    and the session's purchase totals for that product. The table is sorted by session and time,
    and replaces the previous version only after the write completes. It is registered for SQL
    queries in `database` if given, otherwise in the current Spark session.
    """
    df = journey.build_sorted_journey(web_events(spark, data_dir), settings)
    return save_named_table(df, output_dir, journey.TABLE_NAME, database)


def journey_user_scoped(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write `journey_user_scoped`, which separates visitors who share a session id.

    Uses the same rules as `journey_table`, but keys labels, attributes and purchases by both
    visitor id and session id. Null visitor ids count as one visitor.
    """
    df = journey.read_journey(spark, data_dir, replace(settings, user_scoped=True))
    return save_table(df, output_dir, "journey_user_scoped")


def journey_last_touch(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write `journey_last_touch`: every item action with its most recent discovery action.

    Unlike the same-microsecond rule, this considers every discovery action and causes no fan-out.
    The discovery action must be in the same visit, and `disco_time` is its timestamp.
    """
    df = last_touch_journey(actions.read_hits(spark, data_dir, settings))
    return save_table(df, output_dir, "journey_last_touch")


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write `orders`, deduplicated to one row per order so that revenue is counted once.

    Receipt page reloads and retries send duplicate purchase events. `reports` is the number of
    events per order.
    """
    return save_table(
        build_orders(web_events(spark, data_dir), settings), output_dir, "orders"
    )


def item_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten events to one row per item.

    Covers all event types in the period. `revenue` and `items` are order-level totals, repeated
    on each item of the order.
    """
    return actions.explode_items(web_events(spark, data_dir), settings)


def event_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten events to session, landing page, device, location and traffic source.

    Returns one row per event in the period. Page title and URL are lowercased and populated only
    for session starts.
    """
    return actions.flatten_events(web_events(spark, data_dir), settings)


def action_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the four discovery actions and six funnel steps as one timeline.

    A discovery event produces one row, and a funnel event one row per item. Duplicates and rows
    with a null visitor or session id are kept. Columns that do not apply are empty strings.
    """
    return actions.action_log(actions.read_hits(spark, data_dir, settings))


def discovery_numbered(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number each visitor's discovery actions in time order across sessions.

    These numbers determine which action a later funnel event is attributed to.
    """
    discoveries = actions.get_discovery_actions(
        actions.read_hits(spark, data_dir, settings)
    )
    return attribution.number_discoveries(discoveries)


def funnel_ranked(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each funnel action with the rank of its attributed discovery action.

    `lvl_1_rank` is the rank of a discovery action in the same session at the same microsecond. It
    falls back to the highest rank assigned earlier in the session, then to 0.
    """
    return attribution.rank_funnel_actions(actions.read_hits(spark, data_dir, settings))


def attribution_fanout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find funnel actions that are overcounted because they match multiple discovery actions.

    Each appears once per discovery action at the same microsecond. `discoveries` is the number of
    matches.
    """
    return attribution.find_fanout_actions(actions.read_hits(spark, data_dir, settings))


def session_attributes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one device, location, channel and campaign per session id.

    Each attribute is the maximum value in the session, so they may come from different events.
    Events with a null session id are grouped into one row.
    """
    return journey.aggregate_session_attributes(
        actions.read_hits(spark, data_dir, settings)
    )


def purchase_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate purchases per session id and product, as stored in the journey table.

    Each line item adds the full order revenue to `revenue`, and adds 1 to `items` if the order has
    a non-null quantity.
    """
    return journey.aggregate_purchase_totals(
        actions.read_hits(spark, data_dir, settings)
    )


def revenue_on_other_steps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find non-purchase journey rows that have revenue and therefore inflate totals.

    A purchased product's revenue is repeated on its impressions, clicks and views in that session.
    """
    return journey.find_non_purchase_revenue(
        journey.read_journey(spark, data_dir, settings)
    )
