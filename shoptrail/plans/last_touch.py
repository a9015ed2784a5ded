"""Last-touch attribution: credit the visit's latest discovery action, with no lookback limit.

Ties at the same microsecond go to the label that sorts last. Visits with a null visitor id are
identified by session id alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import explode_range
from shoptrail.operators.timeline import up_to_current_row, with_running
from shoptrail.plans.actions import (
    filter_action_hits,
    get_discovery_actions,
    filter_known_sessions,
    explode_skus,
)
from shoptrail.vocabulary import NAVIGATION, VISIT_KEY


def forward_fill_last_touch(timeline: DataFrame) -> DataFrame:
    """Return non-discovery rows with `disco_action` and `disco_time` filled from the last touch.

    `timeline` must contain pre-aggregated rows with a visit key and `hit_time`, including the
    discovery actions.
    """
    touch = F.when(F.isnotnull("disco_action"), F.struct("hit_time", "disco_action"))
    attribution_columns = {
        "disco_action": F.coalesce("touch.disco_action", F.lit(NAVIGATION)),
        "disco_time": F.col("touch.hit_time"),
    }
    return (
        with_running(
            timeline, VISIT_KEY, ["hit_time"], touch=up_to_current_row(F.max, touch)
        )
        .filter("disco_action IS NULL")
        .withColumns(attribution_columns)
        .drop("touch")
    )


def with_last_touch(df: DataFrame, hits: DataFrame) -> DataFrame:
    """Add `disco_action` and `disco_time` to pre-aggregated rows with a visit key and `hit_time`."""
    touches = filter_known_sessions(get_discovery_actions(hits)).distinct()
    return forward_fill_last_touch(df.unionByName(touches, allowMissingColumns=True))


def last_touch_journey(hits: DataFrame) -> DataFrame:
    """Return one row per funnel action that has a session id, attributed to its last touch.

    Events are scanned once. Duplicates are collapsed to one row with a count before the window
    and expanded again afterwards.
    """
    event_columns = ["user_pseudo_id", "session_id", "hit_time", "funnel_action"]
    timeline = (
        filter_known_sessions(filter_action_hits(hits))
        .groupBy(*event_columns, "skus", "disco_action")
        .count()
    )
    expanded = explode_range(
        forward_fill_last_touch(timeline), F.lit(1), F.col("count"), "copy"
    )
    return explode_skus(expanded).select(
        *event_columns, "sku", "disco_action", "disco_time"
    )
