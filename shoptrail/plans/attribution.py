"""Attribute funnel actions to discovery actions using the same-microsecond rule.

Each visitor's discovery actions are ranked in time order. An action takes effect only if its
session has a funnel event at the same microsecond, for example when both were sent in one batch.
That event gets the action's rank, and later events in the session inherit the highest rank
assigned so far.

The result depends only on session and timestamp, so it is computed once per distinct pair and
joined back to the events at the end.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.values import map_values
from shoptrail.operators.joins import explode_range, skew_safe_join
from shoptrail.operators.timeline import up_to_current_row, with_running
from shoptrail.plans.actions import (
    get_discovery_actions,
    get_funnel_events,
    filter_known_sessions,
    explode_skus,
    materialize_action_hits,
)
from shoptrail.sources.scratch import staged
from shoptrail.vocabulary import DISCOVERY_METHODS, NAVIGATION

SESSION_KEY = ("session_id",)

# A set of discovery methods is encoded as a bitmask. The empty set represents navigation.
_METHOD_BIT = {method: 1 << index for index, method in enumerate(DISCOVERY_METHODS)}
_METHOD_SETS = [
    [method for method, bit in _METHOD_BIT.items() if mask & bit] or [NAVIGATION]
    for mask in range(1 << len(DISCOVERY_METHODS))
]


def number_discoveries(discoveries: DataFrame) -> DataFrame:
    """Number each visitor's discovery actions from 1, across sessions, as `lvl_1_rn`.

    Timestamp ties are broken by label, then session. Null visitor ids count as one visitor.
    """
    order_columns = ["hit_time", "disco_action", "session_id"]
    counts = discoveries.groupBy("user_pseudo_id", *order_columns).agg(
        F.count("*").alias("copies")
    )
    running_counts = with_running(
        counts,
        ["user_pseudo_id"],
        order_columns,
        last=up_to_current_row(F.sum, F.col("copies")),
    )
    first_row_number = F.col("last") - F.col("copies") + 1
    return explode_range(
        running_counts, first_row_number, F.col("last"), "lvl_1_rn"
    ).select("user_pseudo_id", "lvl_1_rn", "session_id", "hit_time", "disco_action")


def rank_funnel_actions(hits: DataFrame) -> DataFrame:
    """Return funnel actions with their attributed discovery rank as `lvl_1_rank`, or 0 if none.

    An action that matches multiple discovery actions produces one row per match.
    """
    actions = materialize_action_hits(hits)
    ranked = _with_discovery_rank(
        get_funnel_events(actions),
        _number_session_discoveries(get_discovery_actions(actions)),
        SESSION_KEY,
    )
    return _explode_funnel_actions(ranked, "lvl_1_rank")


def find_fanout_actions(hits: DataFrame) -> DataFrame:
    """Return ranked funnel actions that match multiple discovery actions, with the match count."""
    join_keys = [*SESSION_KEY, "hit_time"]
    ranked_discoveries = staged(
        _number_session_discoveries(get_discovery_actions(hits)).select(
            *join_keys, "lvl_1_rank"
        )
    )
    discovery_counts = ranked_discoveries.groupBy(*join_keys).agg(
        F.count("*").alias("discoveries")
    )
    fanout_ranks = skew_safe_join(
        ranked_discoveries,
        discovery_counts.filter("discoveries > 1"),
        join_keys,
        "inner",
    )
    fanout_events = skew_safe_join(
        filter_known_sessions(get_funnel_events(hits)), fanout_ranks, join_keys, "inner"
    )
    return _explode_funnel_actions(fanout_events, "lvl_1_rank", "discoveries")


def label_funnel_events(
    funnel_events: DataFrame,
    discoveries: DataFrame,
    session_key: Sequence[str] = SESSION_KEY,
) -> DataFrame:
    """Add `disco_action` to the funnel events that have a session id.

    `discoveries` must contain the full discovery history of every visitor in those sessions.
    Visitors who share a session can have the same rank, in which case an event produces one row
    per label.

    Labels are resolved on the much smaller set of discovery actions and packed into the low bits
    of the rank. This preserves rank order and avoids an extra join on the funnel events.
    """
    ranked_discoveries = _number_session_discoveries(discoveries).withColumn(
        "methods", map_values("disco_action", _METHOD_BIT)
    )
    if "user_pseudo_id" not in session_key:
        join_keys = [*session_key, "lvl_1_rank"]
        method_masks = ranked_discoveries.groupBy(*join_keys).agg(
            F.bit_or("methods").alias("methods")
        )
        ranked_discoveries = skew_safe_join(
            ranked_discoveries.drop("methods"), method_masks, join_keys
        )
    rank = F.col("lvl_1_rank")
    packed_ranks = ranked_discoveries.withColumn(
        "lvl_1_rank", rank * len(_METHOD_SETS) + F.col("methods")
    )
    labels = F.lit(_METHOD_SETS)[(rank % len(_METHOD_SETS)).cast("int")]
    ranked_events = _with_discovery_rank(funnel_events, packed_ranks, session_key)
    return ranked_events.withColumn("disco_action", F.explode(labels)).drop(
        "lvl_1_rank"
    )


def _with_discovery_rank(
    funnel_events: DataFrame, ranked_discoveries: DataFrame, session_key: Sequence[str]
) -> DataFrame:
    """Join funnel events to each rank at their timestamp, falling back to the inherited rank."""
    join_keys = [*session_key, "hit_time"]
    funnel_events = filter_known_sessions(funnel_events)
    direct_ranks = staged(ranked_discoveries.select(*join_keys, "lvl_1_rank"))
    max_ranks = (
        direct_ranks.unionByName(
            funnel_events.select(*join_keys), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(
            F.max("lvl_1_rank").alias("largest"),
            F.bool_or(F.isnull("lvl_1_rank")).alias("has_funnel_event"),
        )
        .filter("has_funnel_event")
        .drop("has_funnel_event")
    )
    inherited_ranks = (
        with_running(
            max_ranks,
            session_key,
            ["hit_time"],
            carried=up_to_current_row(F.max, F.col("largest")),
        )
        .filter("largest IS NULL")
        .select(*join_keys, F.coalesce("carried", F.lit(0)).alias("lvl_1_rank"))
    )
    user_scoped = "user_pseudo_id" in session_key
    return skew_safe_join(
        funnel_events,
        direct_ranks.unionByName(inherited_ranks),
        join_keys,
        "inner",
        nulls_match=user_scoped,
    )


def _number_session_discoveries(discoveries: DataFrame) -> DataFrame:
    """Rank discovery actions, then drop those without a session, which still consume a rank."""
    return filter_known_sessions(number_discoveries(discoveries)).withColumnRenamed(
        "lvl_1_rn", "lvl_1_rank"
    )


def _explode_funnel_actions(events: DataFrame, *extra_columns: str) -> DataFrame:
    return explode_skus(events).select(
        "user_pseudo_id",
        "session_id",
        "hit_time",
        "funnel_action",
        "sku",
        *extra_columns
    )
