"""Build each visitor's cross-session path of discovery methods, up to the first purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.values import funnel_step_in
from shoptrail.operators.timeline import (
    before_current_row,
    after_current_row,
    with_running,
)
from shoptrail.plans.actions import filter_action_hits, filter_known_visitors
from shoptrail.vocabulary import PURCHASE

# Initial and terminal states of a path. Intermediate states are discovery methods.
START, BOUGHT, LOST = "start", "bought", "lost"

# Sentinel timestamps, in microseconds, that sort before and after every event.
_DAWN, _NEVER = -(2**62), 2**62


def build_path_transitions(hits: DataFrame) -> DataFrame:
    """Build one row per visitor transition from `state` to `next_state`, sequenced by `time`.

    Touches with the same discovery method and microsecond are deduplicated. Methods at the same
    microsecond are ordered alphabetically, ahead of any purchase at that microsecond.
    """
    hit_micros = F.unix_micros("hit_time")
    is_touch = F.col("touch").isNotNull()
    # Each hit also contributes to a null-touch row, which yields the initial and terminal states.
    touch_keys = F.array_distinct(F.array(F.lit(None), "disco_action"))
    grouped = (
        filter_known_visitors(filter_action_hits(hits))
        .withColumn("touch", F.explode(touch_keys))
        .groupBy(
            "user_pseudo_id", "touch", F.when(is_touch, hit_micros).alias("touched_at")
        )
        .agg(F.min(F.when(funnel_step_in(PURCHASE), hit_micros)).alias("bought_at"))
    )
    states = F.when(is_touch, F.array("touch")).otherwise(
        F.array(F.lit(START), F.when(F.isnull("bought_at"), LOST).otherwise(BOUGHT))
    )
    path_states = grouped.withColumn("state", F.explode(states)).select(
        "user_pseudo_id",
        F.when(F.col("state") == START, _DAWN)
        .otherwise(F.coalesce("touched_at", "bought_at", F.lit(_NEVER)))
        .alias("time"),
        F.col("state").isin(BOUGHT, LOST).alias("is_end"),
        "state",
    )
    order_columns = ["time", "is_end", "state"]
    return (
        with_running(
            path_states,
            ["user_pseudo_id"],
            order_columns,
            has_ended=before_current_row(F.max, F.col("is_end")),
            next=after_current_row(F.min, F.struct(*order_columns)),
        )
        .filter("NOT is_end AND has_ended IS NOT TRUE")
        .select(
            "user_pseudo_id", "time", "state", F.col("next.state").alias("next_state")
        )
    )
