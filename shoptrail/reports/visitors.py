"""Visitor profiles, cohort retention, conversion paths and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import vocabulary as V
from shoptrail.functions.times import utc_week
from shoptrail.functions.values import funnel_step_in
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import top_k
from shoptrail.plans.actions import filter_action_hits, filter_known_visitors
from shoptrail.plans.paths import BOUGHT, START, build_path_transitions
from shoptrail.sources.scratch import staged

METHOD_COUNT_COLUMNS = {
    V.LISTING_LANDING: "plp_landings",
    V.PRODUCT_LANDING: "pdp_landings",
    V.PROMOTION: "promotion_clicks",
    V.SEARCH: "searches",
}


def build_visitor_profiles(hits: DataFrame) -> DataFrame:
    """Aggregate discovery method usage, sessions and purchases per visitor."""
    kind = F.col("kind")
    action_kind = F.coalesce(
        "disco_action", F.when(funnel_step_in(V.PURCHASE), V.PURCHASE)
    )
    # Each hit yields a session id and, optionally, an action timestamp for the distinct counts.
    count_keys = F.array(
        F.struct(F.lit("session").alias("kind"), F.col("session_id").alias("value")),
        F.struct(action_kind.alias("kind"), F.unix_micros("hit_time").alias("value")),
    )
    visitors = (
        filter_known_visitors(filter_action_hits(hits))
        .select("user_pseudo_id", "hit_time", F.inline(count_keys))
        .filter(kind.isNotNull())
        .groupBy("user_pseudo_id", "kind", "value")
        .agg(F.max("hit_time").alias("hit_time"))
        .withColumn("disco_action", F.when(kind.isin(*V.DISCOVERY_METHODS), kind))
        .groupBy("user_pseudo_id")
        .agg(
            *(
                F.count_if(kind == method).alias(name)
                for method, name in METHOD_COUNT_COLUMNS.items()
            ),
            _first_touch().alias("first_touch"),
            F.count(F.when(kind == "session", F.col("value"))).alias("sessions"),
            F.count_if(kind == V.PURCHASE).alias("purchases"),
            F.max("hit_time").alias("last_seen"),
        )
    )
    max_count = F.greatest(*METHOD_COUNT_COLUMNS.values(), F.lit(1))
    top_methods = (
        F.when(F.col(METHOD_COUNT_COLUMNS[m]) == max_count, m)
        for m in sorted(METHOD_COUNT_COLUMNS)
    )
    return visitors.select(
        "user_pseudo_id",
        *METHOD_COUNT_COLUMNS.values(),
        F.coalesce(*top_methods, F.lit(V.NAVIGATION)).alias("favourite"),
        _touch_method(F.col("first_touch")).alias("first_discovery"),
        "sessions",
        "purchases",
        "last_seen",
    )


def compute_cohort_retention(hits: DataFrame) -> DataFrame:
    """Count weekly active visitors and buyers by cohort week and first discovery method."""
    weekly_activity = (
        filter_known_visitors(filter_action_hits(hits))
        .groupBy("user_pseudo_id", utc_week("hit_time").alias("week"))
        .agg(
            _first_touch().alias("first_touch"),
            F.bool_or(funnel_step_in(V.PURCHASE)).alias("bought"),
        )
    )
    # Partitions of both windows contain only one row per week.
    visitor_window = Window.partitionBy("user_pseudo_id")
    cohort_window = Window.partitionBy("cohort_week", "first_discovery")
    cohort_activity = weekly_activity.withColumns(
        {
            "cohort_week": F.min("week").over(visitor_window),
            "first_discovery": _touch_method(F.min("first_touch").over(visitor_window)),
        }
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    counts = cohort_activity.groupBy("cohort_week", "first_discovery", weeks_later).agg(
        F.count("*").alias("active_users"), F.count_if("bought").alias("buyers")
    )
    cohort_size = F.max("active_users").over(cohort_window)
    return counts.select(
        "cohort_week",
        "first_discovery",
        "weeks_later",
        cohort_size.alias("cohort_users"),
        "active_users",
        "buyers",
        (F.col("active_users") / cohort_size).alias("return_rate"),
    )


def aggregate_conversion_paths(hits: DataFrame, max_length: int = 5) -> DataFrame:
    """Count visitors and buyers by their last discovery methods, collapsing consecutive repeats."""
    state_changes = build_path_transitions(hits).filter("state != next_state")
    latest = top_k(
        state_changes, ["user_pseudo_id"], [F.desc("time"), F.desc("state")], max_length
    )
    states = F.sort_array(F.collect_list(F.struct("time", "state")))["state"]
    path = F.nullif(F.array_join(F.array_remove(states, START), " > "), F.lit(""))
    return (
        latest.groupBy("user_pseudo_id")
        .agg(
            F.coalesce(path, F.lit(V.NAVIGATION)).alias("path"),
            F.bool_or(F.col("next_state") == BOUGHT).alias("bought"),
        )
        .groupBy("path")
        .agg(F.count("*").alias("users"), F.count_if("bought").alias("buyers"))
        .withColumn("conversion_rate", F.col("buyers") / F.col("users"))
    )


def resolve_identities(events: DataFrame) -> DataFrame:
    """Map each browser to a person: a connected component of browsers linked by shared accounts.

    Each browser is assigned one representative account, so only browsers with multiple accounts
    contribute edges to the connected components computation.
    """
    account = F.nullif(F.col("user_id"), F.lit("")).alias("node")
    sign_ins = staged(
        filter_known_visitors(events).select("user_pseudo_id", account).distinct()
    )
    browsers = sign_ins.groupBy("user_pseudo_id").agg(F.min("node").alias("node"))
    links = sign_ins.dropna(subset="node")
    min_accounts = links.groupBy("user_pseudo_id").agg(F.min("node").alias("target"))
    edges = skew_safe_join(
        links.withColumnRenamed("node", "source"), min_accounts, ["user_pseudo_id"]
    )
    components = connected_components(edges.filter("source != target"))

    identities = browsers.unionByName(
        links.select("node").distinct(), allowMissingColumns=True
    )
    members = staged(
        skew_safe_join(identities, components, ["node"]).select(
            "user_pseudo_id", F.coalesce("component", "node").alias("component")
        )
    )
    persons = (
        members.dropna(subset="component")
        .groupBy("component")
        .agg(
            F.min("user_pseudo_id").alias("person_id"),
            F.count("user_pseudo_id").alias("browsers"),
            F.count_if(F.isnull("user_pseudo_id")).alias("accounts"),
        )
    )
    return skew_safe_join(
        filter_known_visitors(members), persons, ["component"]
    ).select(
        "user_pseudo_id",
        F.coalesce("person_id", "user_pseudo_id").alias("person_id"),
        F.coalesce("browsers", F.lit(1)).alias("browsers"),
        F.coalesce("accounts", F.lit(0)).alias("accounts"),
    )


def _first_touch() -> Column:
    return F.min(
        F.when(F.isnotnull("disco_action"), F.struct("hit_time", "disco_action"))
    )


def _touch_method(touch: Column) -> Column:
    return F.coalesce(touch["disco_action"], F.lit(V.NAVIGATION))
