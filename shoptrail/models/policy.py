"""Learn a policy that selects the discovery method to feature for a returning visitor.

A trial is a visit that the shop's experiment randomly assigned a featured method, and the reward is
a purchase. Without an experiment log, the first method used in each visit is taken instead. That
method is self-selected, so the result can motivate an experiment but does not prove causality.

Spark aggregates the trials into a few hundred groups by context and method. Each method's purchase
rate is fitted to those as an additive model of device, channel and previous method. A context only
deviates from the best constant method if another beats it by more than one standard error.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import events as E
from shoptrail.functions.times import day_start_micros, ntz_to_micros
from shoptrail.operators.joins import skew_safe_join, with_group_share
from shoptrail.operators.timeline import before_current_row, with_running
from shoptrail.plans.actions import filter_known_visitors
from shoptrail.settings import Settings
from shoptrail.sources.frames import create_small_dataframe
from shoptrail.sources.scratch import staged
from shoptrail.vocabulary import DISCOVERY_METHODS, NAVIGATION, VISIT_KEY

CONTEXT_COLUMNS = ["device", "channel", "previous_method"]

# Placeholders for a first visit's previous method, and for a rare or missing device or channel.
NO_METHOD, OTHER = "none", "other"
# Keep only this many of the most frequent devices and channels, to bound the number of groups.
MAX_CATEGORIES = 8
# Strength, in trials, of the prior that shrinks each effect toward zero.
PRIOR_TRIALS = 20

METRICS_SCHEMA = (
    "trials long, observed_rate double, policy_rate double, policy_error double, "
    "constant_method string, constant_rate double, constant_error double, gain_error double"
)


def build_visit_contexts(events: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per visit with its context, first method (`opened_with`) and purchase times.

    A visitor's events with no session id are grouped into one additional visit.
    """
    event_time = F.col("event_timestamp")
    method = E.discovery_method(settings)
    purchase_time = F.when(E.event_name_in("purchase"), event_time)

    def first_non_null(value: Column) -> Column:
        return F.min(
            F.when(value.isNotNull(), F.struct(event_time, value.alias("value")))
        )["value"]

    visits = staged(
        filter_known_visitors(events)
        .groupBy(E.session_id().alias("session_id"), "user_pseudo_id")
        .agg(
            F.min(event_time).alias("time"),
            first_non_null(F.lower("device.category")).alias("device"),
            first_non_null(F.lower("traffic_source.medium")).alias("channel"),
            F.coalesce(first_non_null(method), F.lit(NAVIGATION)).alias("opened_with"),
            F.max(purchase_time).alias("last_purchase"),
            F.max(
                F.when(event_time < day_start_micros(settings.cutoff), purchase_time)
            ).alias("last_known_purchase"),
        )
    )
    order_cols = ["time", "session_id"]
    previous_visit = before_current_row(F.max, F.struct(*order_cols, "opened_with"))
    context_cols = {
        name: _bucket_rare_values(visits, name) for name in ("device", "channel")
    }
    context_cols["previous_method"] = F.coalesce(
        "previous.opened_with", F.lit(NO_METHOD)
    )
    lagged_df = with_running(
        visits, ["user_pseudo_id"], order_cols, previous=previous_visit
    )
    return lagged_df.withColumns(context_cols).drop("previous")


def aggregate_trials(
    visits: DataFrame, experiment_log: DataFrame, settings: Settings
) -> pd.DataFrame:
    """Aggregate trial counts, weights and squared weights by period, context, method and reward.

    Trials are weighted by inverse propensity. Only the first assignment in each visit is used.
    """
    if experiment_log.isEmpty():
        trials = visits.withColumn("method", F.col("opened_with"))
        propensities = with_group_share(
            trials.groupBy(*CONTEXT_COLUMNS, "method").count(),
            CONTEXT_COLUMNS,
            "count",
            "chance",
        )
        trials = skew_safe_join(trials, propensities, [*CONTEXT_COLUMNS, "method"])
    else:
        assignment = F.struct(
            ntz_to_micros("shown_at").alias("time"), "decision_id", "method", "chance"
        )
        assignments = experiment_log.withColumnRenamed("probability", "chance").groupBy(
            *VISIT_KEY
        )
        assignments = assignments.agg(F.min(assignment).alias("draw")).select(
            *VISIT_KEY, "draw.*"
        )
        is_valid = F.col("method").isin(*DISCOVERY_METHODS, NAVIGATION) & (
            F.col("chance") > 0
        )
        trials = assignments.where(is_valid & (F.col("chance") <= 1)).join(
            visits.drop("time"), [*VISIT_KEY]
        )
    is_training = F.col("time") < day_start_micros(settings.cutoff)
    last_purchase_time = F.when(is_training, F.col("last_known_purchase")).otherwise(
        F.col("last_purchase")
    )
    reward = F.when(last_purchase_time >= F.col("time"), 1).otherwise(0)
    grouped_trials = trials.groupBy(
        is_training.alias("is_training"),
        *CONTEXT_COLUMNS,
        "method",
        reward.alias("reward"),
    )
    totals = grouped_trials.agg(
        F.count("*").alias("trials"),
        F.sum(1 / F.col("chance")).alias("weight"),
        F.sum(F.pow("chance", -2)).alias("squares"),
    )
    return totals.toArrow().to_pandas()


def fit_policy(train_stats: pd.DataFrame, visits: DataFrame) -> DataFrame:
    """Return each context's `featured` method, the best `constant_method` and their fitted rates."""
    contexts = visits.select(*CONTEXT_COLUMNS).distinct().toArrow().to_pandas()
    design = np.column_stack(
        [np.ones(len(contexts)), pd.get_dummies(contexts, dtype=float)]
    )
    context_index = pd.MultiIndex.from_frame(contexts)
    prior_precision = np.diag([1e-6] + [PRIOR_TRIALS] * (design.shape[1] - 1))
    lower_bounds, rates, variances = {}, {}, {}
    for method, stats in train_stats.groupby("method"):
        features = design[
            context_index.get_indexer(pd.MultiIndex.from_frame(stats[CONTEXT_COLUMNS]))
        ]
        weights = (stats.weight * stats.weight.sum() / stats.squares.sum()).to_numpy()
        unscaled_cov = np.linalg.inv(features.T * weights @ features + prior_precision)
        # Laplace smoothing: add one success and one failure so small samples do not look certain.
        mean = (weights @ stats.reward + 1) / (weights.sum() + 2)
        lower_bounds[method] = mean - np.sqrt(mean * (1 - mean) / weights.sum())
        rates[method] = np.clip(
            design @ unscaled_cov @ (features.T * weights) @ stats.reward, 0, 1
        )
        variances[method] = (
            mean * (1 - mean) * (design @ unscaled_cov * design).sum(axis=1)
        )
    constant_method = max(lower_bounds, key=lower_bounds.get, default=NAVIGATION)

    def recommend_method(i: int) -> tuple:
        def penalized_rate(method: str) -> float:
            std_error = np.sqrt(variances[method][i] + variances[constant_method][i])
            return rates[method][i] - std_error * (method != constant_method)

        featured_method = max(rates, key=penalized_rate, default=constant_method)
        return (
            featured_method,
            constant_method,
            *(
                rates[name][i] if rates else None
                for name in (featured_method, constant_method)
            ),
        )

    columns = [
        f"{name} string" for name in (*CONTEXT_COLUMNS, "featured", "constant_method")
    ]
    return create_small_dataframe(
        visits.sparkSession,
        [(*context, *recommend_method(i)) for i, context in enumerate(context_index)],
        ", ".join([*columns, "expected_rate double", "constant_rate double"]),
    )


def build_next_visit_contexts(visits: DataFrame) -> DataFrame:
    """Build each visitor's next-visit context, assuming they reuse their last device and channel."""
    latest_visit = F.max(
        F.struct("time", "session_id", "device", "channel", "opened_with")
    )
    return (
        visits.groupBy("user_pseudo_id")
        .agg(latest_visit.alias("latest"))
        .select("user_pseudo_id", "latest.*")
        .select(
            "user_pseudo_id",
            "device",
            "channel",
            F.col("opened_with").alias("previous_method"),
        )
    )


def apply_policy(policy: DataFrame, next_visits: DataFrame) -> DataFrame:
    """Return the method to feature for each visit and its `uplift` over the best constant method."""
    uplift = (F.col("expected_rate") - F.col("constant_rate")).alias("uplift")
    recommendations = skew_safe_join(next_visits, policy, CONTEXT_COLUMNS)
    return recommendations.select(
        *next_visits.columns, "featured", "expected_rate", uplift
    )


def evaluate(policy: DataFrame, holdout_stats: pd.DataFrame) -> DataFrame:
    """Return one row of observed and estimated purchase rates, or no rows if there are no trials.

    The learned policy and the best constant policy are both evaluated by self-normalized inverse
    propensity scoring (SNIPS) on the trials assigned their chosen method. The error columns are
    standard errors, and `gain_error` is the standard error of the difference.
    """
    stats = holdout_stats.merge(policy.toArrow().to_pandas(), on=CONTEXT_COLUMNS)
    if stats.empty:
        return create_small_dataframe(policy.sparkSession, [], METRICS_SCHEMA)

    def estimate_rate(method_col: str) -> tuple[float, pd.Series]:
        """Return the estimated rate and each trial's influence on it per unit of weight."""
        weight_scale = (stats.method == stats[method_col]) / stats.weight[
            stats.method == stats[method_col]
        ].sum()
        rate = (weight_scale * stats.weight) @ stats.reward
        return rate, weight_scale * (stats.reward - rate)

    def standard_error(influence: pd.Series) -> float:
        return np.sqrt(influence**2 @ stats.squares)

    (rate, influence), (constant_rate, constant_influence) = estimate_rate(
        "featured"
    ), estimate_rate("constant_method")
    row = (
        stats.trials.sum(),
        np.average(stats.reward, weights=stats.trials),
        *(rate, standard_error(influence)),
        *(
            stats.constant_method.iloc[0],
            constant_rate,
            standard_error(constant_influence),
        ),
        standard_error(influence - constant_influence),
    )
    return create_small_dataframe(
        policy.sparkSession, [[None if pd.isna(x) else x for x in row]], METRICS_SCHEMA
    )


def _bucket_rare_values(visits: DataFrame, column: str) -> Column:
    counts = (
        visits.dropna(subset=column)
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), column)
    )
    top_values = [row[column] for row in counts.limit(MAX_CATEGORIES).collect()]
    return F.when(F.col(column).isin(top_values), F.col(column)).otherwise(OTHER)
