"""Entry points that run each model on a data directory."""

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.models import conversion, policy, propensity, recommendations, segments
from shoptrail.plans.actions import read_hits
from shoptrail.plans.journey import read_labelled_events
from shoptrail.settings import DEFAULTS, Settings
from shoptrail.sources.export import feature_log, web_events
from shoptrail.sources.scratch import staged
from shoptrail.sources.tables import resolve_output_folder, save_table


def conversion_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute bootstrap confidence intervals to check whether the conversion ranking is reliable.

    Each method's rate is the share of viewing sessions that also purchased under that method. `low`
    and `high` are the bounds of its 95% percentile interval.
    """
    return conversion.bootstrap_intervals(
        read_labelled_events(spark, data_dir, settings)
    )


def conversion_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each discovery method's effect on purchase odds, controlling for the others.

    The odds ratios come from a lightly regularised logistic regression over visits. They are null
    unless the data contains both converting and non-converting visits.
    """
    return conversion.estimate_odds_ratios(read_hits(spark, data_dir, settings))


def markov_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute buyers to discovery methods using Markov chain removal effects.

    Visitors' paths through the methods form a Markov chain. A method's `removal_effect` is the
    fraction of the conversion rate that is lost when every path reaching that method ends there.
    """
    return conversion.compute_removal_effects(read_hits(spark, data_dir, settings))


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a purchase model, score the holdout visits, and write `propensity_quality`.

    Each visit is scored using features as of its first product view. Training data ends at
    `settings.cutoff`. Scores come from the reloaded model and are written to `propensity_scores`.
    """
    folder = resolve_output_folder(spark, output_dir)
    model_path = f"{folder}/propensity_models/{uuid4().hex}"
    visits = staged(
        propensity.build_visit_features(web_events(spark, data_dir), settings.cutoff)
    )
    train_df = visits.filter("is_training")
    propensity.fit(train_df).save(model_path)

    scores = propensity.score(
        PipelineModel.load(model_path), visits.filter("NOT is_training")
    )
    scores = save_table(scores, folder, "propensity_scores")
    metrics = propensity.evaluate_scores(scores, propensity.purchase_rate(train_df))
    save_table(
        metrics.withColumn("model_path", F.lit(model_path)),
        folder,
        "propensity_quality",
    )
    return scores


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write `recommendations` (ten unseen products per visitor) and `recommendation_quality`.

    Training and prior weight tuning use only data from before `settings.cutoff`. The quality table
    reports the share of returning visitors who later interacted with a recommended product,
    alongside the same hit rate for a popularity baseline.
    """
    folder = resolve_output_folder(spark, output_dir)
    events = web_events(spark, data_dir)
    interactions = staged(recommendations.build_interactions(events, settings))
    prior = recommendations.tune_prior_weight(events, settings)
    candidates_df = staged(
        recommendations.candidates(interactions.filter("is_training"), prior)
    )
    recs = save_table(
        recommendations.select_top_candidates(candidates_df, "score"),
        folder,
        "recommendations",
    )
    save_table(
        recommendations.compute_hit_rates(recs, candidates_df, interactions),
        folder,
        "recommendation_quality",
    )
    return recs


def visitor_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Segment visitors by discovery method usage; write `visitor_segments` and `segment_centres`.

    Visitors are clustered into four segments by each method's share of their discovery actions.
    Segment 0 is the largest.
    """
    folder = resolve_output_folder(spark, output_dir)
    method_shares = staged(
        segments.compute_method_shares(read_hits(spark, data_dir, settings))
    )
    fitted_segments = segments.fit_segments(method_shares)
    save_table(
        segments.summarize_segments(method_shares, fitted_segments),
        folder,
        "segment_centres",
    )
    return save_table(
        segments.assign_segments(method_shares, fitted_segments),
        folder,
        "visitor_segments",
    )


def personalization_policy(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write `featured_methods`: the discovery method to feature for each visitor.

    The policy is trained on the feature log's experiment data up to `settings.cutoff` and written
    to `policy`. `policy_quality` compares it on holdout trials with featuring the same method for
    every visitor.
    """
    folder = resolve_output_folder(spark, output_dir)
    visits = staged(policy.build_visit_contexts(web_events(spark, data_dir), settings))
    next_visits = staged(policy.build_next_visit_contexts(visits))
    trial_stats = policy.aggregate_trials(
        visits, feature_log(spark, data_dir), settings
    )
    contexts = visits.unionByName(next_visits, allowMissingColumns=True)
    fitted_policy = save_table(
        policy.fit_policy(trial_stats[trial_stats.is_training], contexts),
        folder,
        "policy",
    )
    save_table(
        policy.evaluate(fitted_policy, trial_stats[~trial_stats.is_training]),
        folder,
        "policy_quality",
    )
    return save_table(
        policy.apply_policy(fitted_policy, next_visits), folder, "featured_methods"
    )
