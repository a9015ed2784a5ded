"""Predict a visit's purchase probability from the features available at its first product view."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import events as E
from shoptrail.functions.times import day_start_micros
from shoptrail.plans.actions import visit_events
from shoptrail.sources.scratch import staged
from shoptrail.vocabulary import VISIT_KEY

# Each feature flags whether the mapped event occurred at or before the visit's first product view.
PRIOR_EVENT_FEATURES = {
    "searched": "view_search_results",
    "clicked_promotion": "select_promotion",
    "saw_list": "view_item_list",
    "clicked_item": "select_item",
    "is_first_visit": "first_visit",
}
FEATURES = ["device", "medium", "is_returning", "is_signed_in", *PRIOR_EVENT_FEATURES]

# Standard deviation of the zero-mean prior. Sets the L2 penalty, which shrinks with more data.
COEFFICIENT_PRIOR_STD = 0.4


def build_visit_features(events: DataFrame, cutoff: date) -> DataFrame:
    """Build features as of the first product view, plus a purchase label, for visits with a view.

    `is_training` marks visits with a view before the cutoff. Their labels ignore later events.
    """
    event_time = F.col("event_timestamp")
    view = F.struct(
        event_time.alias("viewed_at"),
        F.lower("device.category").alias("device"),
        F.lower("traffic_source.medium").alias("medium"),
        (E.param("ga_session_number", "int_value") > 1).alias("is_returning"),
        F.isnotnull("user_id").alias("is_signed_in"),
    )
    purchase_time = F.when(E.event_name_in("purchase"), event_time)
    visits = (
        visit_events(
            events.filter(
                E.event_name_in("view_item", "purchase", *PRIOR_EVENT_FEATURES.values())
            )
        )
        .groupBy(*VISIT_KEY)
        .agg(
            F.min(F.when(E.event_name_in("view_item"), view)).alias("view"),
            F.max(purchase_time).alias("last_purchase"),
            F.max(F.when(event_time < day_start_micros(cutoff), purchase_time)).alias(
                "last_known_purchase"
            ),
            *(
                F.min(F.when(E.event_name_in(e), event_time)).alias(name)
                for name, e in PRIOR_EVENT_FEATURES.items()
            ),
        )
        .dropna(subset="view")
    )
    viewed_at = F.col("view.viewed_at")
    is_training = viewed_at < day_start_micros(cutoff)
    last_purchase_time = F.when(is_training, F.col("last_known_purchase")).otherwise(
        F.col("last_purchase")
    )
    flags = {name: F.col(name) <= viewed_at for name in PRIOR_EVENT_FEATURES}
    flags |= {"purchased": last_purchase_time > viewed_at, "is_training": is_training}
    return visits.select(
        *VISIT_KEY,
        "view.*",
        *(F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()),
    )


def purchase_rate(visits: DataFrame) -> float:
    """Return the fraction of visits with a purchase, or 0 if there are no visits."""
    return visits.agg(F.avg(F.col("purchased").cast("int"))).first()[0] or 0.0


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression, or a constant model if there are fewer than two classes.

    All features are categorical, so the optimizer iterates over their few distinct combinations,
    weighted by count, rather than over individual visits.
    """
    label = F.col("purchased").cast("double").alias("label")
    counts_df = staged(train_df.groupBy(*FEATURES, label).count())
    class_counts = dict(counts_df.groupBy("label").agg(F.sum("count")).collect())
    if len(class_counts) < 2:
        rate = max(class_counts, default=0.0)
        statement = f"SELECT *, double({rate}) AS probability FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    regression = LogisticRegression(
        weightCol="count",
        probabilityCol="chances",
        regParam=1 / (COEFFICIENT_PRIOR_STD**2 * sum(class_counts.values())),
        standardization=False,
        tol=1e-4,
    )
    hasher = FeatureHasher(numFeatures=1024, inputCols=FEATURES, outputCol="features")
    return Pipeline(stages=[hasher, regression]).fit(counts_df)


def score(model: PipelineModel, visits: DataFrame) -> DataFrame:
    """Return each visit's purchase label and predicted `probability`."""
    scored_df = model.transform(visits)
    if "chances" in scored_df.columns:
        scored_df = scored_df.withColumn("probability", vector_to_array("chances")[1])
    return scored_df.select(
        "user_pseudo_id",
        "session_id",
        F.timestamp_micros("viewed_at").alias("view_time"),
        "purchased",
        "probability",
    )


def evaluate_scores(scores: DataFrame, training_rate: float) -> DataFrame:
    """Return one row with ROC AUC, log loss and the baseline loss of predicting `training_rate`."""
    labeled_df = scores.withColumn("label", F.col("purchased").cast("double"))
    has_both_classes = labeled_df.select("label").distinct().count() == 2
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(labeled_df) if has_both_classes else None
    predictions = {
        "log_loss": F.col("probability"),
        "baseline_log_loss": F.lit(training_rate),
    }
    losses = (
        F.avg(-F.log(F.greatest(1 - F.abs(F.col("label") - prob), F.lit(1e-15)))).alias(
            name
        )
        for name, prob in predictions.items()
    )
    return labeled_df.agg(
        F.count("*").alias("visits"),
        F.lit(auc).cast("double").alias("roc_area"),
        *losses,
    )
