"""Entry points for running the approximate queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.estimates import audiences, items
from shoptrail.functions.events import event_name_in
from shoptrail.plans.actions import read_hits
from shoptrail.plans.journey import read_journey
from shoptrail.settings import DEFAULTS, Settings
from shoptrail.sources.export import web_events
from shoptrail.sources.tables import save_table


def approx_funnel_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate sessions and visitors per discovery method, funnel step and device.

    Action counts are exact. Distinct counts come from HyperLogLog sketches with a standard error
    of 0.8%.
    """
    return audiences.estimate_funnel_audiences(read_journey(spark, data_dir, settings))


def approx_rolling_reach(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write `reach_sketches` and use it to estimate visitors per step over 1, 7 and 28 days.

    The table has one small sketch per UTC day and step. Sketches are mergeable, so other windows
    can be computed without rereading the events.
    """
    sketches = audiences.build_daily_sketches(read_hits(spark, data_dir, settings))
    return audiences.estimate_rolling_reach(
        save_table(sketches, output_dir, "reach_sketches")
    )


def approx_discovery_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the audience overlap between discovery methods.

    For each pair of methods, theta sketches estimate the visitor count of each method, their
    intersection and their union.
    """
    return audiences.estimate_audience_overlap(read_hits(spark, data_dir, settings))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per funnel event, to show where expensive products drop off.

    Returns four quantiles of the finite prices per event name and item category, across all shards.
    Each quantile is an observed price.
    """
    return items.estimate_price_quantiles(web_events(spark, data_dir))


def approx_dominant_skus(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return products that account for at least 0.5% of a funnel step's actions.

    There are no false negatives. Products just below the threshold may be included, as counts can
    be off by 0.05% of the step's total.
    """
    return items.find_frequent_products(read_hits(spark, data_dir, settings))


def visitor_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a visitor sample to `sampled_events` and return event and purchase counts per visitor.

    Sampled visitors keep all their events, so the sample supports funnel and path analysis.
    Selection is deterministic and depends only on the visitor id and `seed`.
    """
    sample = audiences.sample_visitors(web_events(spark, data_dir), rate, seed)
    return (
        save_table(sample, output_dir, "sampled_events")
        .groupBy("user_pseudo_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(event_name_in("purchase")).alias("purchases"),
        )
    )
