"""Top-k rows and exact quantiles for groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.timeline import (
    by_magnitude,
    from_current_row,
    up_to_current_row,
    with_running,
)
from shoptrail.sources.scratch import staged

MEDIAN = Fraction(1, 2)


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `position`.

    Spark applies the limit to each input partition before the shuffle, so only a few rows of a
    large group are shuffled.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global row number as `position`, without moving all rows to one partition."""
    # Ids increase in sort order, and their upper bits hold the partition id.
    sorted_df = staged(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    numbered_df = with_running(
        sorted_df,
        [],
        ["_id"],
        lambda row_id: F.shiftright(row_id, 33),
        position=up_to_current_row(F.sum, F.lit(1)),
    )
    return numbered_df.drop("_id")


def range_bucket_id(df: DataFrame, sort_key: Column, num_buckets: int) -> Column:
    """Return a 0-based bucket id that splits `df` into contiguous ranges of roughly equal size."""
    if num_buckets == 1:
        return F.lit(0)
    percentiles = [index / num_buckets for index in range(1, num_buckets)]
    bounds = df.agg(F.percentile_approx(sort_key, percentiles, 100)).first()[0] or []
    return sum(((sort_key > bound).cast("int") for bound in bounds), F.lit(0))


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return cumulative counts per group and distinct value. Values must be non-negative integers.

    `count` is the number of rows equal to the value, `at_most` the number less than or equal to
    it, and `at_least` the number greater than or equal to it.
    """
    return with_running(
        df.groupBy(*keys, value_col).count(),
        keys,
        [value_col],
        by_magnitude,
        at_most=up_to_current_row(F.sum, F.col("count")),
        at_least=from_current_row(F.sum, F.col("count")),
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Return an aggregate that computes the nearest-rank quantile from `cumulative_counts`."""
    group_size = F.col("at_most") + F.col("at_least") - F.col("count")
    reaches_rank = (
        F.col("at_most") * probability.denominator >= group_size * probability.numerator
    )
    return F.min(F.when(reaches_rank, F.col(value_col)))
