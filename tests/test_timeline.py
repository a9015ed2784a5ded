"""Test time-sliced running aggregates against a pure Python reference implementation."""

import random

from pyspark.sql import functions as F

from shoptrail.operators.timeline import (
    SLICE_WIDTH,
    before_current_row,
    from_current_row,
    after_current_row,
    up_to_current_row,
    with_running,
)
from shoptrail.sources.frames import create_small_dataframe
from tests.results import assert_rows_equal

TIMELINE_SCHEMA = "key string, time long, tie int, value long"


def make_random_rows() -> list[tuple]:
    """Generate rows with null keys and values, ties, and negative and slice-boundary timestamps."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["a", "a", "b", "", None]),
            rng.randrange(-4, 9) * SLICE_WIDTH + rng.choice([-1, 0, 0, 1, 77]),
            tiebreaker,
            rng.choice([None, None, *range(-3, 4)]),
        )
        for tiebreaker in range(300)
    ]


def reference_aggregate(agg_func, rows, key, in_frame):
    values = [
        v
        for k, time, tiebreaker, v in rows
        if k == key and v is not None and in_frame(time, tiebreaker)
    ]
    return agg_func(values) if values else None


def test_inclusive_aggregates_include_tied_rows(spark):
    rows, value = make_random_rows(), F.col("value")
    result = with_running(
        create_small_dataframe(spark, rows, TIMELINE_SCHEMA),
        ["key"],
        ["time"],
        total=up_to_current_row(F.sum, value),
        least=from_current_row(F.min, value),
    )

    def make_expected_row(key, time, tiebreaker, value):
        total = reference_aggregate(
            sum, rows, key, lambda other_time, _: other_time <= time
        )
        minimum = reference_aggregate(
            min, rows, key, lambda other_time, _: other_time >= time
        )
        return key, time, tiebreaker, value, total, minimum

    assert_rows_equal(result, [make_expected_row(*row) for row in rows])


def test_exclusive_aggregates_exclude_current_row(spark):
    rows, value = make_random_rows(), F.col("value")
    result = with_running(
        create_small_dataframe(spark, rows, TIMELINE_SCHEMA),
        ["key"],
        ["time", "tie"],
        before=before_current_row(F.sum, value),
        after=after_current_row(F.sum, value),
    )

    def make_expected_row(key, time, tiebreaker, value):
        preceding_sum = reference_aggregate(
            sum, rows, key, lambda *sort_key: sort_key < (time, tiebreaker)
        )
        following_sum = reference_aggregate(
            sum, rows, key, lambda *sort_key: sort_key > (time, tiebreaker)
        )
        return key, time, tiebreaker, value, preceding_sum, following_sum

    assert_rows_equal(result, [make_expected_row(*row) for row in rows])


def test_skewed_key_is_distributed_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(20_000).selectExpr(
        "'kiosk' AS key", f"id * {SLICE_WIDTH // 20} AS time"
    )
    running_count_df = with_running(
        df, ["key"], ["time"], number=up_to_current_row(F.sum, F.lit(1))
    )
    partition_stats = (
        running_count_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("number"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 20_000 / 5
    assert max(running_count for _, _, running_count in partition_stats) == 20_000
