"""Test skew-safe joins, range expansion and as-of joins."""

import random

import pytest
from pyspark.sql import functions as F

from shoptrail.operators.history import as_of_join
from shoptrail.operators.joins import explode_range, skew_safe_join, with_group_share
from shoptrail.sources.frames import create_small_dataframe
from tests.results import assert_rows_equal, get_executed_plan


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("left", False, [("a", 1, 10), ("b", 2, None), (None, 3, None)]),
        ("left", True, [("a", 1, 10), ("b", 2, None), (None, 3, 30)]),
        ("inner", False, [("a", 1, 10)]),
        ("left_semi", True, [("a", 1), (None, 3)]),
        ("left_anti", True, [("b", 2)]),
    ],
)
def test_skew_safe_join(spark, how, nulls_match, expected):
    left_df = create_small_dataframe(
        spark, [("a", 1), ("b", 2), (None, 3)], "key string, own int"
    )
    right_df = create_small_dataframe(
        spark, [("a", 10), (None, 30), ("z", 40)], "key string, other int"
    )
    assert_rows_equal(
        skew_safe_join(left_df, right_df, ["key"], how, nulls_match), expected
    )


def test_skew_safe_join_lets_aqe_split_skewed_partition(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 0) key", "id"
    )
    key_counts = df.groupBy("key").count()
    assert "skew=true" in get_executed_plan(
        skew_safe_join(df, key_counts, ["key"]).agg(F.max_by("id", "count"))
    )


def test_group_share_handles_null_keys_and_zero_totals(spark):
    df = create_small_dataframe(
        spark, [(None, 1), (None, 3), ("a", 0)], "key string, value int"
    )
    expected = [(None, 1, 0.25), (None, 3, 0.75), ("a", 0, None)]
    assert_rows_equal(with_group_share(df, ["key"], "value", "share"), expected)


def test_explode_range_emits_all_values_across_blocks(spark):
    ranges = [(1, 1), (-2, 1), (5, 14), (5, 14)]
    df = create_small_dataframe(spark, ranges, "first long, last long")
    assert_rows_equal(
        explode_range(df, F.col("first"), F.col("last"), "number", block=4),
        [
            (first, last, number)
            for first, last in ranges
            for number in range(first, last + 1)
        ],
    )


def test_as_of_join_matches_latest_record_at_or_before_row_time(spark):
    rng = random.Random(5)
    start_times = {
        "even": range(0, 100, 10),
        "bunched": [1, 2, 3, 4, 10**15],
        "single": [50],
    }
    history = [
        (key, since, f"{key} {since}")
        for key in start_times
        for since in start_times[key]
    ]
    times = [*range(-1, 12), 49, 50, 90, 10**15 - 1, 10**15, 10**16]
    rows = [
        (rng.choice([*start_times, "unknown", None]), rng.choice(times))
        for _ in range(300)
    ]
    result = as_of_join(
        create_small_dataframe(spark, rows, "key string, time long"),
        create_small_dataframe(spark, history, "key string, since long, state string"),
        "key",
        "time",
    )

    def get_expected_row(key, time):
        since = max(
            (since for since in start_times.get(key, ()) if since <= time), default=None
        )
        state = None if since is None else f"{key} {since}"
        return key, time, state, min(start_times.get(key, ()), default=None)

    assert_rows_equal(
        result.select("key", "time", "state", "first_since"),
        [get_expected_row(*r) for r in rows],
    )
