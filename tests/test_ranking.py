"""Test top-k selection, global row numbers and exact quantiles against sorted lists."""

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from shoptrail.operators.ranking import (
    cumulative_counts,
    range_bucket_id,
    quantile,
    top_k,
    with_global_row_number,
)
from shoptrail.sources.frames import create_small_dataframe
from tests.results import assert_rows_equal


def test_top_k_per_group(spark):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 3), ("a", 2), (None, 5)], "key string, value int"
    )
    expected = [("a", 3, 1), ("a", 2, 2), (None, 5, 1)]
    assert_rows_equal(top_k(df, ["key"], [F.desc("value")], 2), expected)


def test_global_row_numbers_are_consecutive_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = with_global_row_number(spark.range(500), [F.desc("id")])
    assert_rows_equal(numbered_df, [(id_, 500 - id_) for id_ in range(500)])


def test_range_buckets_are_contiguous_and_balanced(spark):
    df = spark.range(3000)
    bucket_col = range_bucket_id(df, F.col("id"), 3)
    bucket_ids = [row[0] for row in df.orderBy("id").select(bucket_col).collect()]
    assert bucket_ids == sorted(bucket_ids)
    assert all(900 <= bucket_ids.count(bucket_id) <= 1100 for bucket_id in range(3))


def test_quantiles_are_exact(spark):
    rng = random.Random(8)
    groups = {
        "spread": [int(10 ** rng.uniform(0, 15)) for _ in range(501)],
        "tied": [0, 0, 0, 7, 7, 9] * 5,
        "alone": [4],
    }
    probabilities = [Fraction(1, 100), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    rows = [(key, value) for key, values in groups.items() for value in values]
    cumulative_df = cumulative_counts(
        create_small_dataframe(spark, rows, "key string, value long"), ["key"], "value"
    )
    assert_rows_equal(
        cumulative_df.groupBy("key").agg(
            *(quantile("value", p) for p in probabilities)
        ),
        [
            (
                key,
                *(
                    sorted(values)[math.ceil(p * len(values)) - 1]
                    for p in probabilities
                ),
            )
            for key, values in groups.items()
        ],
    )
