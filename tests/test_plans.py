"""Test the physical plan properties that the jobs need to scale to a large export."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoptrail import build_journey
from shoptrail.functions.times import MINUTE
from shoptrail.plans.actions import action_log, explode_items, read_hits
from shoptrail.plans.journey import (
    aggregate_purchase_totals,
    read_journey,
    build_sorted_journey,
)
from shoptrail.plans.last_touch import last_touch_journey
from shoptrail.registry import QUERIES
from shoptrail.reports.discovery import step_sessions
from shoptrail.sources.export import web_events
from shoptrail.sources.scratch import staged
from tests.builders import to_dataframe, make_event
from tests.results import assert_rows_equal, get_executed_plan


@pytest.fixture(autouse=True)
def as_if_large(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.maxMetadataStringLength", 5000)


def get_event_scan_fields(plan: str) -> list[str]:
    """Return the ReadSchema of each web_events scan in the plan."""
    return re.findall(r"web_events\.parquet.*ReadSchema: (.*)", plan)


def test_scan_prunes_unused_nested_fields(spark, awkward_dir):
    (fields,) = get_event_scan_fields(
        get_executed_plan(explode_items(web_events(spark, awkward_dir)))
    )
    assert "items:array<struct<item_id:string,promotion_name:string>>" in fields
    assert (
        "event_params:array<struct<key:string,value:struct<int_value:bigint>>>"
        in fields
    )


def test_event_name_and_shard_filters_are_pushed_down(spark, awkward_dir):
    plan = get_executed_plan(aggregate_purchase_totals(read_hits(spark, awkward_dir)))
    assert (
        "EqualTo(event_name,purchase)" in plan
        and "GreaterThanOrEqual(shard,20201101)" in plan
    )


@pytest.mark.parametrize("build", [action_log, last_touch_journey])
def test_plan_has_single_scan_and_no_joins(spark, awkward_dir, build):
    plan = get_executed_plan(build(read_hits(spark, awkward_dir)))
    assert len(get_event_scan_fields(plan)) == 1 and "Join" not in plan


def test_export_is_rescanned_only_for_selected_session_attributes_after_staging(
    spark, awkward_dir
):
    journey_df = read_journey(spark, awkward_dir)
    assert get_event_scan_fields(get_executed_plan(step_sessions(journey_df))) == []
    (fields,) = get_event_scan_fields(
        get_executed_plan(journey_df.select("category", "revenue"))
    )
    assert not re.search("geo|items|ecommerce|string_value", fields)


@pytest.mark.parametrize("name", ["discovery_volume", "discovery_weekly_trend"])
def test_count_queries_prune_sku_and_unused_session_attributes(
    spark, awkward_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search("sku|item_id|geo|traffic_source", plan)


def test_journey_plan_avoids_python_udfs_and_unscalable_operators(spark, awkward_dir):
    plan = get_executed_plan(read_journey(spark, awkward_dir))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


@pytest.mark.parametrize("column", ["disco_action", "category", "revenue"])
def test_each_join_distributes_long_session_across_partitions(spark, column):
    rows = [
        make_event(event_name, i * 40 * MINUTE, f"product-{i % 100}", user="kiosk")
        for i in range(2000)
        for event_name in ("view_search_results", "view_item", "purchase")
    ]
    journey_df = build_journey(staged(to_dataframe(spark, rows))).select(column)
    partition_counts = (
        journey_df.groupBy(F.spark_partition_id(), column).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 4000
    assert max(row["count"] for row in partition_counts) < 4000 / 3


def test_sort_distributes_duplicate_events_across_partitions(spark):
    events = staged(to_dataframe(spark, [make_event("view_item", 0, "A")] * 4000))
    partition_ids = (
        build_sorted_journey(events)
        .select(F.spark_partition_id().alias("task"))
        .collect()
    )
    assert (
        len(partition_ids) == 4000 and max(Counter(partition_ids).values()) < 4000 / 3
    )


def test_all_three_journey_joins_split_skewed_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    duplicates_df = to_dataframe(
        spark, [make_event("purchase", 0, "A", total_item_quantity=1)] * 40_000
    )
    journey_df = build_journey(staged(duplicates_df.repartition(8)))
    counts_df = journey_df.groupBy("disco_action", "category", "items").count()
    assert get_executed_plan(counts_df).count("skew=true") == 3
    assert_rows_equal(counts_df, [("navigation", None, 40_000, 40_000)])
