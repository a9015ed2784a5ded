"""Test that unmodified events are written straight from the scan, without a sort or shuffle."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY
from shoptrail.sources.partitions import (
    MAX_OPEN_FILES,
    MAX_OPEN_FILES_KEY,
    write_in_passes,
    write_partitioned,
)
from shoptrail.sources.scratch import get_shared_folder
from shoptrail.sources.tables import Table
from tests.builders import to_arrow_table, make_event, write_data_dir
from tests.results import assert_rows_equal, collect_sorted_rows

# Rows alternate between two shards in reverse time order, so any sort or shuffle would reorder them.
ARRIVALS = [
    make_event(
        ("view_item", "scroll")[n % 3 == 0],
        n % 2 * DAY + 99 - n,
        "A",
        user=f"u{n}",
        session=n,
    )
    for n in range(40)
]

# One file spans more shards than the per-task open file limit, and each shard's rows are non-contiguous.
MANY_DAYS = [
    make_event(name, day * DAY, "A", user=f"u{day}", session=day)
    for name in ("view_item", "purchase")
    for day in range(MAX_OPEN_FILES + 6)
]

# With a limit of four open files, there are too many shards to write as one range per pass.
HISTORY = [make_event("purchase", day * DAY, "A", user=f"u{day}") for day in range(20)]


@pytest.fixture
def arrivals_dir(tmp_path) -> str:
    return write_data_dir(tmp_path / "data", web_events=ARRIVALS)


@pytest.fixture
def folders_met(monkeypatch) -> list[int]:
    """Record the maximum number of output partitions per task for each partitioned write."""
    max_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        if partition_column := options.get("partitionBy"):
            task_counts = writer._df.groupBy(F.spark_partition_id()).agg(
                F.count_distinct(partition_column)
            )
            max_counts.append(
                max((count for _, count in task_counts.collect()), default=0)
            )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return max_counts


@pytest.fixture
def spread_folder(tmp_path, set_conf):
    """Return a factory for data directories with five rows per task, and cap open files at four."""
    set_conf(MAX_OPEN_FILES_KEY, 4)
    set_conf("spark.sql.files.maxPartitionBytes", "1m")

    def write_tables(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            table_dir = tmp_path / "spread" / f"{name}.parquet"
            table_dir.mkdir(parents=True)
            for start in range(0, len(rows), 5):
                pq.write_table(
                    to_arrow_table(rows[start : start + 5], name),
                    table_dir / f"{start}.parquet",
                )
        return str(tmp_path / "spread")

    return write_tables


def assert_arrival_order_preserved(table_dir: Path) -> None:
    for shard in ("20201201", "20201202"):
        (file,) = table_dir.rglob(f"*={shard}/*.parquet")
        expected = [row["event_timestamp"] for row in ARRIVALS if row["shard"] == shard]
        assert pq.ParquetFile(file).read()["event_timestamp"].to_pylist() == expected


@pytest.mark.parametrize("own_limit", [None, "0"])
def test_writes_all_rows_when_partitions_exceed_open_file_limit(
    spark, tmp_path, set_conf, own_limit
):
    if own_limit:
        set_conf(MAX_OPEN_FILES_KEY, own_limit)
    df = spark.range(200, numPartitions=1).withColumn(
        "key", F.col("id") % (MAX_OPEN_FILES + 3)
    )
    write_partitioned(df, str(tmp_path), "key")
    assert_rows_equal(spark.read.parquet(str(tmp_path)), collect_sorted_rows(df))
    assert spark.conf.get(MAX_OPEN_FILES_KEY, None) == own_limit


@pytest.mark.parametrize(
    ("own_limit", "folders", "tasks", "expected"),
    [
        (4, 0, 1, [0]),
        (4, 3, 1, [3]),
        (4, 4, 1, [2, 2]),
        (4, 11, 1, [3, 3, 3, 2]),
        (4, 15, 5, [3]),
        (0, 5, 1, [5]),
    ],
)
def test_passes_keep_tasks_below_open_file_limit(
    spark, tmp_path, set_conf, folders_met, own_limit, folders, tasks, expected
):
    set_conf(MAX_OPEN_FILES_KEY, own_limit)
    df = spark.range(2 * folders, numPartitions=tasks).selectExpr(
        "id", "string(id div 2) AS key"
    )
    write_in_passes(df, str(tmp_path), "key")
    assert_rows_equal(
        spark.read.schema(df.schema).parquet(str(tmp_path)), collect_sorted_rows(df)
    )
    assert folders_met == expected


@pytest.mark.parametrize(("folders", "writes"), [(7, 3), (13, 1)])
def test_passes_and_shuffle_fallback_preserve_all_rows(
    spark, tmp_path, set_conf, folders_met, folders, writes
):
    set_conf(MAX_OPEN_FILES_KEY, 4)
    set_conf("spark.sql.shuffle.partitions", 32)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_expr = f"nullif(id % {folders + 1}, 0) AS key"
    df = spark.range(60, numPartitions=1).selectExpr("id % 2 AS value", key_expr)
    write_in_passes(df, str(tmp_path), "key")
    assert_rows_equal(spark.read.parquet(str(tmp_path)), collect_sorted_rows(df))
    assert len(folders_met) == writes and max(folders_met) < 4


@pytest.mark.parametrize(
    ("key", "tasks", "expected"),
    [
        ("id", 3, [3, 3]),
        ("id", 12, [3, 3]),
        ("nullif(id, 17)", 3, [2, 2, 2]),
        ("id div 12 * 12 + id % 6 * 2 + id div 6 % 2", 4, [2, 2, 2]),
    ],
)
def test_pass_count_depends_on_partitions_per_task_not_total(
    spark, tmp_path, set_conf, folders_met, key, tasks, expected
):
    set_conf(MAX_OPEN_FILES_KEY, 4)
    df = spark.range(6 * tasks, numPartitions=tasks).selectExpr("id", f"{key} AS key")
    write_in_passes(df, str(tmp_path), "key")
    assert_rows_equal(spark.read.parquet(str(tmp_path)), collect_sorted_rows(df))
    assert folders_met == expected


@pytest.mark.parametrize(
    ("key", "tasks"),
    [
        ("id % 21", 1),
        ("string(id % 25)", 3),
        ("date_add(date'2020-12-01', int(id % 23))", 3),
        ("nullif(id % 22, 0)", 2),
    ],
)
def test_stages_partitions_by_range_when_pass_limit_is_exceeded(
    spark, tmp_path, set_conf, folders_met, key, tasks
):
    set_conf(MAX_OPEN_FILES_KEY, 6)
    df = spark.range(150, numPartitions=tasks).selectExpr(
        "id % 2 AS value", f"{key} AS key"
    )
    write_in_passes(df, str(tmp_path), "key")
    assert_rows_equal(
        spark.read.schema(df.schema).parquet(str(tmp_path)), collect_sorted_rows(df)
    )
    assert folders_met == [5, 5]


def test_failure_after_staging_leaves_table_unchanged_and_removes_scratch_files(
    spark, tmp_path, set_conf
):
    set_conf(MAX_OPEN_FILES_KEY, 6)
    df = spark.range(50, numPartitions=1).selectExpr("id", "id % 25 AS key")
    table = Table(spark, tmp_path, "key", in_passes=True)
    table.replace(df.limit(1))
    scratch_dir = Path(get_shared_folder(spark))
    original_write = DataFrameWriter.parquet
    initial_paths = set(scratch_dir.iterdir())

    def fail_after_staging(writer, path, **options):
        if not Path(path).is_relative_to(scratch_dir):
            assert set(scratch_dir.iterdir()) > initial_paths
            raise OSError("stopped by the test")
        original_write(writer, path, **options)

    with (
        patch.object(DataFrameWriter, "parquet", fail_after_staging),
        pytest.raises(OSError, match="stopped by the test"),
    ):
        table.replace(df)
    assert_rows_equal(table.read(), [(0, 0)])
    table.replace(df)
    assert_rows_equal(table.read(), collect_sorted_rows(df))
    assert set(scratch_dir.iterdir()) == initial_paths
