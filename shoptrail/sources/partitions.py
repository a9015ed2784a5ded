"""Writers for Parquet output partitioned by a column.

By default, Spark sorts each task's rows by the partition column. Nested events take about 50 times
their Parquet size in memory, so that sort spills several times the table's size. Concurrent writers
avoid the sort, provided each task writes to fewer partitions than its open file limit.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from math import ceil
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.files import HadoopFolder
from shoptrail.sources.scratch import create_scratch_folder, scratch_scope

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file needs its own buffers. At this limit, a task falls back to sorting remaining rows.
MAX_OPEN_FILES = 64

# Each pass may require a full scan, so data that needs more passes is staged by range instead.
MAX_WRITE_PASSES = 4

# Target staged input size per task, since each task writes one file per partition in its range.
STAGED_BYTES_PER_TASK = 128 << 20

# One session entry per active write using this module's limit. Streams write from multiple threads.
_active_write_sessions: list[SparkSession] = []
_active_write_sessions_lock = Lock()


def write_partitioned(
    df: DataFrame, path: str, column: str, sort_by: Sequence[Column | str] = ()
) -> None:
    """Append Parquet files to `path`, partitioned by `column` and optionally sorted."""
    if sort_by:
        sorted_df = df.sortWithinPartitions(column, *sort_by)
        sorted_df.write.parquet(path, mode="append", partitionBy=column)
    else:
        with _allow_concurrent_writers(df.sparkSession):
            df.write.parquet(path, mode="append", partitionBy=column)


def write_in_passes(df: DataFrame, path: str, column: str) -> None:
    """Append Parquet files to `path`, limiting the partitions per pass to avoid sorting.

    `df` is evaluated multiple times, so it must be deterministic and should be file-backed.
    """
    with _allow_concurrent_writers(df.sparkSession), scratch_scope():
        max_fanout = int(df.sparkSession.conf.get(MAX_OPEN_FILES_KEY)) - 1
        for pass_df in (
            _plan_write_passes(df, column, max_fanout) if max_fanout > 0 else [df]
        ):
            pass_df.write.parquet(path, mode="append", partitionBy=column)


def _plan_write_passes(df: DataFrame, column: str, max_fanout: int) -> list[DataFrame]:
    """Split `df` by `column` only if a task would write to more than `max_fanout` partitions.

    Range splits are preferred because the scan can skip files outside each range.
    """
    key = F.col(column)
    tasks = df.groupBy(F.spark_partition_id()).agg(F.collect_set(key).alias("met"))
    partitions = tasks.select(
        F.explode("met").alias("folder"), F.size("met").alias("crowd")
    )
    fanouts = dict(partitions.groupBy("folder").max("crowd").collect())
    if max(fanouts.values(), default=0) <= max_fanout:
        return [df]
    if len(fanouts) > MAX_WRITE_PASSES * max_fanout:
        return _split_round_robin(df, column, fanouts, max_fanout)
    return [
        df.filter(in_range)
        for in_range in _build_range_predicates(key, fanouts, max_fanout)
    ]


def _build_range_predicates(
    key: Column, partitions: Collection, max_fanout: int
) -> list[Column]:
    """Build predicates that split more than `max_fanout` partition values into ranges.

    Nulls go in the last range because it is the smallest.
    """
    range_size = ceil(len(partitions) / ceil(len(partitions) / max_fanout))
    bounds = sorted(partitions)[range_size::range_size]
    inner_ranges = [(key >= low) & (key < high) for low, high in pairwise(bounds)]
    return [key < bounds[0], *inner_ranges, key.isNull() | (key >= bounds[-1])]


def _split_round_robin(
    df: DataFrame, column: str, fanouts: Mapping, max_fanout: int
) -> list[DataFrame]:
    """Assign partitions to write passes round-robin, or repartition if that needs too many passes.

    Consecutive dates are spread evenly across passes, so the pass count depends on per-task fan-out
    rather than the length of the history. `fanouts` maps each partition value to the maximum number
    of partitions written by any task that contains it.
    """
    key, partitions = F.col(column), sorted(fanouts)
    fanout = F.count_distinct(F.struct(key)).alias("crowd")
    for num_passes in range(
        ceil(max(fanouts.values()) / max_fanout), MAX_WRITE_PASSES + 1
    ):
        pass_cases = (
            F.when(key.isin(partitions[n::num_passes]), n) for n in range(1, num_passes)
        )
        pass_id = F.coalesce(*pass_cases, F.lit(0))
        tasks = df.groupBy(F.spark_partition_id(), pass_id.alias("turn")).agg(fanout)
        if tasks.filter(F.col("crowd") > max_fanout).isEmpty():
            return [df.filter(pass_id == n) for n in range(num_passes)]
    return [_repartition_via_scratch(df, column, fanouts, max_fanout)]


def _repartition_via_scratch(
    df: DataFrame, column: str, partitions: Collection, max_fanout: int
) -> DataFrame:
    """Repartition via scratch files so that each task handles one range of partition values.

    Nested events take a fifth as much space in Parquet as in shuffle files. Falls back to a shuffle
    only if the number of ranges exceeds the per-task open file limit.
    """
    if len(partitions) > max_fanout**2:
        return df.hint("rebalance", column)
    spark = df.sparkSession
    ranges = _build_range_predicates(F.col(column), partitions, max_fanout)
    range_id = F.coalesce(*(F.when(in_range, n) for n, in_range in enumerate(ranges)))
    scratch = HadoopFolder(spark, create_scratch_folder(spark))
    write_partitioned(
        df.select("*", range_id.alias("staged_range")), scratch.path, "staged_range"
    )

    def read_range(name: str) -> DataFrame:
        range_folder = HadoopFolder(spark, f"{scratch.path}/{name}")
        # Use at least two tasks: Spark would run a union of single-partition inputs as one task.
        num_tasks = max(2, ceil(range_folder.total_bytes() / STAGED_BYTES_PER_TASK))
        return (
            spark.read.schema(df.schema).parquet(range_folder.path).coalesce(num_tasks)
        )

    return reduce(DataFrame.union, map(read_range, scratch.names()))


@contextmanager
def _allow_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session has its own limit."""
    with _active_write_sessions_lock:
        has_user_limit = (
            spark not in _active_write_sessions
            and spark.conf.get(MAX_OPEN_FILES_KEY, None) is not None
        )
        if not has_user_limit:
            spark.conf.set(MAX_OPEN_FILES_KEY, MAX_OPEN_FILES)
            _active_write_sessions.append(spark)
    try:
        yield
    finally:
        if not has_user_limit:
            with _active_write_sessions_lock:
                _active_write_sessions.remove(spark)
                if spark not in _active_write_sessions:
                    spark.conf.unset(MAX_OPEN_FILES_KEY)
