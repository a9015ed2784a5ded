"""Readers for a data directory that stores each input as `<name>.parquet`.

An input can be a single file, a directory of files, a directory of `shard=<name>` partitions, or a
table written by one of the jobs. The last two layouts support partition pruning by shard range.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.sources import schemas
from shoptrail.sources.files import HadoopFolder
from shoptrail.sources.frames import create_small_dataframe
from shoptrail.sources.tables import Table


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events from `path` using the declared nested schema."""
    return _read(spark, path, schemas.EVENTS)


def read_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Return the actual schema of the files under `path`."""
    table = Table(spark, path)
    return (table.read() if table.exists() else spark.read.parquet(path)).schema


def events_path(data_dir: str) -> str:
    return f"{data_dir}/web_events.parquet"


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all collected events."""
    return read_events(spark, events_path(data_dir))


def restated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full re-exports of restated shards."""
    return _read(spark, f"{data_dir}/restated_events.parquet", schemas.RESTATED_EVENTS)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw JSON events that have not been ingested yet."""
    return _read(spark, f"{data_dir}/export_lines.parquet", schemas.EXPORT_LINES)


def product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalogue's change log."""
    return _read(spark, f"{data_dir}/product_feed.parquet", schemas.PRODUCT_FEED)


def promotion_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduled start and end times of on-site promotions."""
    return _read(
        spark, f"{data_dir}/promotion_flights.parquet", schemas.PROMOTION_FLIGHTS
    )


def feature_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the experiment's featured-method assignments, or an empty DataFrame if no log exists."""
    path = f"{data_dir}/feature_log.parquet"
    if not HadoopFolder(spark, path).exists():
        return create_small_dataframe(spark, [], schemas.FEATURE_LOG)
    return _read(spark, path, schemas.FEATURE_LOG)


def source_file_metadata(df: DataFrame) -> Column:
    """Return a struct with the `path`, `size` and `modified` time of each row's source file."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        # An empty table has no data files, so it has no `_metadata` column.
        metadata = F.lit(None).cast(
            "struct<file_path string, file_size long, file_modification_time timestamp>"
        )
    return F.struct(
        metadata["file_path"].alias("path"),
        metadata["file_size"].alias("size"),
        metadata["file_modification_time"].alias("modified"),
    )


def compute_shard_fingerprints(events: DataFrame) -> dict[str, int]:
    """Hash each shard's file metadata to detect added, removed or rewritten files."""
    files = events.select(
        "shard", source_file_metadata(events).alias("file")
    ).distinct()
    return dict(
        sorted(files.groupBy("shard").agg(F.bit_xor(F.xxhash64("file"))).collect())
    )


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    table = Table(spark, path)
    if table.exists():
        return table.read().select(*schema.names)
    return spark.read.schema(schema).parquet(path)
