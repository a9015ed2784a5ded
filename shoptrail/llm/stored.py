"""Persist a model, index or layout across applications as a Parquet table with JSON metadata."""

import json

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.files import HadoopFolder


def store(folder: str, name: str, df: DataFrame, metadata: dict) -> None:
    """Write the table `<name>` before `<name>.json`, so an interrupted write cannot be loaded.

    Arrays in the metadata are serialized as lists. Existing data is never overwritten.
    """
    df.write.parquet(f"{folder}/{name}")
    metadata_json = json.dumps(metadata, default=lambda array: array.tolist())
    HadoopFolder(df.sparkSession, folder).write_text(f"{name}.json", metadata_json)


def load_artifact(
    spark: SparkSession, folder: str, name: str
) -> tuple[DataFrame, dict]:
    """Load the DataFrame and metadata written by `store`."""
    metadata = json.loads(HadoopFolder(spark, folder).read_text(f"{name}.json"))
    return spark.read.parquet(f"{folder}/{name}"), metadata
