"""Build a training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output (read back from Parquet) and the
data directory. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.contamination import find_benchmark_matches
from shoptrail.llm.exchange import exclude_documents
from shoptrail.llm.inputs import read_table
from shoptrail.llm.language import identify_languages
from shoptrail.llm.mixing import mix_sources
from shoptrail.llm.near_duplicates import group_near_duplicates
from shoptrail.llm.sharding import Layout, reshard
from shoptrail.sources.scratch import create_scratch_folder, scratch_scope

SHARDS = 8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages."""
    return exclude_documents(
        docs, identify_languages(docs, F.col("lang")).filter("rejected")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return exclude_documents(docs, group_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return exclude_documents(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    return mix_sources(docs).select("document.*")


def balance_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `shard` and a `slot` within it, keeping shards equal in size."""
    layout = reshard(
        Layout.dealt(docs, SHARDS), [1] * SHARDS, create_scratch_folder(spark)
    )
    sharded_doc = (
        F.col("document")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot"))
    )
    return layout.read().select(sharded_doc.alias("placed")).select("placed.*")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", even_out_sources),
    ("sharding", balance_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, freeing each stage's scratch space after its write."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        path = create_scratch_folder(spark)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
