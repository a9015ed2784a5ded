"""SparkSession setup for the CLI and tests.

Results do not depend on these settings, so the library also works with any other session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that cannot be changed after Spark starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Values from spark-submit or spark-defaults.conf take precedence over these defaults.
RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the launcher's setting is used."""
    config = {**STARTUP_CONFIG, **(overrides or {})}
    builder = SparkSession.builder.appName("shoptrail").config(map=config)
    spark = (builder.master(master) if master else builder).getOrCreate()
    launch_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONFIG.items():
        if key not in config and not launch_conf.contains(key):
            spark.conf.set(key, value)
    return spark
