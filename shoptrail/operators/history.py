"""As-of joins against a slowly changing dimension, such as a catalogue or a booking calendar."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.joins import skew_safe_join


def as_of_join(df: DataFrame, history: DataFrame, key: str, time_col: str) -> DataFrame:
    """Left join each row to the `history` version that was in effect at its `time_col`.

    `history` has one version per `key` and `since`; times are integers. The added `first_since`
    column distinguishes an unknown key (null) from a row that precedes the key's first version.

    Each key's history is split into as many time buckets as it has versions, and a row is only
    compared with the versions in its own bucket. `df` is never sorted, and is not shuffled either
    as long as the history is below Spark's broadcast threshold.
    """
    key_window = Window.partitionBy(key)
    intervals = history.withColumns(
        {
            "_until": F.lead("since").over(key_window.orderBy("since")),
            "first_since": F.min("since").over(key_window),
            "_last_since": F.max("since").over(key_window),
            "_entries": F.count("*").over(key_window),
        }
    )
    bucket_spec_cols = ["first_since", "_last_since", "_entries"]
    bucket_specs = intervals.filter(F.col("_until").isNull()).select(
        key, *bucket_spec_cols
    )
    bucketed_history = (
        intervals.withColumn(
            "_cell",
            F.explode(F.sequence(_time_bucket("since"), _time_bucket("_until"))),
        )
        .withColumnRenamed(key, "_key")
        .drop(*bucket_spec_cols)
    )
    join_conditions = [
        F.col(key) == F.col("_key"),
        _time_bucket(time_col) == F.col("_cell"),
        F.col("since") <= F.col(time_col),
        F.col("_until").isNull() | (F.col(time_col) < F.col("_until")),
    ]
    joined_df = skew_safe_join(df, bucket_specs, [key]).join(
        bucketed_history, join_conditions, "left"
    )
    return joined_df.drop("_key", "_cell", "_until", "_last_since", "_entries")


def _time_bucket(time_col: str) -> Column:
    """Return a time's bucket index. The last bucket covers later times and null (open) ends."""
    offset = f"greatest(least({time_col}, _last_since), first_since) - first_since"
    return F.expr(f"({offset}) div ((_last_since - first_since) div _entries + 1)")
