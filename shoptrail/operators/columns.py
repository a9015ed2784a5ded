"""Prevent repeated evaluation of expensive column expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, *col_names: str) -> DataFrame:
    """Block predicate pushdown on expensive columns without changing the data.

    Spark inlines a column's expression into every filter on it. An event parameter lookup then
    runs several times, and the generated code exceeds the JVM's size limit for compilation.
    Filters on a generator's output are not pushed down, while other filters still reach the scan.
    """
    for name in col_names:
        df = df.withColumn(name, F.explode(F.array(name)))
    return df
