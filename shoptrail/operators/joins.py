"""Joins and row expansion that are robust to key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGEST_COLUMN = "_digest"
_BLOCK_COLUMN = "_block"


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join `df`, which may contain hot keys, with the per-key data in `lookup_df`.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from
    a shuffle. An input that was just grouped by the join keys does not, so a plain join would leave
    the hot key in one task. Also joining on a hash of the keys gives each input its own shuffle.
    Spark still broadcasts `lookup_df` if its measured size is small enough.
    """
    key_hash = F.xxhash64(*keys)
    left = df.withColumn(_DIGEST_COLUMN, key_hash)
    right = lookup_df.withColumn(_DIGEST_COLUMN, key_hash)
    if not nulls_match:
        return left.join(right, [_DIGEST_COLUMN, *keys], how).drop(_DIGEST_COLUMN)
    right_aliases = {key: f"_side_{key}" for key in (_DIGEST_COLUMN, *keys)}
    join_conditions = [F.col(_DIGEST_COLUMN) == F.col(right_aliases[_DIGEST_COLUMN])]
    join_conditions += [
        F.col(key).eqNullSafe(F.col(right_aliases[key])) for key in keys
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(_DIGEST_COLUMN, *right_aliases.values())


def with_group_share(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its group's `value_col` total without moving a group to one task."""
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias(output_col))
    return skew_safe_join(df, totals, keys, nulls_match=True).withColumn(
        output_col, F.try_divide(value_col, output_col)
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str, block: int = 50_000
) -> DataFrame:
    """Repeat each row for every integer from `start` to `end` inclusive. Requires `start <= end`.

    Long ranges are split into blocks, which are repartitioned before being exploded.
    """
    blocks = df.withColumn(
        _BLOCK_COLUMN, F.explode(F.sequence(start, end, F.lit(block)))
    )
    block_values = F.sequence(
        F.col(_BLOCK_COLUMN), F.least(F.col(_BLOCK_COLUMN) + (block - 1), end)
    )
    return (
        blocks.repartition(*blocks.columns)
        .withColumn(output_col, F.explode(block_values))
        .drop(_BLOCK_COLUMN)
    )
