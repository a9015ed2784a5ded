"""Common column expressions shared by the reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.vocabulary import PLACEHOLDERS


def is_valid_id(identifier: Column | str) -> Column:
    """Check that a SKU or transaction id is neither null nor a placeholder. Never returns null."""
    value = F.col(identifier) if isinstance(identifier, str) else identifier
    return value.isNotNull() & ~value.isin(*PLACEHOLDERS)


def map_values(col_name: str, mapping: Mapping[str, object]) -> Column:
    """Map a column's values through a small lookup, returning null for unmapped values."""
    (first_key, result), *remaining = mapping.items()
    cases = F.when(F.col(col_name) == first_key, result)
    for value, result in remaining:
        cases = cases.when(F.col(col_name) == value, result)
    return cases


def funnel_step_in(*steps: str) -> Column:
    """Check whether `funnel_action` is one of `steps`."""
    return F.col("funnel_action").isin(*steps)


def total(value: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def max_columns(*names: str) -> list[Column]:
    """Return the maximum of each column, aliased to its original name."""
    return [F.expr(f"max({name}) AS {name}") for name in names]
