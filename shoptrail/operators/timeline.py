"""Skew-safe running totals, lag/lead values and as-of values.

A plain window sends all rows of a key to one task, and a single visitor id or session id can
account for a large share of the traffic. This module splits each key's timeline into slices and
aggregates every slice to one row. A window over those few rows computes the value carried into each
slice from the others, which is prepended to the slice as a seed row. The window over the original
rows is then partitioned by key and slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shoptrail.functions.times import MINUTE, floor_to

# Limits each key to 144 slices per day, and each window partition to ten minutes of one key.
SLICE_WIDTH = 10 * MINUTE

_SLICE_COLUMN = "_slice"

Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following each row.

    `combine` must give the same result over partial aggregates as over rows, as `F.sum`, `F.min`
    and `F.max` do. To get the previous or next value, take the maximum or minimum of a struct that
    begins with the ordering columns.
    """

    combine: Aggregate
    value: Column
    backward: bool
    inclusive: bool


def up_to_current_row(combine: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over the preceding rows, the current row and any rows tied with it."""
    return RunningAggregate(combine, value, backward=False, inclusive=True)


def from_current_row(combine: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over the following rows, the current row and any rows tied with it."""
    return RunningAggregate(combine, value, backward=True, inclusive=True)


def before_current_row(combine: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over the preceding rows only. The ordering must have no ties."""
    return RunningAggregate(combine, value, backward=False, inclusive=False)


def after_current_row(combine: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over the following rows only. The ordering must have no ties."""
    return RunningAggregate(combine, value, backward=True, inclusive=False)


def by_time(micros: Column) -> Column:
    """Map timestamps to fixed-duration slices."""
    return floor_to(micros, SLICE_WIDTH)


def by_magnitude(amount: Column) -> Column:
    """Map non-negative amounts to log-scale slices, each spanning about 0.1% of its value."""
    return F.floor(F.log1p(amount) * 1000)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slicer: Callable[[Column], Column] = by_time,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per measure, partitioned by `keys` and sorted by `order`.

    `order` must begin with a non-null timestamp or integer, which `slicer` maps monotonically to
    slices. Null keys form a group. `rows` should come from an aggregation, which prevents
    duplicates from skewing a slice and lets both passes over the rows reuse the same shuffle.
    """
    sort_col = F.col(order[0])
    is_timestamp = isinstance(rows.schema[order[0]].dataType, TimestampType)
    sort_value = F.unix_micros(sort_col) if is_timestamp else sort_col
    values = {name: measure.value for name, measure in measures.items()}
    sliced_df = rows.withColumns({_SLICE_COLUMN: slicer(sort_value)} | values)

    # Spark reuses a shuffle exchange only if both passes need the same columns, so the seed rows
    # include the remaining columns too.
    passthrough_cols = [
        name for name in rows.columns if name not in (*keys, *order, *measures)
    ]
    slice_aggregates = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
        *(measure.combine(name).alias(name) for name, measure in measures.items()),
        *(F.first(name).alias(name) for name in passthrough_cols),
    )
    seed_exprs = {
        name: measure.combine(name).over(
            _expanding_window(keys, [_SLICE_COLUMN], measure.backward, False)
        )
        for name, measure in measures.items()
    }
    seed_rows = slice_aggregates.withColumns(seed_exprs).dropna(
        how="all", subset=list(measures)
    )

    running_exprs = {
        name: measure.combine(name).over(
            _expanding_window(
                [*keys, _SLICE_COLUMN], order, measure.backward, measure.inclusive
            )
        )
        for name, measure in measures.items()
    }
    # Seed rows have a null sort key, so they sort first in either direction and are easy to drop.
    seeded_df = sliced_df.unionByName(seed_rows, allowMissingColumns=True)
    return (
        seeded_df.withColumns(running_exprs)
        .filter(sort_col.isNotNull())
        .drop(_SLICE_COLUMN)
    )


def _expanding_window(
    keys: Sequence[str], order: Sequence[str], backward: bool, inclusive: bool
) -> WindowSpec:
    """Build an expanding window. Lookahead reverses the sort, as a shrinking frame is quadratic."""
    sort_col, *tiebreakers = order
    sort_order = (
        [F.desc_nulls_first(sort_col), *map(F.desc, tiebreakers)] if backward else order
    )
    window = Window.partitionBy(*keys).orderBy(*sort_order)
    if inclusive:
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return window.rowsBetween(Window.unboundedPreceding, -1)
