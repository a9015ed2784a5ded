"""Sequential pattern mining: count short subsequences, with gaps allowed, in long timelines.

Most entries in a long timeline add no pattern that its prefix does not already contain. Pruning
them leaves at most C(symbols + length, length) entries: 3,003 for ten symbols and length five.
Timelines are pruned per second, hour and day, and then as a whole. The size of each collected array
is therefore bounded by the time granularity, regardless of how many rows a key has.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, HOUR, SECOND, floor_to
from shoptrail.functions.values import sum_columns, map_values

# Timelines shorter than this are not worth pruning.
_PRUNE_THRESHOLD = 32


def build_timelines(
    df: DataFrame, keys: Sequence[str], symbols: Sequence[str], max_length: int
) -> DataFrame:
    """Build the distinct timelines from rows of `keys`, `time` (in microseconds) and `symbol`.

    `entries` holds a bitmask of symbols per timestamp and contains the same patterns of up to
    `max_length` symbols as the full timeline. `count` is the number of keys with these entries.
    """
    symbol_bit = map_values(
        "symbol", {symbol: 1 << index for index, symbol in enumerate(symbols)}
    )
    chunks = df.groupBy(*keys, "time").agg(
        F.array(F.bit_or(symbol_bit)).alias("entries"), F.lit(1).alias("instants")
    )
    sorted_entries = F.flatten(
        F.sort_array(F.collect_list(F.struct("time", "entries")))["entries"]
    )
    pruned_entries = F.when(
        F.col("instants") < _PRUNE_THRESHOLD, F.col("entries")
    ).otherwise(_prune_entries(F.col("entries"), len(symbols), max_length))
    periods = [floor_to(F.col("time"), duration) for duration in (SECOND, HOUR, DAY)]
    for period in (*periods, F.lit(0)):
        merged = chunks.groupBy(*keys, period.alias("time"))
        merged = merged.agg(sorted_entries.alias("entries"), *sum_columns("instants"))
        chunks = merged.withColumn("entries", pruned_entries)
    return chunks.groupBy("entries").count()


def count_patterns(
    timelines: DataFrame, symbols: Sequence[str], max_length: int
) -> DataFrame:
    """Return each `pattern` in the output of `build_timelines` and the `count` of keys matching it.

    Each task extends patterns one symbol at a time, tracking their earliest matches across a whole
    batch of timelines. Only one partial count per task and pattern is shuffled.
    """

    # Nested functions are serialised with the task, so executors do not need this package.
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, ...], int] = defaultdict(int)
        for batch in batches:
            entries = batch["entries"].flatten().to_numpy()
            lengths = batch["entries"].value_lengths().to_numpy()
            weights = batch["count"].to_numpy()
            end_offsets = np.cumsum(lengths)

            # For each offset and symbol, store the offset just past the symbol's next occurrence.
            next_offsets = np.full((len(entries) + 1, len(symbols)), len(entries) + 1)
            offsets, symbol_indices = np.nonzero(
                entries[:, None] >> np.arange(len(symbols)) & 1
            )
            next_offsets[offsets, symbol_indices] = offsets + 1
            next_offsets = np.minimum.accumulate(next_offsets[::-1])[::-1]

            stack = [((), np.arange(len(end_offsets)), end_offsets - lengths)]
            while stack:
                prefix, row_indices, start_offsets = stack.pop()
                match_ends = next_offsets[start_offsets]
                in_bounds = match_ends <= end_offsets[row_indices, None]
                for index in np.flatnonzero(in_bounds.any(axis=0)):
                    pattern = (*prefix, symbols[index])
                    matches = in_bounds[:, index]
                    counts[pattern] += weights[row_indices[matches]].sum()
                    if len(pattern) < max_length:
                        stack.append(
                            (pattern, row_indices[matches], match_ends[matches, index])
                        )
        if counts:
            yield pa.record_batch(
                {"pattern": list(counts), "count": list(counts.values())}
            )

    partial_counts = timelines.mapInArrow(
        count_partition, "pattern array<string>, count long"
    )
    return partial_counts.groupBy("pattern").agg(F.sum("count").alias("count"))


def _prune_entries(entries: Column, num_symbols: int, max_length: int) -> Column:
    """Keep only the entries that complete a new pattern.

    `shortest` holds, per symbol, the length of the shortest new pattern that it would complete.
    """

    def merge_entry(acc: Column, entry: Column) -> Column:
        def has_symbol(index: Column) -> Column:
            return F.getbit(entry, index) == 1

        min_new_length = F.array_min(
            F.filter(acc.shortest, lambda _, index: has_symbol(index))
        )
        shortest = F.transform(
            acc.shortest,
            lambda length, index: F.least(
                F.when(~has_symbol(index), length), min_new_length + 1
            ),
        )
        updated_acc = F.struct(
            shortest.alias("shortest"), F.array_append(acc.kept, entry).alias("kept")
        )
        return F.when(min_new_length <= max_length, updated_acc).otherwise(acc)

    initial_acc = F.struct(F.array_repeat(F.lit(1), num_symbols), F.array()).cast(
        "struct<shortest: array<int>, kept: array<int>>"
    )
    return F.aggregate(entries, initial_acc, merge_entry).kept
