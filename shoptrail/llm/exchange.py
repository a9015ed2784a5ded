"""Grouping, join and shuffle helpers that keep task memory and broadcast sizes bounded."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.arrays import run_offsets
from shoptrail.sources.scratch import staged

RequestHandler = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield each key with an iterator of its batches. Rows must be sorted by the integer `keys`."""

    def split_by_key():
        for batch in batches:
            values = [batch[key].fill_null(0).to_numpy() for key in keys]
            null_masks = [
                batch[key].is_null().to_numpy(zero_copy_only=False) for key in keys
            ]
            offsets = run_offsets(*values, *null_masks)
            for start, end in zip(offsets, offsets[1:]):
                key_batch = batch.slice(start, end - start)
                yield tuple(key_batch[key][0].as_py() for key in keys), key_batch

    for key, group in groupby(split_by_key(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def cogroup_lookup(
    lookup: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    build_handler: Callable[[pa.Table], RequestHandler],
    schema: str,
) -> DataFrame:
    """Cogroup by `keys`, loading each key's `lookup` rows into memory and streaming its requests.

    The lookup rows per key must be bounded; the requests need not be. `build_handler` takes a key's
    lookup table, which may be empty, and returns the function that handles its requests.
    """

    def handle_requests(batches):
        loaded_key, handler = None, None
        for (*key, is_request), group in group_sorted_batches(
            batches, [*keys, "is_request"]
        ):
            if not is_request:
                loaded_key = key
                handler = build_handler(pa.Table.from_batches(group))
                continue
            for batch in group:
                if key != loaded_key:
                    loaded_key = key
                    handler = build_handler(batch.schema.empty_table())
                yield from handler(batch)

    combined = lookup.withColumn("is_request", F.lit(0)).unionByName(
        requests.withColumn("is_request", F.lit(1)), allowMissingColumns=True
    )
    sorted_rows = combined.repartition(*keys).sortWithinPartitions(*keys, "is_request")
    return sorted_rows.mapInArrow(handle_requests, schema)


def select_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` rows with the highest `count`, using a threshold to avoid a sort."""
    count_bucket = F.floor(F.log2("count") * 8)
    total_rows, min_bucket = 0, None
    for bucket, n_rows in sorted(
        counts.groupBy(count_bucket).count().collect(), reverse=True
    ):
        total_rows += n_rows
        if total_rows <= limit:
            min_bucket = bucket
    return counts.filter(count_bucket >= F.lit(min_bucket)).toArrow()


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger a driver GC so Spark promptly deletes the shuffle files of finished queries.

    Spark's ContextCleaner only removes shuffles that the driver JVM has garbage collected.
    """
    spark._jvm.System.gc()


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the documents whose `doc_id` is in `excluded`, using a null-safe anti join.

    The ids are staged so Spark knows their size and avoids shuffling the text when they are few.
    """
    excluded_ids = staged(excluded.select("doc_id")).alias("unwanted")
    join_condition = F.col("documents.doc_id").eqNullSafe(F.col("unwanted.doc_id"))
    return documents.alias("documents").join(excluded_ids, join_condition, "left_anti")
