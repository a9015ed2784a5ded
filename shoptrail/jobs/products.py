"""Sync a stored product table with the catalogue's change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ranking import range_bucket_id
from shoptrail.plans.catalogue import drop_deleted_products, get_latest_revisions
from shoptrail.sources.tables import Table


def merge_revisions(table: Table, revisions: DataFrame) -> None:
    """Upsert and delete products. Stale and replayed revisions have no effect.

    A deleted product keeps a tombstone row so that an older revision cannot restore it.
    """
    if table.exists():
        revisions = revisions.unionByName(table.read(), allowMissingColumns=True)
    table.replace(get_latest_revisions(revisions))


def apply_change_feed(table: Table, feed: DataFrame, num_batches: int = 3) -> None:
    """Apply the full change log in arrival order, one batch at a time."""
    batch_col = range_bucket_id(feed, F.col("revision_id"), num_batches)
    for batch_id in range(num_batches):
        merge_revisions(table, feed.filter(batch_col == batch_id))


def read_products(table: Table) -> DataFrame:
    """Read the current products, excluding tombstones."""
    return drop_deleted_products(table.read())
