"""Build the product catalogue from its change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import ntz_to_micros

DELETED = "deleted"

ATTRIBUTES = ("revision_id", "updated_at", "item_name", "category_path", "list_price")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each product by `updated_at`, including deletions.

    Ties are broken by arrival order, keeping the highest `revision_id`.
    """
    payload = F.struct(*ATTRIBUTES, "status")
    latest_revision = F.max_by(payload, F.struct("updated_at", "revision_id")).alias(
        "newest"
    )
    return (
        revisions.groupBy("item_id").agg(latest_revision).select("item_id", "newest.*")
    )


def drop_deleted_products(latest_revisions: DataFrame) -> DataFrame:
    """Drop products whose latest revision is a deletion."""
    return latest_revisions.filter(F.col("status") != DELETED).select(
        "item_id", *ATTRIBUTES
    )


def get_current_products(revisions: DataFrame) -> DataFrame:
    """Return the catalogue snapshot after applying all revisions."""
    return drop_deleted_products(get_latest_revisions(revisions))


def build_price_history(revisions: DataFrame) -> DataFrame:
    """Build each product's `status` and `list_price` history, with effective time `since`."""
    return revisions.groupBy("item_id", ntz_to_micros("updated_at").alias("since")).agg(
        F.max_by("status", "revision_id").alias("status"),
        F.max_by("list_price", "revision_id").alias("list_price"),
    )
