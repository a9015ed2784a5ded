"""Test batch jobs under interruptions, reruns and out-of-order input."""

import os

import pytest
from pyspark.sql import functions as F

from shoptrail import Table
from shoptrail.jobs import products, queries
from shoptrail.plans.actions import read_hits
from shoptrail.plans.queries import journey_table
from shoptrail.sources import export
from shoptrail.sources.scratch import staged
from tests.results import assert_matches_reference


def test_merge_handles_late_and_replayed_revisions(spark, awkward_dir, tmp_path):
    table = Table(spark, tmp_path)
    feed = export.product_feed(spark, awkward_dir)
    for remainder in (2, 0, 1, 0):
        products.merge_revisions(
            table, feed.filter(F.col("revision_id") % 3 == remainder)
        )
    assert_matches_reference(
        products.read_products(table), awkward_dir, "product_feed_merge"
    )
