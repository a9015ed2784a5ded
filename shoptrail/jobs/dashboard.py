"""Build the dashboard tables from a published journey table without rereading events."""

import logging

from pyspark.sql import SparkSession

from shoptrail.jobs.publish import TOTALS_TABLE
from shoptrail.plans.journey import TABLE_NAME
from shoptrail.reports import discovery, marketing, products
from shoptrail.settings import InvalidInputError
from shoptrail.sources.scratch import scratch_scope
from shoptrail.sources.tables import Table

log = logging.getLogger(__name__)

REPORTS = {
    "discovery_volume": discovery.volume,
    "discovery_funnel": discovery.step_sessions,
    "discovery_conversion": discovery.conversion,
    "discovery_revenue_per_unit": discovery.revenue_per_unit,
    "discovery_weekly_trend": discovery.weekly_trend,
    "dashboard_cube": discovery.filter_cube,
    "product_funnel": products.funnel_by_product,
    "top_products_by_discovery": products.best_sellers,
    "campaign_promotion_audit": marketing.promotion_conversion_by_campaign,
}


def refresh_dashboard(spark: SparkSession, folder: str) -> list[str]:
    """Rebuild missing or stale reports from the run published in `folder` and return their names."""
    journey_table = Table(spark, f"{folder}/{TABLE_NAME}")
    run_id = journey_table.note("run")
    if run_id is None or run_id != Table(spark, f"{folder}/{TOTALS_TABLE}").note("run"):
        raise InvalidInputError(f"{folder} holds no complete publication")
    tables = {name: Table(spark, f"{folder}/dashboard/{name}") for name in REPORTS}
    stale_reports = [
        name for name, table in tables.items() if table.note("run") != run_id
    ]
    journey_df = journey_table.read()
    for name in stale_reports:
        with scratch_scope():
            tables[name].replace(REPORTS[name](journey_df), run=run_id)
        log.info("wrote %s", tables[name].path)
    return stale_reports
