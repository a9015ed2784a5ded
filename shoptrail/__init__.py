"""Discovery-to-purchase analytics for web shops, on Spark."""

from shoptrail.plans.journey import build_journey
from shoptrail.settings import Settings, ShardRange
from shoptrail.sources.export import read_events
from shoptrail.sources.tables import Table

__all__ = ["Settings", "ShardRange", "Table", "build_journey", "read_events"]
