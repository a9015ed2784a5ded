"""Streaming jobs replayed over a data folder in arrival order, with one restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.settings import DEFAULTS, Settings
from shoptrail.sources.export import export_lines, web_events
from shoptrail.sources.tables import resolve_output_path
from shoptrail.streaming.activity import ActivitySessions
from shoptrail.streaming.follow_ups import AbandonedBaskets, PromotionPurchases
from shoptrail.streaming.ingest import LineIngest
from shoptrail.streaming.totals import HourlyFunnel
