"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail.estimates import queries as estimates
from shoptrail.jobs import queries as jobs
from shoptrail.models import queries as models
from shoptrail.plans import queries as plans
from shoptrail.quality import queries as quality
from shoptrail.reports import queries as reports
from shoptrail.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, jobs, reports, quality, streaming, estimates, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
