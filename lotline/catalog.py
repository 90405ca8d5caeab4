"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotline.layers import queries as layers
from lotline.market import queries as market
from lotline.models import queries as models
from lotline.plans import queries as plans
from lotline.quality import queries as quality
from lotline.sinks import queries as sinks
from lotline.sources import queries as sources
from lotline.streaming import queries as streaming
from lotline.warehouse import queries as warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name)
    for module in (
        layers,
        sources,
        sinks,
        plans,
        quality,
        warehouse,
        market,
        streaming,
        models,
    )
    for name in module.__all__
}
