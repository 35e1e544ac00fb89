"""Registry of predefined queries by name. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinetally.analysis import queries as analysis
from cinetally.analysis import step_queries as analysis_steps
from cinetally.catalog import queries as catalog
from cinetally.catalog import step_queries as catalog_steps
from cinetally.models import queries as models
from cinetally.network import queries as network
from cinetally.plans import queries as plans
from cinetally.sources import queries as sources
from cinetally.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plans,
        sources,
        catalog,
        analysis,
        streaming,
        network,
        models,
        catalog_steps,
        analysis_steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
