"""Query entry points for running the models on a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cinetally.catalog.movies import load_movies
from cinetally.models import break_even, genre, revenue, segments
from cinetally.sources.sinks import write_parquet
from cinetally.workspace import scratch_folder

logger = logging.getLogger(__name__)
