"""Queries that run each cleaning step in isolation over all raw records to show the effect of a single rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.catalog import cleaning
from cinetally.functions import fields
from cinetally.operators.columns import existing_columns
from cinetally.operators.topk import best_per_key
from cinetally.sources import sinks
from cinetally.sources.documents import parse_records
from cinetally.sources.tables import read_table

_OUTLINE = ("record_id", "id", "title", "status", "vote_count")
_NUMERIC = (
    "id",
    "budget",
    "revenue",
    "runtime",
    "popularity",
    "vote_count",
    "vote_average",
)
_JOINED = ("genres", "spoken_languages", "production_companies", "production_countries")


def _read_raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_movies")


def _select_clean_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    raw = _read_raw_movies(spark, data_dir)
    clean_exprs = cleaning.build_clean_expressions(raw)
    return raw.select("record_id", *[clean_exprs[name] for name in columns])


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the raw fields that no job uses."""
    return _read_raw_movies(spark, data_dir).drop(*cleaning.UNUSED_FIELDS)


def select_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cleaned columns available from the source for every record with an id, before deduplication."""
    flattened = cleaning.flatten_records(_read_raw_movies(spark, data_dir))
    return flattened.select(*existing_columns(flattened, cleaning.CLEAN_COLUMNS))


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with a null id or title."""
    return (
        _read_raw_movies(spark, data_dir)
        .dropna(subset=["id", "title"])
        .select(*_OUTLINE)
    )


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records whose status is exactly ``Released``."""
    return (
        _read_raw_movies(spark, data_dir)
        .where(fields.is_released(F.col("status")))
        .select(*_OUTLINE)
        .drop("status")
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by id, keeping each movie's top-ranked record regardless of title or status."""
    records_with_id = (
        _read_raw_movies(spark, data_dir).dropna(subset="id").select(*_OUTLINE)
    )
    return best_per_key(
        records_with_id, ["id"], [F.desc("vote_count"), F.desc("record_id")]
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the seven numeric fields of each document to numbers, regardless of their JSON type."""
    records = parse_records(
        read_table(spark, data_dir, "movie_documents"), cleaning.cleaning_input_schema()
    )
    return records.select("document_id", *_NUMERIC)


def join_nested_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate genre, language, company and country names into delimited strings."""
    return _select_clean_columns(spark, data_dir, *_JOINED)


def extract_struct_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's collection name."""
    return _select_clean_columns(spark, data_dir, "belongs_to_collection")


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's release date, returning null for invalid dates."""
    return _select_clean_columns(spark, data_dir, "release_date")


def zero_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace 0 with null in budget, revenue and runtime."""
    clean_exprs = [
        fields.zero_as_null(F.col(name)).alias(name)
        for name in ("budget", "revenue", "runtime")
    ]
    return _read_raw_movies(spark, data_dir).select("record_id", *clean_exprs)


def mask_unvoted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote count and rating, setting the rating to null when the count is 0."""
    return _select_clean_columns(spark, data_dir, "vote_count", "vote_average")


def scale_to_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert budget and revenue to millions, with null for unknown amounts."""
    return _select_clean_columns(spark, data_dir, "budget_musd", "revenue_musd")


def placeholder_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholder taglines and overviews with null."""
    return _select_clean_columns(spark, data_dir, "tagline", "overview")


def pluck_cast_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cast names as an array in billing order."""
    return _select_clean_columns(spark, data_dir, "cast")


def array_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each record's cast and crew entries."""
    return _select_clean_columns(spark, data_dir, "cast_size", "crew_size")


def first_matching_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first crew member whose job is Director."""
    return _select_clean_columns(spark, data_dir, "director")


def flatten_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalog with arrays converted to strings for CSV export."""
    return sinks.flatten_lists(cleaning.clean_movies(_read_raw_movies(spark, data_dir)))
