"""Query entry points for cleaning, auditing and merging the catalog in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.catalog import (
    cleaning,
    credits,
    distortions,
    entities,
    history,
    quality,
    refetch,
)
from cinetally.catalog.movies import load_movies
from cinetally.catalog.store import CatalogStore
from cinetally.sources import sinks
from cinetally.sources.documents import parse_records
from cinetally.sources.tables import read_table
from cinetally.workspace import scratch_folder


def _read_raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_movies")


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat table of released movies and read it back."""
    return sinks.write_parquet(
        cleaning.clean_movies(_read_raw_movies(spark, data_dir)),
        scratch_folder(spark, "clean-movies"),
    )


def clean_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog, including profit and ROI, directly from JSON documents."""
    records = parse_records(
        read_table(spark, data_dir, "movie_documents"), cleaning.cleaning_input_schema()
    )
    return cleaning.add_kpis(cleaning.clean_movies(records, arrival=["document_id"]))


def export_csv_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 100 movies to a single CSV file and read it back."""
    movies = cleaning.clean_first_n_movies(
        _read_raw_movies(spark, data_dir), sinks.PREVIEW_ROWS
    )
    return sinks.write_csv_preview(movies, scratch_folder(spark, "preview"))


def movie_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's profit and ROI."""
    return load_movies(spark, data_dir).select(*cleaning.KPI_COLUMNS)


def record_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaning outcome of each raw record and quarantine the rejected ones."""
    return quality.audit_records(
        _read_raw_movies(spark, data_dir), scratch_folder(spark, "audit")
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each field that are usable, missing at the source, or nulled by cleaning."""
    return quality.field_quality(_read_raw_movies(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that conflict across repeated fetches of a movie."""
    return quality.duplicate_conflicts(_read_raw_movies(spark, data_dir))


def double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies duplicated under multiple ids."""
    return distortions.double_entries(load_movies(spark, data_dir))


def split_franchises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collections that the franchise report counts under multiple names."""
    return distortions.split_franchises(_read_raw_movies(spark, data_dir))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible budgets, revenues and runtimes that survive cleaning."""
    return distortions.implausible_values(load_movies(spark, data_dir))


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested ids that are missing, unreleased or stale."""
    return refetch.refetch_list(
        read_table(spark, data_dir, "fetch_requests"), _read_raw_movies(spark, data_dir)
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog, upsert the weekly batches, and report the net change for each movie."""
    store = CatalogStore(spark, scratch_folder(spark, "catalog"))
    store.load(_read_raw_movies(spark, data_dir))
    store.merge_deliveries(read_table(spark, data_dir, "movie_updates"))
    return store.net_changes().select(
        "id",
        "change",
        "record_id",
        "title",
        "vote_count",
        "budget_musd",
        "revenue_musd",
    )


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each movie's versions with their validity periods and read them back."""
    versions = history.movie_history(
        [
            _read_raw_movies(spark, data_dir),
            read_table(spark, data_dir, "movie_updates"),
        ]
    )
    return sinks.write_parquet(versions, scratch_folder(spark, "history"))


def export_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full cast and crew as a flat table and read it back."""
    return sinks.write_parquet(
        credits.explode_credits(_read_raw_movies(spark, data_dir)),
        scratch_folder(spark, "credits"),
    )


def export_entity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as normalized movie, entity and link tables, and read back the entities."""
    return entities.export_entities(
        _read_raw_movies(spark, data_dir), scratch_folder(spark, "entities")
    ).entities
