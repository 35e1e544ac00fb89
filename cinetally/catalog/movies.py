"""The analysis-ready catalog: cleaned columns, profit and ROI, and array versions of the delimited name columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.catalog.cleaning import add_kpis, clean_movies
from cinetally.functions import fields
from cinetally.operators.columns import existing_columns
from cinetally.sources.tables import read_table

# A name may contain the delimiter, so these delimited columns are also kept as arrays.
NAME_ARRAY_COLUMNS = {
    "genres": "genre_names",
    "production_companies": "company_names",
    "production_countries": "country_names",
    "spoken_languages": "language_names",
}


def prepare_movies(raw: DataFrame, where: Column | None = None) -> DataFrame:
    """Clean raw records for analysis, applying the ``where`` filter to the cleaned columns.

    The result is lazy, so unused columns are pruned from the scan.
    """
    name_arrays = {
        NAME_ARRAY_COLUMNS[column]: F.col(f"{column}.name")
        for column in existing_columns(raw, NAME_ARRAY_COLUMNS)
    }
    return add_kpis(clean_movies(raw, extra=name_arrays, where=where))


def load_movies(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> DataFrame:
    """Read the ``raw_movies`` table from ``data_dir`` and prepare it for analysis."""
    return prepare_movies(read_table(spark, data_dir, "raw_movies"), where)


def get_name_array(movies: DataFrame, column: str) -> Column:
    """Return a delimited column's names as an array. Stored clean tables lack the arrays, so the string is split."""
    array_column = NAME_ARRAY_COLUMNS.get(column)
    return (
        F.col(array_column)
        if array_column in movies.columns
        else fields.split_names(F.col(column))
    )


def get_genres(movies: DataFrame) -> Column:
    """Return a movie's distinct, non-empty genres."""
    return fields.distinct_names(get_name_array(movies, "genres"))


def get_companies(movies: DataFrame) -> Column:
    """Return a movie's distinct, non-empty production companies."""
    return fields.distinct_names(get_name_array(movies, "production_companies"))


def actors() -> Column:
    """Return a movie's distinct, non-empty cast names."""
    return fields.distinct_names(F.col("cast"))


def release_year() -> Column:
    return F.year("release_date").alias("year")


def collection_status() -> Column:
    return fields.collection_status(F.col("belongs_to_collection")).alias(
        "collection_status"
    )
