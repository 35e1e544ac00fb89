"""Data quality checks for issues that survive cleaning: duplicates, franchise name conflicts, implausible values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.catalog.cleaning import clean_movies
from cinetally.functions import fields, money
from cinetally.operators.joins import salted_join, with_group_totals
from cinetally.workspace import materialize

MAX_RUNTIME_MINUTES = 600


def double_entries(movies: DataFrame) -> DataFrame:
    """Find movies with different ids but the same release date, director and normalized title.

    ``canonical_id`` is the lowest id in each duplicate group and ``entries`` is the group size.
    """
    match_keys = ["plain_title", "release_date", "director"]
    candidates = (
        movies.select("id", "title", "release_date", "director")
        .withColumn("plain_title", fields.normalize_title(F.col("title")))
        .where(F.col("release_date").isNotNull() & (F.col("plain_title") != ""))
    )
    duplicates = with_group_totals(
        candidates,
        match_keys,
        [F.min("id").alias("canonical_id")],
        "entries",
        "id",
        min_size=2,
    )
    return duplicates.drop("plain_title", "director")


def split_franchises(raw: DataFrame) -> DataFrame:
    """Find collections with inconsistent names, which the franchise report counts as separate franchises.

    Returns the movie count and revenue per ``collection_id`` and ``name``, including null names.
    ``usual_name`` is the collection's most frequent non-null name.
    """
    name = F.col("name")
    name_variants = materialize(
        clean_movies(raw, extra={"collection_id": F.col("belongs_to_collection.id")})
        .dropna(subset="collection_id")
        .groupBy("collection_id", F.col("belongs_to_collection").alias("name"))
        .agg(
            F.count("*").alias("movie_count"),
            money.total_millions("revenue_musd").alias("total_revenue"),
        )
    )
    most_frequent = F.min(
        F.when(name.isNotNull(), F.struct(-F.col("movie_count"), name))
    )
    conflicts = (
        name_variants.groupBy("collection_id")
        .agg(most_frequent["name"].alias("usual_name"), F.count("*").alias("spellings"))
        .where(F.col("spellings") > 1)
    )
    return salted_join(name_variants, conflicts, ["collection_id"], spread_by="name")


def implausible_values(movies: DataFrame) -> DataFrame:
    """Return one row per movie and ``problem``, with the implausible ``value`` in millions or minutes.

    Cleaning keeps these values, and a single budget entered in millions can dominate its genre's mean ROI.
    """
    budget = F.col("budget_musd")
    revenue = F.col("revenue_musd")
    runtime = F.col("runtime")
    checks = {
        "negative_budget": F.when(budget < 0, budget),
        "budget_typed_in_millions": F.when(
            money.is_entered_in_millions(budget), budget
        ),
        "negative_revenue": F.when(revenue < 0, revenue),
        "negative_runtime": F.when(runtime < 0, runtime),
        "overlong_runtime": F.when(runtime > MAX_RUNTIME_MINUTES, runtime),
    }
    flagged = movies.withColumns(checks).unpivot(
        ["id", "title"], list(checks), "problem", "value"
    )
    return flagged.dropna(subset="value")
