"""Find movies by actor, director and genres. Name matching is exact, including case and whitespace."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.catalog.movies import get_name_array
from cinetally.operators.joins import lookup_join

_BY_ACTOR, _BY_DIRECTOR, _BY_GENRE, _BY_NOTHING = range(4)


def has_actor(actor: str) -> Column:
    return F.array_contains("cast", actor)


def has_director(director: str) -> Column:
    return F.col("director") == director


def has_genres(terms: Sequence[str]) -> Column:
    """Check that every term is a substring of ``genres``, so ``Action`` also matches ``Live Action``."""
    return reduce(and_, [F.col("genres").contains(term) for term in terms], F.lit(True))


def has_exact_genres(movies: DataFrame, genres: Sequence[str]) -> Column:
    """Check that every given genre exactly matches one of a movie's genres."""
    return reduce(
        and_,
        [F.array_contains(get_name_array(movies, "genres"), genre) for genre in genres],
        F.lit(True),
    )


def rating_desc_sort_key() -> Column:
    """Return an ascending sort key that puts the highest ratings first and nulls last."""
    return F.coalesce(-F.col("vote_average"), F.lit(math.inf))


def runtime_asc_sort_key() -> Column:
    """Return an ascending sort key for runtime, with nulls first."""
    return F.coalesce("runtime", F.lit(-math.inf))


def sort_hits_by_rating(hits: DataFrame) -> DataFrame:
    """Select the output columns for a genre search and sort by rating descending."""
    return hits.select("id", "title", "vote_average", "genres", "release_date").orderBy(
        rating_desc_sort_key(), "id"
    )


def sort_hits_by_runtime(hits: DataFrame) -> DataFrame:
    """Select the output columns for a director search and sort by runtime ascending."""
    return hits.select("id", "title", "director", "runtime", "release_date").orderBy(
        runtime_asc_sort_key(), "id"
    )


def search_actor_genres(
    movies: DataFrame, actor: str, genres: Sequence[str], exact: bool = False
) -> DataFrame:
    """Return an actor's movies that match every given genre, highest rated first."""
    genres_match = has_exact_genres(movies, genres) if exact else has_genres(genres)
    return sort_hits_by_rating(movies.where(has_actor(actor) & genres_match))


def search_actor_director(movies: DataFrame, actor: str, director: str) -> DataFrame:
    """Return movies with the given actor and director, sorted by runtime ascending with nulls first."""
    return sort_hits_by_runtime(movies.where(has_actor(actor) & has_director(director)))


def match_saved_searches(movies: DataFrame, searches: DataFrame) -> DataFrame:
    """Run a table of searches in one job, returning one row per ``search_id`` and movie matching all its conditions.

    A search has ``actor``, ``director``, ``genres`` and ``exact_genres``; null means not set. Each
    search uses its most selective exact-match condition as the join key, so it is only evaluated against
    movies with that key. A search with no exact-match condition is evaluated against every movie.
    """
    genre_names = get_name_array(movies, "genres")
    keys = F.array(
        F.array_distinct("cast"),
        F.array("director"),
        F.array_distinct(genre_names),
        F.array(F.lit("")),
    )
    keyed_movies = (
        movies.select(
            *["id", "title", "vote_average", "runtime", "director", "genres"],
            genre_names.alias("genre_list"),
            F.posexplode(keys).alias("filed_by", "names"),
        )
        .withColumn("name", F.explode("names"))
        .drop("names")
    )
    terms = F.col("terms")
    search_director = F.col("wanted_director")
    genres_match = (
        F.when(F.size(terms) == 0, True)
        .when(
            F.col("exact_genres"),
            F.array_size(F.array_except(terms, "genre_list")) == 0,
        )
        .otherwise(F.forall(terms, lambda term: F.col("genres").contains(term)))
    )
    return (
        lookup_join(
            keyed_movies,
            _add_search_join_keys(searches),
            ["filed_by", "name"],
            spread_by="id",
        )
        .where(
            (search_director.isNull() | (F.col("director") == search_director))
            & genres_match
        )
        .select("search_id", "id", "title", "vote_average", "runtime")
    )


def _add_search_join_keys(searches: DataFrame) -> DataFrame:
    terms = F.coalesce(F.array_compact("genres"), F.array().cast("array<string>"))
    exact_genre = F.when(F.col("exact_genres"), F.get(terms, 0))
    key_type = (
        F.when(F.col("actor").isNotNull(), _BY_ACTOR)
        .when(F.col("director").isNotNull(), _BY_DIRECTOR)
        .when(exact_genre.isNotNull(), _BY_GENRE)
        .otherwise(_BY_NOTHING)
    )
    return searches.select(
        "search_id",
        key_type.alias("filed_by"),
        F.coalesce("actor", "director", exact_genre, F.lit("")).alias("name"),
        F.col("director").alias("wanted_director"),
        terms.alias("terms"),
        "exact_genres",
    )
