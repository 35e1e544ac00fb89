"""Normalize the catalog into movie, entity and link tables, identifying entities by source key, never by name.

This merges name variants of one person or company and keeps distinct entities with the same name separate.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.catalog.cleaning import clean_movies
from cinetally.operators.joins import salted_join
from cinetally.sources.sinks import write_parquet
from cinetally.workspace import materialize_table

_ENTITY_KEY_COLUMNS = ["kind", "entity_key"]


class EntityTables(NamedTuple):
    movies: DataFrame
    entities: DataFrame
    links: DataFrame


def export_entities(raw: DataFrame, out_dir: str) -> EntityTables:
    """Overwrite ``movies``, ``entities`` and ``links`` in ``out_dir``, partitioning the last two by ``kind``.

    An entity's ``name`` is the variant used by the most movies, with ties broken by code point order.
    ``namesakes`` counts the other entities of the same kind and name. Entries with a null key are dropped.
    All three tables derive from one materialized copy of the deduplicated records to ensure referential integrity.
    """
    movies = materialize_table(
        clean_movies(raw, extra={"mentions": _extract_entity_mentions()})
    )
    entity_keys = F.transform("mentions", lambda mention: mention.dropFields("name"))
    links = movies.select(
        F.col("id").alias("movie_id"), F.inline(F.array_distinct(entity_keys))
    )
    links = write_parquet(links, f"{out_dir}/links", partition_by="kind")
    entities = _build_entity_table(
        links, movies.select(F.inline(F.array_distinct("mentions")))
    )
    return EntityTables(
        write_parquet(movies.drop("mentions"), f"{out_dir}/movies"),
        write_parquet(entities, f"{out_dir}/entities", partition_by="kind"),
        links,
    )


def _extract_entity_mentions() -> Column:
    """Build an array with the ``kind``, ``entity_key`` and ``name`` of each entity a raw record references."""

    def build_mentions(kind: str, entries: Column, key_field: str = "id") -> Column:
        def to_struct(key: Column, name: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                key.cast("string").alias("entity_key"),
                name.alias("name"),
            )

        return F.zip_with(
            entries.getField(key_field), entries.getField("name"), to_struct
        )

    mentions = F.array(
        build_mentions("collection", F.array("belongs_to_collection")),
        build_mentions("genre", F.col("genres")),
        build_mentions("company", F.col("production_companies")),
        build_mentions("person", F.col("credits.cast")),
        build_mentions("person", F.col("credits.crew")),
        build_mentions("country", F.col("production_countries"), "code"),
        build_mentions("language", F.col("spoken_languages"), "code"),
    )
    return F.filter(
        F.flatten(F.array_compact(mentions)),
        lambda mention: mention["entity_key"].isNotNull(),
    )


def _build_entity_table(links: DataFrame, mentions: DataFrame) -> DataFrame:
    names = materialize_table(
        mentions.where(F.col("name") != "")
        .groupBy(*_ENTITY_KEY_COLUMNS, "name")
        .count()
        .groupBy(*_ENTITY_KEY_COLUMNS)
        .agg(
            F.min(F.struct(-F.col("count"), "name"))["name"].alias("name"),
            F.count("*").alias("spellings"),
        )
    )
    shared_names = (
        names.groupBy("kind", "name")
        .agg((F.count("*") - 1).alias("namesakes"))
        .where(F.col("namesakes") > 0)
    )
    name_stats = salted_join(
        names,
        shared_names,
        ["kind", "name"],
        spread_by="entity_key",
        how="left",
        key_sizes=shared_names,
    )
    return (
        links.groupBy(*_ENTITY_KEY_COLUMNS)
        .agg(F.count("*").alias("movie_count"))
        .join(name_stats.hint("merge"), _ENTITY_KEY_COLUMNS, "left")
        .select(*_ENTITY_KEY_COLUMNS, "name", "spellings", "namesakes", "movie_count")
        .fillna(0)
    )
