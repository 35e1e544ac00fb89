"""Full cast and crew credits as a flat table, including the co-directors omitted from the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.catalog.cleaning import clean_movies
from cinetally.functions import fields


def explode_credits(raw: DataFrame) -> DataFrame:
    """Return one row per cast and crew entry of every listed movie, with its 1-based array ``position``.

    ``listed_director`` flags the single entry used as the movie's director in the catalog.
    """
    cast = F.col("credits.cast")
    crew = F.col("credits.crew")
    credit_structs = F.array(
        _build_credit_struct("cast", cast, F.lit(None).cast("array<string>"), F.lit(0)),
        _build_credit_struct("crew", crew, crew["job"], fields.director_position(crew)),
    )
    position = F.col("index") + 1
    return (
        clean_movies(raw, extra={"lists": credit_structs})
        .select("id", F.inline("lists"))
        .select("*", F.posexplode("names").alias("index", "name"))
        .select(
            "id",
            "kind",
            position.alias("position"),
            F.get("person_ids", F.col("index")).alias("person_id"),
            "name",
            F.get("jobs", F.col("index")).alias("job"),
            (position == F.col("director_position")).alias("listed_director"),
        )
    )


def _build_credit_struct(
    kind: str, people: Column, jobs: Column, director_position: Column
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        people["id"].alias("person_ids"),
        people["name"].alias("names"),
        jobs.alias("jobs"),
        director_position.alias("director_position"),
    )
