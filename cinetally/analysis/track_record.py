"""Point-in-time director and cast features, computed only from earlier releases to avoid look-ahead bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.catalog.movies import actors
from cinetally.functions import money
from cinetally.operators.joins import salted_join
from cinetally.workspace import materialize

_PERSON_DATE_KEYS = ["directs", "name", "release_date"]


def talent_track_record(movies: DataFrame) -> DataFrame:
    """Return one feature row per movie with a release date, computed from strictly earlier releases.

    The features are the director's prior movie count and mean revenue, the number of debut actors, and the actor
    with the highest prior gross, with ties broken by name in code point order. Roles are pre-aggregated by day
    before the window sort, so even a prolific actor's window partition has at most one row per day.
    """
    dollars = money.to_dollars("revenue_musd").alias("dollars")
    releases = materialize(
        movies.dropna(subset="release_date").select(
            "id", "release_date", "director", dollars, actors().alias("cast")
        )
    )
    roles = (
        releases.select(
            "*",
            F.posexplode(
                F.array_prepend(F.coalesce("cast", F.array()), F.col("director"))
            ),
        )
        .select(
            "id",
            "release_date",
            "dollars",
            (F.col("pos") == 0).alias("directs"),
            F.col("col").alias("name"),
        )
        .dropna(subset="name")
    )
    window = (
        Window.partitionBy("directs", "name")
        .orderBy("release_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_exprs = {
        "movies": F.count("*"),
        "known": F.count("dollars"),
        "gross": F.sum("dollars"),
    }
    daily_totals = roles.groupBy(*_PERSON_DATE_KEYS).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    prior_totals = daily_totals.select(
        *_PERSON_DATE_KEYS,
        *[F.sum(name).over(window).alias(name) for name in agg_exprs]
    )

    is_director = F.col("directs")
    gross = F.col("gross")
    features = (
        salted_join(
            roles,
            prior_totals,
            _PERSON_DATE_KEYS,
            spread_by="id",
            key_sizes=daily_totals.select(*_PERSON_DATE_KEYS, "movies"),
        )
        .groupBy("id")
        .agg(
            F.max(F.when(is_director, F.col("movies"))).alias("director_movies"),
            money.to_millions(
                F.max(F.when(is_director, F.try_divide(gross, "known")))
            ).alias("director_avg_revenue"),
            F.count_if(~is_director & F.isnull("movies")).alias("debut_actors"),
            F.min(F.when(~is_director & gross.isNotNull(), F.struct(-gross, "name")))[
                "name"
            ].alias("top_actor"),
            money.to_millions(F.max(F.when(~is_director, gross))).alias(
                "top_actor_gross"
            ),
        )
    )
    enriched = releases.select("id", "release_date", "director").join(
        features.hint("merge"), "id", "left"
    )
    return enriched.fillna(0, ["director_movies", "debut_actors"])
