"""Cluster movies into market segments using k-means on budget, revenue, popularity and rating."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.analysis import measures
from cinetally.models.training import Learned
from cinetally.workspace import materialize

# These columns span orders of magnitude, so they are log-transformed.
NUMERIC_COLUMNS = ("budget_musd", "revenue_musd", "popularity")

# Centroids have converged when they move less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def segment_movies(movies: DataFrame, segments: int = 6, seed: int = 1) -> Learned:
    """Assign a ``segment`` to every movie with a rating and positive budget, revenue and popularity.

    Features are standardized so that they carry equal weight.
    The report contains each segment's size and its mean budget, revenue, popularity and rating.
    """
    log_features = {f"log_{name}": F.log(name) for name in NUMERIC_COLUMNS}
    input_cols = [*log_features, "vote_average"]
    features = (
        movies.select("id", *NUMERIC_COLUMNS, "vote_average")
        .withColumns(log_features)
        .dropna(subset=input_cols)
    )
    vectors = VectorAssembler(inputCols=input_cols, outputCol="point").transform(
        materialize(features)
    )
    if vectors.isEmpty():
        clustered = vectors.withColumn("segment", F.lit(0))
    else:
        scaled = (
            StandardScaler(withMean=True, inputCol="point", outputCol="features")
            .fit(vectors)
            .transform(vectors)
        )
        # The block solver fails when there are fewer distinct points than clusters.
        k_means = KMeans(
            k=segments,
            seed=seed,
            maxIter=100,
            tol=_CONVERGENCE_TOLERANCE,
            solver="row",
            predictionCol="segment",
        )
        clustered = k_means.fit(scaled).transform(scaled)
    report = clustered.groupBy("segment").agg(
        measures.movie_count(),
        *[F.avg(name).alias(name) for name in (*NUMERIC_COLUMNS, "vote_average")],
    )
    return Learned(clustered.select("id", "segment"), report)
