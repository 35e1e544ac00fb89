"""Movie rankings by score. Movies with a null score are excluded, and ties are broken by lowest id."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators import ordered
from cinetally.operators.columns import existing_columns, require_columns
from cinetally.operators.joins import lookup_join
from cinetally.operators.topk import top_per_group, top_rows
from cinetally.sources.sinks import write_parquet
from cinetally.workspace import materialize, scratch_folder

logger = logging.getLogger(__name__)

DEFAULT_LENGTH = 10
# Tiny budgets inflate ROI and low vote counts produce extreme ratings, so the standard rankings exclude both.
MIN_BUDGET_FOR_ROI = 10
MIN_VOTES_FOR_RATING = 10

# A movie with this many votes has a weighted rating halfway between its own rating and the catalog mean.
PRIOR_VOTES = 100

SCORE_COLUMNS = (
    "revenue_musd",
    "budget_musd",
    "profit_musd",
    "roi",
    "vote_average",
    "popularity",
    "vote_count",
    "runtime",
)

# Movie columns included in the ranking output.
RANKING_COLUMNS = (
    "id",
    "title",
    "release_date",
    "budget_musd",
    "revenue_musd",
    "profit_musd",
    "roi",
    "vote_count",
    "vote_average",
    "popularity",
)


class Ranking(NamedTuple):
    """Configuration for a ranking. Minimum thresholds are inclusive, and null values do not meet them."""

    score: str
    top_n: int = DEFAULT_LENGTH
    lowest_first: bool = False
    min_budget: float | None = None
    min_votes: int | None = None


STANDARD_RANKINGS = {
    "top_revenue": Ranking("revenue_musd", 5),
    "top_budget": Ranking("budget_musd", 5),
    "top_profit": Ranking("profit_musd", 5),
    "top_roi": Ranking("roi", 5, min_budget=MIN_BUDGET_FOR_ROI),
    "top_rated": Ranking("vote_average", 5, min_votes=MIN_VOTES_FOR_RATING),
    "top_popularity": Ranking("popularity", 5),
}


def filter_by_thresholds(
    movies: DataFrame, min_budget: float | None = None, min_votes: int | None = None
) -> DataFrame:
    """Keep movies with a budget of at least ``min_budget`` (in millions) and at least ``min_votes`` votes."""
    for column, threshold in (("budget_musd", min_budget), ("vote_count", min_votes)):
        if threshold is not None:
            require_columns(movies, [column])
            movies = movies.where(F.col(column) >= threshold)
    return movies


def rank_movies(movies: DataFrame, ranking: Ranking) -> DataFrame:
    """Return the top movies for ``ranking``, with ``position``, the available ranking columns and the score."""
    require_columns(movies, [ranking.score])
    if ranking.top_n < 0:
        raise ValueError("a ranking cannot have a negative length")
    score = F.col(ranking.score)
    candidates = filter_by_thresholds(
        movies, ranking.min_budget, ranking.min_votes
    ).where(score.isNotNull())
    sort_order = [score.asc() if ranking.lowest_first else score.desc(), "id"]
    return top_rows(
        candidates.select(*existing_columns(movies, [*RANKING_COLUMNS, ranking.score])),
        sort_order,
        ranking.top_n,
    )


def add_weighted_rating(movies: DataFrame, prior_votes: int = PRIOR_VOTES) -> DataFrame:
    """Add ``weighted_rating``, a Bayesian average that includes ``prior_votes`` extra votes at the catalog mean.

    This makes all movies with votes comparable, whereas a vote threshold lets a movie just above it rank first.
    """
    votes = F.when(F.col("vote_count") > 0, F.col("vote_count").cast("double"))
    mean_rating = movies.where(votes.isNotNull()).agg(F.avg("vote_average")).scalar()
    weight = votes / (votes + prior_votes)
    return movies.withColumn(
        "weighted_rating", weight * F.col("vote_average") + (1 - weight) * mean_rating
    )


def _is_valid_score_column() -> Column:
    return F.coalesce(F.col("score_col").isin(*SCORE_COLUMNS), F.lit(False))


def find_unknown_score_specs(specs: DataFrame) -> DataFrame:
    """Return the specs that produce no ranking because their ``score_col`` is not in ``SCORE_COLUMNS``."""
    return specs.where(~_is_valid_score_column())


def rank_by_specs(
    movies: DataFrame, specs: DataFrame, report_path: str | None = None
) -> DataFrame:
    """Compute all rankings in ``specs`` in one job, returning one row per ``spec_id`` and ``position``.

    A spec has ``score_col``, ``top_n``, ``lowest_first``, ``min_budget`` and ``min_votes``; null means
    not set. Specs with an unknown score column produce no rows. They are written to ``report_path``, or to the
    shared scratch folder by default, and a warning logs the path. To avoid a global sort, a first pass finds
    a score cutoff per spec that enough movies meet, and only the few movies that meet it are ranked.
    """
    specs = specs.fillna({"top_n": DEFAULT_LENGTH, "lowest_first": False})
    max_top_n, invalid_count = specs.agg(
        F.max(F.when(_is_valid_score_column(), F.col("top_n"))),
        F.count_if(~_is_valid_score_column()),
    ).first()
    if invalid_count or report_path:
        report_path = report_path or scratch_folder(specs.sparkSession, "unknown-specs")
        write_parquet(
            find_unknown_score_specs(specs).select("spec_id", "score_col"), report_path
        )
    if invalid_count:
        logger.warning(
            "%d ranking specs name no known score and give no rows; see %s",
            invalid_count,
            report_path,
        )
    score_index = (
        F.array_position(F.lit(list(SCORE_COLUMNS)), F.col("score_col")) - 1
    ).cast("int")
    valid_specs = specs.where(
        _is_valid_score_column() & (F.col("top_n") > 0)
    ).withColumn("score_no", score_index)
    scores = materialize(movies.select("id", "title", *SCORE_COLUMNS)).select(
        "id",
        "title",
        "budget_musd",
        "vote_count",
        F.posexplode(
            F.array(*[F.col(name).cast("double") for name in SCORE_COLUMNS])
        ).alias("score_no", "score"),
    )
    cutoffs = _compute_top_n_cutoffs(_build_ranking_candidates(scores, valid_specs))
    pruned_candidates = (
        _build_ranking_candidates(
            scores,
            materialize(valid_specs.join(cutoffs.hint("merge"), "spec_id", "left")),
        )
        .where(F.col("cutoff").isNull() | (F.col("cost") <= F.col("cutoff")))
        .select("spec_id", "top_n", "cost", "id", "title", "score")
    )
    return (
        top_per_group(pruned_candidates, ["spec_id"], ["cost", "id"], max_top_n or 1)
        .where(F.col("position") <= F.col("top_n"))
        .select("spec_id", "position", "id", "title", "score")
    )


def _build_ranking_candidates(scores: DataFrame, specs: DataFrame) -> DataFrame:
    """Join each movie to the specs whose thresholds it meets, adding ``cost`` as an ascending sort key."""

    def meets_threshold(value_col: str, threshold_col: str) -> Column:
        return F.col(threshold_col).isNull() | (
            F.col(value_col) >= F.col(threshold_col)
        )

    return (
        lookup_join(
            scores.where(F.col("score").isNotNull()),
            specs,
            ["score_no"],
            spread_by="id",
        )
        .where(
            meets_threshold("budget_musd", "min_budget")
            & meets_threshold("vote_count", "min_votes")
        )
        .withColumn(
            "cost",
            F.when(F.col("lowest_first"), F.col("score")).otherwise(-F.col("score")),
        )
    )


def _compute_top_n_cutoffs(candidates: DataFrame) -> DataFrame:
    """Compute a ``cost`` cutoff per spec that at least ``top_n`` movies meet.

    Movies are hashed into ``top_n`` buckets. The cutoff is the largest bucket minimum, or null if a bucket is empty.
    """
    return (
        candidates.groupBy(
            "spec_id", "top_n", F.pmod(F.xxhash64("id"), "top_n").alias("heat")
        )
        .agg(F.min("cost").alias("cost"))
        .groupBy("spec_id", "top_n")
        .agg(F.when(F.count("*") == F.col("top_n"), F.max("cost")).alias("cutoff"))
        .drop("top_n")
    )


def movie_standings(movies: DataFrame) -> DataFrame:
    """Compute each movie's exact global rank by revenue, profit, rating and popularity.

    Ties share a rank and leave a gap, as in SQL ``RANK``.
    """
    scores = {
        "revenue_rank": F.col("revenue_musd"),
        "profit_rank": F.col("profit_musd"),
        "rating_rank": F.when(
            F.col("vote_count") >= MIN_VOTES_FOR_RATING, F.col("vote_average")
        ),
        "popularity_rank": F.col("popularity"),
    }
    score_index = F.col("chart")
    sort_key = F.col("cost")
    # Keep the row for the first score even when it is null, so every movie appears in the output.
    exploded = movies.select(
        "id",
        F.posexplode(F.array(*[0.0 - score for score in scores.values()])).alias(
            "chart", "cost"
        ),
    ).where(sort_key.isNotNull() | (score_index == 0))
    scored = exploded.withColumn("chart", F.when(sort_key.isNotNull(), score_index))
    ranks = (
        ordered.OrderedGroups.of(scored, ["chart"], ["cost", "id"])
        .with_rank("rank")
        .rows
    )
    return ranks.groupBy("id").agg(
        *[
            F.max(F.when(score_index == index, F.col("rank"))).alias(name)
            for index, name in enumerate(scores)
        ]
    )
