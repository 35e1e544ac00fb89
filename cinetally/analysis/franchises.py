"""Reports on franchises, identified by collection name, and comparisons with standalone movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.analysis import measures
from cinetally.catalog.movies import collection_status
from cinetally.functions import money
from cinetally.operators import ordered
from cinetally.operators.columns import existing_columns, require_columns
from cinetally.operators.quantiles import aggregate_with_median, approximate_quantile

FRANCHISE_COLUMN = "belongs_to_collection"
COMPARISON_MEAN_COLUMNS = ("revenue_musd", "budget_musd", "popularity", "vote_average")
CHARTED_METRICS = ("revenue_musd", "budget_musd", "vote_average", "median_roi")

# Lower bounds of the budget bands, in millions.
BUDGET_BANDS = (0, 1, 10, 50, 100)


def filter_franchise_movies(movies: DataFrame) -> DataFrame:
    require_columns(movies, [FRANCHISE_COLUMN])
    return movies.where(F.col(FRANCHISE_COLUMN).isNotNull())


def franchise_performance(movies: DataFrame) -> DataFrame:
    """Aggregate movie count, budget, revenue, rating and popularity by franchise, highest total revenue first."""
    report = (
        filter_franchise_movies(movies)
        .groupBy(FRANCHISE_COLUMN)
        .agg(
            measures.movie_count(),
            measures.total_budget(),
            money.mean_millions("budget_musd").alias("avg_budget"),
            measures.total_revenue(),
            money.mean_millions("revenue_musd").alias("avg_revenue"),
            measures.avg_rating(),
            F.avg("popularity").alias("avg_popularity"),
        )
    )
    return report.orderBy(*measures.revenue_desc_order(FRANCHISE_COLUMN))


def top_franchises(movies: DataFrame, n: int = 10) -> DataFrame:
    return measures.top_groups_by_revenue(
        filter_franchise_movies(movies), FRANCHISE_COLUMN, n
    )


def franchise_vs_standalone(movies: DataFrame, exact_median: bool = False) -> DataFrame:
    """Compare franchise and standalone movies on mean revenue, budget, popularity and rating, and median ROI.

    Unless ``exact_median`` is set, the median is approximated with a sketch in the same pass.
    """
    labelled = movies.select(collection_status(), *COMPARISON_MEAN_COLUMNS, "roi")
    means = [F.avg(name).alias(name) for name in COMPARISON_MEAN_COLUMNS]
    if exact_median:
        return aggregate_with_median(
            labelled, ["collection_status"], means, "roi", "median_roi"
        )
    return labelled.groupBy("collection_status").agg(
        *means, approximate_quantile("roi", 0.5).alias("median_roi")
    )


def unpivot_comparison(comparison: DataFrame) -> DataFrame:
    """Unpivot a ``franchise_vs_standalone`` result to one row per collection status and charted ``metric``."""
    return comparison.unpivot(
        "collection_status",
        existing_columns(comparison, CHARTED_METRICS),
        "metric",
        "value",
    )


def franchise_installments(movies: DataFrame) -> DataFrame:
    """Number each franchise's movies in release order.

    Each row includes the days elapsed and revenue ratio relative to the previous installment, and cumulative revenue.
    """
    dated_movies = (
        filter_franchise_movies(movies)
        .dropna(subset="release_date")
        .select("id", FRANCHISE_COLUMN, "release_date", "revenue_musd")
    )
    installments = ordered.OrderedGroups.of(
        dated_movies, [FRANCHISE_COLUMN], ["release_date", "id"]
    ).with_columns(
        installment=ordered.row_number(),
        before=ordered.lag("release_date", "revenue_musd"),
        running_dollars=ordered.running_sum(money.to_dollars("revenue_musd")),
    )
    return installments.rows.select(
        "id",
        FRANCHISE_COLUMN,
        F.col("installment").cast("int"),
        "release_date",
        F.datediff("release_date", "before.release_date").alias("days_since_previous"),
        "revenue_musd",
        money.ratio_to_positive(
            F.col("revenue_musd"), F.col("before.revenue_musd")
        ).alias("revenue_ratio"),
        money.to_millions(F.col("running_dollars")).alias("running_revenue"),
    )


def budget_band_returns(movies: DataFrame) -> DataFrame:
    """Compute the break-even rate, pooled ROI and exact median ROI by budget band and collection status."""
    band = F.greatest(
        *[
            F.when(F.col("budget_musd") >= lower_bound, lower_bound)
            for lower_bound in BUDGET_BANDS
        ]
    )
    banded = movies.dropna(subset="roi").select(
        band.alias("band_from_musd"),
        collection_status(),
        "budget_musd",
        "revenue_musd",
        "roi",
    )
    aggregates = [
        measures.movie_count(),
        F.avg((F.col("revenue_musd") >= F.col("budget_musd")).cast("int")).alias(
            "break_even_share"
        ),
        (
            money.total_millions("revenue_musd") / money.total_millions("budget_musd")
        ).alias("pooled_roi"),
    ]
    return aggregate_with_median(
        banded, ["band_from_musd", "collection_status"], aggregates, "roi", "median_roi"
    )
