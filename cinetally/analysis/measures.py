"""Aggregate expressions and sort order shared by the grouped reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.money import total_millions
from cinetally.operators.topk import top_rows


def movie_count() -> Column:
    return F.count("*").alias("movie_count")


def total_budget() -> Column:
    return total_millions("budget_musd").alias("total_budget")


def total_revenue() -> Column:
    return total_millions("revenue_musd").alias("total_revenue")


def avg_rating() -> Column:
    return F.avg("vote_average").alias("avg_rating")


def revenue_desc_order(group_col: str) -> list[Column]:
    return [F.desc_nulls_last("total_revenue"), F.asc_nulls_first(group_col)]


def top_groups_by_revenue(movies: DataFrame, group_col: str, n: int) -> DataFrame:
    """Group by ``group_col`` and return the top ``n`` groups by total revenue, with their mean rating."""
    return top_groups_from_report(
        movies.groupBy(group_col).agg(total_revenue(), avg_rating()), group_col, n
    )


def top_groups_from_report(report: DataFrame, group_col: str, n: int) -> DataFrame:
    """Return the same result as ``top_groups_by_revenue`` from a report that already has one row per group."""
    return top_rows(
        report.select(group_col, "total_revenue", "avg_rating"),
        revenue_desc_order(group_col),
        n,
    )
