"""Tests for rankings, searches and reports against hand-computed results for the sample dataset."""

import logging

import pytest

from cinetally.analysis import (
    fits,
    franchises,
    genres,
    people,
    rankings,
    scatter,
    search,
    trends,
)
from cinetally.analysis.rankings import STANDARD_RANKINGS, Ranking, rank_movies
from cinetally.catalog.cleaning import add_kpis, clean_movies
from cinetally.schema import TABLES
from cinetally.workspace import materialize_table
from tests.builders import M, catalog, movie, raw_table, table, sample_records
from tests.comparison import assert_rows


@pytest.fixture(scope="module")
def movies(spark):
    """Return the sample movies with KPIs, read from the materialized clean table as an analyst would."""
    return add_kpis(materialize_table(clean_movies(raw_table(spark, sample_records()))))


def titles(df):
    return " ".join(row.title for row in df.collect())


@pytest.mark.parametrize(
    ("ranking", "expected"),
    [
        (Ranking("profit_musd", lowest_first=True), "Zeta Gamma Delta Beta Alpha"),
        (STANDARD_RANKINGS["top_revenue"], "Alpha Beta Gamma Delta Zeta"),
        (STANDARD_RANKINGS["top_roi"], "Gamma Alpha Beta Zeta"),
        (STANDARD_RANKINGS["top_rated"], "Gamma Alpha Beta Zeta"),
        (Ranking("runtime", 2, min_budget=50, min_votes=20), "Alpha Beta"),
    ],
)
def test_rankings(movies, ranking, expected):
    ranked = rank_movies(movies, ranking)
    assert titles(ranked) == expected
    assert ranking.score in ranked.columns


def test_missing_column_raises(movies):
    with pytest.raises(ValueError, match="awards"):
        rank_movies(movies, Ranking("awards"))
    with pytest.raises(ValueError, match="vote_count"):
        rank_movies(movies.drop("vote_count"), STANDARD_RANKINGS["top_rated"])
    with pytest.raises(ValueError, match="director"):
        people.director_performance(movies.drop("director"))


def test_rank_by_specs_reports_all_unknown_scores_and_accepts_max_int_limit(
    spark, movies, caplog, tmp_path
):
    invalid_specs = [
        (2, None),
        *((spec_id, f"awards {spec_id}") for spec_id in range(3, 27)),
    ]
    specs = table(
        spark, [(1, "roi", 2**31 - 1), *invalid_specs], TABLES["ranking_specs"]
    )
    with caplog.at_level(logging.WARNING, rankings.logger.name):
        ranked = rankings.rank_by_specs(movies, specs, f"{tmp_path}/unknown")
    assert titles(ranked.orderBy("position")) == "Delta Gamma Alpha Beta Zeta"
    assert "25 ranking specs" in caplog.text and f"{tmp_path}/unknown" in caplog.text
    assert_rows(spark.read.parquet(f"{tmp_path}/unknown"), invalid_specs)


def test_searches(movies):
    terms = ["Action", "Science Fiction"]
    assert titles(search.search_actor_genres(movies, "Ann", terms)) == "Gamma Alpha"
    assert (
        titles(search.search_actor_genres(movies, "Ann", terms, exact=True)) == "Alpha"
    )
    assert (
        titles(search.search_actor_director(movies, "Ann", "Dee")) == "Gamma Beta Alpha"
    )
    assert titles(search.search_actor_director(movies, "Ann", "Eli")) == ""


def test_franchise_report_drops_null_group_and_director_report_keeps_it(
    movies, either_ansi_mode
):
    by_franchise = [
        ("Saga", 2, 300.0, 150.0, 1000.0, 500.0, 7.5, 45.0),
        ("Void", 1, *[None] * 5, 10.0),
    ]
    by_director = [("Dee", 3, 310.0, 1100.0, 8.0), (None, 3, 55.0, 125.0, 7.25)]
    assert_rows(franchises.franchise_performance(movies), by_franchise, ordered=True)
    assert_rows(people.director_performance(movies), by_director, ordered=True)


@pytest.mark.parametrize("exact_median", [False, True])
def test_franchise_vs_standalone(movies, exact_median):
    expected = [
        ("Franchise", 500.0, 150.0, 100 / 3, 7.5, 2.5),
        ("Standalone", 75.0, 65 / 3, 55 / 3, 23.5 / 3, 10.0),
    ]
    assert_rows(franchises.franchise_vs_standalone(movies, exact_median), expected)


def test_chart_data(movies, either_ansi_mode):
    by_genre = [
        ("Drama", 20.0),
        ("Live Action", 10.0),
        ("Science Fiction", 7.5),
        ("Action", 3.75),
    ]
    assert_rows(genres.roi_by_genre(movies), by_genre, ordered=True)
    assert_rows(
        trends.yearly_revenue(movies),
        [(2010, 525.0), (2012, 600.0), (2015, 0.0)],
        ordered=True,
    )
    assert tuple(fits.fit_revenue_on_budget(movies).first()) == pytest.approx(
        (2.437452, 67.066012, 5)
    )


def test_constant_budget_yields_null_regression_and_correlation(
    spark, either_ansi_mode
):
    constant_budget_df = catalog(
        spark, [movie(n, budget=M // 10, revenue=n * M) for n in range(1, 8)]
    )
    assert_rows(fits.fit_revenue_on_budget(constant_budget_df), [(None, None, 7)])
    correlations = scatter.metric_correlations(
        constant_budget_df, ["budget_musd", "revenue_musd"]
    )
    assert_rows(correlations, [("budget_musd", "revenue_musd", 7, None)])


def test_equal_dollar_profits_tie_in_ranking(spark):
    records = [
        movie(n, budget=n * 100_001, revenue=n * 100_001 + 300_000) for n in range(1, 9)
    ]
    assert [
        row.id
        for row in rank_movies(
            catalog(spark, records), Ranking("profit_musd")
        ).collect()
    ] == [*range(1, 9)]
