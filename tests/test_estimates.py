"""Validate sketches, samples and iterative fits against exact brute-force results."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from cinetally.analysis import franchises, genres, scatter, trends
from cinetally.analysis.fit_band import revenue_fit_band
from cinetally.analysis.robust_fit import robust_revenue_fit
from cinetally.catalog.movies import load_movies
from cinetally.workspace import materialize_table
from tests.builders import table
from tests.comparison import assert_rows


@pytest.fixture(scope="module", params=["generated", "awkward"])
def movies(request, spark, odd_data):
    if request.param == "generated":
        return request.getfixturevalue("many_movies")
    return materialize_table(load_movies(spark, odd_data))


def points(spark, pairs):
    rows = [(n, float(x), float(y)) for n, (x, y) in enumerate(pairs)]
    return table(spark, rows, "id long, budget_musd double, revenue_musd double")


def budget_revenue_arrays(movies_df):
    return np.array(
        movies_df.select("budget_musd", "revenue_musd").dropna().collect()
    ).T


def assert_is_quantile(estimate, values, quantile):
    target_rank = math.ceil(quantile * len(values))
    tolerance = 1 + len(values) / 10_000
    assert any(
        abs(rank - target_rank) <= tolerance
        for rank, x in enumerate(sorted(values), 1)
        if x == estimate
    )


def test_approximate_median_roi(movies):
    roi_rows = (
        movies.selectExpr("belongs_to_collection IS NULL AS alone", "roi")
        .dropna()
        .collect()
    )
    for row in franchises.franchise_vs_standalone(movies).collect():
        is_standalone = row.collection_status == "Standalone"
        assert_is_quantile(
            row.median_roi,
            [movie.roi for movie in roi_rows if movie.alone == is_standalone],
            0.5,
        )


def test_roi_quantiles_by_genre(movies):
    roi_by_genre = defaultdict(list)
    for genre_names, roi in movies.select("genre_names", "roi").dropna().collect():
        for genre in set(filter(None, genre_names)):
            roi_by_genre[genre].append(roi)
    quantiles = genres.roi_quantiles_by_genre(movies).collect()
    assert {row.genre: row.movie_count for row in quantiles} == {
        genre: len(v) for genre, v in roi_by_genre.items()
    }
    for row in quantiles:
        for percentile in genres.PERCENTILES:
            assert_is_quantile(
                row[f"p{percentile}"], roi_by_genre[row.genre], percentile / 100
            )


def test_distinct_cast_by_period(movies):
    casts = defaultdict(list)
    for release_date, cast in (
        movies.select("release_date", "cast").dropna(subset="release_date").collect()
    ):
        for period in [
            ("year", release_date.year),
            ("decade", release_date.year // 10 * 10),
            ("all", 0),
        ]:
            casts[period].append(filter(None, cast or []))
    estimates = trends.distinct_cast_by_period(movies).collect()
    assert {row[:2]: row.movie_count for row in estimates} == {
        period: len(v) for period, v in casts.items()
    }
    for row in estimates:
        assert row.actors == pytest.approx(
            len(set().union(*casts[row[:2]])), rel=0.05, abs=2
        )


def test_sample_is_representative_and_independent_of_partitioning(movies):
    sample_df = scatter.scatter_sample(movies)
    assert_rows(scatter.scatter_sample(movies.repartition(5, "title")), sample_df)
    population = scatter.revenue_budget_points(
        movies, "belongs_to_collection"
    ).toPandas()
    for status, stratum_sample in sample_df.toPandas().groupby("collection_status"):
        stratum = population[
            population.belongs_to_collection.isna() == (status == "Standalone")
        ]
        assert sorted(stratum_sample.draw_no) == list(
            range(1, min(500, len(stratum)) + 1)
        )
        assert (
            stratum_sample.id.is_unique
            and stratum_sample.weight.sum() == pytest.approx(len(stratum))
        )
        for column in ("id", "budget_musd", "revenue_musd"):
            all_values, sampled = np.sort(stratum[column]), np.sort(
                stratum_sample[column]
            )
            ecdfs = [
                np.searchsorted(values, all_values, "right") / len(values)
                for values in (all_values, sampled)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.12


def test_confidence_band_matches_classic_bootstrap(movies):
    x, y = budget_revenue_arrays(movies)
    budgets = np.linspace(x.min(), x.max(), 100)
    rng = np.random.default_rng(1)
    resamples = (rng.integers(len(x), size=len(x)) for _ in range(3_000))
    fitted_lines = [
        np.polyval(np.polyfit(x[indices], y[indices], 1), budgets)
        for indices in resamples
    ]
    lower, upper = np.percentile(fitted_lines, [2.5, 97.5], axis=0)

    band = revenue_fit_band(movies).orderBy("point").toPandas()
    assert list(band.point) == list(range(1, 101))
    assert np.allclose(band.budget_musd, budgets)
    assert np.allclose(band.fitted_musd, np.polyval(np.polyfit(x, y, 1), budgets))
    assert (
        np.abs([band.lower_musd - lower, band.upper_musd - upper])
        <= 0.1 * (upper - lower)
    ).all()
    assert_rows(
        revenue_fit_band(movies.repartition(5, "title")), band.itertuples(index=False)
    )


def least_absolute_error(x, y):
    """Return the minimum MAE of a linear fit. An optimal line passes through two points, so try every pair."""
    slopes = (
        (i, (y[j] - y[i]) / (x[j] - x[i]))
        for i, j in combinations(range(len(x)), 2)
        if x[i] != x[j]
    )
    return min(np.abs(y - y[i] - slope * (x - x[i])).mean() for i, slope in slopes)


def synthetic_datasets():
    rng = np.random.default_rng(2)
    x = rng.lognormal(2, 1.5, 200)
    return {
        "heavy tails": (x, x * rng.lognormal(0.5, 1.5, 200)),
        "exact line and blockbusters": (x, 2 * x + 1 + 1e6 * (rng.random(200) < 0.05)),
        "nearly a line": (x, -3 * x + rng.normal(0, 1e-3, 200)),
        "one huge budget": (
            np.append(x, 1e7),
            np.append(x * rng.lognormal(0, 1, 200), 5.0),
        ),
        "few distinct points": (rng.integers(-1, 2, 200), rng.integers(0, 3, 200)),
        "constant revenue": (x, np.full(200, 7.0)),
        "two points": (np.array([1.0, 2.0]), np.array([5.0, 3.0])),
    }


@pytest.mark.parametrize("cloud", synthetic_datasets())
def test_robust_fit_minimizes_mean_absolute_error(spark, cloud):
    x, y = synthetic_datasets()[cloud]
    fit = robust_revenue_fit(points(spark, zip(x, y))).first()
    assert fit.pair_count == len(x)
    assert fit.mean_abs_error == pytest.approx(
        np.abs(y - fit.intercept - fit.slope * x).mean(), abs=1e-9
    )
    assert fit.mean_abs_error == pytest.approx(
        least_absolute_error(x, y), rel=1e-4, abs=1e-9
    )


def test_robust_fit_is_locally_optimal(movies):
    x, y = budget_revenue_arrays(movies)
    fit = robust_revenue_fit(movies).first()
    offsets = (y - slope * x for slope in fit.slope + np.linspace(-1, 1, 2_001))
    assert fit.mean_abs_error <= 1.0001 * min(
        np.abs(offset - np.median(offset)).mean() for offset in offsets
    )


def test_robust_fit_raises_on_unreachable_tolerance(spark):
    with pytest.raises(ArithmeticError, match="stuck"):
        robust_revenue_fit(
            points(spark, [(1, 1), (2, 5), (3, 2), (4, 9), (5, 4)]), tolerance=-0.5
        )


def test_constant_budget_yields_empty_band_and_null_robust_fit(spark):
    constant_budget_df = points(spark, [(0.1, 1), (0.1, 2), (0.1, 3)])
    assert revenue_fit_band(constant_budget_df).isEmpty()
    assert_rows(robust_revenue_fit(constant_budget_df), [(None, None, None, 3)])
