"""Test queries on small synthetic inputs against results computed by hand, independently of the reference SQL."""

import json
import math
from datetime import date, timedelta

import pytest

from cinetally.queries import QUERIES
from tests.builders import (
    START,
    M,
    with_arrival_metadata,
    movie,
    name_structs,
    movie_credits,
    write_data_folder,
)
from tests.comparison import assert_rows


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, raw=(), *args, **tables):
        data_dir = write_data_folder(
            tmp_path, {"raw_movies": with_arrival_metadata(raw), **tables}
        )
        return QUERIES[name](spark, data_dir, *args)

    return run_query


def date_at_offset(days):
    return START + timedelta(days=days)


def service(bodies):
    """Build API tables with one request per id and a first-attempt response: 200 with its body, or 404 without one."""
    responses = [
        (movie_id, 1, START, 200 if body else 404, None, body)
        for movie_id, body in bodies.items()
    ]
    return {"fetch_requests": list(enumerate(bodies)), "api_responses": responses}


def test_build_movie_history(query):
    raw = [
        movie(1, title="A", fetched_at=date_at_offset(0)),
        movie(1, title="A", fetched_at=date_at_offset(4)),
        movie(None),
    ]
    updates = [
        movie(1, title=title, fetched_at=date_at_offset(n), record_id=n)
        for title, n in (("A", 1), ("B", 2), ("B", 2))
    ]
    history = query("movie_history", raw, movie_updates=updates)
    expected = [
        (1, "A", date_at_offset(0), date_at_offset(2), 2),
        (2, "B", date_at_offset(2), date_at_offset(4), 1),
        (3, "A", date_at_offset(4), None, 1),
    ]
    assert_rows(
        history.select("version", "title", "valid_from", "valid_to", "records"),
        expected,
    )


def test_find_duplicate_conflicts(query):
    raw = [
        movie(1, budget=0, vote_count=9),
        movie(1, budget=None, runtime=90),
        movie(1, budget=0),
        movie(2),
        movie(2),
    ]
    assert_rows(
        query("duplicate_conflicts", raw),
        [(1, "budget", 3, 2, 2), (1, "runtime", 3, 2, 2)],
    )


def test_find_ids_to_refetch(query):
    raw = [
        movie(1, fetched_at=date_at_offset(0)),
        movie(2, fetched_at=date_at_offset(1)),
        movie(3, fetched_at=date_at_offset(0)),
    ]
    raw += [
        movie(3, status="Planned", fetched_at=date_at_offset(31)),
        movie(9, fetched_at=date_at_offset(0)),
    ]
    to_refetch = query(
        "refetch_list", raw, fetch_requests=list(enumerate([1, 2, 3, 4, 4]))
    )
    expected = [
        (1, "stale", date_at_offset(0), "Released"),
        (3, "unreleased", date_at_offset(31), "Planned"),
        (4, "missing", None, None),
    ]
    assert_rows(to_refetch, expected)


def test_saved_search_matches(query):
    raw = [
        movie(
            1, credits=movie_credits(["Ann"], "Dee"), genres=name_structs("Live Action")
        ),
        movie(2, genres=name_structs("Action")),
    ]
    searches = [
        (1, "Ann"),
        (2, "ann"),
        (3, None, "Dee", ["Action"], False),
        (4, None, None, ["Action"], True),
        (5,),
    ]
    matches = query("saved_search_matches", raw, saved_searches=searches)
    assert_rows(
        matches.select("search_id", "id"), [(1, 1), (3, 1), (4, 2), (5, 1), (5, 2)]
    )


def test_franchise_installments(query):
    installments = [
        (4, "2000-01-01", 0),
        (2, "2000-01-11", 10),
        (3, "2000-01-11", 25),
        (1, "TBA", 99),
    ]
    franchise_fields = {"belongs_to_collection": {"name": "Saga"}}
    raw = [
        movie(
            n, release_date=release_date, revenue=revenue_musd * M, **franchise_fields
        )
        for n, release_date, revenue_musd in installments
    ]
    result = query("franchise_installments", [*raw, movie(5, release_date="2000")])
    expected = [
        (4, 1, None, None, None, None),
        (2, 2, 10, 10.0, None, 10.0),
        (3, 3, 0, 25.0, 2.5, 35.0),
    ]
    assert_rows(result.drop("belongs_to_collection", "release_date"), expected)


def test_genre_year_totals(query):
    raw = [
        movie(
            1,
            genres=name_structs("War", "Noir", "War"),
            release_date="2000",
            budget=M,
            revenue=4 * M,
        )
    ]
    raw += [
        movie(2, genres=name_structs("War"), revenue=2 * M),
        movie(3, release_date="2000-5"),
    ]
    expected = [
        ("genre_year", "War", 2000, 1, 1.0, 4.0),
        ("genre_year", "Noir", 2000, 1, 1.0, 4.0),
        ("genre", "War", None, 2, 1.0, 6.0),
        ("genre", "Noir", None, 1, 1.0, 4.0),
        ("year", None, 2000, 2, 1.0, 4.0),
        ("all", None, None, 3, 1.0, 6.0),
    ]
    assert_rows(query("genre_year_totals", raw), expected)


def test_yearly_growth(query):
    revenues = [("2000", 4), ("2000", 6), ("2002", 20), ("2003", 30), (None, 99)]
    raw = [
        movie(n, release_date=year, revenue=revenue_musd * M)
        for n, (year, revenue_musd) in enumerate(revenues)
    ]
    expected = [
        (2000, 2, 10.0, None, 10.0, 10.0),
        (2001, 0, 0.0, 0.0, 5.0, 10.0),
        (2002, 1, 20.0, None, 10.0, 30.0),
        (2003, 1, 30.0, 1.5, 15.0, 60.0),
    ]
    assert_rows(query("yearly_growth", raw), expected)


def test_company_performance(query):
    raw = [
        movie(
            1,
            production_companies=name_structs("A | B", "C", "C", ""),
            budget=M,
            revenue=10 * M,
            vote_average=6.0,
        )
    ]
    raw += [
        movie(
            2,
            production_companies=name_structs("C"),
            revenue=3 * M,
            vote_average=9.0,
            vote_count=0,
        ),
        movie(3),
    ]
    assert_rows(
        query("company_performance", raw),
        [("A | B", 1, 1.0, 10.0, 5.0, 6.0), ("C", 2, 1.0, 13.0, 8.0, 6.0)],
    )


def test_market_performance(query):
    raw = [
        movie(
            1,
            original_language="en",
            budget=M,
            revenue=9 * M,
            production_countries=name_structs("Here", "Here"),
        )
    ]
    raw += [
        movie(2, original_language="en", budget=4 * M, revenue=M),
        movie(3, original_language="en", revenue=5 * M),
    ]
    expected = [
        ("original_language", "en", 3, 5.0, 15.0, 2.0),
        ("production_country", "Here", 1, 1.0, 9.0, 9.0),
    ]
    assert_rows(query("market_performance", raw).drop("avg_rating"), expected)


def test_top_weighted_ratings(query):
    # Bayesian average: the prior is 7 (the mean rating of movies with votes), weighted as 100 votes per movie.
    ratings = [(10.0, 25), (8.0, 300), (3.0, 100), (9.9, 0)]
    raw = [
        movie(n, vote_average=rating, vote_count=votes)
        for n, (rating, votes) in enumerate(ratings, 1)
    ]
    ranked = query("top_weighted_ratings", raw).select(
        "position", "id", "weighted_rating"
    )
    assert_rows(ranked, [(1, 2, 7.75), (2, 1, 7.6), (3, 3, 5.0)], ordered=True)


def test_find_id_mismatches(query):
    bodies = {
        1: '{"id":1}',
        2: '{"id":"2"}',
        3: '{"id":7,"title":"Other"}',
        4: '{"title":"No id"}',
        5: "{}",
        6: None,
    }
    assert_rows(
        query("mismatched_answers", **service(bodies)),
        [(3, 7, "Other"), (4, None, "No id")],
    )


def test_catalog_refresh_run(query):
    raw = [movie(n, vote_count=5) for n in (1, 2, 3, 4)] + [
        movie(5, status="Planned"),
        movie(8, fetched_at=date_at_offset(60)),
    ]
    responses = {
        1: movie(1, vote_count=5, title="Tied and newer"),
        2: movie(2, vote_count=4, title="Too weak"),
        3: movie(3, vote_count=6, status="Canceled"),
        4: movie(1, vote_count=99, title="Another movie"),
        5: movie(5),
        8: movie(8, title="Not due"),
    }
    bodies = {
        6: None,
        **{movie_id: json.dumps(record) for movie_id, record in responses.items()},
    }
    expected = [
        (1, "stale", "fetched", "updated", "Tied and newer", 5),
        (2, "stale", "fetched", "unchanged", "Movie 2", 5),
        (3, "stale", "fetched", "deleted", None, None),
        (4, "stale", "mismatched", "unchanged", "Movie 4", 5),
        (5, "unreleased", "fetched", "inserted", "Movie 5", None),
        (6, "missing", "not_found", "absent", None, None),
    ]
    assert_rows(
        query("catalog_refresh_run", raw, **service(bodies)).drop(
            "budget_musd", "revenue_musd"
        ),
        expected,
    )


def test_snapshot_all_fields(query):
    first_body = '{"id": 1, "Id": true,\n "a.b": [[1, 2], null, [3]], "mix": {"k":  1.50}, "e":{}, "l":[], "movie_id":0.5}'
    second_body = f'{{"id": {10**20}, "mix": "é😀", "nothing": null, "movie_id": 2, "": [{{"x": 1e1}}, {{"x": "ab"}}]}}'
    tables = service({1: first_body, 2: second_body, 3: None})
    tables["fetch_requests"].append((9, 1))
    expected = [
        ("id", "integer", 3, 3, 1e20),
        ("Id", "boolean", 2, 2, 2.0),
        ("`a.b`[][]", "integer", 2, 6, 12.0),
        ("mix", "string", 3, 3, 26.0),
        ("movie_id", "double", 3, 3, 3.0),
        ("nothing", "string", 0, 0, 0.0),
        ("[].x", "string", 1, 2, 5.0),
    ]
    assert_rows(query("snapshot_all_fields", **tables), expected)


def test_export_chart_data(query):
    franchise_fields = {
        "belongs_to_collection": {"name": "Saga"},
        "popularity": 3.0,
        "vote_average": 8.0,
        "vote_count": 20,
    }
    records = [
        movie(
            1,
            budget=M,
            revenue=3 * M,
            genres=name_structs("War"),
            release_date="2001",
            **franchise_fields,
        )
    ]
    records += [movie(2, budget=100 * M, revenue=201 * M, genres=name_structs("War"))]
    points = query(
        "export_chart_data",
        **service({record["id"]: json.dumps(record) for record in records}),
    )
    metrics = {
        "Franchise": (3.0, 1.0, 8.0, 3.0),
        "Standalone": (201.0, 100.0, None, 2.01),
    }
    expected = [
        ("points_revenue_budget", "1", 1.0, 3.0, None),
        ("points_revenue_budget", "2", 100.0, 201.0, None),
        ("points_popularity_rating", "1", 8.0, 3.0, 20.0),
        ("roi_by_genre", "War", None, 2.505, None),
        ("yearly_revenue", "2001", 2001.0, 3.0, None),
        ("top_franchises", "Saga", 1.0, 3.0, 8.0),
    ]
    for status, values in metrics.items():
        for metric, value in zip(
            ("revenue_musd", "budget_musd", "vote_average", "median_roi"), values
        ):
            expected.append(
                ("franchise_metrics_long", f"{status}/{metric}", None, value, None)
            )
    # Every bootstrap resample with a defined fit yields the same line through both points.
    band = [
        (
            "revenue_fit_band",
            str(x),
            float(x),
            2.0 * x + 1,
            None,
            2.0 * x + 1,
            2.0 * x + 1,
        )
        for x in range(1, 101)
    ]
    assert_rows(points, [(*row, None, None) for row in expected] + band)


def test_talent_track_record(query):
    movies = [
        ("2000", 10, "AB", "Dee"),
        ("2000", 0, "AC", "Dee"),
        ("2001", 30, "BCD", "Dee"),
        ("2002", 1, "DCE", None),
    ]
    raw = [
        movie(
            n,
            release_date=year,
            revenue=revenue_musd * M,
            credits=movie_credits(cast, director),
        )
        for n, (year, revenue_musd, cast, director) in enumerate(
            [*movies, ("TBA", 99, "E", "Dee")], 1
        )
    ]
    expected = [
        (1, 0, None, 2, None, None),
        (2, 0, None, 2, None, None),
        (3, 2, 10.0, 1, "B", 10.0),
    ]
    result = query("talent_track_record", raw).drop("release_date", "director")
    assert_rows(result, [*expected, (4, 0, None, 1, "C", 30.0)])


def test_search_by_keywords(query):
    # The documents contain 6, 2 and 1 tokens, so the average document length for BM25 is 3.
    raw = [
        movie(1, title="Café, CAFÉ!", overview="the last big heist"),
        movie(2, title="Heist 2", tagline="N/A"),
    ]
    raw.append(movie(3, title="Cafe"))
    top_score = math.log(1 + 2.5 / 1.5) * 2.2 * 2 / (2 + 2.1) + math.log(1.6) * 2.2 / (
        1 + 2.1
    )
    expected = [
        (1, "Café, CAFÉ!", 2, top_score),
        (2, "Heist 2", 1, math.log(1.6) * 2.2 / 1.9),
    ]
    assert_rows(
        query("search_by_words", raw, "HEIST café heist a"), expected, ordered=True
    )
    assert query("search_by_words", raw, " ?! ").isEmpty()


def test_export_entity_tables(query):
    def make_people(*entries):
        return [{"id": person_id, "name": name} for person_id, name in entries]

    raw = [
        movie(
            1,
            credits={
                "cast": make_people((7, "ann"), (7, "ann"), (8, "Ann"), (None, "Bob")),
                "crew": make_people((7, "Ann")),
            },
        ),
        movie(
            2,
            credits={"cast": [None, *make_people((9, ""))]},
            spoken_languages=[{"code": "en", "name": "Ann"}],
        ),
        movie(3, credits={"crew": make_people((7, None))}),
        movie(4, credits={"crew": make_people((7, "ann"))}, status="Planned"),
    ]
    expected = [
        ("person", "7", "Ann", 2, 1, 2),
        ("person", "8", "Ann", 1, 1, 1),
        ("person", "9", None, 0, 0, 1),
    ]
    assert_rows(
        query("export_entity_tables", raw),
        [*expected, ("language", "en", "Ann", 1, 0, 1)],
    )


def test_compute_weekly_box_office(query):
    # Day 0 is a Wednesday, so weeks start on days -2, 5 and 12.
    snapshots = [
        (1, 0, 10),
        (1, 4, 12),
        (1, 12, 20),
        (2, 5, 1),
        (2, 13, 5),
        (3, 6, 9),
        (3, 12, 8),
        (3, 14, 0),
    ]
    raw = [
        movie(movie_id, fetched_at=date_at_offset(days), revenue=revenue_musd * M)
        for movie_id, days, revenue_musd in snapshots
    ]
    result = query(
        "weekly_box_office",
        raw,
        movie_updates=[
            movie(3, fetched_at=date_at_offset(12), revenue=7 * M, record_id=0)
        ],
    )
    expected = [
        (1, 20.0, 2, 8.0, 4.0, 1),
        (2, 5.0, 1, 4.0, 4.0, 1),
        (3, 7.0, 1, -2.0, -2.0, 3),
    ]
    assert_rows(result.drop("title"), [(date(2025, 1, 13), *row) for row in expected])
