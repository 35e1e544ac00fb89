"""Test data builders. All records, names and malformed payloads are synthetic."""

import json
import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinetally.catalog.movies import prepare_movies
from cinetally.schema import TABLES

M = 1_000_000
START = datetime(2025, 1, 1)


def name_structs(*names: str | None) -> list[dict]:
    return [{"name": name} for name in names]


def movie_credits(cast: Iterable[str | None] = (), director: str | None = None) -> dict:
    crew = [{"name": "Pat", "job": "Assistant Director"}]
    return {
        "cast": name_structs(*cast),
        "crew": crew + ([{"name": director, "job": "Director"}] if director else []),
    }


def movie(movie_id: int | None, **fields) -> dict:
    """Build a record for a released movie; unspecified fields are null."""
    return {
        "id": movie_id,
        "title": f"Movie {movie_id}",
        "status": "Released",
        **fields,
    }


def with_arrival_metadata(records: Iterable[dict]) -> list[dict]:
    """Add sequential ``record_id`` values and hourly ``fetched_at`` timestamps where missing."""
    return [
        {"record_id": n, "fetched_at": START + timedelta(hours=n), **record}
        for n, record in enumerate(records)
    ]


def _arrow(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a multi-partition DataFrame from the rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow(rows, schema), schema).repartition(3)


def raw_table(
    spark: SparkSession, records: Iterable[dict], table_name: str = "raw_movies"
) -> DataFrame:
    return table(spark, with_arrival_metadata(records), TABLES[table_name])


def catalog(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return prepare_movies(raw_table(spark, records))


def write_file(path: Path, table_name: str, rows: Iterable[dict | tuple]) -> None:
    """Write the rows to a single Parquet file using the schema of ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow(rows, TABLES[table_name]), path)


def write_data_folder(data_dir: Path, tables: Mapping[str, list]) -> str:
    """Write every input table; tables missing from ``tables`` are written empty."""
    for name in TABLES:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def sample_records() -> list[dict]:
    """Return eleven records with hand-checkable results, six of which end up in the catalog."""
    columns = "id title release_date budget revenue runtime vote_count vote_average popularity".split()
    alpha, beta, gamma, delta, epsilon, zeta = (
        {"status": "Released", **dict(zip(columns, values))}
        for values in [
            (1, "Alpha", "2010-05-01", 100 * M, 500 * M, 120, 1000, 8.0, 50.0),
            (2, "Beta", "2012-06-01", 200 * M, 500 * M, 100, 500, 7.0, 40.0),
            (3, "Gamma", "2012-12-31", 10 * M, 100 * M, 0, 10, 9.0, 30.0),
            (4, "Delta", "", 5 * M, 100 * M, 90, 9, 9.5, 20.0),
            (5, "Epsilon", "2015-01-01", 0, 0, 80, 0, 6.0, 10.0),
            (6, "Zeta", "2010-01-01", 50 * M, 25 * M, 95, 20, 5.0, 5.0),
        ]
    )
    saga = {"name": "Saga"}
    alpha.update(
        belongs_to_collection=saga, genres=name_structs("Action", "Science Fiction")
    )
    alpha.update(credits=movie_credits(["Ann", "Bob"], "Dee"))
    alpha["credits"]["crew"].append({"name": "Eli", "job": "Director"})
    beta.update(
        belongs_to_collection=saga,
        genres=name_structs("Action"),
        credits=movie_credits(["Ann"], "Dee"),
    )
    gamma.update(
        genres=name_structs("Science Fiction", "Live Action"),
        credits=movie_credits(["Ann"], "Dee"),
    )
    delta.update(genres=name_structs("Drama"), credits=movie_credits(["Bob"]))
    epsilon.update(
        belongs_to_collection={"name": "Void"},
        genres=[],
        credits={"cast": [], "crew": []},
    )
    dropped = [
        {**alpha, "vote_count": 900, "vote_average": 7.0},
        {**alpha, "id": 7, "status": "Rumored"},
        {**alpha, "id": 8, "title": None},
        {**alpha, "id": None},
        {**alpha, "id": 9, "status": None},
    ]
    return [alpha, beta, gamma, delta, epsilon, zeta, *dropped]


_ACTORS = [
    "Orvell Tazmuir",
    "Ysmeny Quorrith",
    "orvell tazmuir",
    "Ann ",
    "Zo\u00eb",
    "Zoe\u0308",
    "Ａ",
    "𝒜",
    "",
    None,
]
_DIRECTORS = ["Dravik Osselune", "Dravik Osselune", "Orvell Tazmuir", "", None]
_GENRES = [
    "Action",
    "Action",
    "Live Action",
    "Science Fiction",
    "Science Fiction",
    "War | Peace",
    "",
    None,
]
_DATES = [
    "2010-05-01",
    "2010-5-1",
    " 2012-06-01 ",
    "2012",
    "2019-07",
    "1999-12-31T23:00:00",
    "2019-02-30",
    "TBA",
    None,
]
_TEXTS = [
    "",
    " ",
    "  ",
    "N/A",
    "n/a",
    "No Data",
    'a "ship", lost\\at\r\nsea',
    "A war.",
    None,
]
_AMOUNTS = [0, None, -5 * M, 12, M, 10 * M - 1, 10 * M, 50 * M, 100 * M, 123_456_789]


def edge_case_record(rng: random.Random, movie_id: int | None) -> dict:
    """Sample a record from small pools of edge-case values, so nulls, ties and duplicates are common."""

    def random_list(factory, max_size: int) -> list | None:
        entries = [
            None if rng.random() < 0.05 else factory()
            for _ in range(rng.randint(0, max_size))
        ]
        return None if rng.random() < 0.1 else entries

    def random_entry(names: list) -> dict:
        return {"id": rng.choice([1, 2, None]), "name": rng.choice(names)}

    cast = random_list(
        lambda: random_entry(
            [*_ACTORS, *(f"Extra {rng.randrange(150)}" for _ in range(4))]
        ),
        9,
    )
    crew = random_list(
        lambda: {
            **random_entry(_DIRECTORS),
            "job": rng.choice(["Director", "Director", "director", None]),
        },
        3,
    )
    return {
        "id": movie_id,
        "title": rng.choice(
            [
                "Up",
                " UP",
                "Up  Top",
                "up top",
                "Ünder",
                "ünder",
                "",
                '"Quoted", too',
                None,
            ]
        ),
        "status": rng.choice(
            [*["Released"] * 12, "released", "Released ", "Rumored", None]
        ),
        "release_date": rng.choice(_DATES),
        "budget": rng.choice(_AMOUNTS),
        "revenue": rng.choice(_AMOUNTS),
        "runtime": rng.choice([0, None, -3, 90, 90, 9000]),
        "popularity": rng.choice([None, 0.0, -1.5, 2.5, 2.5, 300.25]),
        "vote_count": rng.choice([None, 0, 9, 10, 10, 500]),
        "vote_average": rng.choice([None, 0.0, 6.5, 6.5, 10.0]),
        "tagline": rng.choice(_TEXTS),
        "overview": rng.choice(_TEXTS),
        "original_language": rng.choice(["xa", "xb", "", None]),
        "belongs_to_collection": rng.choice(
            [None, random_entry(["Saga", "Saga", "saga", "", None])]
        ),
        "genres": random_list(lambda: random_entry(_GENRES), 4),
        "production_companies": random_list(
            lambda: random_entry(["Big | Small", "Big", "One, Two", "", None]), 3
        ),
        "production_countries": random_list(
            lambda: {"name": rng.choice(["Here", "There, Far", "", None])}, 2
        ),
        "spoken_languages": random_list(
            lambda: {"name": rng.choice(["Loud", "Soft", "", None])}, 2
        ),
        "credits": None if rng.random() < 0.1 else {"cast": cast, "crew": crew},
    }


def _edge_case_payload(rng: random.Random, movie_id: int | None) -> str | None:
    record = edge_case_record(rng, movie_id)
    record[rng.choice(["id", "budget", "vote_count", "popularity", "awards"])] = (
        rng.choice(["7", "1,200", "", 7])
    )
    del record[rng.choice(list(record))]
    text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [
            *[text] * 30,
            text[:-9],
            text + "}",
            "<html>",
            " ",
            "null",
            "[]",
            "{}",
            '{"error":1}',
            None,
        ]
    )


def edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate all input tables with key skew (a third of the rows share one id) and 10% of the rows duplicated."""
    rng = random.Random(seed)

    def skewed_id(max_id: int) -> int | None:
        return rng.choices([42, None, rng.randint(-5, max_id)], [10, 1, 19])[0]

    def random_time() -> datetime:
        return START + timedelta(
            days=rng.choice([0, 1, 30, 31, 60]), hours=rng.choice([0, 0, 23])
        )

    def with_duplicates(rows: list) -> list:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    def make_records(count: int, max_id: int) -> list[dict]:
        return [
            {
                "record_id": n,
                "fetched_at": random_time(),
                **edge_case_record(rng, skewed_id(max_id)),
            }
            for n in range(count)
        ]

    statuses = [200, 200, 200, 404, 429, 429, 500, 401, None]
    retry_delays = ["3", "0", "1.5", "3\n", "٣", "9" * 10, None]
    responses = [
        (
            movie_id,
            attempt,
            random_time(),
            rng.choice(statuses),
            rng.choice(retry_delays),
            _edge_case_payload(rng, movie_id),
        )
        for movie_id in range(150)
        for attempt in range(1, 7)
        if rng.random() < 0.8
    ]
    terms = [
        None,
        [],
        [None],
        [""],
        ["Action"],
        ["Fiction", "Action"],
        ["War | Peace"],
        ["n | S"],
        ["Action"] * 2,
    ]
    actors = _ACTORS + [None] * 8
    directors = _DIRECTORS + [None] * 4
    flags = [True, False, None]
    metrics = [
        "roi",
        "profit_musd",
        "vote_average",
        "popularity",
        "vote_count",
        "runtime",
        "ROI",
        None,
    ]
    return {
        "raw_movies": with_duplicates(make_records(600, 300)),
        "movie_updates": with_duplicates(
            [{**row, "batch_no": rng.choice([1, 3])} for row in make_records(200, 400)]
        ),
        "movie_documents": with_duplicates(
            [
                (n, random_time(), _edge_case_payload(rng, skewed_id(100)))
                for n in range(200)
            ]
        ),
        "fetch_requests": [(n, skewed_id(170) or 0) for n in range(250)],
        "api_responses": with_duplicates(responses),
        "saved_searches": [
            (n, *map(rng.choice, (actors, directors, terms, flags))) for n in range(60)
        ],
        "ranking_specs": [
            (
                n,
                *map(
                    rng.choice,
                    (
                        metrics,
                        [None, -1, 0, 1, 3, 500],
                        flags,
                        [None, -10.0, 10.0],
                        [None, 0, 10],
                    ),
                ),
            )
            for n in range(40)
        ],
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
