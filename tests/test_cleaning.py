from datetime import date

import pytest
from pyspark.sql import functions as F

from cinetally.catalog import quality
from cinetally.catalog.cleaning import (
    CLEAN_COLUMNS,
    COLUMN_RULES,
    REQUIRED_FIELDS,
    USED_FIELDS,
    add_kpis,
    clean_movies,
    clean_first_n_movies,
)
from cinetally.sources.tables import read_table
from tests.builders import (
    M,
    movie,
    name_structs,
    movie_credits,
    raw_table,
    table,
    sample_records,
)
from tests.comparison import assert_rows


def clean_field_values(spark, field, values, column=None):
    """Return the cleaned value for each raw value of ``field``."""
    raw = raw_table(
        spark, [movie(n, **{field: value}) for n, value in enumerate(values)]
    )
    return [row[column or field] for row in clean_movies(raw).orderBy("id").collect()]


def test_cleans_sample_records_and_adds_kpis(spark, either_ansi_mode):
    movies = add_kpis(clean_movies(raw_table(spark, sample_records())))
    assert movies.columns == [*CLEAN_COLUMNS, "profit_musd", "roi"]
    assert_rows(
        movies.select(
            "id",
            "genres",
            "runtime",
            "vote_average",
            "cast_size",
            "director",
            "profit_musd",
            "roi",
        ),
        [
            (1, "Action | Science Fiction", 120.0, 8.0, 2, "Dee", 400.0, 5.0),
            (2, "Action", 100.0, 7.0, 1, "Dee", 300.0, 2.5),
            (3, "Science Fiction | Live Action", None, 9.0, 1, "Dee", 90.0, 10.0),
            (4, "Drama", 90.0, 9.5, 1, None, 95.0, 20.0),
            (5, "", 80.0, None, 0, None, None, None),
            (6, None, 95.0, 5.0, None, None, -25.0, 0.5),
        ],
    )


def test_parses_release_dates(spark, either_ansi_mode):
    expected = {
        "2019": date(2019, 1, 1),
        "2019-4": date(2019, 4, 1),
        " 2019-4-7 ": date(2019, 4, 7),
        "2019-04-24T10:00:00": date(2019, 4, 24),
        "2020-02-29 23:59": date(2020, 2, 29),
        **dict.fromkeys(
            [
                "",
                "TBA",
                "2019-02-30",
                "2019-13",
                "24/04/2019",
                "20190424",
                "-2019",
                "19-04-24",
                None,
            ]
        ),
        **dict.fromkeys(
            ["2019-04-24TBA", "2019-04-24 or later", "2019-04-24 10:00 or later"]
        ),
        "2019-04-24T23:30:00.5+02:00": date(2019, 4, 24),
    }
    assert clean_field_values(spark, "release_date", expected) == list(
        expected.values()
    )


def test_only_exact_placeholders_are_nulled(spark):
    unchanged = ["  ", "n/a", " N/A", "no data"]
    assert (
        clean_field_values(spark, "tagline", ["", " ", "No Data", "N/A", *unchanged])
        == [None] * 4 + unchanged
    )


def test_null_names_are_skipped_in_joined_strings_and_kept_in_cast_array(spark):
    assert clean_field_values(
        spark, "genres", [name_structs("a", None, "", "a"), [None], [], None]
    ) == ["a |  | a", "", "", None]
    assert clean_field_values(
        spark, "credits", [movie_credits(["a", None, "a"]), {}, None], "cast"
    ) == [["a", None, "a"], None, None]


def test_negative_budget_yields_profit_but_null_roi(spark, either_ansi_mode):
    movies = add_kpis(
        clean_movies(raw_table(spark, [movie(1, budget=-5 * M, revenue=M)]))
    )
    assert_rows(movies.select("budget_musd", "profit_musd", "roi"), [(-5.0, 6.0, None)])


def test_deduplication_prefers_highest_vote_count_then_latest_arrival(spark):
    records = [
        movie(1, title="most votes", vote_count=5),
        movie(1, vote_count=4),
        movie(2, vote_count=0),
        movie(2, title="later", vote_count=0),
        movie(2, vote_count=None),
        movie(3, vote_count=1),
        movie(3, vote_count=2, status="Rumored"),
        movie(2**53, title="even"),
        movie(2**53 + 1, title="odd"),
    ]
    expected = [(1, "most votes"), (2, "later"), (2**53, "even"), (2**53 + 1, "odd")]
    assert_rows(clean_movies(raw_table(spark, records)).select("id", "title"), expected)


def test_deduplication_without_arrival_column_is_independent_of_partitioning(
    spark, odd_data
):
    raw = read_table(spark, odd_data, "raw_movies").drop("record_id")
    assert_rows(
        clean_movies(raw),
        clean_movies(raw.repartition(7, "overview").sortWithinPartitions("title")),
    )


def test_filter_pushdown_matches_filtering_after_cleaning(spark, odd_data):
    raw = read_table(spark, odd_data, "raw_movies")
    condition = F.col("genres").contains("Action") & (F.col("budget_musd") > 0)
    assert_rows(clean_movies(raw, where=condition), clean_movies(raw).where(condition))


def test_clean_first_n_movies_skips_rejected_records(spark):
    raw = raw_table(
        spark,
        [
            movie(1, status="Rumored"),
            movie(2),
            movie(3, title=None),
            movie(4),
            movie(5),
        ],
    )
    assert_rows(clean_first_n_movies(raw, 2).select("id"), [(2,), (4,)])


@pytest.mark.parametrize("absent", sorted(USED_FIELDS - set(REQUIRED_FIELDS)))
def test_missing_optional_field_omits_only_its_derived_columns(
    spark, tiny_data, absent
):
    movies = clean_movies(read_table(spark, tiny_data, "raw_movies").drop(absent))
    assert movies.columns == [
        name for name, (source, _) in COLUMN_RULES.items() if source != absent
    ]


def test_accepts_source_with_only_required_fields(spark):
    rows = [(1, "One", "2020"), (1, "One", "2020"), (2, None, "")]
    raw = table(spark, rows, "id long, title string, release_date string")
    assert_rows(add_kpis(clean_movies(raw)), [(1, "One", date(2020, 1, 1))])


@pytest.mark.parametrize("absent", REQUIRED_FIELDS)
def test_missing_required_field_raises(spark, tiny_data, absent):
    with pytest.raises(ValueError, match=f"missing column: {absent}"):
        clean_movies(read_table(spark, tiny_data, "raw_movies").drop(absent))


def test_numeric_strings_are_compared_as_numbers(spark, either_ansi_mode):
    rows = [
        ("7", "ten", None, "10", "abc"),
        ("7.0", "nine", None, "9", "1"),
        ("x", "no id", None, "1", "1"),
    ]
    raw = table(
        spark,
        rows,
        "id string, title string, release_date string, vote_count string, budget string",
    )
    assert_rows(
        clean_movies(raw).select("id", "title", "vote_count", "budget_musd"),
        [(7, "ten", 10, None)],
    )


def test_invalid_records_are_quarantined_with_all_columns(spark, tmp_path):
    raw = raw_table(spark, sample_records())
    quality.audit_records(raw.union(raw), str(tmp_path))
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    reasons = [
        (7, "not_released"),
        (8, "null_title"),
        (None, "null_id"),
        (9, "not_released"),
    ]
    assert_rows(quarantine.select("id", "reason"), reasons)
    assert_rows(quarantine.select(*raw.columns), raw.where("record_id >= 7"))


def test_unknown_arrival_column_raises(spark):
    with pytest.raises(ValueError, match="missing column: record_no"):
        clean_movies(raw_table(spark, sample_records()), arrival=["record_no"])
