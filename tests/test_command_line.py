"""CLI tests from arguments to output files, including both end-to-end pipelines."""

import json

import pytest
from py4j.protocol import Py4JJavaError

from cinetally import cli
from cinetally.catalog import sql
from cinetally.catalog.cleaning import CLEAN_COLUMNS, clean_movies
from cinetally.plans import batch_run, refresh_run
from cinetally.plans.sql import CATALOG_REFRESH_RUN
from cinetally.queries import QUERIES
from cinetally.streaming.monitors import NewReleases
from cinetally.streaming.sql import STREAM_NEW_RELEASES
from tests.builders import START, catalog, movie, raw_table, sample_records, write_file
from tests.comparison import assert_matches_sql, assert_rows

CHARTS = """
revenue_budget revenue_budget_fit revenue_budget_band popularity_rating roi_by_genre yearly_revenue top_franchises
""".split()
COMMON_TABLES = {
    "top_revenue",
    "top_roi",
    "top_franchises",
    "top_directors",
    *(f"chart_{name}" for name in CHARTS),
}


def run(*args):
    cli.main([str(arg) for arg in args])


@pytest.fixture
def answers(tmp_path):
    """Write an API response log with the sample records for IDs 1 to 11 and return its path."""
    log = [
        (movie_id, 1, START, 200, None, json.dumps(record))
        for movie_id, record in enumerate(sample_records(), 1)
    ]
    write_file(
        tmp_path / "answers.parquet", "api_responses", [(0, 1, START, 404), *log]
    )
    return tmp_path / "answers.parquet"


@pytest.fixture
def out(spark, tmp_path):
    return tmp_path / "out"


def test_batch_writes_all_tables_after_interrupted_run(
    spark, answers, out, tmp_path, monkeypatch, capsys
):
    def interrupt(*_):
        raise InterruptedError

    options = ["--recorded", answers, "--landing", tmp_path / "landing", "--out", out]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(batch_run, "write_tables", interrupt)
        run("batch", "--ids", *range(12), *options)
    write_file(answers, "api_responses", [])
    run("batch", "--ids", 0, 1, 1, 2, 3, 7, 8, *options)

    batch_tables = {
        "raw_movies",
        "clean_movies",
        "preview_csv",
        "franchise_performance",
        "director_performance",
    }
    assert {folder.name for folder in out.iterdir()} == batch_tables | COMMON_TABLES
    assert_rows(
        spark.read.parquet(f"{out}/raw_movies").select("id"),
        [(1,), (1,), (2,), (3,), (1,), (7,)],
    )
    assert spark.read.parquet(f"{out}/clean_movies").columns == list(CLEAN_COLUMNS)
    assert_rows(spark.read.parquet(f"{out}/top_directors"), [(1, "Dee", 1100.0, 8.0)])
    assert [
        len(file.read_text().splitlines()) for file in out.glob("preview_csv/*.csv")
    ] == [4]
    assert "Gamma" in capsys.readouterr().out


def test_batch_with_inferred_schema_keeps_unknown_fields_in_snapshot(
    spark, answers, out
):
    records = [
        movie(1, awards=3, budget="5000000", belongs_to_collection=None),
        movie(2, genres=[]),
    ]
    write_file(
        answers,
        "api_responses",
        [(record["id"], 1, START, 200, None, json.dumps(record)) for record in records],
    )
    run("batch", "--ids", 1, 2, "--recorded", answers, "--infer-schema", "--out", out)
    assert_rows(
        spark.read.parquet(f"{out}/raw_movies").select("record.id", "record.awards"),
        [(1, 3), (2, None)],
    )
    clean_df = spark.read.parquet(f"{out}/clean_movies")
    assert clean_df.columns == list(CLEAN_COLUMNS)
    assert_rows(clean_df.select("id", "budget_musd"), [(1, 5.0), (2, None)])


def test_batch_writes_no_output_when_no_records_are_fetched(
    spark, answers, out, tmp_path
):
    spark.range(1).toDF("movie_id").write.parquet(f"{tmp_path}/ids")
    run("batch", "--id-table", tmp_path / "ids", "--recorded", answers, "--out", out)
    assert not out.exists()


def test_batch_propagates_write_failure(answers, out):
    out.touch()
    with pytest.raises(Py4JJavaError):
        run("batch", "--ids", 1, "--recorded", answers, "--out", out)


def test_live_service_requires_api_key(out, monkeypatch):
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.API_KEY_VARIABLE):
        run(
            "batch",
            "--ids",
            1,
            "--service-url",
            "https://catalog.invalid",
            "--out",
            out,
        )


def test_report_writes_all_sections_for_given_searches(spark, answers, out):
    search_args = [
        "--genre-actor",
        "Bob",
        "--genres",
        "Drama",
        "--director-actor",
        "Ann",
        "--director",
        "Dee",
    ]
    run(
        "report", "--ids", *range(12), "--recorded", answers, *search_args, "--out", out
    )

    rankings = {"top_budget", "top_profit", "top_rated", "top_popularity"}
    sections = {
        "kpi_preview",
        "search_actor_genres",
        "search_actor_director",
        "franchise_vs_standalone",
    }
    expected = (
        COMMON_TABLES
        | rankings
        | sections
        | {"chart_franchise_vs_standalone", "report_lines"}
    )
    assert {folder.name for folder in out.iterdir()} == expected
    assert spark.read.parquet(f"{out}/kpi_preview").count() == 5
    search_results_df = spark.read.parquet(f"{out}/report_lines").where(
        "section LIKE 'search%'"
    )
    assert_rows(
        search_results_df.select("position", "label", "value"),
        [
            (1, "Delta", 9.5),
            (1, "Gamma", None),
            (2, "Beta", 100.0),
            (3, "Alpha", 120.0),
        ],
    )


@pytest.mark.parametrize(
    "schema_option", [[], ["--infer-schema"]], ids=["declared", "inferred"]
)
def test_json_lines_can_be_ingested_and_then_cleaned(
    spark, out, tmp_path, schema_option
):
    (tmp_path / "movies.jsonl").write_text(
        "\n".join([*map(json.dumps, sample_records()), "<html>"])
    )
    run(
        "ingest",
        "--json-lines",
        tmp_path / "movies.jsonl",
        *schema_option,
        "--out",
        tmp_path / "raw",
    )
    run("clean", "--raw", tmp_path / "raw/outcome=accepted", "--out", out)
    clean_df = spark.read.parquet(f"{out}/clean_movies")
    assert_rows(
        clean_df.select("id", "vote_average"),
        enumerate([8.0, 7.0, 9.0, 9.5, None, 5.0], 1),
    )


def test_merge(spark, odd_data, out, tmp_path):
    options = [
        "--store",
        tmp_path / "store",
        "--updates",
        f"{odd_data}/movie_updates.parquet",
        "--export",
        out,
    ]
    with pytest.raises(SystemExit, match="--raw"):
        run("merge", *options)
    run("merge", "--raw", f"{odd_data}/raw_movies.parquet", *options)
    expected_sql = f"{sql.WITH_UPDATED_MOVIES} SELECT {sql.CLEAN_COLUMNS} FROM movies"
    assert_matches_sql(spark.read.parquet(str(out)), odd_data, expected_sql)


def test_refresh_interrupted_after_merge_resumes_without_refetching(
    spark, odd_data, answers, out, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    options = [
        "--id-table",
        f"{odd_data}/fetch_requests.parquet",
        "--raw",
        f"{odd_data}/raw_movies.parquet",
    ]
    options += ["--store", tmp_path / "store", "--out", out]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh_run, "write_tables", interrupt)
        run("refresh", *options, "--recorded", f"{odd_data}/api_responses.parquet")
    run("refresh", *options, "--recorded", answers)

    refreshed_df = spark.read.parquet(f"{out}/refreshed")
    assert_matches_sql(refreshed_df, odd_data, CATALOG_REFRESH_RUN)
    assert_rows(
        spark.read.parquet(f"{out}/landing/*/results").select("movie_id"),
        refreshed_df.select("movie_id"),
    )
    mismatched_df = refreshed_df.where("outcome = 'mismatched'").select("movie_id")
    assert_rows(
        spark.read.parquet(f"{out}/quarantine").select("movie_id"), mismatched_df
    )
    assert {"franchise_performance", "director_performance"} <= {
        folder.name for folder in out.iterdir()
    }


def test_charts(spark, answers, out):
    run("charts", "--ids", *range(12), "--recorded", answers, "--out", out)
    assert len(list(out.iterdir())) == 7
    assert spark.read.parquet(f"{out}/revenue_fit_band").count() == 100


def test_exported_links_have_referential_integrity(spark, tiny_data, out):
    run("entities", "--raw", f"{tiny_data}/raw_movies.parquet", "--out", out)
    movies_df, entities_df, links_df = (
        spark.read.parquet(f"{out}/{name}") for name in ("movies", "entities", "links")
    )
    assert_matches_sql(movies_df, tiny_data, sql.CLEAN_CATALOG)
    assert links_df.join(
        movies_df, links_df.movie_id == movies_df.id, "left_anti"
    ).isEmpty()
    link_counts_df = links_df.distinct().groupBy("kind", "entity_key").count()
    assert_rows(link_counts_df, entities_df.select("kind", "entity_key", "movie_count"))


def test_stream(spark, odd_data, out, tmp_path):
    spark.read.parquet(f"{odd_data}/movie_updates.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    options = ["new-releases", "--inbox", tmp_path / "inbox", "--out", out]
    with pytest.raises(SystemExit, match="--past"):
        run("stream", *options)
    run("stream", *options, "--past", f"{odd_data}/raw_movies.parquet")
    history_df = spark.read.parquet(f"{odd_data}/raw_movies.parquet")
    assert_matches_sql(
        NewReleases(spark, str(out), history_df).result(), odd_data, STREAM_NEW_RELEASES
    )


def test_stream_logs_message_when_inbox_is_empty(spark, out, tmp_path, caplog):
    (tmp_path / "inbox").mkdir()
    run("stream", "catalog", "--inbox", tmp_path / "inbox", "--out", out)
    assert "no file has arrived" in caplog.text


def test_audit(spark, odd_data, out):
    run("audit", "--raw", f"{odd_data}/raw_movies.parquet", "--out", out)
    quality_tables = {
        "dispositions",
        "quarantine",
        "field_quality",
        "duplicate_conflicts",
    }
    anomaly_tables = {"double_entries", "split_franchises", "implausible_values"}
    assert {folder.name for folder in out.iterdir()} == quality_tables | anomaly_tables
    assert_matches_sql(
        spark.read.parquet(f"{out}/field_quality"), odd_data, sql.FIELD_QUALITY_PROFILE
    )


@pytest.fixture
def stored_catalog(spark, tmp_path):
    clean_movies(raw_table(spark, sample_records())).write.parquet(
        f"{tmp_path}/catalog"
    )
    return tmp_path / "catalog"


@pytest.mark.parametrize(
    ("question", "ids"),
    [
        ("rank roi --top 2 --min-budget 10", [3, 1]),
        ("rank vote_average --lowest-first --min-votes 500", [2, 1]),
        ("search Bob", [4, 1]),
        ("words GAMMA", [3]),
        ("search Bob --genres Fiction Action", [1]),
        ("search Ann --director Dee", [3, 2, 1]),
    ],
)
def test_rank_and_search(spark, stored_catalog, out, question, ids):
    run(*question.split(), "--catalog", stored_catalog, "--out", out)
    assert [row.id for row in spark.read.parquet(str(out)).collect()] == ids


def test_long_ranking_is_printed_without_truncation(spark, tmp_path, capsys):
    catalog(spark, [movie(n, popularity=float(n)) for n in range(60)]).write.parquet(
        f"{tmp_path}/catalog"
    )
    run("rank", "popularity", "--top", 50, "--catalog", tmp_path / "catalog")
    assert capsys.readouterr().out.count("Movie ") == 50


def test_model(spark, stored_catalog, out):
    run("model", "revenue", "--catalog", stored_catalog, "--out", out)
    assert spark.read.parquet(f"{out}/predictions").count() == 5
    assert_rows(spark.read.parquet(f"{out}/report"), [(0, None, None)])


def test_query_and_list(spark, odd_data, out, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    run("query", "movie_kpis", "--data", odd_data, "--out", out)
    assert_matches_sql(spark.read.parquet(str(out)), odd_data, sql.MOVIE_KPIS)
