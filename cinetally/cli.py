"""Fetch, clean and analyse a movie catalog on Spark."""

import argparse
import logging
import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.analysis import rankings, search, word_search
from cinetally.catalog.cleaning import add_kpis, clean_movies
from cinetally.catalog.entities import export_entities
from cinetally.catalog.store import CatalogStore
from cinetally.models import break_even, genre, revenue, segments
from cinetally.plans.audit_run import run_audit
from cinetally.plans.batch_run import run_batch
from cinetally.plans.chart_run import run_charts
from cinetally.plans.refresh_run import run_refresh
from cinetally.plans.report_run import ReportSearches, run_report
from cinetally.queries import QUERIES
from cinetally.schema import MOVIE_RECORD, TABLES
from cinetally.session import build_session
from cinetally.sources import documents, sinks
from cinetally.sources.fetch import retry_failed
from cinetally.sources.http_transport import HttpTransport
from cinetally.sources.keyed_table import NoCommitError
from cinetally.sources.schema_profile import infer_schema
from cinetally.sources.services import LiveService, MovieService, RecordedService
from cinetally.streaming.ingest import DocumentIngest
from cinetally.streaming.job import FILES_PER_BATCH, read_file_stream
from cinetally.streaming.live_catalog import FranchiseTotals, LiveCatalog
from cinetally.streaming.monitors import DailyPopularity, FetchHealth, NewReleases

logger = logging.getLogger(__name__)

API_KEY_VARIABLE = "CINETALLY_API_KEY"

STREAMS = {
    "ingest": DocumentIngest,
    "catalog": LiveCatalog,
    "popularity": DailyPopularity,
    "fetch-health": FetchHealth,
}
STREAMS_WITH_HISTORY = {
    "franchise-totals": FranchiseTotals,
    "new-releases": NewReleases,
}
MODELS = {
    "revenue": revenue.predict_revenue,
    "break-even": break_even.predict_break_even,
    "genre": genre.predict_genre,
    "segments": segments.segment_movies,
}

_PREVIEW_ROWS = 20
_PREVIEW_COLUMN_WIDTH = 40

AddCommand = Callable[
    [str, Callable[[argparse.Namespace], None]], argparse.ArgumentParser
]


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cinetally").setLevel(logging.INFO)
    options.run(options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cinetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_pipeline_commands(add_command)
    _add_catalog_commands(add_command)
    _add_query_commands(add_command)
    return parser


def _add_pipeline_commands(add_command: AddCommand) -> None:
    batch_parser = add_command("batch", _run_batch_command)
    _add_fetch_options(batch_parser)
    batch_parser.add_argument(
        "--infer-schema",
        action="store_true",
        help="keep all fields in the raw snapshot",
    )

    report_parser = add_command("report", _report)
    _add_fetch_options(report_parser)
    report_parser.add_argument(
        "--genre-actor", required=True, help="the actor to search for by genres"
    )
    report_parser.add_argument(
        "--genres", required=True, nargs="+", help="the genres that all hits must have"
    )
    report_parser.add_argument(
        "--director-actor", required=True, help="the actor to search for by director"
    )
    report_parser.add_argument("--director", required=True)

    _add_fetch_options(add_command("charts", _run_charts_command))

    refresh_parser = add_command("refresh", _run_refresh_command)
    _add_fetch_options(refresh_parser)
    refresh_parser.add_argument(
        "--raw",
        required=True,
        help="the Parquet snapshot that tells which movies are due",
    )
    refresh_parser.add_argument(
        "--store",
        required=True,
        help="the folder of the stored catalog; a new one starts from --raw",
    )

    audit_parser = add_command("audit", _run_audit_command)
    audit_parser.add_argument(
        "--raw",
        required=True,
        help="a Parquet table of nested records with a record_id",
    )
    audit_parser.add_argument(
        "--out", required=True, help="the folder that gets one table per audit"
    )


def _add_catalog_commands(add_command: AddCommand) -> None:
    ingest_parser = add_command("ingest", _run_ingest_command)
    source_group = ingest_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--json-lines", help="files with one JSON record per line"
    )
    source_group.add_argument(
        "--documents", help="a Parquet table with a payload column"
    )
    ingest_parser.add_argument(
        "--infer-schema",
        action="store_true",
        help="keep all fields, not only the declared ones",
    )
    ingest_parser.add_argument("--out", required=True, help="the folder to overwrite")

    clean_parser = add_command("clean", _run_clean_command)
    clean_parser.add_argument(
        "--raw", required=True, help="a Parquet table of nested records"
    )
    clean_parser.add_argument(
        "--arrival",
        nargs="+",
        help="the columns that rise with arrival; record_id if there is one",
    )
    clean_parser.add_argument(
        "--out", required=True, help="the folder for clean_movies and preview_csv"
    )

    entities_parser = add_command("entities", _run_entities_command)
    entities_parser.add_argument(
        "--raw", required=True, help="a Parquet table of nested records"
    )
    entities_parser.add_argument(
        "--out", required=True, help="the folder for movies, entities and links"
    )

    merge_parser = add_command("merge", _run_merge_command)
    merge_parser.add_argument(
        "--store", required=True, help="the folder of the stored catalog"
    )
    merge_parser.add_argument(
        "--raw", help="the Parquet snapshot that a new store starts from"
    )
    merge_parser.add_argument(
        "--updates",
        required=True,
        help="a Parquet table of refetched records with a batch_no",
    )
    merge_parser.add_argument(
        "--export",
        help="also overwrite this plain Parquet table with the merged catalog",
    )

    stream_parser = add_command("stream", _run_stream_command)
    stream_parser.add_argument("job", choices=[*STREAMS, *STREAMS_WITH_HISTORY])
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--out", required=True, help="the folder for the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--past",
        help=f"the raw snapshot to start from, for {' and '.join(STREAMS_WITH_HISTORY)}",
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else catch up and stop",
    )


def _add_query_commands(add_command: AddCommand) -> None:
    rank_parser = add_command("rank", _run_rank_command)
    rank_parser.add_argument("score", choices=rankings.SCORE_COLUMNS)
    rank_parser.add_argument("--top", type=int, default=rankings.DEFAULT_LENGTH)
    rank_parser.add_argument("--lowest-first", action="store_true")
    rank_parser.add_argument("--min-budget", type=float, help="in millions")
    rank_parser.add_argument("--min-votes", type=int)

    search_parser = add_command("search", _run_search_command)
    search_parser.add_argument("actor")
    filter_group = search_parser.add_mutually_exclusive_group()
    filter_group.add_argument(
        "--genres", nargs="+", default=(), help="the genres that all hits must have"
    )
    filter_group.add_argument("--director")

    words_parser = add_command("words", _run_words_command)
    words_parser.add_argument("text", help="the words to look for")

    model_parser = add_command("model", _run_model_command)
    model_parser.add_argument("name", choices=MODELS)
    model_parser.add_argument(
        "--out", required=True, help="the folder for predictions and report"
    )

    query_parser = add_command("query", _run_query_command)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )

    add_command("list", _run_list_command)
    for parser in (rank_parser, search_parser, words_parser, model_parser):
        parser.add_argument("--catalog", required=True, help="a clean Parquet table")
    for parser in (rank_parser, search_parser, words_parser, query_parser):
        parser.add_argument(
            "--out", help="overwrite this Parquet table with the whole result"
        )


def _add_fetch_options(parser: argparse.ArgumentParser) -> None:
    ids_group = parser.add_mutually_exclusive_group(required=True)
    ids_group.add_argument("--ids", type=int, nargs="+", help="the movie ids to fetch")
    ids_group.add_argument(
        "--id-table",
        help="a Parquet table with a movie_id column, such as a refetch list",
    )
    service_group = parser.add_mutually_exclusive_group(required=True)
    service_group.add_argument(
        "--service-url",
        help=f"the live service's base URL; its key is read from {API_KEY_VARIABLE}",
    )
    service_group.add_argument(
        "--recorded", help="a Parquet log of the service's answers to replay"
    )
    parser.add_argument(
        "--ids-per-second", type=float, default=LiveService.ids_per_second
    )
    parser.add_argument(
        "--landing",
        help="keep fetched records here, so that a new run asks only for the rest",
    )
    parser.add_argument(
        "--retry-failed",
        action="store_true",
        help="first ask again for the landed ids that failed",
    )
    parser.add_argument(
        "--out", required=True, help="the folder that gets one table per output"
    )


def _load_requests(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.ids:
        return spark.createDataFrame(
            list(enumerate(options.ids)), TABLES["fetch_requests"]
        )
    ids_df = spark.read.parquet(options.id_table)
    return (
        ids_df
        if "request_id" in ids_df.columns
        else ids_df.withColumn("request_id", F.col("movie_id"))
    )


def _build_service(spark: SparkSession, options: argparse.Namespace) -> MovieService:
    if options.recorded:
        return RecordedService(
            spark.read.schema(TABLES["api_responses"]).parquet(options.recorded)
        )
    if not os.environ.get(API_KEY_VARIABLE):
        raise SystemExit(f"set {API_KEY_VARIABLE} to the service's key")
    return LiveService(
        HttpTransport(options.service_url, os.environ[API_KEY_VARIABLE]),
        options.ids_per_second,
    )


def _prepare_fetch(options: argparse.Namespace) -> tuple[DataFrame, MovieService]:
    if options.retry_failed and not options.landing:
        raise SystemExit("--retry-failed needs --landing")
    spark = build_session()
    service = _build_service(spark, options)
    if options.retry_failed:
        retry_failed(spark, service, options.landing)
    return _load_requests(spark, options), service


def _show_tables(tables: Mapping[str, DataFrame], *prefixes: str) -> None:
    for name, df in tables.items():
        if name.startswith(prefixes):
            print(name)
            df.show(_PREVIEW_ROWS, _PREVIEW_COLUMN_WIDTH)


def _load_catalog(options: argparse.Namespace) -> DataFrame:
    return add_kpis(build_session().read.parquet(options.catalog))


def _output_result(
    result_df: DataFrame, output_path: str | None, num_rows: int = _PREVIEW_ROWS
) -> None:
    (sinks.write_parquet(result_df, output_path) if output_path else result_df).show(
        num_rows, _PREVIEW_COLUMN_WIDTH
    )


def _run_batch_command(options: argparse.Namespace) -> None:
    """Fetch the listed movies and write the raw and clean tables, reports and chart data."""
    _show_tables(
        run_batch(
            *_prepare_fetch(options), options.out, options.landing, options.infer_schema
        ),
        "top_",
    )


def _report(options: argparse.Namespace) -> None:
    """Fetch the listed movies and write the analyst's report: rankings, searches, groups and chart data."""
    searches = ReportSearches(
        options.genre_actor, options.genres, options.director_actor, options.director
    )
    tables = run_report(
        *_prepare_fetch(options), searches, options.out, options.landing
    )
    _show_tables(tables, "kpi_", "top_", "search_", "franchise_")


def _run_charts_command(options: argparse.Namespace) -> None:
    """Fetch the listed movies and write the data for the six charts."""
    _show_tables(
        run_charts(*_prepare_fetch(options), options.out, options.landing),
        "top_",
        "franchise_",
    )


def _run_refresh_command(options: argparse.Namespace) -> None:
    """Fetch the listed movies that are missing, unreleased or stale, merge them into a store and update its reports."""
    spark = build_session()
    raw_df = spark.read.parquet(options.raw)
    store = CatalogStore(spark, options.store)
    refreshed_df = run_refresh(
        *_prepare_fetch(options), raw_df, store, options.out, options.landing
    )["refreshed"]
    refreshed_df.groupBy("outcome", "change").count().orderBy(
        "outcome", "change"
    ).show()


def _run_audit_command(options: argparse.Namespace) -> None:
    """Audit a raw snapshot for data that cleaning drops or sets to null, and for suspicious values that remain."""
    _show_tables(
        run_audit(build_session().read.parquet(options.raw), options.out),
        "field_quality",
    )


def _run_ingest_command(options: argparse.Namespace) -> None:
    """Parse JSON records into the nested raw snapshot and quarantine malformed records."""
    spark = build_session()
    if options.json_lines:
        payloads_df = documents.read_json_lines(spark, options.json_lines)
    else:
        payloads_df = spark.read.parquet(options.documents)
    schema = infer_schema(payloads_df) if options.infer_schema else MOVIE_RECORD
    snapshot_df, quarantine_df = documents.ingest_documents(
        payloads_df, options.out, schema
    )
    logger.info(
        "%d records accepted, %d quarantined",
        snapshot_df.count(),
        quarantine_df.count(),
    )


def _run_clean_command(options: argparse.Namespace) -> None:
    """Clean a raw snapshot and write the catalog and its CSV preview."""
    raw_df = build_session().read.parquet(options.raw)
    clean_df = sinks.write_parquet(
        clean_movies(raw_df, options.arrival), f"{options.out}/clean_movies"
    )
    sinks.write_csv_preview(clean_df, f"{options.out}/preview_csv")
    logger.info("the catalog has %d movies", clean_df.count())


def _run_entities_command(options: argparse.Namespace) -> None:
    """Normalize a raw snapshot into linked tables of movies, people, companies, collections, genres and markets."""
    exported = export_entities(build_session().read.parquet(options.raw), options.out)
    exported.entities.groupBy("kind").count().orderBy("kind").show()


def _run_merge_command(options: argparse.Namespace) -> None:
    """Merge unprocessed update batches into a stored catalog."""
    spark = build_session()
    store = CatalogStore(spark, options.store)
    if options.raw:
        store.load(spark.read.parquet(options.raw))
    elif not store.is_loaded():
        raise SystemExit("a new store needs --raw")
    store.merge_deliveries(spark.read.parquet(options.updates))
    if options.export:
        sinks.write_parquet(store.catalog(), options.export)
    store.net_changes().groupBy("change").count().orderBy("change").show()


def _run_stream_command(options: argparse.Namespace) -> None:
    """Update a stored table incrementally as files arrive. Restart with the same folders to resume."""
    if options.job in STREAMS_WITH_HISTORY and not options.past:
        raise SystemExit(f"{options.job} needs --past")
    spark = build_session()
    if options.job in STREAMS:
        job = STREAMS[options.job](spark, options.out)
    else:
        job = STREAMS_WITH_HISTORY[options.job](
            spark, options.out, spark.read.parquet(options.past)
        )
    stream_df = read_file_stream(
        spark, options.inbox, job.reads, options.files_per_batch
    )
    if options.every:
        job.start(stream_df, options.every).awaitTermination()
        return
    try:
        job.catch_up(stream_df).show(_PREVIEW_ROWS, _PREVIEW_COLUMN_WIDTH)
    except NoCommitError:
        logger.info("no file has arrived in %s yet", options.inbox)


def _run_rank_command(options: argparse.Namespace) -> None:
    """Rank the movies of a clean catalog by one score."""
    ranking = rankings.Ranking(
        options.score,
        options.top,
        options.lowest_first,
        options.min_budget,
        options.min_votes,
    )
    _output_result(
        rankings.rank_movies(_load_catalog(options), ranking), options.out, options.top
    )


def _run_search_command(options: argparse.Namespace) -> None:
    """Find an actor's movies by genre (highest rated first) or by director (shortest first)."""
    if options.director is None:
        matches_df = search.search_actor_genres(
            _load_catalog(options), options.actor, options.genres
        )
    else:
        matches_df = search.search_actor_director(
            _load_catalog(options), options.actor, options.director
        )
    _output_result(matches_df, options.out)


def _run_words_command(options: argparse.Namespace) -> None:
    """Search movie titles, taglines and overviews by keyword, ordered by relevance."""
    _output_result(
        word_search.search_by_words(_load_catalog(options), options.text), options.out
    )


def _run_model_command(options: argparse.Namespace) -> None:
    """Train a model on a clean catalog and write its predictions and report."""
    model_result = MODELS[options.name](_load_catalog(options))
    _show_tables(sinks.write_tables(model_result._asdict(), options.out), "report")


def _run_query_command(options: argparse.Namespace) -> None:
    """Run a predefined query over a data folder and show its first rows."""
    _output_result(QUERIES[options.name](build_session(), options.data), options.out)


def _run_list_command(_options: argparse.Namespace) -> None:
    """List the predefined queries and their descriptions."""
    for name, query in QUERIES.items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")
