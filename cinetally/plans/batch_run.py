"""Batch pipeline: fetch the requested movies and write the raw, clean, report and chart tables."""

import logging

from pyspark.sql import DataFrame

from cinetally.analysis import franchises, people
from cinetally.analysis.measures import top_groups_from_report
from cinetally.analysis.rankings import STANDARD_RANKINGS, rank_movies
from cinetally.catalog.cleaning import add_kpis, clean_movies, cleaning_input_schema
from cinetally.operators.joins import salted_join
from cinetally.plans import steps
from cinetally.sources.documents import parse_records
from cinetally.sources.full_snapshot import write_full_snapshot
from cinetally.sources.services import MovieService
from cinetally.sources.sinks import write_csv_preview, write_parquet, write_tables

logger = logging.getLogger(__name__)


def run_batch(
    requests: DataFrame,
    service: MovieService,
    out_dir: str,
    landing_dir: str | None = None,
    all_fields: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite one directory per table in ``out_dir`` and return the tables by name, read back from storage.

    If nothing is fetched, no tables are written and the result is empty. A failed write fails the
    run; rerun to recover. With a ``landing_dir``, a rerun fetches only the missing movies.
    With ``all_fields``, the raw snapshot's schema is inferred from all records; other tables are unaffected.
    """
    payloads = steps.fetch_payloads(requests, service, landing_dir)
    if payloads.isEmpty():
        logger.warning("no movie could be fetched, so %s is left as it is", out_dir)
        return {}

    requested_ids = requests.select("request_id", "movie_id")
    if all_fields:
        raw = write_full_snapshot(requested_ids, payloads, f"{out_dir}/raw_movies")
        # An inferred schema can drift between batches, so cleaning still uses the declared schema.
        records = parse_records(payloads, cleaning_input_schema())
    else:
        request_records = salted_join(
            requested_ids, parse_records(payloads), ["movie_id"], spread_by="request_id"
        )
        raw = records = write_parquet(request_records, f"{out_dir}/raw_movies")
    logger.info("wrote the raw snapshot")
    clean = write_parquet(
        clean_movies(records, steps.FETCH_ORDER), f"{out_dir}/clean_movies"
    )
    preview = write_csv_preview(clean, f"{out_dir}/preview_csv")
    logger.info("wrote the clean table and its preview")

    movies = add_kpis(clean)
    reports = {
        "top_revenue": rank_movies(movies, STANDARD_RANKINGS["top_revenue"]),
        "top_roi": rank_movies(movies, STANDARD_RANKINGS["top_roi"]),
        "franchise_performance": franchises.franchise_performance(movies),
        "director_performance": people.director_performance(movies),
        **steps.chart_tables(movies),
    }
    outputs = write_tables(reports, out_dir)
    by_franchise = outputs["franchise_performance"]
    by_director = outputs["director_performance"]
    top_n_tables = {
        "top_franchises": top_groups_from_report(
            by_franchise, franchises.FRANCHISE_COLUMN, steps.TOP_N_GROUPS
        ),
        "top_directors": top_groups_from_report(
            by_director, "director", steps.TOP_N_GROUPS
        ),
        "chart_top_franchises": top_groups_from_report(
            by_franchise, franchises.FRANCHISE_COLUMN, steps.CHARTED_FRANCHISES
        ),
    }
    outputs |= write_tables(top_n_tables, out_dir)
    logger.info("wrote %d report and chart tables", len(outputs))
    return {"raw_movies": raw, "clean_movies": clean, "preview_csv": preview, **outputs}
