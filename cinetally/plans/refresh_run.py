"""Incremental refresh pipeline: refetch movies, merge the responses into the stored catalog, and rebuild its reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.analysis import franchises, people
from cinetally.catalog.refetch import refetch_list
from cinetally.catalog.store import CatalogStore
from cinetally.sources import fetch
from cinetally.sources.documents import parse_documents
from cinetally.sources.services import MovieService
from cinetally.sources.sinks import write_parquet, write_tables
from cinetally.workspace import materialize_table

MISMATCHED = "mismatched"


def run_refresh(
    requests: DataFrame,
    service: MovieService,
    raw: DataFrame,
    store: CatalogStore,
    out_dir: str,
    landing_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Refresh the requested movies that are missing, unreleased or stale in ``raw``.

    An empty ``store`` is initialized from ``raw``. Responses with a missing or mismatched id are written to
    ``quarantine``. ``refreshed`` records the refetch reason, fetch outcome and change type for each refetched id.
    These tables and the franchise and director reports are overwritten in ``out_dir`` and returned by name.

    Responses are stored in ``landing_dir``, which defaults to a snapshot-specific directory in ``out_dir``. Reruns
    on the same snapshot are idempotent: they fetch only missing ids, merge nothing twice, and return the same tables.
    """
    store.load(raw)
    refetch_ids = write_parquet(refetch_list(requests, raw), f"{out_dir}/refetch_list")
    snapshot_ts = raw.agg(
        F.date_format(F.max("fetched_at"), "yyyyMMdd-HHmmss")
    ).first()[0]
    fetch_results = fetch.fetch_ids(
        refetch_ids, service, landing_dir or f"{out_dir}/landing/after-{snapshot_ts}"
    )
    payloads = fetch.fetched_payloads(fetch_results)
    responses = materialize_table(
        parse_documents(payloads.withColumn("sent", F.col("payload")))
    )
    id_matches = F.col("id").eqNullSafe(F.col("movie_id"))
    mismatched = (
        responses.where(~id_matches)
        .select("movie_id", "id", "sent")
        .toDF("movie_id", "delivered_id", "payload")
    )
    quarantine = write_parquet(mismatched, f"{out_dir}/quarantine")

    digest = payloads.agg(F.hex(F.bit_xor(F.xxhash64("movie_id", "payload")))).first()[
        0
    ]
    merge_label = f"refresh-{snapshot_ts}-{digest}"
    store.merge_fresh(responses.where(id_matches), merge_label)

    changes = store.changes_to(
        refetch_ids.select(F.col("movie_id").alias("id")), merge_label
    ).withColumnRenamed("id", "movie_id")
    refreshed = (
        refetch_ids.join(
            fetch_results.select("movie_id", "outcome").hint("merge"), "movie_id"
        )
        .join(
            quarantine.select("movie_id", F.lit(MISMATCHED).alias("set_aside")).hint(
                "merge"
            ),
            "movie_id",
            "left",
        )
        .join(changes.hint("merge"), "movie_id")
        .withColumn("outcome", F.coalesce("set_aside", "outcome"))
        .select(
            "movie_id",
            "reason",
            "outcome",
            "change",
            "title",
            "vote_count",
            "budget_musd",
            "revenue_musd",
        )
    )
    movies = store.catalog()
    reports = {
        "refreshed": refreshed,
        "franchise_performance": franchises.franchise_performance(movies),
        "director_performance": people.director_performance(movies),
    }
    return {
        "refetch_list": refetch_ids,
        "quarantine": quarantine,
        **write_tables(reports, out_dir),
    }
