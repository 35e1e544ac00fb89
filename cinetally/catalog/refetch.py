"""Select the requested movie ids that should be refetched from the API."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions import fields
from cinetally.operators.topk import best_per_key

STALE_AFTER = timedelta(days=30)


def refetch_list(
    requests: DataFrame, raw: DataFrame, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return requested ids that are ``missing`` from ``raw``, ``unreleased`` in their latest record, or ``stale``.

    Age is measured from the latest fetch in ``raw`` rather than the current time, so reruns are deterministic.
    """
    fetches = raw.where(F.col("id").isNotNull()).select(
        F.col("id").alias("movie_id"),
        F.col("fetched_at").alias("last_fetched_at"),
        F.col("status").alias("last_status"),
        "record_id",
    )
    latest_fetches = best_per_key(
        fetches, ["movie_id"], [F.desc("last_fetched_at"), F.desc("record_id")]
    )
    stale_cutoff = raw.agg(F.max("fetched_at") - F.lit(stale_after)).scalar()
    reason = (
        F.when(F.col("record_id").isNull(), "missing")
        .when(~fields.is_released(F.col("last_status")), "unreleased")
        .when(F.col("last_fetched_at") < stale_cutoff, "stale")
    )
    return (
        requests.select("movie_id")
        .distinct()
        .join(latest_fetches.hint("merge"), "movie_id", "left")
        .select("movie_id", reason.alias("reason"), "last_fetched_at", "last_status")
        .where(F.col("reason").isNotNull())
    )
