"""Monitoring tables: the daily popularity chart, new releases, and fetch health metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cinetally.functions.fields import is_released
from cinetally.operators.topk import top_per_group
from cinetally.sources.services import HTTP_NOT_FOUND, HTTP_OK, HTTP_RATE_LIMITED
from cinetally.streaming.job import (
    StreamingJob,
    batch_label,
    deduplicate_stream,
    store_updates,
)
from cinetally.workspace import materialize


class DailyPopularity(StreamingJob):
    """Ranks each day's top released movies by their latest popularity reading of that day.

    A later reading may be lower and drop a movie from the chart, so every movie's latest daily reading
    is stored. Rankings are recomputed only for the dates affected by a batch.
    """

    reads = "movie_updates"

    def __init__(
        self, spark: SparkSession, out_dir: str, chart_length: int = 5
    ) -> None:
        super().__init__(spark, out_dir)
        self.chart_length = chart_length
        self.readings = self._table("readings", "fetch_date", "id")
        self.charts = self._table("charts", "fetch_date", "position")

    def result(self) -> DataFrame:
        return self.charts.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        readings = (
            stream.dropna(subset=["id", "title", "popularity"])
            .where(is_released(F.col("status")))
            .groupBy(F.to_date("fetched_at").alias("fetch_date"), "id")
            .agg(
                F.max(F.struct("fetched_at", "record_id", "title", "popularity")).alias(
                    "last"
                )
            )
            .select("fetch_date", "id", "last.title", "last.popularity")
        )
        return readings.writeStream.outputMode("update").foreachBatch(self._revise)

    def _revise(self, readings: DataFrame, batch_id: int) -> None:
        store_updates(self.readings, readings, batch_id)
        affected_dates = (
            self.readings.read_commit(batch_label(batch_id))
            .select("fetch_date")
            .distinct()
        )
        # This lower bound lets Parquet predicate pushdown skip the files of earlier dates.
        min_date = affected_dates.agg(F.min("fetch_date")).first()[0]
        affected_readings = self.readings.lookup(affected_dates).where(
            F.col("fetch_date") >= F.lit(min_date)
        )
        candidates = affected_readings.withColumn("cost", -F.col("popularity"))
        chart = top_per_group(
            candidates, ["fetch_date"], ["cost", "id"], self.chart_length
        )
        self.charts.upsert(
            chart.select("fetch_date", "position", "id", "title", "popularity"),
            batch_label(batch_id),
        )


class NewReleases(StreamingJob):
    """Tracks movies marked as released in the stream but never in the raw table ``past``.

    Keeps the earliest released record per movie, so late data can move ``seen_at`` earlier.
    """

    reads = "movie_updates"

    def __init__(self, spark: SparkSession, out_dir: str, past: DataFrame) -> None:
        super().__init__(spark, out_dir)
        self.past = past
        self.known = self._table("known", "id")
        self.releases = self._table("releases", "id")

    def result(self) -> DataFrame:
        return self.releases.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        has_released_status = is_released(F.col("status"))
        known_movies = (
            self.past.dropna(subset="id")
            .groupBy("id")
            .agg(
                F.bool_or(has_released_status).alias("was_released"),
                F.max_by("status", F.struct("fetched_at", "record_id")).alias(
                    "previous_status"
                ),
            )
        )
        self.known.upsert(known_movies, "past")
        earliest_releases = (
            stream.where(F.col("id").isNotNull() & has_released_status)
            .groupBy("id")
            .agg(F.min(F.struct("fetched_at", "record_id", "title")).alias("first"))
            .select("id", "first.title", F.col("first.fetched_at").alias("seen_at"))
        )
        return earliest_releases.writeStream.outputMode("update").foreachBatch(
            self._report
        )

    def _report(self, earliest_releases: DataFrame, batch_id: int) -> None:
        earliest_releases = materialize(earliest_releases)
        was_released = F.col("was_released")
        new_releases = (
            earliest_releases.join(
                self.known.lookup(earliest_releases.select("id")).hint("merge"),
                "id",
                "left",
            )
            .where(~was_released.eqNullSafe(True))
            .select(
                "id",
                "title",
                "seen_at",
                was_released.isNotNull().alias("known_before"),
                "previous_status",
            )
        )
        self.releases.upsert(new_releases, batch_label(batch_id))


class FetchHealth(StreamingJob):
    """Counts API responses by status category, along with retries, in hourly tumbling windows."""

    reads = "api_responses"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.hours = self._table("hours", "hour_start")

    def result(self) -> DataFrame:
        return self.hours.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        status = F.col("status_code")
        expected_codes = {
            "ok": HTTP_OK,
            "not_found": HTTP_NOT_FOUND,
            "rate_limited": HTTP_RATE_LIMITED,
        }
        responses = deduplicate_stream(
            stream.drop("body", "retry_after"), ["movie_id", "attempt"]
        )
        hourly_counts = responses.groupBy(
            F.window("responded_at", "1 hour")["start"].alias("hour_start")
        ).agg(
            F.count("*").alias("answers"),
            *[
                F.count_if(status == code).alias(name)
                for name, code in expected_codes.items()
            ],
            F.count_if(status.isNull()).alias("network_errors"),
            F.count_if(~status.isin(*expected_codes.values())).alias("other_errors"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
        )
        return hourly_counts.writeStream.outputMode("update").foreachBatch(
            partial(store_updates, self.hours)
        )
