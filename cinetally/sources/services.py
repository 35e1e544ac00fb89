"""Services that fetch movie records by id, and their shared retry policy.

Each id is attempted up to five times. HTTP 200 with a complete JSON object yields ``fetched``, or
``empty`` if the object has no keys, and 404 yields ``not_found``. A 429 is retried after the
Retry-After delay if it is given in whole seconds, otherwise after one second. Any other response uses
linear backoff of one second per attempt made. An id that exhausts its attempts is marked ``failed``.
"""

import math
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions import json_values
from cinetally.session import shuffle_partitions
from cinetally.workspace import scratch_folder

FETCHED = "fetched"
EMPTY = "empty"
NOT_FOUND = "not_found"
FAILED = "failed"
HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_RATE_LIMITED = 429
MAX_ATTEMPTS = 5
RESULT_SCHEMA = (
    "movie_id long, outcome string, attempts int, wait_seconds long, payload string"
)

_WHOLE_SECONDS = "[0-9]{1,9}"
_DEFAULT_RETRY_AFTER = 1

FetchFunction = Callable[[DataFrame], DataFrame]
"""Returns one ``RESULT_SCHEMA`` row for each of the input's distinct ``movie_id`` values."""


class MovieService(Protocol):
    """Interface for fetching movie records for a DataFrame of ids."""

    def in_parts(self, id_count: int) -> list[FetchFunction]:
        """Return one fetch function per ``split_by_id`` partition. Results are persisted one partition at a time."""


def split_by_id(df: DataFrame, num_parts: int) -> list[DataFrame]:
    """Hash-partition ``df`` by ``movie_id``. The input is computed once, and each partition reads only its own files.

    Even with few partitions, the write is spread evenly over at least as many tasks as there are shuffle partitions.
    """
    if num_parts <= 1:
        return [df] * num_parts
    # Use a multiple of num_parts so each task holds rows from a single partition and writes one file.
    num_tasks = num_parts * math.ceil(shuffle_partitions(df.sparkSession) / num_parts)
    id_hash = F.xxhash64("movie_id")
    partitioned_df = df.withColumn("part", F.pmod(id_hash, F.lit(num_parts)))
    path = scratch_folder(df.sparkSession, "parts")
    partitioned_df.repartitionById(
        num_tasks, F.pmod(id_hash, F.lit(num_tasks)).cast("int")
    ).write.partitionBy("part").parquet(path)
    stored_df = df.sparkSession.read.schema(partitioned_df.schema).parquet(path)
    return [
        stored_df.where(F.col("part") == part).drop("part") for part in range(num_parts)
    ]


@dataclass(frozen=True)
class RecordedService:
    """Replays a log of API responses, one per ``movie_id`` and ``attempt``.

    Attempts missing from the log count as network errors. Retry delays are summed without sleeping. The log is
    read once for all partitions. At ``max_parts``, partitions grow in size instead, to keep a large cluster utilized.
    """

    answers: DataFrame
    max_attempts: int = MAX_ATTEMPTS
    ids_per_landing: int = 250_000
    max_parts: int = 200

    def in_parts(self, id_count: int) -> list[FetchFunction]:
        num_parts = min(self.max_parts, math.ceil(id_count / self.ids_per_landing))
        return [
            partial(self._replay, responses)
            for responses in split_by_id(self._answers_by_id(), num_parts)
        ]

    def _replay(self, responses: DataFrame, ids: DataFrame) -> DataFrame:
        final_attempt = F.col("final.attempt")
        retry_delays = [
            F.when(final_attempt <= attempt, 0).otherwise(
                F.coalesce(f"retry_after_{attempt}", F.lit(attempt))
            )
            for attempt in range(1, self.max_attempts + 1)
        ]
        # Force a sort-merge join: Spark estimates every string at 20 bytes and might broadcast the payloads.
        return ids.join(responses.hint("merge"), "movie_id", "left").select(
            "movie_id",
            F.coalesce("final.outcome", F.lit(FAILED)).alias("outcome"),
            F.coalesce(final_attempt, F.lit(self.max_attempts)).alias("attempts"),
            sum(retry_delays).alias("wait_seconds"),
            "final.payload",
        )

    def _answers_by_id(self) -> DataFrame:
        """Return each id's first terminal response and the Retry-After delay of each rate-limited attempt."""
        attempt, status, body, retry_after = map(
            F.col, ("attempt", "status_code", "body", "retry_after")
        )
        is_success = (status == HTTP_OK) & json_values.is_complete_object(body)
        success_outcome = F.when(json_values.has_keys(body), FETCHED).otherwise(EMPTY)
        outcome = F.when(status == HTTP_NOT_FOUND, NOT_FOUND).when(
            is_success, success_outcome
        )
        final_response = F.struct(
            "attempt",
            "outcome",
            F.when(F.col("outcome") == FETCHED, body).alias("payload"),
        )
        retry_delay = F.when(
            retry_after.rlike(rf"\A{_WHOLE_SECONDS}\z"), retry_after.try_cast("long")
        ).otherwise(_DEFAULT_RETRY_AFTER)
        return (
            self.answers.where(attempt.between(1, self.max_attempts))
            .withColumns(
                {
                    "outcome": outcome,
                    "asked": F.when(status == HTTP_RATE_LIMITED, retry_delay),
                }
            )
            .groupBy("movie_id")
            .agg(
                F.min(F.when(F.col("outcome").isNotNull(), final_response)).alias(
                    "final"
                ),
                *[
                    F.max(F.when(attempt == attempt_number, F.col("asked"))).alias(
                        f"retry_after_{attempt_number}"
                    )
                    for attempt_number in range(1, self.max_attempts + 1)
                ],
            )
        )


class ServiceResponse(NamedTuple):
    """The response to a single attempt. ``status_code`` is ``None`` for network errors."""

    status_code: int | None
    body: str | None = None
    retry_after: str | None = None


Transport = Callable[[int, int], ServiceResponse]
"""Sends one request, given the movie id and attempt number."""


@dataclass(frozen=True)
class LiveService:
    """Calls a transport from ``workers`` tasks, with a combined rate limit of ``ids_per_second``."""

    transport: Transport
    ids_per_second: float = 4.0
    workers: int = 4
    max_attempts: int = MAX_ATTEMPTS
    seconds_per_landing: float = 600.0
    sleep: Callable[[float], None] = time.sleep

    def in_parts(self, id_count: int) -> list[FetchFunction]:
        return [self.fetch] * math.ceil(
            id_count / max(1.0, self.ids_per_second * self.seconds_per_landing)
        )

    def fetch(self, ids: DataFrame) -> DataFrame:
        partitioned_ids = ids.select("movie_id").repartition(self.workers, "movie_id")
        return partitioned_ids.mapInPandas(self._fetch_share, RESULT_SCHEMA)

    def fetch_one(self, movie_id: int) -> tuple[int, str, int, int, str | None]:
        """Fetch one id with retries and return its ``RESULT_SCHEMA`` row."""
        total_delay = 0
        for attempt in range(1, self.max_attempts + 1):
            response = self._ask(movie_id, attempt)
            outcome = _final_outcome(response)
            if outcome is not None:
                return (
                    movie_id,
                    outcome,
                    attempt,
                    total_delay,
                    response.body if outcome == FETCHED else None,
                )
            retry_delay = _seconds_to_wait(response, attempt)
            self.sleep(retry_delay)
            total_delay += retry_delay
        return movie_id, FAILED, self.max_attempts, total_delay, None

    def _fetch_share(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seconds_per_id = self.workers / self.ids_per_second
        for batch in batches:
            results = []
            for movie_id in batch["movie_id"].tolist():
                start_time = time.monotonic()
                results.append(self.fetch_one(movie_id))
                self.sleep(max(0.0, seconds_per_id - (time.monotonic() - start_time)))
            yield pd.DataFrame(results)

    def _ask(self, movie_id: int, attempt: int) -> ServiceResponse:
        try:
            return self.transport(movie_id, attempt)
        except OSError:
            # Suppress the exception, since its message may include the request's credentials.
            return ServiceResponse(None)


def _final_outcome(response: ServiceResponse) -> str | None:
    if response.status_code == HTTP_NOT_FOUND:
        return NOT_FOUND
    record = (
        json_values.load_object(response.body)
        if response.status_code == HTTP_OK
        else None
    )
    if record is None:
        return None
    return FETCHED if record else EMPTY


def _seconds_to_wait(response: ServiceResponse, attempt: int) -> int:
    if response.status_code != HTTP_RATE_LIMITED:
        return attempt
    return (
        int(response.retry_after)
        if re.fullmatch(_WHOLE_SECONDS, response.retry_after or "")
        else _DEFAULT_RETRY_AFTER
    )
