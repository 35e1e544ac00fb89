"""Fetch tests using scripted responses. The records, URL and API key are fake; no network requests are made."""

import io
import sys
import time
from collections import Counter
from dataclasses import dataclass, field, replace
from functools import partial
from urllib.error import HTTPError, URLError

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from cinetally.schema import TABLES
from cinetally.sources import fetch
from cinetally.sources.http_transport import HttpTransport
from cinetally.sources.services import (
    ServiceResponse,
    LiveService,
    MovieService,
    RecordedService,
    split_by_id,
)
from tests.builders import START, session_settings, table
from tests.comparison import assert_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

API_KEY = "made-up-key"
RECORD = ' {"id": 1}'
OK = ServiceResponse(200, RECORD)

# Movie ID -> (scripted responses, expected outcome, expected attempts, expected backoff delays).
SCRIPTS = {
    1: ([OK, ServiceResponse(404)], "fetched", 1, []),
    2: ([ServiceResponse(200, "{ }")], "empty", 1, []),
    3: ([ServiceResponse(404, RECORD), OK], "not_found", 1, []),
    4: (
        [
            ServiceResponse(429, retry_after="3"),
            ServiceResponse(429, retry_after="0"),
            OK,
        ],
        "fetched",
        3,
        [3, 0],
    ),
    5: (
        [
            ServiceResponse(429),
            ServiceResponse(429, retry_after="1.5"),
            ServiceResponse(429, retry_after="Mon"),
            OK,
        ],
        "fetched",
        4,
        [1, 1, 1],
    ),
    6: (
        [
            ServiceResponse(500, retry_after="9"),
            ServiceResponse(None),
            ServiceResponse(200, RECORD[:-1]),
            OK,
        ],
        "fetched",
        4,
        [1, 2, 3],
    ),
    7: ([*[ServiceResponse(503)] * 5, OK], "failed", 5, [1, 2, 3, 4, 5]),
    8: ([*[ServiceResponse(401)] * 4, OK], "fetched", 5, [1, 2, 3, 4]),
    2**53 + 1: ([], "failed", 5, [1, 2, 3, 4, 5]),
}
EXPECTED = {
    movie_id: (
        movie_id,
        outcome,
        attempts,
        sum(delays),
        RECORD if outcome == "fetched" else None,
    )
    for movie_id, (_, outcome, attempts, delays) in SCRIPTS.items()
}


def scripted(movie_id, attempt):
    responses = SCRIPTS[movie_id][0]
    if attempt > len(responses):
        raise ConnectionError(f"no route to ?api_key={API_KEY}")
    return responses[attempt - 1]


def recorded(spark):
    log = [
        (
            movie_id,
            attempt,
            START,
            response.status_code,
            response.retry_after,
            response.body,
        )
        for movie_id, (responses, *_) in SCRIPTS.items()
        for attempt, response in enumerate(responses, 1)
    ]
    return RecordedService(table(spark, log + log, TABLES["api_responses"]))


def live(_spark):
    return LiveService(scripted, sleep=lambda seconds: None)


def requests_for(spark, ids):
    return table(spark, list(enumerate(ids)), TABLES["fetch_requests"])


@dataclass
class SpyService:
    """Service wrapper that records requested IDs and raises ``InterruptedError`` after ``parts_left`` batches."""

    service: MovieService
    parts_left: int = 100
    asked: list = field(default_factory=list)

    def in_parts(self, id_count):
        return [
            partial(self._watch, fetch_batch)
            for fetch_batch in self.service.in_parts(id_count)
        ]

    def _watch(self, fetch_batch, ids_df):
        if self.parts_left == 0:
            raise InterruptedError
        self.parts_left -= 1
        self.asked += ids_df.toArrow()["movie_id"].to_pylist()
        return fetch_batch(ids_df)


@pytest.mark.parametrize("make_service", [recorded, live])
def test_recorded_and_live_services_follow_retry_policy(spark, tmp_path, make_service):
    ids = [*SCRIPTS, 4, 4]
    results_df = fetch.fetch_requests(
        requests_for(spark, ids), make_service(spark), str(tmp_path)
    )
    assert_rows(
        results_df,
        [(request_id, *EXPECTED[movie_id]) for request_id, movie_id in enumerate(ids)],
    )


@pytest.mark.parametrize("movie_id", SCRIPTS)
def test_live_service_sleeps_for_backoff_delays(movie_id):
    sleep_calls = []
    assert (
        LiveService(scripted, sleep=sleep_calls.append).fetch_one(movie_id)
        == EXPECTED[movie_id]
    )
    assert sleep_calls == SCRIPTS[movie_id][3]


def test_rate_limit_is_four_ids_per_second_across_tasks(spark, tmp_path):
    service = LiveService(
        lambda movie_id, attempt: ServiceResponse(200, f'{{"at": {time.time()}}}')
    )
    landed_df = fetch.land_movies(
        requests_for(spark, range(12)), service, str(tmp_path)
    )
    start_times = sorted(
        row[0]
        for row in landed_df.selectExpr(
            "double(get_json_object(payload, '$.at'))"
        ).collect()
    )
    assert len(start_times) == 12
    assert (
        min(fifth - first for first, fifth in zip(start_times, start_times[4:])) > 0.95
    )


def test_restart_skips_already_landed_ids(spark, tmp_path):
    requests_df = requests_for(spark, [*SCRIPTS, 7])
    interrupted = SpyService(replace(recorded(spark), ids_per_landing=5), parts_left=1)
    with pytest.raises(InterruptedError):
        fetch.land_movies(requests_df, interrupted, str(tmp_path))
    resumed = SpyService(interrupted.service)
    rerun = SpyService(interrupted.service)
    fetch.land_movies(requests_df, resumed, str(tmp_path))
    landed_df = fetch.land_movies(requests_df, rerun, str(tmp_path))

    assert interrupted.asked and resumed.asked and not rerun.asked
    assert sorted(interrupted.asked + resumed.asked) == list(SCRIPTS)
    assert_rows(landed_df, EXPECTED.values())
    assert_rows(
        spark.read.parquet(f"{tmp_path}/{fetch.RETRY_LIST}"), [(7,), (2**53 + 1,)]
    )
    subset_df = fetch.fetch_ids(requests_for(spark, [3, 3]), rerun, str(tmp_path))
    assert_rows(
        subset_df.select("movie_id", "requests", "outcome"), [(3, 2, "not_found")]
    )


def test_large_recorded_fetch_is_batched_by_default(spark, tmp_path):
    spy = SpyService(recorded(spark), parts_left=1)
    with pytest.raises(InterruptedError):
        fetch.land_movies(spark.range(300_000).toDF("movie_id"), spy, str(tmp_path))
    assert (
        fetch.read_landing(spark, str(tmp_path)).count()
        == len(spy.asked)
        == pytest.approx(150_000, rel=0.02)
    )


def test_recorded_fetch_batches_do_not_rescan_response_log(spark, tmp_path):
    recorded(spark).answers.write.parquet(f"{tmp_path}/log")
    service = RecordedService(spark.read.parquet(f"{tmp_path}/log"), ids_per_landing=3)
    ids_df = requests_for(spark, SCRIPTS).select("movie_id")
    assert not any(
        f"{tmp_path}/log" in path
        for batch in service.in_parts(9)
        for path in batch(ids_df).inputFiles()
    )
    assert_rows(
        fetch.land_movies(ids_df, service, f"{tmp_path}/landing"), EXPECTED.values()
    )


@pytest.mark.parametrize(
    ("parts", "adaptive", "tasks"), [(2, "true", 8), (3, "false", 9), (11, "false", 11)]
)
def test_split_by_id_balances_rows_across_tasks(spark, parts, adaptive, tasks):
    ids = [None, *range(8_000), 7]
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": adaptive, "spark.sql.shuffle.partitions": "8"},
    ):
        batches = split_by_id(
            table(spark, [(movie_id,) for movie_id in ids], "movie_id long"), parts
        )
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)-[^/]*$", 1)
    batch_rows = [
        batch_df.select("movie_id", task_id.alias("task")).collect()
        for batch_df in batches
    ]
    rows_per_task = Counter(row.task for rows in batch_rows for row in rows)

    assert max(rows_per_task.values()) < 1.2 * len(ids) / tasks
    assert (
        len(rows_per_task)
        == sum(len({row.task for row in rows}) for rows in batch_rows)
        == tasks
    )
    assert Counter(row.movie_id for rows in batch_rows for row in rows) == Counter(ids)


def test_successful_retry_replaces_failed_result(spark, tmp_path):
    fetch.land_movies(requests_for(spark, SCRIPTS), recorded(spark), str(tmp_path))
    recovered = SpyService(
        RecordedService(
            table(spark, [(7, 1, START, 200, None, RECORD)], TABLES["api_responses"])
        )
    )
    fetch.retry_failed(spark, recovered, str(tmp_path))
    landed_df = fetch.retry_failed(spark, recovered, str(tmp_path))

    assert sorted(recovered.asked) == [7, 2**53 + 1, 2**53 + 1]
    assert_rows(landed_df, {**EXPECTED, 7: (7, "fetched", 1, 0, RECORD)}.values())
    retry_ids_df = spark.read.parquet(f"{tmp_path}/{fetch.RETRY_LIST}")
    with pytest.raises(ValueError, match="rewrites this id list"):
        fetch.land_movies(retry_ids_df, recovered, str(tmp_path))
    assert_rows(retry_ids_df, [(2**53 + 1,)])


class FakeHttpResponse(io.BytesIO):
    status = 200


def make_stub_transport(handler):
    return HttpTransport(
        "https://catalog.invalid/movie/",
        API_KEY,
        open_url=lambda url, timeout: handler(url),
    )


def test_transport_requests_record_with_credits():
    response = make_stub_transport(lambda url: FakeHttpResponse(url.encode()))(7, 1)
    assert response == ServiceResponse(
        200,
        f"https://catalog.invalid/movie/7?api_key={API_KEY}&append_to_response=credits",
    )


def test_api_key_does_not_leak_into_error_responses_or_repr():
    def raise_http_error(url):
        raise HTTPError(url, 429, url, {"Retry-After": "3"}, io.BytesIO(url.encode()))

    def raise_url_error(url):
        raise URLError(url)

    assert make_stub_transport(raise_http_error)(7, 1) == ServiceResponse(
        429, None, "3"
    )
    assert make_stub_transport(raise_url_error)(7, 1) == ServiceResponse(None)
    assert API_KEY not in repr(LiveService(make_stub_transport(raise_url_error)))


def test_transport_rejects_non_http_urls():
    with pytest.raises(ValueError, match="http"):
        HttpTransport("file:///movies", API_KEY)
