"""Test that streaming jobs match their reference SQL on out-of-order edge-case rows after a mid-commit failure."""

from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from cinetally.sources import files
from cinetally.sources.tables import read_table
from cinetally.streaming import queries, sql
from cinetally.streaming.ingest import DocumentIngest
from cinetally.streaming.job import read_file_stream
from cinetally.streaming.live_catalog import FranchiseTotals, LiveCatalog
from cinetally.streaming.monitors import DailyPopularity, FetchHealth, NewReleases
from tests.builders import (
    START,
    M,
    with_arrival_metadata,
    movie,
    edge_case_tables,
    raw_table,
    write_file,
)
from tests.comparison import assert_matches_sql, assert_rows


class Inbox:
    def __init__(self, folder, name):
        self.folder = folder / "inbox"
        self.name = name
        self.files = 0

    def deliver(self, rows):
        self.files += 1
        write_file(self.folder / "_incomplete", self.name, rows)
        (self.folder / "_incomplete").rename(self.folder / f"{self.files}.parquet")

    def run(self, job):
        return job.catch_up(
            read_file_stream(job.spark, str(self.folder), self.name, files_per_batch=1)
        )


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (LiveCatalog, sql.STREAM_CLEAN_CATALOG),
        (FranchiseTotals, sql.STREAM_FRANCHISE_TOTALS),
        (DailyPopularity, sql.STREAM_DAILY_POPULARITY),
        (NewReleases, sql.STREAM_NEW_RELEASES),
        (FetchHealth, sql.STREAM_FETCH_HEALTH),
    ],
    ids=["catalog", "franchises", "popularity", "releases", "health"],
)
def test_failure_between_sink_commit_and_checkpoint_creates_no_duplicates(
    spark, odd_data, tmp_path, monkeypatch, job_type, expected
):
    def create_job():
        extra_args = (
            [read_table(spark, odd_data, "raw_movies")]
            if job_type in (FranchiseTotals, NewReleases)
            else []
        )
        return job_type(spark, f"{tmp_path}/out", *extra_args)

    def fail_after_commit(session, path, create_marker=files.create_marker):
        create_marker(session, path)
        if "/commits/" in path and path.endswith("batch-1"):
            raise InterruptedError

    rows = edge_case_tables()[job_type.reads]
    inbox = Inbox(tmp_path, job_type.reads)
    inbox.deliver(rows[0::3])
    inbox.deliver(rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_marker", fail_after_commit)
        inbox.run(create_job())
    inbox.deliver(rows[2::3] + rows[0::3])
    assert_matches_sql(inbox.run(create_job()), odd_data, expected)


def test_ingest_appends_each_document_exactly_once_on_batch_replay(
    spark, odd_data, tmp_path
):
    rows = edge_case_tables()["movie_documents"]
    inbox = Inbox(tmp_path, "movie_documents")
    inbox.deliver(rows[::2])
    inbox.run(DocumentIngest(spark, f"{tmp_path}/out"))
    # Delete the checkpoint's commit files to simulate a failure right after the batch was written.
    for commit_file in (tmp_path / "out/checkpoint/commits").iterdir():
        commit_file.unlink()
    inbox.deliver(rows)
    job = DocumentIngest(spark, f"{tmp_path}/out")
    ingested = inbox.run(job).select(
        "document_id", "outcome", "fetch_date", "id", "title", "status", "vote_count"
    )

    assert_matches_sql(ingested, odd_data, sql.STREAM_INGEST_DOCUMENTS)
    snapshot, quarantine = job.tables()
    assert not snapshot.where("size(credits.cast) > 0").isEmpty()
    assert set(
        map(tuple, quarantine.select("document_id", "fetched_at", "payload").collect())
    ) < set(rows)


def test_running_job_processes_files_as_they_arrive(spark, tmp_path):
    released, canceled = with_arrival_metadata([movie(1), movie(1, status="Canceled")])
    job = LiveCatalog(spark, f"{tmp_path}/out")
    inbox = Inbox(tmp_path, "raw_movies")
    inbox.deliver([released])
    streaming_query = job.start(
        read_file_stream(spark, str(inbox.folder), job.reads), every="200 milliseconds"
    )
    try:
        streaming_query.processAllAvailable()
        assert job.result().count() == 1
        inbox.deliver([canceled])
        # Wait twice: the first call can return after a directory listing that started before the file arrived.
        streaming_query.processAllAvailable()
        streaming_query.processAllAvailable()
        assert job.result().isEmpty()
    finally:
        streaming_query.stop()


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.stream_ingest_documents(spark, str(tmp_path))


def test_totals_update_per_batch_and_drop_empty_franchises(spark, tmp_path):
    def make_franchise_movie(name, movie_id, **fields):
        return movie(movie_id, belongs_to_collection={"name": name}, **fields)

    initial_df = raw_table(
        spark,
        [
            make_franchise_movie("Old", 1, revenue=5 * M, vote_average=0.1),
            make_franchise_movie("Old", 2),
        ],
    )
    job = FranchiseTotals(spark, f"{tmp_path}/out", initial_df)
    inbox = Inbox(tmp_path, "movie_updates")
    moved, canceled = with_arrival_metadata(
        [
            make_franchise_movie("New", 1, revenue=7 * M),
            make_franchise_movie("Old", 2, status="Canceled"),
        ]
    )
    inbox.deliver([moved])
    assert_rows(
        inbox.run(job), [("Old", 1, None, None, None), ("New", 1, None, 7.0, None)]
    )
    inbox.deliver([canceled])
    assert_rows(inbox.run(job), [("New", 1, None, 7.0, None)])


def test_late_popularity_decrease_removes_movie_from_earlier_daily_ranking(
    spark, tmp_path
):
    first, second, late_update = with_arrival_metadata(
        movie(n, popularity=p) for n, p in [(1, 9.0), (2, 5.0), (1, 1.0)]
    )
    next_day = {**second, "record_id": 9, "fetched_at": START + timedelta(days=1)}
    job = DailyPopularity(spark, f"{tmp_path}/out", chart_length=1)
    inbox = Inbox(tmp_path, "movie_updates")
    inbox.deliver([first, second, next_day])
    assert_rows(inbox.run(job).selectExpr("day(fetch_date)", "id"), [(1, 1), (2, 2)])
    inbox.deliver([late_update])
    assert_rows(inbox.run(job).selectExpr("day(fetch_date)", "id"), [(1, 2), (2, 2)])
