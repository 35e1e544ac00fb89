"""Test that intermediate results are written to shared storage and survive executor loss."""

import time
from types import SimpleNamespace

import pytest

from cinetally import workspace
from cinetally.analysis.sql import MOVIE_STANDINGS
from cinetally.catalog.sql import MOVIE_HISTORY
from cinetally.network.sql import ACTOR_INFLUENCE, COSTAR_COMPONENTS
from cinetally.queries import QUERIES
from cinetally.session import in_session, job_session, shuffle_partitions
from tests.builders import session_settings
from tests.comparison import assert_matches_sql

CHECKPOINTING_QUERIES = {
    "movie_history": MOVIE_HISTORY,
    "movie_standings": MOVIE_STANDINGS,
    "costar_components": COSTAR_COMPONENTS,
    "actor_influence": ACTOR_INFLUENCE,
}


def test_intermediate_results_are_written_to_configured_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert shared_folder in workspace.scratch_folder(spark, "any")
    assert all(
        shared_folder in path
        for path in workspace.materialize_table(spark.range(3)).inputFiles()
    )


def test_cluster_does_not_fall_back_to_local_storage():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(ValueError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def drop_persisted_rdd_blocks(spark):
    context = spark.sparkContext._jsc
    env = context.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in context.getPersistentRDDs():
        env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("name", CHECKPOINTING_QUERIES)
def test_jobs_survive_shuffle_and_cache_loss_after_each_checkpoint(
    spark, tiny_data, as_if_large, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))

    def checkpoint_and_drop_blocks(df, checkpoint=dataframe_cls.checkpoint):
        checkpointed_df = checkpoint(df)
        drop_persisted_rdd_blocks(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_drop_blocks)
    assert_matches_sql(
        QUERIES[name](spark, tiny_data), tiny_data, CHECKPOINTING_QUERIES[name]
    )


def test_job_session_inherits_config_and_isolates_overrides(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        session = job_session(spark, {"spark.sql.shuffle.partitions": "3"})
    counts = in_session(
        spark.range(50).selectExpr("id % 10 AS digit").groupBy("digit").count(), session
    )
    assert (counts.rdd.getNumPartitions(), counts.count()) == (3, 10)
    assert shuffle_partitions(spark) == 8


def test_materialize_table_cleans_up_shuffles(spark):
    shuffles = spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    initial_count = shuffles.size()
    assert workspace.materialize_table(spark.range(100).repartition(4, "id")).collect()
    deadline = time.monotonic() + 10
    while shuffles.size() > initial_count and time.monotonic() < deadline:
        time.sleep(0.05)
    assert shuffles.size() <= initial_count
