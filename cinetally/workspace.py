"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cinetally.session import in_session, job_session

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, initializing it if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        sc.setCheckpointDir(configured_dir or _local_temp_folder(sc.master))
    return sc.getCheckpointDir()


def _local_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="cinetally-")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs without an explicit output location."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame backed by a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, **write_options: str | int) -> DataFrame:
    """Materialize ``df`` as Parquet, giving downstream queries column pruning and accurate size statistics.

    Spark removes the upstream shuffle files as soon as the table is written, so a multi-step job
    only needs disk space for one step's shuffles at a time.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    in_session(df, job_session(spark, _SHUFFLE_CLEANUP_SETTINGS)).write.options(
        **write_options
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
