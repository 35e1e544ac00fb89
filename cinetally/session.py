"""SparkSession helpers and the default configuration for jobs."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterations and micro-batches repeat the same plans; these settings let them hit the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up intermediate checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Allow duplicate JSON keys (last value wins). Otherwise, such records only parse if they match the schema.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "cinetally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and partition count come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def job_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the caller's SparkContext and config, applying ``settings`` as session-local overrides."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for name, value in spark.conf.getAll.items() - initial_conf.items():
        # A builder can leave static or cluster-level settings in a session; these cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    # Share the executors' Python workers and compiled code to avoid a cold start for each job.
    for name, value in {
        "spark.sql.artifact.isolation.enabled": "false",
        **settings,
    }.items():
        session.conf.set(name, value)
    return session


def in_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``session``. A union uses its left side's session, and Spark optimizes away the empty side."""
    return session.createDataFrame([], df.schema).limit(0).union(df)
