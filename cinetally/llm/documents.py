"""Shared helpers for document tables, which have a ``doc_id``, a ``text`` and any other columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators.joins import lookup_join
from cinetally.session import in_session, job_session

_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_small_arrow_batches(docs: DataFrame) -> DataFrame:
    """Return ``docs`` in a separate session that limits Arrow batches to a few megabytes.

    With Spark's 64 MB default, the JVM and each Python worker hold buffers several times that size.
    """
    return in_session(docs, job_session(docs.sparkSession, _SMALL_ARROW_BATCH_CONF))


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def row_key() -> Column:
    """Build a key that distinguishes rows with a duplicate or null ``doc_id``. It sorts by ``doc_id``, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def join_document_results(
    docs: DataFrame, join_key: Column, results_df: DataFrame
) -> DataFrame:
    """Left join documents, nested in the struct ``row``, to ``results_df`` where ``join_key`` equals its ``key``.

    Nesting avoids column name collisions between the two sides. The results are broadcast if their measured size
    is small enough; otherwise duplicate documents are spread across tasks to avoid skew.
    """
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        join_key.alias("key"),
        F.spark_partition_id().alias("origin"),
    )
    return lookup_join(
        keyed_df, results_df, ["key"], spread_by="origin", how="left"
    ).drop("origin")
