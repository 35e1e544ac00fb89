"""Parse JSON movie records into the nested raw table and quarantine malformed ones.

An explicit schema keeps the output consistent across batches, even when all collections are
null or all arrays are empty. No cleaning is applied here.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinetally.functions import json_values
from cinetally.schema import MOVIE_RECORD

ACCEPTED, QUARANTINED = "accepted", "quarantined"


class Ingested(NamedTuple):
    snapshot: DataFrame
    quarantine: DataFrame


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as one ``payload`` per line, with its ``source_file``."""
    lines = spark.read.text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("payload"),
    )


def parse_documents(
    documents: DataFrame, schema: StructType = MOVIE_RECORD
) -> DataFrame:
    """Parse the ``payload`` of a batch or streaming DataFrame, adding ``outcome`` and the fields of ``schema``.

    A complete JSON object with at least one key is accepted and its payload is set to null. Anything
    else is quarantined: it keeps its payload and has null fields. Missing values and type mismatches
    become null, numbers may be given as plain decimal strings, and unknown fields are ignored.
    """
    payload = F.col("payload")
    is_accepted = F.col("_record").isNotNull()
    record = F.when(
        json_values.has_keys(payload), json_values.parse_json_object(payload, schema)
    )
    # The generator blocks predicate pushdown, which would otherwise parse the JSON a second time.
    return documents.withColumn("_record", F.explode(F.array(record))).select(
        *[name for name in documents.columns if name != "payload"],
        F.when(is_accepted, ACCEPTED).otherwise(QUARANTINED).alias("outcome"),
        F.when(~is_accepted, payload).alias("payload"),
        "_record.*",
    )


def split_by_outcome(
    parsed_df: DataFrame, schema: StructType = MOVIE_RECORD
) -> Ingested:
    """Split the output of ``parse_documents`` into accepted records and quarantined payloads."""
    outcome = F.col("outcome")
    return Ingested(
        snapshot=parsed_df.where(outcome == ACCEPTED).drop("outcome", "payload"),
        quarantine=parsed_df.where(outcome == QUARANTINED).drop(
            "outcome", *schema.names
        ),
    )


def parse_records(documents: DataFrame, schema: StructType = MOVIE_RECORD) -> DataFrame:
    """Parse valid documents into nested records, preserving the other input columns."""
    return split_by_outcome(parse_documents(documents, schema), schema).snapshot


def ingest_documents(
    documents: DataFrame, path: str, schema: StructType = MOVIE_RECORD
) -> Ingested:
    """Overwrite the raw snapshot partition (``path/outcome=accepted``) and the quarantine partition.

    A single job writes both, so each document is parsed once and written to exactly one partition.
    """
    parsed_df = parse_documents(documents, schema)
    parsed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("outcome").parquet(path)
    return split_by_outcome(
        documents.sparkSession.read.schema(parsed_df.schema).parquet(path), schema
    )
