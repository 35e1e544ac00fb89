"""Raw snapshots with an inferred schema, preserving fields and values that the explicit schema would drop."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructType,
)

from cinetally.operators.joins import salted_join
from cinetally.session import job_session
from cinetally.sources.schema_profile import ALWAYS_EMPTY, infer_schema
from cinetally.sources.sinks import write_parquet
from cinetally.workspace import scratch_folder

INVENTORY_SCHEMA = "path string, stored_type string, records long, value_count long, control_total double"

# JSON records may contain newlines between tokens, but never this control character.
_RECORD_SEPARATOR = "\x1e"
_EXACT_PARSING_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.json.enableExactStringParsing": "true",
}


def write_full_snapshot(
    requests: DataFrame, payloads: DataFrame, path: str
) -> DataFrame:
    """Overwrite ``path`` with one row per request that has a payload, then read it back.

    All payload fields are nested in the ``record`` struct to avoid collisions with ``request_id`` and
    ``movie_id``. Mixed-type fields preserve numbers, arrays and objects as their original JSON text.
    Spark only does this when reading JSON from files, so payloads are staged in the shared directory.
    The returned DataFrame belongs to a case-sensitive session.
    """
    spark = payloads.sparkSession
    record_schema = infer_schema(payloads)
    ids = requests.select("request_id", "movie_id")
    line = F.format_string(
        '{"request":%s,"record":%s}', F.to_json(F.struct(*ids.columns)), "payload"
    )
    tmp_dir = scratch_folder(spark, "payloads")
    salted_join(ids, payloads, ["movie_id"], "request_id").select(line).write.text(
        tmp_dir, lineSep=_RECORD_SEPARATOR
    )
    schema = StructType().add("request", ids.schema).add("record", record_schema)
    df = job_session(spark, _EXACT_PARSING_SETTINGS).read.json(
        tmp_dir, schema, mode="FAILFAST", lineSep=_RECORD_SEPARATOR
    )
    return write_parquet(df.select("request.*", "record"), path)


def build_inventory(snapshot: DataFrame) -> DataFrame:
    """For each leaf ``path``, compute the number of ``records`` with a value, the value count and the sum.

    In ``control_total``, true counts as 1 and a string as its length. Keys containing dots or square
    brackets are quoted with backticks.
    """
    stats = _leaf_stats(F.array("record"), snapshot.schema["record"].dataType, "")
    return (
        snapshot.select(F.inline(F.array(*stats)))
        .groupBy("path", "stored_type")
        .agg(
            F.count_if(F.col("count") > 0).alias("records"),
            F.sum("count").alias("value_count"),
            F.sum("total").alias("control_total"),
        )
    )


def _leaf_stats(values: Column, data_type: DataType, path: str) -> Iterator[Column]:
    """Yield a statistics struct for each leaf field. ``values`` is an array of one row's values at ``path``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            if ALWAYS_EMPTY not in field.metadata:
                key = f"`{field.name}`" if set(field.name) & set(".[]") else field.name
                yield from _leaf_stats(
                    values.getField(field.name), field.dataType, f"{path}.{key}"
                )
    elif isinstance(data_type, ArrayType):
        yield from _leaf_stats(
            F.flatten(F.array_compact(values)), data_type.elementType, f"{path}[]"
        )
    else:
        non_null = F.array_compact(values)
        is_integer = isinstance(data_type, LongType | DecimalType)
        numbers = (
            F.transform(non_null, F.length) if data_type == StringType() else non_null
        ).cast("array<double>")
        yield F.struct(
            F.lit(path[1:]).alias("path"),
            F.lit("integer" if is_integer else data_type.typeName()).alias(
                "stored_type"
            ),
            F.zeroifnull(F.array_size(non_null)).alias("count"),
            F.zeroifnull(
                F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
            ).alias("total"),
        )
