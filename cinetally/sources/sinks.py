"""Parquet and CSV preview sinks. Writers raise on failure and return the data read back from the output files."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

PREVIEW_ROWS = 100
LIST_SEPARATOR = ", "

_CONCURRENT_WRITES = 6
# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace and line breaks in values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=partition_by
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def write_tables(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Overwrite ``out_dir/<name>`` for each table. Jobs run concurrently, as most have few tasks in their last stage."""
    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(write_parquet),
                df,
                f"{out_dir}/{name}",
            )
            for name, df in tables.items()
        }
        return {name: future.result() for name, future in futures.items()}


def preview(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, order_by: str = "id"
) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by ``order_by`` to make the preview deterministic."""
    return df.orderBy(order_by).limit(num_rows)


def flatten_lists(df: DataFrame) -> DataFrame:
    """Serialize complex columns for CSV: join non-null array elements and convert structs and maps to JSON."""
    return df.select(*[_to_csv_cell(field).alias(field.name) for field in df.schema])


def _to_csv_cell(field: StructField) -> Column:
    value = F.col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, ArrayType):
        return F.concat_ws(LIST_SEPARATOR, value.cast("array<string>"))
    return (
        F.to_json(value) if isinstance(field.dataType, (StructType, MapType)) else value
    )


def write_csv_preview(
    df: DataFrame, path: str, num_rows: int = PREVIEW_ROWS, order_by: str = "id"
) -> DataFrame:
    """Overwrite ``path`` with a single CSV file of the first ``num_rows`` rows and read it back.

    CSV does not distinguish empty strings from nulls, so both are read back as null.
    """
    flattened_df = flatten_lists(preview(df, num_rows, order_by))
    flattened_df.coalesce(1).write.mode("overwrite").options(
        **_CSV_DIALECT, emptyValue=""
    ).csv(path)
    return (
        df.sparkSession.read.schema(flattened_df.schema)
        .options(**_CSV_DIALECT, multiLine=True)
        .csv(path)
    )
