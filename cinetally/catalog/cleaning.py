"""Flatten and deduplicate nested raw records into a catalog with one row per released movie.

A movie is usually fetched many times. Deduplication keeps the record with the most votes, breaking ties
by latest arrival. The movie is *listed* if that record has a title and is released, so an invalid
top-ranked record removes the movie even when an older record was valid.

Records are flattened before deduplication. This keeps the crew arrays out of the only shuffle
and lets Spark prune the scan to the fields needed downstream.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from cinetally.functions import fields, money
from cinetally.functions.json_values import parse_number
from cinetally.operators.columns import existing_columns, require_columns
from cinetally.operators.topk import best_per_key
from cinetally.schema import MOVIE_RECORD

REQUIRED_FIELDS = ("id", "title", "release_date")


def _identity(value: Column) -> Column:
    return value


def _to_millions_or_null(dollars: Column) -> Column:
    return money.to_millions(fields.zero_as_null(dollars))


# Maps each clean column, in table order, to its raw source field and transformation.
COLUMN_RULES = {
    "id": ("id", _identity),
    "title": ("title", _identity),
    "tagline": ("tagline", fields.placeholder_as_null),
    "overview": ("overview", fields.placeholder_as_null),
    "release_date": ("release_date", fields.parse_date),
    "genres": ("genres", fields.joined_names),
    "belongs_to_collection": (
        "belongs_to_collection",
        lambda collection: collection["name"],
    ),
    "original_language": ("original_language", _identity),
    "spoken_languages": ("spoken_languages", fields.joined_names),
    "production_companies": ("production_companies", fields.joined_names),
    "production_countries": ("production_countries", fields.joined_names),
    "budget_musd": ("budget", _to_millions_or_null),
    "revenue_musd": ("revenue", _to_millions_or_null),
    "runtime": ("runtime", lambda minutes: fields.zero_as_null(minutes).cast("double")),
    "popularity": ("popularity", _identity),
    "vote_count": ("vote_count", _identity),
    "vote_average": ("vote_average", _identity),
    "cast": ("credits", lambda people: people["cast"]["name"]),
    "cast_size": ("credits", lambda people: F.array_size(people["cast"]["name"])),
    "director": ("credits", lambda people: fields.director_name(people["crew"])),
    "crew_size": ("credits", lambda people: F.array_size(people["crew"]["job"])),
}
CLEAN_COLUMNS = tuple(COLUMN_RULES)
KPI_COLUMNS = (
    "id",
    "title",
    "release_date",
    "revenue_musd",
    "budget_musd",
    "profit_musd",
    "roi",
)

USED_FIELDS = {"status", *(source for source, _ in COLUMN_RULES.values())}
UNUSED_FIELDS = tuple(name for name in MOVIE_RECORD.names if name not in USED_FIELDS)
_USED_NESTED_FIELDS = {"cast", "crew", "name", "job"}


def cleaning_input_schema() -> StructType:
    """Return the schema pruned to the fields used in cleaning. Parquet prunes automatically; JSON needs this schema."""
    return _prune_schema(MOVIE_RECORD, USED_FIELDS)


def _prune_schema(data_type: DataType, field_names: set[str]) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_schema(data_type.elementType, field_names))
    if isinstance(data_type, StructType):
        selected = [field for field in data_type if field.name in field_names]
        return StructType(
            [
                StructField(
                    field.name, _prune_schema(field.dataType, _USED_NESTED_FIELDS)
                )
                for field in selected
            ]
        )
    return data_type


def coerce_numbers(raw: DataFrame) -> DataFrame:
    """Cast numeric fields to their declared types when the source stores them as strings or other types."""
    cast_exprs = {}
    for field in raw.schema:
        target_type = (
            MOVIE_RECORD[field.name].dataType
            if field.name in MOVIE_RECORD.names
            else None
        )
        if isinstance(target_type, NumericType) and field.dataType != target_type:
            value = F.col(field.name)
            is_string = isinstance(field.dataType, StringType)
            cast_exprs[field.name] = (
                parse_number(value, target_type)
                if is_string
                else value.try_cast(target_type)
            )
    return raw.withColumns(cast_exprs) if cast_exprs else raw


@cache
def _build_clean_expression(name: str) -> Column:
    """Build a clean column's expression. Cached because building these takes longer than cleaning a small batch."""
    source, rule = COLUMN_RULES[name]
    return rule(F.col(source)).alias(name)


def build_clean_expressions(raw: DataFrame) -> dict[str, Column]:
    """Return an aliased expression for each clean column whose source field exists in ``raw``."""
    raw_cols = set(raw.columns)
    exprs = {
        name: _build_clean_expression(name)
        for name, (source, _) in COLUMN_RULES.items()
        if source in raw_cols
    }
    if {"vote_average", "vote_count"} <= raw_cols:
        rating = fields.rating_if_voted(F.col("vote_average"), F.col("vote_count"))
        exprs["vote_average"] = rating.alias("vote_average")
    return exprs


def flatten_records(
    raw: DataFrame, extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten records with a non-null id into the clean columns, followed by ``extra`` and the ``listed`` flag."""
    require_columns(raw, REQUIRED_FIELDS)
    is_listed = F.col("title").isNotNull()
    if "status" in raw.columns:
        is_listed &= fields.is_released(F.col("status"))
    extra_cols = [
        expr.alias(name)
        for name, expr in {**(extra or {}), "listed": is_listed}.items()
    ]
    return (
        coerce_numbers(raw)
        .where(F.col("id").isNotNull())
        .select(*build_clean_expressions(raw).values(), *extra_cols)
    )


def clean_movies(
    raw: DataFrame,
    arrival: Sequence[str] | None = None,
    extra: Mapping[str, Column] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Build the catalog by cleaning raw records, deduplicating by id and keeping the listed movies.

    Only ``id``, ``title`` and ``release_date`` are required: a step that needs a missing field is
    skipped, and its output is omitted.

    ``arrival`` names the raw columns that increase with arrival order, and these must exist. It defaults to
    ``record_id``; if the source lacks that column, ties are broken by a row hash. ``extra`` adds columns
    computed from the raw record kept by deduplication. ``where`` is equivalent to filtering the result,
    but is applied before the shuffle.
    """
    arrival = existing_columns(raw, ["record_id"]) if arrival is None else arrival
    require_columns(raw, arrival)
    tiebreakers = {f"_arrival_{name}": F.col(name) for name in arrival}
    flattened = flatten_records(raw, {**(extra or {}), **tiebreakers})
    if not tiebreakers:
        tiebreakers = {"_arrival": F.xxhash64(*flattened.columns)}
        flattened = flattened.withColumns(tiebreakers)
    order_cols = [*existing_columns(flattened, ["vote_count"]), *tiebreakers]
    if where is not None:
        flattened = _apply_listing_filter(flattened, where, ["id", *order_cols])
    deduplicated = best_per_key(
        flattened, ["id"], [F.desc(column) for column in order_cols]
    )
    return deduplicated.where("listed").drop("listed", *tiebreakers)


def _apply_listing_filter(
    df: DataFrame, condition: Column, dedup_cols: Sequence[str]
) -> DataFrame:
    """Mark records that fail ``condition`` as unlisted and null out their values except for ``dedup_cols``.

    They cannot be dropped yet, because a failing record can still outrank a passing one during deduplication.
    """
    value_cols = [name for name in df.columns if name not in ("listed", *dedup_cols)]
    is_listed = F.col("listed")
    return df.withColumn("listed", is_listed & condition).withColumns(
        {c: F.when(is_listed, F.col(c)) for c in value_cols}
    )


def clean_first_n_movies(raw: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` movies with the lowest ids. A column-pruned pass finds the id range, and only it is cleaned."""
    max_id = (
        clean_movies(raw)
        .select("id")
        .orderBy("id")
        .limit(n)
        .agg(F.max("id"))
        .first()[0]
    )
    return clean_movies(coerce_numbers(raw).where(F.col("id") <= F.lit(max_id)))


def add_kpis(movies: DataFrame) -> DataFrame:
    """Add ``profit_musd`` and ``roi``, if the catalog has both budget and revenue."""
    if not {"budget_musd", "revenue_musd"} <= set(movies.columns):
        return movies
    return movies.withColumns(
        {
            "profit_musd": money.profit("revenue_musd", "budget_musd"),
            "roi": money.return_on_investment("revenue_musd", "budget_musd"),
        }
    )
