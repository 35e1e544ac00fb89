"""Data quality audits for cleaning: dropped records, nulled values and conflicts between duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.catalog.cleaning import (
    COLUMN_RULES,
    clean_movies,
    build_clean_expressions,
)
from cinetally.functions import fields
from cinetally.operators.joins import salted_join
from cinetally.operators.topk import best_per_key
from cinetally.sources.sinks import write_parquet
from cinetally.workspace import materialize

KEPT, SUPERSEDED = "kept", "superseded"
NULL_ID = "null_id"
NULL_TITLE = "null_title"
NOT_RELEASED = "not_released"

# Columns whose cleaning rule can replace a non-null value with null.
NULLABLE_BY_CLEANING = (
    "budget_musd",
    "revenue_musd",
    "runtime",
    "vote_average",
    "tagline",
    "overview",
    "release_date",
)


def _dedup_sort_order() -> list[Column]:
    return [F.desc("vote_count"), F.desc("record_id")]


def record_dispositions(raw: DataFrame) -> DataFrame:
    """Return one row per raw record with its delivery count and disposition: kept, or the reason it was dropped."""
    rejection_reason = F.when(F.col("title").isNull(), NULL_TITLE).when(
        ~fields.is_released(F.col("status")), NOT_RELEASED
    )
    records = materialize(
        raw.groupBy(
            "record_id", "id", "vote_count", rejection_reason.alias("own_fault")
        ).agg(F.count("*").alias("deliveries"))
    )
    records_with_id = records.where(F.col("id").isNotNull()).select(
        "id", "vote_count", "record_id"
    )
    deduplicated = (
        best_per_key(records_with_id, ["id"], _dedup_sort_order())
        .drop("vote_count")
        .toDF("id", "winner_record_id")
    )
    disposition = (
        F.when(F.col("id").isNull(), NULL_ID)
        .when(F.col("record_id") != F.col("winner_record_id"), SUPERSEDED)
        .otherwise(F.coalesce("own_fault", F.lit(KEPT)))
    )
    return salted_join(
        records, deduplicated, ["id"], spread_by="record_id", how="left"
    ).select(
        "record_id",
        "id",
        "deliveries",
        disposition.alias("disposition"),
        "winner_record_id",
    )


def get_rejected_records(raw: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Return the full records rejected by validation, deduplicated by ``record_id``, with their ``reason``."""
    reasons = dispositions.where(
        F.col("disposition").isin(NULL_ID, NULL_TITLE, NOT_RELEASED)
    ).select("record_id", F.col("disposition").alias("reason"))
    # Filter out valid records first so that only a fraction of the wide rows is shuffled.
    invalid_records = raw.where(
        F.col("id").isNull()
        | F.col("title").isNull()
        | ~fields.is_released(F.col("status"))
    )
    return best_per_key(invalid_records, ["record_id"], ["record_id"]).join(
        reasons.hint("merge"), "record_id"
    )


def audit_records(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write ``out_dir/dispositions`` and ``out_dir/quarantine``, and return the dispositions."""
    dispositions = write_parquet(record_dispositions(raw), f"{out_dir}/dispositions")
    write_parquet(get_rejected_records(raw, dispositions), f"{out_dir}/quarantine")
    return dispositions


def field_quality(raw: DataFrame) -> DataFrame:
    """Count, per field, the movies whose value is ``missing`` at the source, ``nulled`` by cleaning, or ``usable``."""
    clean_exprs = build_clean_expressions(raw)
    exprs_by_field = {
        COLUMN_RULES[column][0]: clean_exprs[column] for column in NULLABLE_BY_CLEANING
    }
    # Deduplication shuffles only these flags, not the text columns.
    present_flags = {
        f"{field}_sent": F.col(field).isNotNull() for field in exprs_by_field
    }
    usable_flags = {
        f"{field}_usable": expr.isNotNull() for field, expr in exprs_by_field.items()
    }
    movies = clean_movies(raw, extra={**present_flags, **usable_flags})

    def build_field_stats(field: str) -> Column:
        total = F.count("*")
        present = F.count_if(f"{field}_sent")
        usable = F.count_if(f"{field}_usable")
        return F.struct(
            F.lit(field).alias("field"),
            (total - present).alias("missing"),
            (present - usable).alias("nulled"),
            usable.alias("usable"),
            F.try_divide(usable, total).alias("usable_share"),
        )

    return movies.agg(
        F.array(*map(build_field_stats, exprs_by_field)).alias("fields")
    ).select(F.inline("fields"))


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Find fields that conflict across a movie's ``records``, and count those that match the top-ranked record.

    Raw values are compared, and null counts as a distinct value.
    """
    compared_fields = {
        **{
            name: F.col(name)
            for name in (
                "title",
                "status",
                "release_date",
                "budget",
                "revenue",
                "runtime",
            )
        },
        "collection": F.col("belongs_to_collection.name"),
        "director": fields.director_name(F.col("credits.crew")),
    }
    records = materialize(
        raw.where(F.col("id").isNotNull())
        .select(
            "id",
            "vote_count",
            "record_id",
            *[expr.alias(name) for name, expr in compared_fields.items()],
        )
        .distinct()
    )
    duplicate_counts = materialize(
        records.groupBy("id")
        .agg(F.count("*").alias("records"))
        .where(F.col("records") > 1)
    )
    deduplicated = best_per_key(records, ["id"], _dedup_sort_order()).select(
        "id", F.struct(*compared_fields).alias("winner")
    )
    deduplicated = deduplicated.join(duplicate_counts.hint("merge"), "id")

    def detect_mismatch(name: str) -> Column:
        entry = F.struct(
            F.lit(name).alias("field"), F.col(name).cast("string").alias("value")
        )
        return F.when(~F.col(name).eqNullSafe(F.col("winner")[name]), entry)

    # Unpivot only the values that differ from the top-ranked record, which keeps the row count small.
    return (
        salted_join(
            records,
            deduplicated,
            ["id"],
            spread_by="record_id",
            key_sizes=duplicate_counts,
        )
        .select(
            "id", "records", F.inline(F.array(*map(detect_mismatch, compared_fields)))
        )
        .dropna(subset="field")
        .groupBy("id", "field", "records", "value")
        .count()
        .groupBy("id", "field", "records")
        .agg(
            (F.count("*") + 1).alias("distinct_values"),
            (F.col("records") - F.sum("count")).alias("agreeing"),
        )
    )
