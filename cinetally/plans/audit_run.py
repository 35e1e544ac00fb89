"""Audit pipeline: run all catalog data quality checks on a raw snapshot."""

from pyspark.sql import DataFrame

from cinetally.catalog import distortions, quality
from cinetally.catalog.movies import prepare_movies
from cinetally.sources.sinks import write_tables


def run_audit(raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Overwrite each audit table and ``quarantine`` in ``out_dir``. Return the audit tables, read back from storage."""
    movies = prepare_movies(raw)
    findings = {
        "field_quality": quality.field_quality(raw),
        "duplicate_conflicts": quality.duplicate_conflicts(raw),
        "double_entries": distortions.double_entries(movies),
        "split_franchises": distortions.split_franchises(raw),
        "implausible_values": distortions.implausible_values(movies),
    }
    return {
        "dispositions": quality.audit_records(raw, out_dir),
        **write_tables(findings, out_dir),
    }
