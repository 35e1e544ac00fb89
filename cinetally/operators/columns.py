"""Helpers for checking which columns a DataFrame contains."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any columns in ``names`` that are missing from ``df``."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(
            f"missing column: {', '.join(missing)} (available: {', '.join(available)})"
        )


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns in ``names`` that exist in ``df``, deduplicated and in input order."""
    available = set(df.columns)
    return [name for name in dict.fromkeys(names) if name in available]
