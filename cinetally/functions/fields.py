"""Column expressions for movie record fields. None raises on invalid input, regardless of ANSI mode."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_SEPARATOR = " | "
RELEASED = "Released"
DIRECTOR_JOB = "Director"
FRANCHISE, STANDALONE = "Franchise", "Standalone"

# Placeholder strings the service returns for a missing tagline or overview.
PLACEHOLDERS = ("", " ", "No Data", "N/A")

_TIME_PATTERN = (
    r"[ T] *\d\d?:\d\d(:\d\d(\.\d+)?)? *([AaPp][Mm])? *(Z|UTC|GMT)?([+-]\d\d(:?\d\d)?)?"
)
_DATE_PATTERN = rf"\A\s*(?!0000)\d{{4}}(-\d\d?(-\d\d?({_TIME_PATTERN})?)?)?\s*\z"


def parse_date(text: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-M`` or ``yyyy-M-d`` (with an optional time) as a date, returning null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def zero_as_null(amount: Column) -> Column:
    """Replace 0 with null, since the service returns 0 for an unknown budget, revenue or runtime."""
    return F.when(amount != 0, amount)


def placeholder_as_null(text: Column) -> Column:
    """Replace known placeholders with null. Matching is exact, with no trimming or case folding."""
    return F.when(~text.isin(*PLACEHOLDERS), text)


def rating_if_voted(rating: Column, vote_count: Column) -> Column:
    """Null out ratings with zero votes, as they are meaningless. Keep the rating if the vote count is null."""
    return F.when(~vote_count.eqNullSafe(0), rating)


def joined_names(entries: Column) -> Column:
    """Join the non-null names in an array of structs. An empty array yields an empty string."""
    return F.array_join(entries["name"], NAME_SEPARATOR)


def split_names(text: Column) -> Column:
    """Split the output of ``joined_names``, dropping empty strings and keeping duplicates."""
    return F.array_remove(F.split(text, re.escape(NAME_SEPARATOR)), "")


def distinct_names(names: Column) -> Column:
    """Deduplicate names and drop nulls and empty strings, preserving first-occurrence order."""
    return F.array_except(names, F.array(F.lit(""), F.lit(None)))


def director_position(crew: Column) -> Column:
    """Return the 1-based index of the first crew entry whose job is exactly ``Director``, or 0 if there is none."""
    return F.array_position(crew["job"], DIRECTOR_JOB).cast("int")


def director_name(crew: Column) -> Column:
    """Return the name of the first director, or null.

    Looking the name up by index, rather than filtering the array with a lambda, keeps the
    expression eligible for codegen and allows unused crew fields to be pruned from the Parquet scan.
    """
    return F.get(crew["name"], director_position(crew) - 1)


def is_released(status: Column) -> Column:
    """Return true if the status is exactly ``Released`` and false otherwise, including for null."""
    return status.eqNullSafe(RELEASED)


def collection_status(collection_name: Column) -> Column:
    """Return ``Franchise`` if the collection name is non-null (even if empty), otherwise ``Standalone``."""
    return F.when(collection_name.isNotNull(), FRANCHISE).otherwise(STANDALONE)


def normalize_title(title: Column) -> Column:
    """Normalize a title for comparison: trim it, collapse repeated spaces and lowercase ASCII letters."""
    return F.translate(
        F.regexp_replace(F.trim(title), " {2,}", " "),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
