"""Analyst report pipeline: six rankings, two searches, the franchise comparison, top groups and chart data."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.analysis import franchises, people, search
from cinetally.analysis.rankings import STANDARD_RANKINGS, rank_movies
from cinetally.catalog.cleaning import KPI_COLUMNS
from cinetally.operators import ordered
from cinetally.operators.topk import top_rows
from cinetally.plans import steps
from cinetally.sources.services import MovieService
from cinetally.sources.sinks import preview, write_tables

PREVIEW_ROWS = 5


class ReportSearches(NamedTuple):
    """Parameters for the report's two searches: by actor and genres, and by actor and director."""

    genre_actor: str
    genres: Sequence[str]
    director_actor: str
    director: str


def run_report(
    requests: DataFrame,
    service: MovieService,
    searches: ReportSearches,
    out_dir: str,
    landing_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Fetch and clean the requested movies once, then overwrite one directory per table in ``out_dir``.

    Returns the tables by name, read back from storage. ``report_lines`` summarizes all sections in one table.
    """
    movies = steps.fetch_clean_movies(requests, service, landing_dir)
    tables = write_tables(report_tables(movies, searches), out_dir)
    derived_tables = {
        "top_franchises": _top_franchises(tables),
        "chart_franchise_vs_standalone": franchises.unpivot_comparison(
            tables["franchise_vs_standalone"]
        ),
        "report_lines": report_lines(tables),
    }
    return tables | write_tables(derived_tables, out_dir)


def report_tables(movies: DataFrame, searches: ReportSearches) -> dict[str, DataFrame]:
    """Build the report tables that read the catalog directly. The rest are derived from these after they are written."""
    return {
        "kpi_preview": preview(movies.select(*KPI_COLUMNS), PREVIEW_ROWS),
        **{
            name: rank_movies(movies, ranking)
            for name, ranking in STANDARD_RANKINGS.items()
        },
        "search_actor_genres": search.search_actor_genres(
            movies, searches.genre_actor, searches.genres
        ),
        "search_actor_director": search.search_actor_director(
            movies, searches.director_actor, searches.director
        ),
        "franchise_vs_standalone": franchises.franchise_vs_standalone(movies),
        "top_directors": people.top_directors(movies, steps.TOP_N_GROUPS),
        "chart_top_franchises": franchises.top_franchises(
            movies, steps.CHARTED_FRANCHISES
        ),
        **steps.chart_tables(movies),
    }


def _top_franchises(tables: Mapping[str, DataFrame]) -> DataFrame:
    return tables["chart_top_franchises"].where(F.col("position") <= steps.TOP_N_GROUPS)


def report_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per report line: ``section``, ``position``, a nullable movie ``id``, ``label`` and ``value``."""
    null_id = F.lit(None).cast("long")
    comparison = top_rows(tables["franchise_vs_standalone"], ["collection_status"], 2)
    sections = [
        *[
            _to_report_lines(tables[name], name, "id", "title", ranking.score)
            for name, ranking in STANDARD_RANKINGS.items()
        ],
        _search_lines(tables),
        _to_report_lines(
            comparison,
            "franchise_vs_standalone",
            null_id,
            "collection_status",
            "revenue_musd",
        ),
        _to_report_lines(
            _top_franchises(tables),
            "top_franchises",
            null_id,
            franchises.FRANCHISE_COLUMN,
            "total_revenue",
        ),
        _to_report_lines(
            tables["top_directors"],
            "top_directors",
            null_id,
            "director",
            "total_revenue",
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def _to_report_lines(
    df: DataFrame,
    section: str,
    id_column: Column | str,
    label_column: str,
    value_column: str,
) -> DataFrame:
    return df.select(
        F.lit(section),
        F.col("position").cast("long"),
        id_column,
        label_column,
        value_column,
    ).toDF("section", "position", "id", "label", "value")


def _search_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Convert search results to report lines. Results are unbounded, so row numbering is distributed."""
    section_columns = {
        "search_actor_genres": ("vote_average", search.rating_desc_sort_key()),
        "search_actor_director": ("runtime", search.runtime_asc_sort_key()),
    }
    results = [
        tables[name].select(F.lit(name), "id", "title", *columns)
        for name, columns in section_columns.items()
    ]
    lines = reduce(DataFrame.union, results).toDF(
        "section", "id", "label", "value", "sort_key"
    )
    groups = ordered.OrderedGroups.of(lines, ["section"], ["sort_key", "id"])
    return groups.with_columns(position=ordered.row_number()).rows.drop("sort_key")
