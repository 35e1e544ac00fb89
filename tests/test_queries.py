"""Test the built-in queries against their reference SQL on generated, edge-case and empty tables."""

import pytest

from cinetally.analysis import sql as analysis_sql
from cinetally.catalog import sql as catalog_sql
from cinetally.network import sql as network_sql
from cinetally.plans import sql as plans_sql
from cinetally.queries import QUERIES
from cinetally.sources import sql as sources_sql
from cinetally.streaming import sql as streaming_sql
from tests.comparison import assert_matches_sql

SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (
        plans_sql,
        sources_sql,
        catalog_sql,
        analysis_sql,
        streaming_sql,
        network_sql,
    )
    if hasattr(module, name.upper())
}
STEP_QUERIES = {
    name for name, query in QUERIES.items() if query.__module__.endswith("step_queries")
}
JOB_QUERIES = [name for name in SQL if name not in STEP_QUERIES]
ORDERED_QUERIES = {
    *"top_revenue top_budget top_profit top_roi top_rated top_popularity top_weighted_ratings biggest_losses".split(),
    *"search_actor_genres search_actor_director franchise_performance director_performance".split(),
    *"top_franchises top_directors roi_by_genre yearly_revenue export_csv_preview rank_by_score preview_rows".split(),
}
# These queries use sampling, sketches or model fitting, or have no fixed schema, and are tested in their own modules.
# Each value is the expected row count for empty input.
APPROXIMATE_QUERIES = {
    "franchise_vs_standalone": 0,
    "unpivot_metrics": 0,
    "roi_quantiles_by_genre": 0,
    "distinct_cast_by_year": 0,
    "scatter_sample": 0,
    "revenue_fit_band": 0,
    "robust_revenue_fit": 1,
    "actor_communities": 0,
    "export_chart_data": 0,
    "snapshot_all_fields": 0,
}


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        data_dir,
        SQL[name],
        ordered=name in ORDERED_QUERIES,
    )


def test_every_query_has_reference_sql_or_is_approximate():
    assert set(QUERIES) - set(SQL) == set(APPROXIMATE_QUERIES)


@pytest.mark.parametrize("name", JOB_QUERIES)
def test_query_matches_sql_on_generated_tables(spark, small_data, name):
    assert_query_matches_sql(spark, name, small_data)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_edge_cases(spark, odd_data, as_if_large, name):
    assert_query_matches_sql(spark, name, odd_data)


@pytest.mark.parametrize("name", JOB_QUERIES)
def test_query_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_query_matches_sql(spark, name, empty_data)


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_row_count_on_empty_tables(spark, empty_data, name):
    assert len(QUERIES[name](spark, empty_data).collect()) == APPROXIMATE_QUERIES[name]
