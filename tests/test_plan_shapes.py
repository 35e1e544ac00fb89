"""Check physical plans for performance problems that run times on small inputs would not reveal."""

import re

import pytest

from cinetally.queries import QUERIES
from cinetally.sources.tables import recorded_fetch


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, tiny_data, explain):
    return lambda name: explain(QUERIES[name](spark, tiny_data))


def plan_operators(plan):
    """Return the plan's operator names, ordered from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def fields_read(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1]))


def test_ranking_applies_group_limit_before_single_shuffle_and_avoids_global_sort(
    plan_of,
):
    operators = plan_operators(plan_of("top_roi"))
    assert operators.count("Exchange") == 1
    assert (
        operators.index("WindowGroupLimit")
        < operators.index("Exchange")
        < operators.index("TakeOrderedAndProject")
    )


def test_report_prunes_unused_columns_and_nested_fields(plan_of):
    plan = plan_of("director_performance")
    dedup_fields = {"id", "record_id", "vote_count", "title", "status"}
    assert fields_read(plan) == dedup_fields | {
        "budget",
        "revenue",
        "vote_average",
        "credits",
        "crew",
        "name",
        "job",
    }
    assert "PushedFilters: [IsNotNull(id)]" in plan


@pytest.mark.parametrize(
    ("name", "bulky"),
    [
        ("search_actor_genres", "cast"),
        ("field_quality_profile", "overview"),
        ("infer_record_schema", "payload"),
    ],
)
def test_large_input_only_column_is_not_shuffled(plan_of, name, bulky):
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(name))
    assert shuffle_inputs and not any(
        f"{bulky}#" in columns for columns in shuffle_inputs
    )


def test_downstream_filters_do_not_reparse_json(plan_of):
    assert plan_of("clean_json_documents").count('{"values":') == 1


def test_recorded_payloads_are_never_broadcast(spark, tiny_data, explain):
    requests, service = recorded_fetch(spark, tiny_data)
    (fetch,) = service.in_parts(1)
    assert "BroadcastExchange" not in plan_operators(
        explain(fetch(requests.select("movie_id").distinct()))
    )


@pytest.mark.parametrize(
    "name",
    ["saved_search_matches", "rank_by_specs", "refetch_list", "top_weighted_ratings"],
)
def test_parameters_and_totals_do_not_require_cross_join(plan_of, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        plan_operators(plan_of(name))
    )


@pytest.mark.parametrize(
    "name",
    ["movie_standings", "franchise_installments", "double_entries", "costar_pairs"],
)
def test_full_table_queries_avoid_single_partition_exchange(plan_of, name):
    assert "SinglePartition" not in plan_of(name)
