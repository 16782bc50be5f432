"""Check the physical plan properties that determine how the jobs scale."""

import re

import pytest

from bistrolake import catalog
from bistrolake.operators import curation, opening_hours, search
from bistrolake.plans import stages
from bistrolake.plans.inputs import Inputs
from bistrolake.sources.warehouse import Warehouse
from tests.support import final_plan, session_with


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(
        session_with(spark, {"spark.sql.maxMetadataStringLength": "2000"}), awkward_dir
    )


def test_dimension_shuffles_once_after_map_side_deduplication(inputs):
    plan = final_plan(curation.build_hours(inputs.dimension))
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .* 1, Partial", before_shuffle)
    assert "zip_code" not in plan and "categories" not in plan


@pytest.mark.parametrize(
    "operator", [opening_hours.weekly_minutes, opening_hours.audit_hours]
)
def test_periods_are_parsed_once_and_never_shuffled(inputs, operator):
    plan = final_plan(operator(inputs.listings))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("from_json") == 1


def test_load_sorts_bodies_only_for_duplicate_responses(shuffling_spark, awkward_dir):
    plan = final_plan(Inputs(shuffling_spark, awkward_dir).unloaded)
    body_sort_pattern = r"SortAggregate\(key=\[response_id[^\n]*body"
    unique_plan, duplicate_plan = re.split(body_sort_pattern, plan, maxsplit=1)
    assert re.search(r"count#\d+L = 1", unique_plan) and re.search(
        r"count#\d+L > 1", duplicate_plan
    )
    assert "ShuffledHashJoin [response_id" in unique_plan
    assert len(re.findall(r"FileScan parquet \[[^\]]*body", plan)) == 1


def test_search_pushes_down_filters_and_scans_hours_only_with_day_filter(inputs):
    marts = stages.publish_marts(
        Warehouse.open(inputs.spark), inputs.raw, inputs.aliases
    )
    plan = final_plan(search.search(*marts, cities=["Quorvby Bay"], day="Monday"))
    assert "EqualTo(city,Quorvby Bay)" in plan and "EqualTo(day_of_week,0)" in plan
    assert "day_of_week" not in final_plan(search.search(*marts, at_time=3600))


@pytest.mark.parametrize(
    "name",
    [
        "saved_search_kpis",
        "saved_search_facet_counts",
        "suggest_city_aliases",
        "nearest_anchor",
        "category_pairs",
        "stale_listings",
        "weekly_open_heatmap",
        "approx_quarter_overlap",
    ],
)
def test_pairwise_comparison_jobs_use_equi_joins(inputs, name):
    plan = final_plan(catalog.jobs()[name](inputs.spark, inputs.data_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
