"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from farelake import Period
from farelake.jobs import gold, silver
from farelake.operators import marts, reports
from farelake.operators.cleaning import clean
from farelake.plans import QUERIES, analytics, audits, inputs, monitoring

ANALYSIS_MODULES = {module.__name__ for module in (analytics, audits, monitoring)}
ANALYSIS_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ in ANALYSIS_MODULES
]


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", [*ANALYSIS_QUERIES, *reports.REPORTS])
def test_query_avoids_cross_joins_nested_loops_and_python_udfs(
    spark, odd_dir, explain, name
):
    plan = explain(QUERIES[name](spark, odd_dir))
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow", " ".join(operators(plan))
    )


def test_cleaning_partially_deduplicates_before_its_only_shuffle(
    spark, odd_dir, explain
):
    plan_nodes = operators(
        explain(clean(inputs.raw_rows(spark, odd_dir), inputs.zones(spark, odd_dir)))
    )
    assert plan_nodes.count("Exchange") == 1
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")
    assert plan_nodes.count("BroadcastHashJoin") == 2


@pytest.mark.parametrize("name", marts.MARTS)
def test_mart_partially_aggregates_before_shuffle(spark, odd_dir, explain, name):
    plan = explain(QUERIES[name](spark, odd_dir))
    plan_nodes = operators(plan)
    assert plan_nodes.count("Scan") == 1
    assert plan_nodes[plan_nodes.index("Exchange") - 1] == "HashAggregate"
    assert "GreaterThan(fare_amount,0.0)" in plan


def test_report_pushes_down_period_filter_and_prunes_columns(spark, odd_dir, explain):
    plan = explain(QUERIES["fare_anomaly_zones"](spark, odd_dir))
    assert operators(plan).count("Scan") == 1
    assert "EqualTo(month,01)" in plan
    assert "tip_amount" not in plan


def test_period_filter_prunes_silver_partitions_through_staging_view(
    spark, odd_dir, explain
):
    lake = inputs.create_lake_with_history_copy(spark, odd_dir)
    silver.register_silver(spark, lake)
    plan = explain(
        gold.publish_staging(spark, lake).where(Period("2026", "01").matches())
    )
    assert re.search(r"PartitionFilters: .*month#\d+ = 01", plan)
