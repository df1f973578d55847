"""Tests for the physical plan properties that the core transformations need to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from arpent import priced_transactions
from arpent.jobs.reporting import build_report_from_lines
from arpent.plans.market import largest_transactions
from arpent.sources.tables import read_lines
from tests.support import as_if_huge, physical_plan, record_calls, settings


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(transformation, **options) -> str:
        transformation(read_lines(spark, sample_dir), **options).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_pricing_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of(priced_transactions, columns=["prix_m2"])
    assert re.search(r"PushedFilters: .*In\(nature_mutation", plan)
    assert "code_commune" not in plan and "adresse" not in plan


def test_pricing_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of(priced_transactions)
    assert "partial_min_by" in plan
    assert not re.search("Window|collect_", plan)


@pytest.fixture
def report_plans(spark, sample_dir, tmp_path, monkeypatch):
    """Return a function that lists the plans of the report job's writes, then its result's plan."""

    def collect_plans() -> list[str]:
        write_calls = record_calls(monkeypatch, DataFrameWriter, "parquet")
        report = build_report_from_lines(read_lines(spark, sample_dir), str(tmp_path))
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return [
                physical_plan(df) for df in (*(w._df for w, _ in write_calls), report)
            ]

    return collect_plans


def test_report_scans_lines_three_times_and_joins_only_for_unofficial_types(
    report_plans,
):
    *write_plans, result_plan = plans = report_plans()
    assert "".join(plans).count("mutation_lines.parquet") == 3
    assert not re.search("Python|Pandas|SinglePartition", "".join(plans))
    (pricing_plan,) = [plan for plan in write_plans if "Join" in plan]
    assert pricing_plan.count("Join") == 1 and "partial_min_by" in pricing_plan
    assert (
        "Join" not in result_plan
        and result_plan.count("Exchange hashpartitioning") == 3
    )


def test_line_counts_are_aggregated_before_unpivoting_levels(report_plans):
    above_scan = report_plans()[-1].partition("mutation_lines.parquet")[0]
    assert "partial_sum" in above_scan.rpartition("Generate stack")[2]


def test_large_groups_avoid_extra_scans_and_single_partition_stages(
    spark, report_plans
):
    with as_if_huge(spark, max_group_rows=20):
        plans = report_plans()
    assert "LeftSemi" in plans[-1]
    assert "".join(plans).count("mutation_lines.parquet") == 3
    assert not re.search(
        "Python|Pandas|SinglePartition|Cartesian|NestedLoop", "".join(plans)
    )


def test_largest_transactions_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(largest_transactions))
