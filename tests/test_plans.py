"""Plan shape: no cartesian products, no unpartitioned windows, no Python in the hot path."""

from __future__ import annotations

import pytest

from bodyledger import jobs
from bodyledger.reference_sql import sql_files

PLANNED = sorted(n for n in sql_files() if hasattr(jobs, n))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_cross_join_or_python(spark, small_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_root))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize("name", PLANNED)
def test_windows_are_partitioned(spark, small_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_root))
    for line in plan.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            assert "[subject_id" in line or "subject_id#" in line.split("],")[-2], line


def test_parquet_scans_prune_columns_and_push_filters(spark, small_root):
    plan = physical_plan(jobs.quantity_samples(spark, small_root))
    assert "PushedFilters: [In(type" in plan
    assert "creation_date" not in plan.split("ReadSchema:")[1].split("\n")[0]
