"""Plan checks: row-level jobs run as native expressions, with no Python evaluation."""

import pytest

from conftest import tables
from meritspark.plans import queries as q

ROW_LEVEL_JOBS = ["clean_metrics", "score_rows", "anomaly_flags", "peer_comparison", "display_formats",
                  "reward_decisions", "activity_sessions", "signup_validation", "snapshot_department_summary"]


@pytest.mark.parametrize("name", ROW_LEVEL_JOBS)
def test_no_python_evaluation(spark, name):
    df = getattr(q, name)(spark, tables("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_statistics_reach_parquet_scan_with_pruned_columns(spark):
    df = q.feature_stats(spark, tables("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "employee_name" not in scan and "attendance_percent" in scan
