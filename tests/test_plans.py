"""Physical-plan checks: no Python in batch reports, pruned and pushed-down scans."""

import os

import pytest

from fleetlens.plans import reports

BATCH_REPORTS = ["backup_status", "event_summary", "counter_rates", "metric_rollup", "replication_lag",
                 "inventory_summary", "audit_link_options", "fleet_health_scorecard", "sampling_gaps"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_reports_run_without_python_workers(spark, data_root, name):
    text = plan_text(getattr(reports, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_root):
    df = reports.replication_lag(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(committed_at), LessThanOrEqual(committed_at" in text
    assert "article" not in text.split("ReadSchema:")[1].split("\n")[0]
