"""Physical plans: validation and analytics stay in the JVM, scans read only needed columns."""

from __future__ import annotations

import pytest

from postlake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["quality_report", "validate_raw", "validation_errors",
                                  "validate_flat", "quality_digest", "flatten_clean",
                                  "daily_tweet_summary", "dashboard_refresh", "last_24_hours"])
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.tweet_volume(spark, sf001))
    assert "ReadSchema: struct<created_at:string>" in plan


def test_quality_report_has_no_shuffle_of_records(spark, sf001):
    plan = _plan(jobs.quality_report(spark, sf001))
    # the only exchange spreads an under-partitioned file listing over the cores
    assert plan.count("Exchange") <= 1
    assert "Window" not in plan and "HashAggregate" not in plan
