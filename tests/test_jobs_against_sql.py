"""Tests that each job with cross-check SQL matches its output and has a scalable physical plan."""

import re

import pytest

from tapeline.catalog import discover_jobs
from tapeline.crosscheck import load_crosscheck_sql
from tests.compare import find_differences, physical_plan, run_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_crosscheck_sql(job)
}
# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"


@pytest.fixture
def inner_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plans of intermediate DataFrames that a job checkpoints or writes."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(method):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return method(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return plans


@pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL)
def test_job_matches_crosscheck_sql(spark, data_dir, job, inner_plans):
    result_df = job(spark, data_dir)
    assert (
        re.findall(
            UNSCALABLE_PLAN_PATTERN, "\n".join([*inner_plans, physical_plan(result_df)])
        )
        == []
    )
    assert (
        find_differences(result_df, run_sql(load_crosscheck_sql(job), data_dir)) == []
    )
