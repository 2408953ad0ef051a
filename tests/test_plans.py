"""Physical plans of the relational jobs: no pair-everything joins, no Python rows."""

import re

import pytest

from pitlane.plans import audit, results, scoring, training

JOBS = [
    (results, "race_winners"), (results, "valid_races"), (results, "driver_mean_lap"),
    (results, "latest_constructor_all"), (scoring, "resolve_race_requests"),
    (scoring, "race_entrants"), (scoring, "score_leaderboards_uniform"),
    (scoring, "driver_history_all_races"), (scoring, "leaderboards_all_races"),
    (audit, "audit_summary_job"), (audit, "invalid_row_examples"), (training, "prior_only_training_table"),
    (training, "training_stage_counts"),
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_cross_products_or_python_rows(spark, sf001, module, name):
    if name == "audit_summary_job":
        from pitlane.sources.tables import RaceTables
        df = audit.audit_summary(RaceTables(spark, sf001).results)
    else:
        df = getattr(module, name)(spark, sf001)
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(results.valid_races(spark, sf001))
    assert "GreaterThanOrEqual(year,2015)" in plan
    assert "ReadSchema: struct<race_id:bigint,year:bigint>" in plan


@pytest.mark.parametrize("name", ["score_leaderboards_uniform", "leaderboards_all_races"])
def test_leaderboards_read_results_few_times(spark, sf001, name):
    plan = _plan(getattr(scoring, name)(spark, sf001))
    assert 1 <= len(re.findall(r"Scan parquet.*/results\.parquet", plan)) <= 4
    assert len(re.findall(r"Scan parquet.*/races\.parquet", plan)) <= 4
