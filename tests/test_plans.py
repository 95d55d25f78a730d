"""Plan checks: no Cartesian products, nested-loop joins or row-at-a-time Python in the report
plans, scans read only the columns they need, and results do not depend on partition counts."""

from __future__ import annotations

import pytest

from scorelens.plans import raters, reports, tables
from tests.conftest import data_dir
from tests.helpers import rows, same_rows

REPORTS = [
    reports.model_leaderboard,
    reports.rank_models_in_category,
    reports.rank_responses_in_category,
    reports.running_model_score,
    reports.evaluator_disagreement,
    reports.model_performance_summary,
    reports.above_average_responses,
    reports.response_quality_tiers,
    tables.dedup_evaluations,
    tables.duplicate_prompt_ids,
    tables.check_unique,
    tables.check_foreign_keys,
    raters.head_to_head_win_rates,
    raters.pairwise_evaluator_agreement,
    raters.evaluator_leniency,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python_rows(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert not any(word in plan for word in FORBIDDEN), plan


def test_leaderboard_scans_only_needed_columns(spark):
    plan = _plan(reports.model_leaderboard(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<response_id:bigint,score:decimal(3,1)>" in plan
    assert "comments" not in plan and "response_text" not in plan


@pytest.mark.parametrize("job", [reports.model_performance_summary, reports.rank_responses_in_category, tables.dedup_evaluations],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitions(spark, job):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(job(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows(job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_rows(one, seven)
