"""Rating rounds: enough different raters for every response, and an even load."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from scorelens.plans.rating_rounds import plan_rating_round
from scorelens.sources.tables import load_table, table_path
from tests.builders import response, score, write_tables
from tests.conftest import data_dir


def _planned(spark, folder, target=2) -> Counter:
    """Check the plan's counts and return the load of each rater."""
    new = [tuple(r) for r in plan_rating_round(spark, folder, target).collect()]
    past, given = defaultdict(set), defaultdict(set)
    for r in load_table(spark, folder, "evaluations").select("response_id", "evaluator_id").distinct().collect():
        past[r.response_id].add(r.evaluator_id)
    people = {r.evaluator_id for r in load_table(spark, folder, "evaluators").where("evaluator_type in ('human', 'expert')").collect()}
    for rid, rater in new:
        given[rid].add(rater)
    assert len(set(new)) == len(new)
    for r in load_table(spark, folder, "ai_responses").select("response_id").distinct().collect():
        free = people - past[r.response_id]
        assert given[r.response_id] <= free
        assert len(given.pop(r.response_id)) == min(max(target - len(past[r.response_id]), 0), len(free))
    assert not given
    return Counter({p: 0 for p in people}) + Counter(rater for _, rater in new) if new else Counter()


def _case(spark, scores, n_responses=400, raters=10):
    kinds = ["human", "expert"] * (raters // 2) + ["llm_judge", "Human", None]
    return write_tables(
        spark,
        ai_responses=[response(i, 1, 1) for i in range(n_responses)],
        evaluators=[(i, f"R{i}", kind, None) for i, kind in enumerate(kinds)],
        evaluations=[score(k, rid, rater, 1, 5) for k, (rid, rater) in enumerate(scores)],
    )


def _is_even(load: Counter, raters: int) -> bool:
    mean = load.total() / raters
    return all(abs(load[r] - mean) <= max(2, mean / 10) for r in range(raters))


@pytest.mark.parametrize(
    "scores",
    [
        [],
        [(i, 3) for i in range(330)],
        [(i, 3 if i % 2 else 4) for i in range(390)],
        [(i, i % 13) for i in range(400)] + [(i, 99) for i in range(0, 400, 5)],
    ],
    ids=["no scores", "one rater has most", "two raters share most", "everyone has some"],
)
def test_load_is_even_whatever_has_been_scored(spark, scores):
    assert _is_even(_planned(spark, _case(spark, scores)), 10)


def test_one_rater_has_scored_everything(spark):
    load = _planned(spark, _case(spark, [(i, 3) for i in range(400)]))
    assert load[3] == 0 and max(load.values()) - min(load[r] for r in range(10) if r != 3) <= 10


def test_more_evaluators_than_there_are_raters(spark):
    _planned(spark, _case(spark, [(i, i % 2) for i in range(30)], n_responses=40, raters=2), target=4)
    assert not _planned(spark, _case(spark, [], n_responses=5, raters=0))


def test_next_round_is_empty_once_all_assignments_are_scored(spark, tmp_path):
    folder = data_dir("odd")
    assert _planned(spark, folder)
    stored = load_table(spark, folder, "evaluations")
    new = plan_rating_round(spark, folder).selectExpr(
        "cast(null as bigint) evaluation_id", "response_id", "evaluator_id", "1 criteria_id",
        "cast(null as decimal(3,1)) score", "cast(null as string) comments", "timestamp_ntz'2026-01-01 00:00:00' evaluated_at",
    )
    for name in ("ai_responses", "evaluators"):
        load_table(spark, folder, name).write.parquet(table_path(str(tmp_path), name))
    stored.unionByName(new).write.parquet(table_path(str(tmp_path), "evaluations"))
    assert plan_rating_round(spark, str(tmp_path)).count() == 0


def test_same_plan_on_any_partitioning(spark, tmp_path):
    folder = _case(spark, [(i, i % 7) for i in range(300)])
    for name in ("ai_responses", "evaluators", "evaluations"):
        load_table(spark, folder, name).repartition(3).write.parquet(table_path(str(tmp_path), name))
    plans = [sorted(map(tuple, plan_rating_round(spark, f).collect())) for f in (folder, str(tmp_path))]
    assert plans[0] == plans[1]
