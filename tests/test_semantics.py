"""Edge cases of the score arithmetic, ordering, cleaning and text rules, on hand-built tables."""

from __future__ import annotations

import datetime

from scorelens.operators import cleaning as C
from scorelens.operators import reports as R
from scorelens.plans import reports as jobs
from scorelens.plans import tables as table_jobs
from scorelens.sources.tables import load_table, load_tables
from tests.builders import T0, models, prompt, response, score, write_tables


def test_mean_is_rounded_once(spark):
    # 100 scores of 7.1 and 1,901 of 7.0 average 7.004998..., which rounds to 7.00.
    evals = [score(i, 1, 1, 1, 7.1) for i in range(100)] + [score(100 + i, 1, 1, 1, 7.0) for i in range(1901)]
    folder = write_tables(spark, llm_models=models("A"), prompts=[prompt(1)], ai_responses=[response(1, 1, 1)], evaluations=evals)
    row = jobs.model_leaderboard(spark, folder).first()
    assert row.avg_score == 7.0 and row.num_evaluations == 2001


def test_rank_uses_unrounded_mean_and_tier_uses_rounded(spark):
    evals = [score(i, 1, 1, 1, 9.0) for i in range(19)] + [score(19, 1, 1, 1, 8.9), score(20, 2, 1, 1, 9.0)]
    folder = write_tables(
        spark,
        llm_models=models("A"),
        prompts=[prompt(1)],
        ai_responses=[response(1, 1, 1), response(2, 1, 1)],
        evaluations=evals,
    )
    ranks = {r.response_id: r for r in jobs.rank_responses_in_category(spark, folder).collect()}
    assert ranks[1].avg_score == 9.0 and ranks[1].rank_in_category == 2 and ranks[2].rank_in_category == 1
    tiers = {r.response_id: r.quality_tier for r in jobs.response_quality_tiers(spark, folder).collect()}
    assert tiers == {1: "Excellent", 2: "Excellent"}


def test_ties_share_rank_and_threshold_is_strict(spark):
    evals = [score(1, 1, 1, 1, 8), score(2, 2, 1, 1, 8), score(3, 3, 1, 1, 7), score(4, 4, 1, 1, 6)]
    folder = write_tables(
        spark,
        llm_models=models("A", "B", "C", "D"),
        prompts=[prompt(1)],
        ai_responses=[response(i, 1, i) for i in range(1, 5)],
        evaluations=evals,
    )
    ranks = {r.model_name: r.rank_in_category for r in jobs.rank_models_in_category(spark, folder).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3, "D": 4}
    assert jobs.weak_model_categories(spark, folder).count() == 0


def test_null_scores_rank_first_and_count(spark):
    evals = [score(1, 1, 1, 1, None), score(2, 1, 2, 1, None), score(3, 2, 1, 1, 9.5)]
    folder = write_tables(
        spark, llm_models=models("A"), prompts=[prompt(1)], ai_responses=[response(1, 1, 1), response(2, 1, 1)], evaluations=evals
    )
    ranks = {r.response_id: (r.avg_score, r.rank_in_category) for r in jobs.rank_responses_in_category(spark, folder).collect()}
    assert ranks == {1: (None, 1), 2: (9.5, 2)}
    tiers = jobs.response_quality_tiers(spark, folder).collect()
    assert tiers[0].response_id == 1 and tiers[0].quality_tier == "Needs Improvement"
    assert jobs.model_leaderboard(spark, folder).first().num_evaluations == 3
    assert table_jobs.unevaluated_responses(spark, folder).count() == 0
    assert table_jobs.out_of_range_scores(spark, folder).count() == 0


def test_running_mean_weights_days_equally(spark):
    day2 = T0 + datetime.timedelta(days=1)
    evals = [score(1, 1, 1, 1, 10)] + [score(2 + i, 2, 1 + i, 1, 4) for i in range(3)]
    folder = write_tables(
        spark,
        llm_models=models("A"),
        prompts=[prompt(1)],
        ai_responses=[response(1, 1, 1, at=T0), response(2, 1, 1, at=day2)],
        evaluations=evals,
    )
    got = [(r.daily_avg_score, r.running_avg_score) for r in jobs.running_model_score(spark, folder).collect()]
    assert got == [(10.0, 10.0), (4.0, 7.0)]


def test_disagreement_needs_two_evaluators_and_puts_nulls_last(spark):
    evals = [
        score(1, 1, 1, 1, 8), score(2, 1, 2, 1, None),
        score(3, 2, 1, 1, 4), score(4, 2, 1, 2, 9),
        score(5, 3, 1, 1, 5), score(6, 3, 2, 1, 6),
    ]
    folder = write_tables(
        spark, llm_models=models("A"), prompts=[prompt(1)], ai_responses=[response(i, 1, 1) for i in (1, 2, 3)], evaluations=evals
    )
    got = [(r.response_id, r.score_disagreement, r.num_evaluators) for r in jobs.evaluator_disagreement(spark, folder).collect()]
    assert got == [(3, 0.71, 2), (1, None, 2)]


def test_duplicate_prompts_keep_lowest_id_and_cascade(spark):
    text = "Same text"
    prompts = [prompt(5, text), prompt(2, text), prompt(9, text), prompt(7, "same text")]
    responses = [response(10 + p, p, 1) for p in (5, 2, 9, 7)] + [response(99, 404, 1)]
    evals = [score(100 + p, 10 + p, 1, 1, 7) for p in (5, 2, 9, 7)] + [score(200, 99, 1, 1, 7), score(201, 12345, 1, 1, 7)]
    folder = write_tables(spark, llm_models=models("A"), prompts=prompts, ai_responses=responses, evaluations=evals)
    db = load_tables(spark, folder)
    dup = C.duplicate_prompt_ids(db.prompts)
    assert sorted(r.prompt_id for r in dup.collect()) == [5, 9]
    assert sorted(r.prompt_id for r in C.dedup_prompts(db.prompts, dup).collect()) == [2, 7]
    assert sorted(r.response_id for r in C.cascade_responses(db.ai_responses, dup).collect()) == [12, 17, 99]
    kept = C.cascade_evaluations(db.evaluations, db.ai_responses, dup)
    assert sorted(r.evaluation_id for r in kept.collect()) == [102, 107, 200, 201]
    assert kept.columns == db.evaluations.columns


def test_word_count_rules(spark):
    texts = ["", " a  b ", "\ta b\n", "a b", None]
    rows = [response(i + 1, 1, 1, t, None) for i, t in enumerate(texts)]
    folder = write_tables(spark, ai_responses=rows)
    got = {r.response_id: r.word_count for r in C.impute_word_counts(load_table(spark, folder, "ai_responses")).collect()}
    assert got == {1: 1, 2: 2, 3: 4, 4: 1, 5: None}


def test_categories_and_trim_touch_spaces_only(spark):
    cats = [" b", "B", "a", "coding\t", " Coding ", None]
    folder = write_tables(spark, prompts=[(i, "t", c, None, T0) for i, c in enumerate(cats)])
    got = {r.prompt_id: r.category for r in C.normalize_categories(load_table(spark, folder, "prompts")).collect()}
    assert got == {0: "b", 1: "b", 2: "a", 3: "coding\t", 4: " coding", 5: None}
    assert sorted(r.category for r in table_jobs.distinct_categories(spark, folder).collect() if r.category) == [" b", "B", "a", "coding\t", " Coding "]


def test_models_sharing_a_name_form_one_row(spark):
    evals = [score(1, 1, 1, 1, 8), score(2, 2, 1, 1, 6)]
    folder = write_tables(
        spark,
        llm_models=[(1, "Twin", None, "1", None), (2, "Twin", None, "2", None), (3, "Idle", None, None, None)],
        prompts=[prompt(1)],
        ai_responses=[response(1, 1, 1), response(2, 1, 2)],
        evaluations=evals,
    )
    assert [(r.model_name, r.avg_score) for r in jobs.model_leaderboard(spark, folder).collect()] == [("Twin", 7.0)]
    assert dict((r.model_name, r.num_responses) for r in table_jobs.responses_per_model(spark, folder).collect()) == {"Twin": 2, "Idle": 0}


def test_dedup_evaluations_keeps_first_inserted(spark):
    evals = [score(1, 1, 1, 1, None), score(1, 1, 1, 1, None), score(5, 1, 1, 1, 9), score(3, 1, 2, 1, 4)]
    folder = write_tables(spark, evaluations=evals)
    got = sorted((r.evaluation_id, r.score) for r in C.dedup_evaluations(load_table(spark, folder, "evaluations")).collect())
    assert got == [(1, None), (3, 4)]


def test_report_tiers(spark):
    db_folder = write_tables(
        spark,
        llm_models=models("A"),
        prompts=[prompt(1)],
        ai_responses=[response(i, 1, 1) for i in range(1, 5)],
        evaluations=[score(1, 1, 1, 1, 9), score(2, 2, 1, 1, 7), score(3, 3, 1, 1, 5), score(4, 4, 1, 1, 4.9)],
    )
    counts = {r.quality_tier: r.num_responses for r in jobs.quality_tier_counts(spark, db_folder).collect()}
    assert counts == {t: 1 for t in R.QUALITY_TIERS}


def test_appended_rows_get_defaults_and_fresh_ids(spark):
    from scorelens.sources.writes import append_prompts, new_rows

    folder = write_tables(spark, prompts=[prompt(7), prompt(3)], evaluations=[score(40, 1, 1, 1, 5)])
    now = datetime.datetime(2026, 1, 2, 3, 4, 5)
    added = append_prompts(spark, load_table(spark, folder, "prompts"), [("a", "x", None), ("a", "x", None)], now).collect()
    assert [r.prompt_id for r in added] == [8, 9] and all(r.created_at == now for r in added)
    assert append_prompts(spark, load_table(spark, folder, "prompts"), [], now).count() == 0
    e = new_rows(spark, load_table(spark, folder, "evaluations"), "evaluations", [{"response_id": 1, "evaluator_id": 2, "criteria_id": 3}], now).first()
    assert e.evaluation_id == 41 and e.score is None and e.evaluated_at == now


def test_counts_add_up_on_odd_rows(spark):
    from tests.conftest import data_dir

    folder = data_dir("odd")
    db = load_tables(spark, folder)
    joined = (
        db.evaluations.join(db.ai_responses, "response_id").join(db.llm_models, "model_id").join(db.prompts, "prompt_id")
    )
    summary = jobs.model_performance_summary(spark, folder).agg({"num_evaluations": "sum"}).first()[0]
    assert summary == joined.join(db.evaluation_criteria, "criteria_id").count()
    per_model = db.evaluations.join(db.ai_responses, "response_id").join(db.llm_models, "model_id").count()
    assert jobs.score_distribution(spark, folder).agg({"num_scores": "sum"}).first()[0] == per_model
    assert table_jobs.prompt_distribution(spark, folder).agg({"num_prompts": "sum"}).first()[0] == db.prompts.count()
    assert jobs.model_leaderboard(spark, folder).agg({"num_evaluations": "sum"}).first()[0] == per_model
