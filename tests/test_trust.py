"""Reliability, judge preferences, influence, difficulty gaps and the cleaning log on small tables."""

from __future__ import annotations

import datetime
import itertools
import os
from fractions import Fraction

import numpy as np
import pytest

from scorelens.plans import clean, reports, trust
from tests.builders import models, prompt, response, score, write_tables

CRITERIA = [(1, "accuracy", None), (2, "clarity", None)]
EVALUATORS = [(1, "a judge", "llm_judge", None), (2, "b", "human", None), (3, "c", "expert", None), (4, "d", "contractor", None)]


def _scores(*rows):
    return [score(k + 1, *row) for k, row in enumerate(rows)]


def test_reliability_of_full_and_missing_agreement(spark):
    agreed = _scores((1, 1, 1, 4), (1, 2, 1, 4), (2, 1, 1, 9), (2, 2, 1, 9), (3, 1, 1, 7), (1, 1, 2, 5), (1, 2, 2, 5))
    folder = write_tables(spark, evaluation_criteria=CRITERIA, evaluations=agreed)
    got = {r.criteria_name: r for r in trust.criterion_reliability(spark, folder).collect()}
    assert (got["accuracy"].num_responses, got["accuracy"].num_ratings, got["accuracy"].alpha) == (2, 4, 1.0)
    assert got["clarity"].alpha is None


@pytest.mark.parametrize("shift", [0, 3])
def test_reliability_by_definition(spark, shift):
    # Ratings 1, 2, 4 and 3, 3: within 14/2 and 0, and all ordered pairs differ by 52/20 on average.
    rows = _scores(*[(r, e, 1, x + shift) for r, e, x in [(1, 1, 1), (1, 2, 2), (1, 3, 4), (2, 1, 3), (2, 2, 3)]])
    folder = write_tables(spark, evaluation_criteria=CRITERIA, evaluations=rows)
    (row,) = trust.criterion_reliability(spark, folder).collect()
    x = [1, 2, 4, 3, 3]
    within = sum((a - b) ** 2 for a, b in itertools.permutations(x[:3], 2)) / 2 / 5
    chance = sum((a - b) ** 2 for a, b in itertools.permutations(x, 2)) / 20
    assert row.alpha == pytest.approx(1 - within / chance)


def test_judge_preferences_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    sizes = {1: 60, 2: 3, 3: 1, 4: 2}
    answers = [(p, 100 * p + k) for p, size in sizes.items() for k in range(size)]
    judge = {r: int(rng.integers(1, 8)) for _, r in answers}
    people = {r: [int(x) for x in rng.integers(1, 6, size=1 + r % 2)] for _, r in answers}
    rows = [(r, 1, 1, judge[r]) for _, r in answers]
    rows += [(r, 2 + k, 1, x) for _, r in answers for k, x in enumerate(people[r])]
    rows += [(100, 4, 1, 10), (100, 1, 2, 5), (101, 1, 2, 6)]
    folder = write_tables(
        spark, evaluators=EVALUATORS, evaluations=_scores(*rows), ai_responses=[response(r, p, 1) for p, r in answers]
    )
    pairs = agree = ties = 0
    for (p, a), (q, b) in itertools.permutations(answers, 2):
        if p == q and Fraction(sum(people[a]), len(people[a])) > Fraction(sum(people[b]), len(people[b])):
            pairs, agree, ties = pairs + 1, agree + (judge[a] > judge[b]), ties + (judge[a] == judge[b])
    (row,) = trust.judge_preference_agreement(spark, folder).collect()
    assert tuple(row) == (1, 1, pairs, agree, ties, pytest.approx((agree + ties / 2) / pairs))


def test_influence_of_a_deciding_and_a_sole_evaluator(spark):
    rows = _scores((1, 1, 1, 9), (1, 2, 1, 5), (2, 2, 1, 6), (3, 3, 1, 2))
    folder = write_tables(
        spark, llm_models=models("one", "two", "three"), evaluations=rows, ai_responses=[response(k, 1, k) for k in (1, 2, 3)]
    )
    got = {r.evaluator_id: tuple(r)[1:] for r in trust.evaluator_influence(spark, folder).collect()}
    # Means are 7, 6 and 2. Without evaluator 2, "two" drops out and "three" moves up.
    assert got == {1: (1, 2.0, 2, True), 2: (2, 2.0, 2, False), 3: (1, 0.0, 1, False)}


def test_influence_when_nobody_else_scored(spark):
    folder = write_tables(spark, llm_models=models("one"), evaluations=_scores((1, 1, 1, 9)), ai_responses=[response(1, 1, 1)])
    assert [tuple(r) for r in trust.evaluator_influence(spark, folder).collect()] == [(1, 1, None, 1, True)]


def test_difficulty_gap_skips_months_without_one(spark):
    months = [datetime.datetime(2025, m, 28) for m in (1, 2, 3)]
    answers = [(1, "easy", 0), (2, "hard", 0), (3, "easy", 1), (4, "easy", 2), (5, "hard", 2), (6, "Hard", 2)]
    folder = write_tables(
        spark,
        llm_models=models("one"),
        prompts=[prompt(k, difficulty=level) for k, level, _ in answers],
        ai_responses=[response(k, k, 1, at=months[m]) for k, _, m in answers],
        evaluations=_scores((1, 1, 1, 8), (2, 1, 1, 5), (3, 1, 1, 7), (4, 1, 1, 8), (5, 1, 1, 7), (6, 1, 1, 1)),
    )
    got = sorted(tuple(r)[1:] for r in reports.difficulty_gap_over_time(spark, folder).collect())
    assert got == [
        (datetime.date(2025, 1, 1), 2, 8.0, None, 5.0, -3.0, None),
        (datetime.date(2025, 2, 1), 1, 7.0, None, None, None, None),
        (datetime.date(2025, 3, 1), 2, 8.0, None, 7.0, -1.0, 2.0),
    ]


def test_change_log_lists_removals_and_changes_once(spark):
    copies = [score(7, 2, 1, 1, 5), score(7, 2, 1, 1, 5), score(8, 1, 1, 1, 5)]
    folder = write_tables(
        spark,
        prompts=[prompt(1, "same", " Coding"), prompt(2, "same", "Coding"), prompt(3, "other")],
        ai_responses=[response(1, 1, 1, " two words ", None), response(2, 2, 1, " x "), response(3, 3, 1, None, None)],
        evaluations=copies,
    )
    log = {tuple(r) for r in clean.cleaning_change_log(spark, folder).collect()}
    assert log == {
        ("prompts", 2, "removed", None, None, None, 1),
        ("ai_responses", 2, "removed", None, None, None, 1),
        ("evaluations", 7, "removed", None, None, None, 2),
        ("prompts", 1, "changed", "category", " Coding", "coding", 1),
        ("ai_responses", 1, "changed", "response_text", " two words ", "two words", 1),
        ("ai_responses", 1, "changed", "word_count", None, "2", 1),
    }
    cleaned, _ = clean.run_clean(spark, folder)
    assert os.path.isdir(cleaned) and clean.cleaning_change_log(spark, cleaned).isEmpty()


@pytest.mark.parametrize(
    "job",
    [trust.criterion_reliability, trust.judge_preference_agreement, trust.evaluator_influence, reports.difficulty_gap_over_time, clean.cleaning_change_log],
)
def test_empty_tables_give_no_rows(spark, job):
    assert job(spark, write_tables(spark)).isEmpty()
