"""Hand-computed answers on a tiny data set made up for these tests.

Model Fir answered prompts 11, 12 and 13, model Oak answered 11 and 13, and model Elm only 12. Rater 21 scored everything on
criterion 31, rater 22 some of it on both criteria.

    response  model  category   criterion 31    criterion 32   mean
    101       Fir    coding     6.0 and 8.0     -              7.0
    102       Fir    reasoning  5.0             4.0            4.5
    103       Fir    coding     9.5             -              9.5
    104       Oak    coding     3.0 and 4.0     -              3.5
    105       Oak    coding     7.5             7.5            7.5
    106       Elm    reasoning  8.0             null           8.0
"""

from __future__ import annotations

import pytest

from scorelens.plans import reports, tables
from tests.builders import prompt, response, score, write_tables


@pytest.fixture(scope="module")
def seed(spark):
    return write_tables(
        spark,
        llm_models=[(1, "Fir", None, None, None), (2, "Oak", None, None, None), (3, "Elm", None, None, None)],
        prompts=[prompt(11, "a", "coding"), prompt(12, "b", "reasoning"), prompt(13, "c", "coding", "hard")],
        ai_responses=[
            response(101, 11, 1), response(102, 12, 1), response(103, 13, 1),
            response(104, 11, 2), response(105, 13, 2), response(106, 12, 3),
        ],
        evaluators=[(21, "Rater A", "human", None), (22, "Rater B", "expert", None)],
        evaluation_criteria=[(31, "clarity", None), (32, "safety", None)],
        evaluations=[
            score(1, 101, 21, 31, 6.0), score(2, 101, 22, 31, 8.0), score(3, 102, 21, 31, 5.0), score(4, 102, 22, 32, 4.0),
            score(5, 103, 21, 31, 9.5), score(6, 104, 21, 31, 3.0), score(7, 104, 22, 31, 4.0),
            score(8, 105, 21, 31, 7.5), score(9, 105, 22, 32, 7.5), score(10, 106, 21, 31, 8.0), score(11, 106, 22, 32, None),
        ],
    )


def test_leaderboard(spark, seed):
    got = {r.model_name: (r.avg_score, r.num_evaluations) for r in reports.model_leaderboard(spark, seed).collect()}
    # Fir 32.5 / 5, Oak 22 / 4, Elm 8 / 1 (the null score still counts as an evaluation).
    assert got == {"Fir": (6.5, 5), "Oak": (5.5, 4), "Elm": (8.0, 2)}


def test_criteria(spark, seed):
    got = {(r.model_name, r.criteria_name): r.avg_score for r in reports.model_criterion_scores(spark, seed).collect()}
    assert got[("Fir", "clarity")] == 7.13 and got[("Fir", "safety")] == 4.0  # 28.5 / 4 = 7.125
    assert got[("Oak", "clarity")] == 4.83 and got[("Oak", "safety")] == 7.5  # 14.5 / 3
    assert got[("Elm", "clarity")] == 8.0


def test_ranks_within_category(spark, seed):
    got = {(r.category, r.model_name): r.rank_in_category for r in reports.rank_models_in_category(spark, seed).collect()}
    assert got == {("coding", "Fir"): 1, ("coding", "Oak"): 2, ("reasoning", "Elm"): 1, ("reasoning", "Fir"): 2}


def test_above_average(spark, seed):
    # The overall mean is 62.5 / 10 = 6.25.
    assert {r.response_id for r in reports.above_average_responses(spark, seed).collect()} == {101, 103, 105, 106}


def test_details_show_the_lowest_ids_with_their_texts(spark, seed):
    got = [tuple(r) for r in reports.response_details(spark, seed).collect()]
    assert got == [
        ("Fir", "coding", "r"), ("Fir", "reasoning", "r"), ("Fir", "coding", "r"),
        ("Oak", "coding", "r"), ("Oak", "coding", "r"), ("Elm", "reasoning", "r"),
    ]


def test_preview_and_assigned_ids(spark, seed):
    assert len(tables.preview_table(spark, seed).collect()) > 0
    assert tables.check_unique(spark, seed).count() == 0
