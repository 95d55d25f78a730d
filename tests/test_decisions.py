"""Jobs that help to choose models, on small made-up tables with answers worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from scorelens.operators import decisions as D
from scorelens.sources.tables import load_tables
from tests.builders import models, score
from tests.conftest import data_dir


def test_more_redraw_groups_give_the_same_certainty(spark, monkeypatch):
    db = load_tables(spark, data_dir("sf0.01"))
    few = {r.model_name: r for r in D.leaderboard_rank_certainty(db, resamples=300).collect()}
    monkeypatch.setattr(D, "REDRAW_ROWS", 5)
    many = {r.model_name: r for r in D.leaderboard_rank_certainty(db, resamples=300).collect()}
    assert set(few) == set(many)
    for name, row in few.items():
        assert many[name].mean_score == row.mean_score and many[name].num_prompts == row.num_prompts
        assert abs(many[name].share_first - row.share_first) < 0.15 and abs(many[name].mean_rank - row.mean_rank) < 0.5
