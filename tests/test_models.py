"""Fitted models and sketches checked against brute-force computations on small inputs."""

from __future__ import annotations

import itertools
import math
import tempfile

import numpy as np
import pandas as pd
import pytest

from scorelens.operators import comparisons as K
from scorelens.operators import effects as E
from scorelens.operators.solvers import linked_groups
from scorelens.plans import raters, reports
from scorelens.sources.tables import load_tables
from tests.builders import score, write_tables
from tests.conftest import data_dir


def _brute_biases(rows):
    """Least squares with one column per item and per evaluator, then zero-mean biases per
    connected group of evaluators."""
    items = sorted({(r, c) for r, _, c, _ in rows})
    evs = sorted({e for _, e, _, _ in rows})
    x = np.zeros((len(rows), len(items) + len(evs)))
    y = np.zeros(len(rows))
    for k, (r, e, c, s) in enumerate(rows):
        x[k, items.index((r, c))] = 1
        x[k, len(items) + evs.index(e)] = 1
        y[k] = s
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    bias = dict(zip(evs, beta[len(items):]))
    # Connected groups of evaluators through shared items.
    parent = {e: e for e in evs}

    def find(e):
        while parent[e] != e:
            e = parent[e]
        return e

    by_item = {}
    for r, e, c, _ in rows:
        by_item.setdefault((r, c), set()).add(e)
    for group in by_item.values():
        g = sorted(group)
        for e in g[1:]:
            parent[find(e)] = find(g[0])
    groups = {}
    for e in evs:
        groups.setdefault(find(e), []).append(e)
    for members in groups.values():
        m = np.mean([bias[e] for e in members])
        for e in members:
            bias[e] -= m
    return bias


def test_bias_calibration_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    rows, evals, eid = [], [], 1
    # Two groups of evaluators that never share an item, each item scored by 2 or 3 of its group.
    for group in ((1, 2, 3), (4, 5)):
        for item in range(12):
            chosen = rng.choice(group, size=min(len(group), 2 + item % 2), replace=False)
            for e in chosen:
                for _ in range(1 + (item + int(e)) % 2):
                    s = float(np.round(rng.uniform(1, 10), 1))
                    rid = 100 * group[0] + item
                    rows.append((rid, int(e), 1, s))
                    evals.append(score(eid, rid, int(e), 1, s))
                    eid += 1
    # An item with a single evaluator is ignored.
    evals.append(score(eid, 999, 1, 1, 10))
    folder = write_tables(spark, evaluations=evals)
    got = {r.evaluator_id: r.bias for r in raters.evaluator_bias_calibration(spark, folder).collect()}
    want = _brute_biases(rows)
    assert set(got) == set(want)
    for e in want:
        assert abs(got[e] - want[e]) < 1e-6


def test_linked_groups_follow_long_chains(spark):
    chain = [(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 55), (70, 70)]
    links = chain + [(b, a) for a, b in chain] + [(k, k) for pair in chain for k in pair]
    got = dict(map(tuple, linked_groups(spark.createDataFrame(links, "i int, j int")).collect()))
    assert got == {**{k: 1 for k in range(1, 41)}, 50: 50, 55: 50, 60: 50, 70: 70}


def test_evaluators_who_agree_have_no_bias(spark):
    evals = [score(k, k // 3, 1 + k % 3, 1, 7.3) for k in range(30)]
    got = raters.evaluator_bias_calibration(spark, write_tables(spark, evaluations=evals)).collect()
    assert sorted(tuple(r) for r in got) == [(1, 10, 0.0), (2, 10, 0.0), (3, 10, 0.0)]
    assert raters.evaluator_bias_calibration(spark, write_tables(spark)).isEmpty()


def _brute_bradley_terry(wins: np.ndarray) -> np.ndarray:
    """Newton's method on the log-likelihood with the first log strength fixed, then centred."""
    k = len(wins)
    theta = np.zeros(k)
    for _ in range(200):
        p = np.exp(theta)
        g = np.zeros(k)
        h = np.zeros((k, k))
        for i, j in itertools.permutations(range(k), 2):
            n = wins[i, j] + wins[j, i]
            if n == 0:
                continue
            q = p[i] / (p[i] + p[j])
            g[i] += wins[i, j] - n * q
            h[i, i] -= n * q * (1 - q)
            h[i, j] += n * q * (1 - q)
        step = np.linalg.solve(h[1:, 1:], g[1:])
        theta[1:] -= step
    return theta - theta.mean()


def test_bradley_terry_matches_newton():
    pairs = pd.DataFrame(
        [("a", "b", 10, 6, 3, 1), ("a", "c", 8, 3, 4, 1), ("b", "c", 9, 5, 4, 0), ("c", "d", 4, 4, 0, 0)],
        columns=["model_a", "model_b", "num_prompts", "wins_a", "wins_b", "ties"],
    )
    out = K.fit_bradley_terry(pairs).set_index("model_name")
    # d never wins, so it has no finite strength and the rest are fitted without it.
    assert out.loc["d", "log_strength"] is None or math.isnan(out.loc["d", "log_strength"])
    wins = np.array([[0, 6.5, 3.5], [3.5, 0, 5], [4.5, 4, 0]])
    want = _brute_bradley_terry(wins)
    for name, w in zip("abc", want):
        assert abs(out.loc[name, "log_strength"] - w) < 1e-6
    assert out.loc["c", "wins"] == 4.5 + 4 + 4


def test_head_to_head_and_strength_run_on_sample(spark):
    folder = data_dir("sf0.01")
    h2h = raters.head_to_head_win_rates(spark, folder).collect()
    assert all(r.wins_a + r.wins_b + r.ties == r.num_prompts for r in h2h)
    bt = raters.bradley_terry_model_strength(spark, folder).collect()
    fitted = [r.log_strength for r in bt if r.log_strength is not None]
    assert abs(sum(fitted)) < 1e-6


def _shingles(text: str) -> frozenset:
    words = text.lower().split()
    if len(words) < 3:
        return frozenset([" ".join(words)])
    return frozenset(" ".join(words[i:i + 3]) for i in range(len(words) - 2))


def test_score_effects_beat_the_global_mean_on_held_out_rows(spark):
    db = load_tables(spark, data_dir("sf0.01"))
    rows = E.score_rows(db.evaluations, db.ai_responses, db.prompts)
    train = rows.where("abs(hash(response_id)) % 5 <> 0")
    test = rows.where("abs(hash(response_id)) % 5 = 0")
    effects = E.fit_score_effects(train)
    pred = E.predict(test, effects).toPandas()
    base = train.agg({"y": "avg"}).first()[0]
    rmse_model = float(np.sqrt(np.mean((pred["y"] - pred["y_hat"]) ** 2)))
    rmse_base = float(np.sqrt(np.mean((pred["y"] - base) ** 2)))
    assert rmse_model < 0.95 * rmse_base


def test_leniency_and_agreement_on_made_up_items(spark):
    evals = [score(1, 1, 1, 1, 8), score(2, 1, 2, 1, 6), score(3, 1, 3, 1, 7), score(4, 2, 1, 1, 9), score(5, 2, 2, 1, 7)]
    folder = write_tables(spark, evaluations=evals)
    len_ = {r.evaluator_id: (r.num_items, r.leniency) for r in raters.evaluator_leniency(spark, folder).collect()}
    assert len_[1][0] == 2 and abs(len_[1][1] - ((8 - 6.5) + (9 - 7)) / 2) < 1e-12
    agree = {(r.evaluator_a, r.evaluator_b): (r.num_shared, r.mean_abs_diff) for r in raters.pairwise_evaluator_agreement(spark, folder).collect()}
    assert agree[(1, 2)] == (2, 2.0) and agree[(2, 3)] == (1, 1.0)


def test_review_delay_profile_against_pandas(spark):
    folder = data_dir("sf0.01")
    db = load_tables(spark, folder)
    got = {r.evaluator_type: r for r in reports.review_delay_profile(spark, folder).collect()}
    j = (
        db.evaluations.select("response_id", "evaluator_id", "evaluated_at")
        .join(db.ai_responses.select("response_id", "generated_at"), "response_id")
        .join(db.evaluators.select("evaluator_id", "evaluator_type"), "evaluator_id", "left")
        .toPandas()
    )
    j["hours"] = (j["evaluated_at"] - j["generated_at"]).dt.total_seconds() / 3600
    for kind, grp in j.groupby(j["evaluator_type"].fillna("<null>")):
        r = got[None if kind == "<null>" else kind]
        assert r.num_scores == len(grp)
        assert r.num_late_reviews == int((grp["hours"] > 720).sum())
        assert r.num_before_generation == int((grp["hours"] < 0).sum())
        values = np.sort(grp["hours"].to_numpy())
        rank = np.searchsorted(values, r.median_hours, "right")
        assert abs(rank - 0.5 * len(values)) <= 0.01 * len(values) + 1



def test_score_effects_match_least_squares(spark):
    rng = np.random.default_rng(5)
    data = []
    for k in range(400):
        m, c, d_, q, e = k % 3, (k // 3) % 2, (k // 7) % 2, (k // 11) % 2, (k // 5) % 4
        y = 5 + 0.8 * m - 0.5 * c + 0.3 * d_ + 0.2 * q - 0.4 * (e == 2) + rng.normal(0, 0.3)
        data.append((k, float(y), str(m), f"cat{c}", ("easy", "hard")[d_], str(q), str(e)))
    rows = spark.createDataFrame(
        data, "response_id long, y double, model string, category string, difficulty string, criterion string, evaluator string"
    )
    got = {(r.factor, r.level): (r.effect, r.num_scores) for r in E.fit_score_effects(rows).collect()}
    levels = sorted({(f, row[2 + k]) for row in data for k, f in enumerate(E.FACTORS)})
    x = np.array([[1.0] + [float(row[2 + E.FACTORS.index(f)] == level) for f, level in levels] for row in data])
    beta = np.linalg.lstsq(x, np.array([row[1] for row in data]), rcond=None)[0]
    want, counts = dict(zip(levels, beta[1:])), dict(zip(levels, x[:, 1:].sum(axis=0)))
    intercept = beta[0]
    for f in E.FACTORS:
        mine = [k for k in levels if k[0] == f]
        mean = sum(want[k] * counts[k] for k in mine) / len(data)
        intercept += mean
        want.update({k: want[k] - mean for k in mine})
    assert got.pop(("intercept", "")) == (pytest.approx(intercept, abs=1e-6), len(data))
    assert got == {k: (pytest.approx(want[k], abs=1e-6), counts[k]) for k in levels}
