"""Live review jobs: late and repeated rows, restarts, and shifts that are known beforehand."""

from __future__ import annotations

import datetime
import random

from scorelens.schema import SCHEMAS
from scorelens.streaming.reviews import run_review_deadlines
from scorelens.streaming.shifts import run_rater_shift_alarms
from tests.builders import T0, response, score

HOUR = datetime.timedelta(hours=1)


def _deliver(spark, path, table, rows):
    """One more file of the made-up ``rows``."""
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(str(path))


def test_late_scores_correct_the_status(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("scorelens.streaming.reviews.MERGE_EVERY", 2)
    made, scored = tmp_path / "ai_responses", tmp_path / "evaluations"

    def status():
        # One file at a time, so that either stream runs ahead of the other.
        rows = run_review_deadlines(spark, str(made), str(scored), str(tmp_path / "state"), max_files=1).collect()
        assert len({r.response_id for r in rows}) == len(rows)
        return {r.response_id: (r.status, r.first_evaluated_at and (r.first_evaluated_at - T0) / HOUR) for r in rows}

    _deliver(spark, made, "ai_responses", [response(i, 1, 1) for i in (1, 2, 3)])
    _deliver(spark, scored, "evaluations", [score(1, 1, 1, 1, 5, T0 + 72 * HOUR), score(2, 4, 1, 1, None, T0 - HOUR)])
    assert status() == {1: ("reviewed", 72), 2: ("open", None), 3: ("open", None)}
    _deliver(spark, scored, "evaluations", [score(3, 3, 1, 1, 5, T0 + 73 * HOUR), score(1, 1, 1, 1, 5, T0 + 72 * HOUR)])
    assert status() == {1: ("reviewed", 72), 2: ("overdue", None), 3: ("overdue", None)}
    _deliver(spark, made, "ai_responses", [response(4, 1, 1), response(5, 1, 1, at=T0 + 10 * HOUR)])
    _deliver(spark, scored, "evaluations", [score(4, 2, 1, 1, 5, T0 + 9 * HOUR), score(5, 1, 2, 1, 5, T0 + 3 * HOUR)])
    final = {1: ("reviewed", 3), 2: ("reviewed", 9), 3: ("overdue", None), 4: ("reviewed", -1), 5: ("open", None)}
    assert status() == final == status()


def test_a_lasting_shift_raises_an_alarm_whatever_the_order(spark, tmp_path):
    draw = random.Random(2)
    rows = []
    for i in range(300):
        at = T0 + i * 12 * HOUR
        for rater in range(1, 11):
            # Rater 3 scores two points higher from the 76th day on.
            value = 5 + draw.choice((-0.5, 0, 0.5)) + 2 * (rater == 3 and i >= 150)
            rows.append(score(100 * i + rater, i, rater, 1, value, at))
    found = []
    for order in ("early first", "mixed"):
        folder, own = tmp_path / order, list(rows)
        if order == "mixed":
            draw.shuffle(own)
        for k in range(3):
            # A tenth of the rows comes twice.
            _deliver(spark, folder, "evaluations", own[k::3] + own[::10] if order == "mixed" else own[k * 1000 : k * 1000 + 1000])
            result = run_rater_shift_alarms(spark, str(folder), str(tmp_path / f"{order} state"), limit=8.0)
        found.append(sorted(map(tuple, result.collect())))
    assert [[r[0], r[1], r[4]] for r in found[0]] == [[r[0], r[1], r[4]] for r in found[1]]
    assert all(abs(a[3] - b[3]) < 1e-9 for a, b in zip(*found))
    alarms = [r for r in found[0] if r[4]]
    assert [(r[0], r[1]) for r in alarms] == [(3, (T0 + 150 * 12 * HOUR).date())] and 1.8 < alarms[0][2] < 2.2
