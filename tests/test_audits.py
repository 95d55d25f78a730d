"""Audits, loading and ingest rules on hand-built rows with planted faults (all made up for the test)."""

from __future__ import annotations

import datetime
import tempfile

from scorelens.operators import validation as V
from scorelens.plans import ingest, load
from scorelens.sources.tables import load_table, load_tables
from scorelens.sources.writes import insert_if_absent
from tests.builders import T0, d, prompt, response, score, write_tables


def _faulty(spark):
    return write_tables(
        spark,
        llm_models=[(1, "A", None, "v" * 51, None), (1, "A", None, None, None), (2, None, None, None, None)],
        prompts=[prompt(1), prompt(2, difficulty="extreme"), prompt(3, category=None), (None, "t", "c", None, T0)],
        ai_responses=[response(1, 1, 1), response(2, 99, 1), response(3, 1, 7), (4, 1, 1, None, 1, 1, T0)],
        evaluators=[(1, "E", "human", None), (2, "F", "Human", None), (3, " " * 101, None, None)],
        evaluation_criteria=[(1, "accuracy", None), (2, "accuracy", None)],
        evaluations=[
            score(1, 1, 1, 1, 7), score(1, 1, 1, 1, 7), score(2, 1, 1, 1, 8), score(3, 1, 1, 2, 10.5),
            score(4, 404, 1, 1, 5), score(5, 1, 999, 1, 5), score(6, 1, 1, 9, None),
        ],
    )


def _findings(df):
    return {(r.table_name, r.rule, r.row_id) for r in df.collect()}


def test_each_audit_finds_its_faults(spark):
    db = load_tables(spark, _faulty(spark))
    assert _findings(V.check_not_null(db)) == {
        ("llm_models", "not_null:model_name", 2),
        ("prompts", "not_null:category", 3),
        ("prompts", "not_null:prompt_id", None),
        ("ai_responses", "not_null:response_text", 4),
    }
    assert _findings(V.check_unique(db)) == {
        ("llm_models", "unique:model_id", 1),
        ("evaluation_criteria", "unique:criteria_name", 1),
        ("evaluation_criteria", "unique:criteria_name", 2),
        ("evaluations", "unique:evaluation_id", 1),
        ("evaluations", "unique:response_id,evaluator_id,criteria_id", 1),
        ("evaluations", "unique:response_id,evaluator_id,criteria_id", 2),
    }
    assert _findings(V.check_domains(db)) == {
        ("llm_models", "length:version", 1),
        ("prompts", "domain:difficulty_level", 2),
        ("evaluators", "domain:evaluator_type", 2),
        ("evaluators", "length:evaluator_name", 3),
        ("evaluations", "domain:score", 3),
    }
    assert _findings(V.check_foreign_keys(db)) == {
        ("ai_responses", "fk:prompt_id", 2),
        ("ai_responses", "fk:model_id", 3),
        ("evaluations", "fk:response_id", 4),
        ("evaluations", "fk:evaluator_id", 5),
        ("evaluations", "fk:criteria_id", 6),
    }
    everything = _findings(V.validate_all(db))
    assert everything == _findings(V.check_not_null(db)) | _findings(V.check_unique(db)) | _findings(
        V.check_domains(db)
    ) | _findings(V.check_foreign_keys(db))


def test_load_rejects_parents_first(spark):
    out = tempfile.mkdtemp(prefix="scorelens-load-")
    counts = {r.table_name: (r.rows_read, r.rows_accepted) for r in load.run_load(spark, _faulty(spark), out).collect()}
    assert counts["llm_models"] == (3, 1)
    assert counts["evaluation_criteria"] == (2, 1)
    # Response 3 points to model 7; response 2 to a missing prompt; response 4 has no text.
    assert counts["ai_responses"] == (4, 1)
    accepted = {r.evaluation_id for r in load_table(spark, f"{out}/accepted", "evaluations").collect()}
    assert accepted == {1}
    rules = {(r.table_name, r.row_id): r.rule for r in spark.read.parquet(f"{out}/quarantine.parquet").collect()}
    assert rules[("evaluations", 2)] == "unique:response_id,evaluator_id,criteria_id"
    assert rules[("evaluations", 3)] == "domain:score"
    assert rules[("llm_models", 1)] in {"length:version", "unique:model_id"}


def test_insert_if_absent_keeps_existing_and_collapses_repeats(spark):
    at = datetime.datetime(2026, 2, 1)
    batch = [
        (10, 1, 1, 1, 1, d(3), None, at, at),
        (11, 1, 2, 1, 1, d(4), None, at, at),
        (12, 1, 2, 1, 1, d(5), None, at, at),
        (12, 1, 2, 1, 1, d(5), None, at, at),
    ]
    folder = write_tables(spark, evaluations=[score(1, 1, 1, 1, 9)], score_batches=batch)
    e = load_table(spark, folder, "evaluations")
    added = insert_if_absent(load_table(spark, folder, "score_batches"), e).collect()
    assert [(r.response_id, r.submission_id, r.score) for r in added] == [(2, 11, d(4))]
    again = insert_if_absent(load_table(spark, folder, "score_batches"), e.unionByName(
        e.sparkSession.createDataFrame([(99, 2, 1, 1, d(4), None, at)], e.schema)))
    assert again.count() == 0


def test_ingest_rejects_with_reasons(spark):
    at = datetime.datetime(2026, 3, 1)
    batch = [
        (1, 1, 1, 1, 1, d(11), None, at, at),
        (2, 1, 404, 1, 1, d(5), None, at, at),
        (3, 1, 1, 999, 1, d(5), None, at, at),
        (4, 1, 1, 1, 9, d(5), None, at, at),
        (5, 1, 1, 1, 1, d(5), None, at, at),
        (6, 2, 1, 2, 1, None, None, at, at),
        (7, 2, 1, 2, 1, d(6), None, at, at),
        (7, 2, 1, 2, 1, d(6), None, at, at),
    ]
    folder = write_tables(
        spark,
        ai_responses=[response(1, 1, 1)],
        evaluators=[(1, "E", "human", None), (2, "F", "expert", None)],
        evaluation_criteria=[(1, "accuracy", None)],
        evaluations=[score(50, 1, 1, 1, 7)],
        score_batches=batch,
    )
    state = tempfile.mkdtemp(prefix="scorelens-ingest-")
    added = ingest.run_ingest(spark, folder, state).collect()
    assert [r.submission_id for r in added] == [6] and added[0].evaluation_id > 50
    reasons = {r.submission_id: r.reason for r in spark.read.parquet(f"{state}/quarantine").collect()}
    assert reasons == {1: "score_range", 2: "unknown_response", 3: "unknown_evaluator", 4: "unknown_criterion",
                       5: "existing_key", 7: "repeated_key"}
