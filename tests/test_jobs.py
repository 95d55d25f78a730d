"""Jobs that write tables: restarts, reruns and idempotence."""

from __future__ import annotations

import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelens.operators import reports as R
from scorelens.operators.validation import validate_all
from scorelens.plans import clean, generate, ingest, load, refresh, reports
from scorelens.sources.storage import path_exists
from scorelens.sources.tables import load_table, load_tables, table_path
from scorelens.streaming import jobs as S
from tests.builders import T0, d, models, prompt, response, score, write_tables
from tests.conftest import data_dir
from tests.helpers import rows, same_rows


def _split_stream_source(spark, folder, parts=3):
    """Evaluations split into ``parts`` files by id, with copies of early rows delivered late."""
    src = tempfile.mkdtemp(prefix="scorelens-stream-")
    e = load_table(spark, folder, "evaluations")
    top = e.agg(F.max("evaluation_id")).first()[0]
    bounds = np.linspace(0, top, parts + 1)
    paths = []
    for k in range(parts):
        part = e.where((F.col("evaluation_id") > float(bounds[k])) & (F.col("evaluation_id") <= float(bounds[k + 1])))
        if k > 0:
            part = part.unionByName(e.where(F.col("evaluation_id") % 7 == 0).where(F.col("evaluation_id") <= float(bounds[1])))
        path = f"{src}/part-{k}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _deliver(spark, paths, upto, inbox):
    for k in range(upto):
        spark.read.parquet(paths[k]).coalesce(1).write.mode("overwrite").parquet(f"{inbox}/batch={k}")


def test_streams_survive_restart_and_late_copies(spark):
    folder = data_dir("sf0.01")
    paths = _split_stream_source(spark, folder)
    inbox = tempfile.mkdtemp(prefix="scorelens-inbox-")
    state = {n: tempfile.mkdtemp(prefix=f"scorelens-{n}-") for n in ("lb", "run", "vol", "dd", "q")}

    def run_all():
        return {
            "lb": S.run_model_leaderboard(spark, inbox, folder, state["lb"], max_files=1),
            "run": S.run_running_model_score(spark, inbox, folder, state["run"], max_files=1),
            "vol": S.run_daily_evaluation_volume(spark, inbox, folder, state["vol"], max_files=1),
            "dd": S.run_dedup_evaluations(spark, inbox, state["dd"], max_files=1),
            "q": S.run_score_quarantine(spark, inbox, folder, state["q"], max_files=1),
        }

    _deliver(spark, paths, 2, inbox)
    run_all()
    _deliver(spark, paths, 3, inbox)
    out = run_all()
    db = load_tables(spark, folder)
    unique = db.evaluations.dropDuplicates(["evaluation_id"])
    batch_db = db.replace(evaluations=unique)
    assert same_rows(rows(out["lb"].collect()), rows(R.model_leaderboard(batch_db).collect()))
    assert same_rows(rows(out["run"].collect()), rows(R.running_model_score(batch_db).collect()))
    assert out["dd"].count() == unique.count() == out["dd"].select("evaluation_id").distinct().count()
    vol = {(r.evaluation_date, r.evaluator_type): r.num_scores for r in out["vol"].collect()}
    assert sum(vol.values()) == unique.count()
    q = out["q"].collect()
    assert len(q) == len({r.evaluation_id for r in q})
    assert {r.reason for r in q} <= {"score_range", "unknown_response", "unknown_evaluator", "unknown_criterion"}


def test_ingest_batches_one_by_one_equals_one_run(spark):
    folder = data_dir("sf0.01")
    one = ingest.run_ingest(spark, folder, tempfile.mkdtemp(prefix="scorelens-ingest-"))
    staged = tempfile.mkdtemp(prefix="scorelens-ingest-")
    # A state that has seen only the first batches, then a rerun over everything.
    batches = load_table(spark, folder, "score_batches")
    first_ids = [r.batch_id for r in batches.select("batch_id").distinct().orderBy("batch_id").limit(2).collect()]
    partial = tempfile.mkdtemp(prefix="scorelens-partial-")
    for name in ("ai_responses", "evaluators", "evaluation_criteria", "evaluations"):
        load_table(spark, folder, name).write.parquet(table_path(partial, name))
    batches.where(F.col("batch_id").isin(first_ids)).write.parquet(table_path(partial, "score_batches"))
    ingest.run_ingest(spark, partial, staged)
    ingest.run_ingest(spark, partial, staged)
    full = ingest.run_ingest(spark, folder, staged)
    again = ingest.run_ingest(spark, folder, staged)
    same = lambda df: rows(df.drop("evaluation_id").collect())
    assert same(full) == same(one) == same(again)
    merged = load_table(spark, staged, "evaluations")
    stored = load_table(spark, folder, "evaluations").count()
    assert merged.count() == stored + len(one.collect())
    added = one.collect()
    assert len({r.evaluation_id for r in added}) == len(added)
    top = load_table(spark, folder, "evaluations").agg(F.max("evaluation_id")).first()[0]
    assert min(r.evaluation_id for r in added) > top
    by_sub = sorted(added, key=lambda r: r.submission_id)
    assert all(a.evaluation_id < b.evaluation_id for a, b in zip(by_sub, by_sub[1:]))


def test_clean_is_idempotent_and_leaves_no_duplicates(spark):
    folder = data_dir("odd")
    cleaned, counts = clean.run_clean(spark, folder, tempfile.mkdtemp(prefix="scorelens-clean-"))
    again, counts2 = clean.run_clean(spark, cleaned, tempfile.mkdtemp(prefix="scorelens-clean-"))
    for c in counts2.collect():
        assert c.rows_before == c.rows_after
    for name in ("prompts", "ai_responses", "evaluations"):
        assert rows(load_table(spark, cleaned, name).collect()) == rows(load_table(spark, again, name).collect())
    p = load_table(spark, cleaned, "prompts")
    assert p.count() == p.select("prompt_text").distinct().count()


def test_load_accepts_only_rows_that_pass_every_audit(spark):
    out = tempfile.mkdtemp(prefix="scorelens-load-")
    counts = {r.table_name: r for r in load.run_load(spark, data_dir("odd"), out).collect()}
    assert all(r.rows_read == r.rows_accepted + r.rows_rejected for r in counts.values())
    accepted = load_tables(spark, f"{out}/accepted")
    assert validate_all(accepted).count() == 0
    q = spark.read.parquet(f"{out}/quarantine.parquet")
    assert q.count() == sum(r.rows_rejected for r in counts.values())


def test_refresh_resumes_without_double_merging(spark):
    folder = data_dir("odd")
    state = tempfile.mkdtemp(prefix="scorelens-refresh-")
    refresh.refresh_summary(spark, folder, state, 3000, max_slices=3)
    refresh.refresh_summary(spark, folder, state, 3000, max_slices=1)
    final = refresh.refresh_summary(spark, folder, state, 3000)
    assert same_rows(rows(final.collect()), rows(reports.model_performance_summary(spark, folder).collect()))


def test_synthetic_scores_keep_the_rate_and_mean(spark):
    folder = data_dir("sf0.001")
    s = generate.synth_evaluations(spark, folder, seed=2).toPandas()
    responses = load_table(spark, folder, "ai_responses").where("response_id > 5").count()
    combos = responses * load_table(spark, folder, "evaluators").count() * load_table(spark, folder, "evaluation_criteria").count()
    assert abs(len(s) - 0.15 * combos) < 5 * np.sqrt(combos * 0.15 * 0.85)
    scores = s["score"].astype(float)
    assert scores.between(4.0, 10.0).all()
    assert abs(scores.mean() - 7.0) < 5 * np.sqrt(3.0 / len(s))
    assert not s.duplicated(["response_id", "evaluator_id", "criteria_id"]).any()


def test_bulk_dataset_sizes(spark):
    out = tempfile.mkdtemp(prefix="scorelens-bulk-")
    got = {r.table_name: r.rows for r in generate.build_dataset(spark, data_dir("sf0.001"), out, n_prompts=300, k_copies=12).collect()}
    models = load_table(spark, data_dir("sf0.001"), "llm_models").count()
    assert got["evaluators"] == 10 and got["prompts"] == 312 and got["ai_responses"] == 312 * models
    combos = 312 * models * 10 * load_table(spark, data_dir("sf0.001"), "evaluation_criteria").count()
    assert abs(got["evaluations"] - 0.15 * combos) < 5 * np.sqrt(combos * 0.15 * 0.85)
    prompts = load_table(spark, out, "prompts").toPandas()
    assert prompts["prompt_text"].duplicated().sum() == 12


def test_bulk_dataset_is_identical_across_partition_counts(spark):
    folder = data_dir("sf0.001")
    outs = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("2", "9"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            out = tempfile.mkdtemp(prefix="scorelens-bulk-")
            generate.build_dataset(spark, folder, out, n_prompts=150, k_copies=6, seed=9).collect()
            outs.append(out)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name in ("evaluators", "prompts", "ai_responses", "evaluations"):
        a = rows(spark.read.parquet(table_path(outs[0], name)).collect())
        b = rows(spark.read.parquet(table_path(outs[1], name)).collect())
        assert a == b, name


def _grown(spark, folder, evaluations, **tables):
    """A copy of ``folder`` with other evaluations."""
    out = tempfile.mkdtemp(prefix="scorelens-grown-")
    for name in ("llm_models", "prompts", "ai_responses", "evaluators", "evaluation_criteria", "score_batches"):
        load_table(spark, folder, name).write.parquet(table_path(out, name))
    evaluations.write.parquet(table_path(out, "evaluations"))
    return out


def _small(spark):
    """Two models, two responses and ten scores, with two submissions that name new raters' keys."""
    at = T0
    scores = [score(i, 1 + i % 2, i, 1, 5 + i % 3) for i in range(1, 13)]
    batches = [(s, b, 1, s, 2, d(7), None, at, at) for s, b in ((1, 1), (2, 2), (3, 2))]
    folder = write_tables(
        spark,
        llm_models=models("Fir", "Oak"),
        prompts=[prompt(1)],
        ai_responses=[response(1, 1, 1), response(2, 1, 2)],
        evaluators=[(i, f"Rater {i}", "human", None) for i in range(1, 13)],
        evaluation_criteria=[(1, "clarity", None), (2, "safety", None)],
        evaluations=scores,
        score_batches=batches,
    )
    return folder, load_table(spark, folder, "evaluations")


def test_refresh_includes_evaluations_that_arrive_between_runs(spark):
    folder, evaluations = _small(spark)
    first = _grown(spark, folder, evaluations.where("evaluation_id <= 10"))
    state = tempfile.mkdtemp(prefix="scorelens-refresh-")
    refresh.refresh_summary(spark, first, state, 4)
    final = refresh.refresh_summary(spark, folder, state, 4)
    assert sum(r.num_evaluations for r in final.collect()) == 12
    assert same_rows(rows(final.collect()), rows(reports.model_performance_summary(spark, folder).collect()))


def test_ingest_writes_one_file_per_batch(spark):
    state = tempfile.mkdtemp(prefix="scorelens-ingest-")
    ingest.run_ingest(spark, data_dir("sf0.01"), state)
    batches = load_table(spark, data_dir("sf0.01"), "score_batches").select("batch_id").distinct().count()
    assert len(spark.read.parquet(f"{state}/added").inputFiles()) <= batches
    merged = spark.read.parquet(f"{state}/evaluations.parquet").inputFiles()
    assert len([f for f in merged if "part=batch-" in f]) <= batches


def test_ingest_partitions_grow_with_rows_not_with_batches(spark, monkeypatch):
    folder, _ = _small(spark)
    many = tempfile.mkdtemp(prefix="scorelens-batches-")
    for name in ("ai_responses", "evaluators", "evaluation_criteria", "evaluations"):
        load_table(spark, folder, name).write.parquet(table_path(many, name))
    # 24 submissions for as many keys, each in a batch of its own.
    sent = [(i + 1, i + 1, 1 + i % 2, 1 + i // 2, 2, d(7), None, T0, T0) for i in range(24)]
    spark.createDataFrame(sent, load_table(spark, folder, "score_batches").schema).write.parquet(table_path(many, "score_batches"))
    for size, parts in ((1_000_000, 1), (10, 3)):
        monkeypatch.setattr(ingest, "PARTITION_ROWS", size)
        state = tempfile.mkdtemp(prefix="scorelens-ingest-")
        assert sorted(r.submission_id for r in ingest.run_ingest(spark, many, state).collect()) == list(range(1, 25))
        homes = spark.read.parquet(f"{state}/added").groupBy("home").count().collect()
        assert [r["count"] for r in homes] == [24 // parts] * parts
        merged = spark.read.parquet(f"{state}/evaluations.parquet")
        assert merged.count() == 36 and merged.select("part").distinct().count() == parts + 1


def test_ingest_gives_new_ids_after_evaluations_have_grown(spark):
    folder, evaluations = _small(spark)
    early = _grown(spark, folder, evaluations.where("evaluation_id <= 10"))
    one_batch = tempfile.mkdtemp(prefix="scorelens-batch-")
    for name in ("ai_responses", "evaluators", "evaluation_criteria", "evaluations"):
        load_table(spark, early, name).write.parquet(table_path(one_batch, name))
    load_table(spark, early, "score_batches").where("batch_id = 1").write.parquet(table_path(one_batch, "score_batches"))
    state = tempfile.mkdtemp(prefix="scorelens-ingest-")
    first = ingest.run_ingest(spark, one_batch, state).collect()
    added = ingest.run_ingest(spark, folder, state).collect()
    merged = load_table(spark, state, "evaluations").collect()
    assert len(first) == 1 and len(added) == 3
    assert len({r.evaluation_id for r in merged}) == len(merged) == 15
    assert len(ingest.run_ingest(spark, folder, state).collect()) == 3
    assert load_table(spark, state, "evaluations").count() == 15


def test_a_later_batch_with_lower_submission_ids_ends_in_the_same_table(spark, monkeypatch):
    folder, _ = _small(spark)
    # Submissions 9, 8 and 5 compete for one key, 6 and 7 for another; 4 comes alone.
    sent = [(9, 1, 1), (7, 1, 2), (8, 2, 1), (4, 2, 3), (5, 3, 1), (6, 3, 2), (6, 3, 2)]
    submissions = [(s, b, 1, rater, 2, d(s), None, T0, T0) for s, b, rater in sent]
    states, found = [tempfile.mkdtemp(prefix="scorelens-ingest-") for _ in range(3)], []
    for last in (1, 2, 3):
        part = tempfile.mkdtemp(prefix="scorelens-batch-")
        for name in ("ai_responses", "evaluators", "evaluation_criteria", "evaluations"):
            load_table(spark, folder, name).write.parquet(table_path(part, name))
        known = spark.createDataFrame([x for x in submissions if x[1] <= last], load_table(spark, folder, "score_batches").schema)
        known.write.parquet(table_path(part, "score_batches"))
        ingest.run_ingest(spark, part, states[0])
        with monkeypatch.context() as stopped:
            # This run ends after its log entry and before any table has changed.
            stopped.setattr(ingest, "merge_evaluations", lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                ingest.run_ingest(spark, part, states[1])
        ingest.run_ingest(spark, part, states[1])
    ingest.run_ingest(spark, part, states[2])
    for state in states:
        added = rows(spark.read.parquet(f"{state}/added").select("submission_id", "batch_id", "evaluator_id", "evaluation_id").collect())
        found.append((added, rows(load_table(spark, state, "evaluations").collect())))
    assert found[0] == found[1] == found[2]
    assert [r[:3] for r in found[0][0]] == [(4, 2, 3), (5, 3, 1), (6, 3, 2)]
    assert len({r[0] for r in found[0][1]}) == len(found[0][1]) == 15


def test_insert_if_absent_extends_the_table_once(spark):
    folder, evaluations = _small(spark)
    target = f"{tempfile.mkdtemp(prefix='scorelens-insert-')}/evaluations.parquet"
    assert ingest.insert_if_absent(spark, folder, target).count() == 3
    assert ingest.insert_if_absent(spark, folder, target).count() == 0
    stored = spark.read.parquet(target)
    assert stored.count() == 15 == stored.select("evaluation_id").distinct().count()


def test_bulk_dataset_can_be_loaded_and_ranked(spark):
    folder, _ = _small(spark)
    out = tempfile.mkdtemp(prefix="scorelens-bulk-")
    generate.build_dataset(spark, folder, out, n_prompts=40, k_copies=3).collect()
    for name in ("llm_models", "evaluation_criteria"):
        load_table(spark, folder, name).write.parquet(table_path(out, name))
    assert validate_all(load_tables(spark, out)).count() == 0
    board = reports.model_leaderboard(spark, out).collect()
    assert {r.model_name for r in board} == {"Fir", "Oak"} and all(4 <= r.avg_score <= 10 for r in board)


def test_leaderboard_is_current_after_each_batch(spark, monkeypatch):
    folder, evaluations = _small(spark)
    inbox, state = (tempfile.mkdtemp(prefix="scorelens-live-") for _ in range(2))
    for k, part in enumerate(("evaluation_id <= 4", "evaluation_id > 4")):
        evaluations.where(part).coalesce(1).write.parquet(f"{inbox}/batch={k}")
    seen = []
    finish = S._leaderboard

    def watched(sums):
        if path_exists(spark, f"{state}/result"):
            seen.append(sum(r.num_evaluations for r in spark.read.parquet(f"{state}/result").collect()))
        return finish(sums)

    monkeypatch.setattr(S, "_leaderboard", watched)
    board = S.run_model_leaderboard(spark, inbox, folder, state, max_files=1).collect()
    assert seen and 0 < seen[0] < 12
    assert sum(r.num_evaluations for r in board) == 12


def test_generated_prompts_are_uniform_and_follow_the_stored_ones(spark):
    folder = data_dir("odd")
    made = generate.synth_prompts(spark, folder, n=6000)
    found = made.orderBy("prompt_id").collect()
    last = load_table(spark, folder, "prompts").agg(F.max("prompt_id")).first()[0]
    assert len({r.prompt_id for r in found}) == len({r.prompt_text for r in found}) == 6000 and found[0].prompt_id > last
    assert all(r.prompt_text.endswith(f". (Prompt #{i})") for i, r in enumerate(found, 1))
    for values, n in (
        ([r.category for r in found], 15),
        ([r.difficulty_level for r in found], 3),
        ([r.prompt_text.rsplit(". (", 1)[0] for r in found], 72),
    ):
        share = 6000 / n
        assert len(set(values)) == n and all(abs(values.count(v) - share) < 5 * share**0.5 for v in set(values))
    assert rows(made.collect()) == rows(generate.synth_prompts(spark, folder, n=6000).repartition(3).collect())
