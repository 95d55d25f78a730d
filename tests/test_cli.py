"""The command line lists jobs and runs one into a Parquet table."""

from __future__ import annotations

import tempfile

from scorelens.__main__ import jobs, main
from tests.conftest import data_dir


def test_every_listed_job_takes_a_folder():
    registry = jobs()
    assert "model_leaderboard" in registry and "end_to_end_evaluation_run" in registry
    assert "run_clean" not in registry


def test_run_writes_the_result(spark):
    out = tempfile.mkdtemp(prefix="scorelens-cli-") + "/leaderboard"
    main(["run", "model_leaderboard", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["model_name", "avg_score", "num_evaluations"]
