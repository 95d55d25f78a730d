"""Shared fixtures: one local Spark session and DuckDB views over the sample tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from scorelens.session import build_session

TABLES = ("llm_models", "prompts", "ai_responses", "evaluators", "evaluation_criteria", "evaluations", "score_batches")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[4]",
        app_name="scorelens-tests",
        shuffle_partitions=4,
        checkpoint_dir=tempfile.mkdtemp(prefix="scorelens-tests-"),
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
