"""Score totals for a dashboard that can be opened at any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.scores import merge_sums, rounded_mean, score_sums
from scorelens.plans.clean import clean_tables
from scorelens.sources.storage import new_output_dir
from scorelens.sources.tables import EvalTables, load_tables

DIMENSIONS = ("model_name", "category", "criteria_name", "evaluator_type")


def score_totals(db: EvalTables) -> DataFrame:
    """Scores in total and by every subset of ``DIMENSIONS``, which ``level`` names.

    A dimension outside the level is null. A stored null is a value like any other, with a row of its own.

    Scores shrink to sums per response, criterion and type of evaluator before they meet the responses. All levels are then merged
    from the finest one, which has few rows.
    """
    scores = db.evaluations.join(db.evaluators.select("evaluator_id", "evaluator_type"), "evaluator_id")
    sums = scores.groupBy("response_id", "criteria_id", "evaluator_type").agg(*score_sums())
    named = (
        sums.join(db.ai_responses.select("response_id", "model_id", "prompt_id"), "response_id")
        .join(db.llm_models.select("model_id", "model_name"), "model_id")
        .join(db.prompts.select("prompt_id", "category"), "prompt_id")
        .join(db.evaluation_criteria.select("criteria_id", "criteria_name"), "criteria_id")
    )
    finest = named.groupBy(*DIMENSIONS).agg(*merge_sums())
    within = [F.when(F.grouping(d) == 0, F.lit(d)).alias(f"in_{d}") for d in DIMENSIONS]
    totals = finest.cube(*DIMENSIONS).agg(*within, *merge_sums()).where(F.col("n_rows").isNotNull())
    level = F.concat_ws("+", *[f"in_{d}" for d in DIMENSIONS])
    return totals.select(
        F.when(level == "", "all").otherwise(level).alias("level"),
        *DIMENSIONS,
        F.col("n_rows").cast("bigint").alias("num_evaluations"),
        rounded_mean().alias("avg_score"),
    )


def dashboard_score_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the cleaned scores at every level, written as a table for reporting."""
    out = new_output_dir(spark, "dashboard_score_totals")
    cleaned = clean_tables(spark, load_tables(spark, folder), f"{out}/_work")
    score_totals(cleaned).write.parquet(f"{out}/score_totals.parquet")
    return spark.read.parquet(f"{out}/score_totals.parquet")
