"""Synthetic data jobs: single generators over stored tables, and a whole synthetic data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators import synth as G
from scorelens.sources.storage import new_output_dir
from scorelens.sources.tables import conform, load_table, table_path

DEFAULT_SEED = 20240601


def synth_evaluators(spark: SparkSession, folder: str, n: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` new evaluators after the stored ones."""
    return G.synth_evaluators(spark, load_table(spark, folder, "evaluators"), n, seed)


def synth_prompts(spark: SparkSession, folder: str, n: int = 2000, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` new prompts after the stored ones, with messy category spellings for the cleaning steps to repair."""
    last = load_table(spark, folder, "prompts").agg({"prompt_id": "max"}).first()[0] or 0
    return G.synth_prompts(spark, n, seed, last + 1).drop("created_at")


def inject_duplicate_prompts(spark: SparkSession, folder: str, k: int = 40, max_id: int = 5000, seed: int = DEFAULT_SEED) -> DataFrame:
    """``k`` exact copies of stored prompts under new ids."""
    return G.inject_duplicate_prompts(load_table(spark, folder, "prompts"), k, max_id, seed).drop("created_at")


def synth_responses(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One synthetic response per stored prompt (id > 5) and model."""
    return G.synth_responses(load_table(spark, folder, "prompts"), load_table(spark, folder, "llm_models"), seed=seed)


def synth_evaluations(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sampled synthetic scores for the stored responses, evaluators and criteria."""
    return G.synth_evaluations(
        load_table(spark, folder, "ai_responses"),
        load_table(spark, folder, "evaluators"),
        load_table(spark, folder, "evaluation_criteria"),
        load_table(spark, folder, "evaluations"),
        seed=seed,
    ).drop("evaluation_id")


def build_dataset(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    n_evaluators: int = 10,
    n_prompts: int = 2000,
    k_copies: int = 40,
    pad: float = 0.05,
    missing: float = 0.03,
    rate: float = 0.15,
    seed: int = DEFAULT_SEED,
    now=None,
) -> DataFrame:
    """Write evaluators, prompts (with copies), responses and evaluations under ``out_dir``, using
    the stored models and criteria; return the row count of each written table."""
    now = now or "2025-01-01 00:00:00"
    empty_evaluators = spark.createDataFrame([], "evaluator_id bigint")
    evaluators = G.synth_evaluators(spark, empty_evaluators, n_evaluators, seed)
    conform(evaluators, "evaluators").write.parquet(table_path(out_dir, "evaluators"))
    prompts = G.synth_prompts(spark, n_prompts, seed, 1, now)
    copies = G.inject_duplicate_prompts(prompts, k_copies, n_prompts, seed, now)
    conform(prompts.unionByName(copies), "prompts").write.parquet(table_path(out_dir, "prompts"))
    prompts = spark.read.parquet(table_path(out_dir, "prompts"))
    models = load_table(spark, folder, "llm_models")
    made = G.synth_responses(prompts, models, 0, pad, missing, seed)
    conform(made.withColumn("generated_at", F.lit(now)), "ai_responses").write.parquet(table_path(out_dir, "ai_responses"))
    responses = spark.read.parquet(table_path(out_dir, "ai_responses"))
    evaluations = G.synth_evaluations(
        responses, spark.read.parquet(table_path(out_dir, "evaluators")), load_table(spark, folder, "evaluation_criteria"),
        None, 0, rate, seed,
    )
    evaluations = evaluations.withColumn("comments", F.lit(None)).withColumn("evaluated_at", F.lit(now))
    conform(evaluations, "evaluations").write.parquet(table_path(out_dir, "evaluations"))
    counts = [
        spark.read.parquet(table_path(out_dir, t)).groupBy().count().select(F.lit(t).alias("table_name"), F.col("count").alias("rows"))
        for t in ("evaluators", "prompts", "ai_responses", "evaluations")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def generate_bulk_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic data set with the default sizes over the stored models and criteria."""
    return build_dataset(spark, folder, new_output_dir(spark, "generate_bulk_dataset"))
