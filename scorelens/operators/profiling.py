"""Profiles of the raw tables: previews, counts, category spellings and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.sources.tables import EvalTables


def text_digest(text: str = "prompt_text"):
    """SHA-256 of a text: a short, exact-in-practice key that keeps long texts out of shuffles."""
    return F.sha2(F.col(text), 256)


def preview_table(df: DataFrame, n: int | None = 10) -> DataFrame:
    """Any ``n`` rows of a table; all rows when ``n`` is None."""
    return df if n is None else df.limit(n)


def count_rows(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """One-row count of a table."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def table_row_counts(db: EvalTables, tables=("prompts", "ai_responses", "evaluators", "evaluations")) -> DataFrame:
    """Labelled row counts of the given tables, repeated rows included."""
    parts = [
        getattr(db, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_categories(prompts: DataFrame) -> DataFrame:
    """Distinct category values exactly as stored."""
    return prompts.select("category").distinct()


def prompt_distribution(prompts: DataFrame) -> DataFrame:
    """Prompt count per stored (category, difficulty level)."""
    return prompts.groupBy("category", "difficulty_level").agg(F.count(F.lit(1)).alias("num_prompts"))


def responses_per_model(db: EvalTables) -> DataFrame:
    """Responses per model name, zero for names without responses."""
    per_id = db.ai_responses.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"))
    m = db.llm_models.select("model_id", "model_name").join(per_id, "model_id", "left")
    return m.groupBy("model_name").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_responses"))


def find_duplicate_prompts(prompts: DataFrame) -> DataFrame:
    """Prompt texts stored more than once, with the number of copies.

    Copies are counted per text digest (partial aggregation collapses a hot text before the
    shuffle); the text itself is fetched from the lowest-id copy afterwards.
    """
    groups = (
        prompts.groupBy(text_digest().alias("digest"))
        .agg(F.count(F.lit(1)).alias("num_copies"), F.min("prompt_id").alias("prompt_id"))
        .where(F.col("num_copies") > 1)
    )
    return groups.join(prompts.select("prompt_id", "prompt_text"), "prompt_id").select(
        "prompt_text", "num_copies"
    )


def evaluator_activity(db: EvalTables) -> DataFrame:
    """Workload and scoring per evaluator id found in evaluations, with its share of all rows."""
    e = db.evaluations
    per = e.groupBy("evaluator_id").agg(
        F.count(F.lit(1)).alias("num_scores"),
        F.count("score").alias("n"),
        F.sum((F.col("score") * 10).cast("bigint")).alias("s10"),
    )
    total = e.agg(F.count(F.lit(1)).alias("t")).scalar()
    ev = db.evaluators.select("evaluator_id", "evaluator_name", "evaluator_type")
    j = per.join(ev, "evaluator_id", "left")
    from scorelens.functions.scores import rounded_mean

    return j.select(
        "evaluator_id",
        "evaluator_name",
        "evaluator_type",
        F.col("num_scores").cast("bigint").alias("num_scores"),
        (F.col("num_scores") - F.col("n")).cast("bigint").alias("num_null_scores"),
        rounded_mean("s10", "n").alias("avg_score"),
        (F.col("num_scores") / total).alias("share_of_rows"),
    )
