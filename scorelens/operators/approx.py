"""Distribution reports sized for very large tables.

Score percentiles are exact: scores are tenths on a small fixed range, so counts per (model name,
score) are a small histogram and percentiles are read from its running counts. Latency
percentiles use Spark's mergeable quantile sketch (``percentile_approx``), and distinct texts use
HyperLogLog++ (``approx_count_distinct``); both aggregate partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelens.sources.tables import EvalTables

SCORE_PERCENTILES = (("p10", 0.10), ("p50", 0.50), ("p90", 0.90))
LATENCY_PERCENTILES = (("p50", 0.50), ("p95", 0.95), ("p99", 0.99))


def score_histogram(db: EvalTables) -> DataFrame:
    """Joined non-null score counts per (model name, score)."""
    per = db.evaluations.where(F.col("score").isNotNull()).groupBy("response_id", "score").agg(
        F.count(F.lit(1)).alias("c")
    )
    j = per.join(db.ai_responses.select("response_id", "model_id"), "response_id").join(
        db.llm_models.select("model_id", "model_name"), "model_id"
    )
    return j.groupBy("model_name", "score").agg(F.sum("c").alias("c"))


def approx_score_quantiles(db: EvalTables, percentiles=SCORE_PERCENTILES) -> DataFrame:
    """Score percentiles per model name: the smallest score whose running count reaches q * n."""
    h = score_histogram(db)
    w = Window.partitionBy("model_name").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = h.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(Window.partitionBy("model_name")))
    aggs = [
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * q), F.col("score"))).cast("double").alias(name)
        for name, q in percentiles
    ]
    return h.groupBy("model_name").agg(*aggs)


def approx_latency_percentiles(db: EvalTables, percentiles=LATENCY_PERCENTILES, accuracy: int = 10000) -> DataFrame:
    """Latency percentiles per model name from a quantile sketch (rank error about n / accuracy)."""
    j = db.ai_responses.where(F.col("latency_ms").isNotNull()).select("model_id", "latency_ms").join(
        db.llm_models.select("model_id", "model_name"), "model_id"
    )
    qs = F.percentile_approx("latency_ms", [q for _, q in percentiles], accuracy)
    g = j.groupBy("model_name").agg(qs.alias("q"))
    return g.select("model_name", *[F.col("q")[i].cast("double").alias(name) for i, (name, _) in enumerate(percentiles)])


def approx_distinct_prompt_texts(prompts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct texts per stored category (never above the row count)."""
    g = prompts.groupBy("category").agg(
        F.count(F.lit(1)).alias("num_prompts"),
        F.approx_count_distinct("prompt_text", rsd).alias("est"),
    )
    return g.select("category", "num_prompts", F.least("est", "num_prompts").cast("bigint").alias("approx_distinct_texts"))
