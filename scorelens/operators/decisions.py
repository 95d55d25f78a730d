"""Choosing and upgrading models: what a newer version gains, which model suits each kind of task, how
certain a place on the leaderboard is, and whether raters favour long answers.

Scores are reduced to sums per response, or per prompt and model, before any comparison. What is
compared or ranked afterwards has one row per model, category or evaluator type.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelens.functions.scores import exact_mean, merge_sums, score_sums
from scorelens.functions.text import word_count
from scorelens.operators.comparisons import prompt_scores
from scorelens.sources.storage import new_output_dir
from scorelens.sources.tables import EvalTables

#: Least number of groups into which prompts are hashed for redraws, and rows of prompt scores per group beyond it.
REDRAW_BUCKETS = 256
REDRAW_ROWS = 1_000_000
#: Drawn counts held in memory at a time.
REDRAW_CELLS = 4_000_000
#: Standard errors by which two means must differ to count as uneven.
EVEN_WITHIN = 1.96


def version_upgrade_effect(db: EvalTables) -> DataFrame:
    """Change of the mean prompt score from an older to a newer version of a model, on shared prompts.

    A version is a model id. All pairs of versions with the same name and different release dates count,
    not only successive ones.
    """
    sums = db.evaluations.groupBy("response_id").agg(*score_sums()).where("n_scores > 0")
    responses = db.ai_responses.select("response_id", "prompt_id", "model_id")
    means = sums.join(responses, "response_id").groupBy("model_id", "prompt_id").agg(*merge_sums())
    means = means.select("model_id", "prompt_id", exact_mean().alias("mean"))
    versions = db.llm_models.select("model_name", "model_id", "release_date").where("release_date is not null").distinct()
    old = versions.select("model_name", F.col("model_id").alias("old_model_id"), F.col("release_date").alias("old_date"))
    new = versions.select("model_name", F.col("model_id").alias("new_model_id"), F.col("release_date").alias("new_date"))
    pairs = old.join(new, "model_name").where("old_date < new_date").drop("old_date", "new_date")
    before = means.select(F.col("model_id").alias("old_model_id"), "prompt_id", F.col("mean").alias("old_mean"))
    after = means.select(F.col("model_id").alias("new_model_id"), "prompt_id", F.col("mean").alias("new_mean"))
    shared = before.join(pairs, "old_model_id").join(after, ["new_model_id", "prompt_id"])
    change = (F.col("new_mean") - F.col("old_mean")).cast("double")
    return shared.groupBy("model_name", "old_model_id", "new_model_id").agg(
        F.count("*").alias("num_prompts"),
        F.avg(change).alias("mean_change"),
        (F.stddev_samp(change) / F.sqrt(F.count("*"))).alias("std_error"),
    )


def length_bias(db: EvalTables) -> DataFrame:
    """Points that 100 more words bring, per evaluator type, among answers to the same prompt.

    Scores and word counts are taken relative to their means over all rows with the same prompt, criterion
    and evaluator type, so neither hard prompts nor strict raters matter.
    """
    words = F.coalesce("word_count", word_count("response_text")).cast("bigint")
    responses = db.ai_responses.select("response_id", "prompt_id", words.alias("words")).where("words is not null")
    scored = db.evaluations.groupBy("response_id", "criteria_id", "evaluator_id").agg(*score_sums()).where("n_scores > 0")
    typed = scored.join(db.evaluators.select("evaluator_id", "evaluator_type"), "evaluator_id")
    typed = typed.groupBy("response_id", "criteria_id", "evaluator_type").agg(*merge_sums())
    n, w, s = F.col("n_scores"), F.col("words"), F.col("s10")
    groups = typed.join(responses, "response_id").groupBy("prompt_id", "criteria_id", "evaluator_type").agg(
        F.sum(n).alias("n"), F.sum(n * w).alias("w"), F.sum(s).alias("s"), F.sum(n * w * w).alias("ww"), F.sum(w * s).alias("ws"),
        F.min(w).alias("shortest"), F.max(w).alias("longest"),
    ).where("shortest < longest")
    together = F.sum(F.col("ws") - F.col("w") * (F.col("s") / F.col("n")))
    alone = F.sum(F.col("ww") - F.col("w") * (F.col("w") / F.col("n")))
    # Score sums are in tenths.
    return groups.groupBy("evaluator_type").agg(
        F.sum("n").alias("num_scores"), (together / alone * 10).alias("points_per_100_words")
    )


def model_recommendation(db: EvalTables) -> DataFrame:
    """Per category, the fastest of the models whose mean score is even with the best.

    ``db`` holds cleaned tables. Two means are even if they differ by at most ``EVEN_WITHIN`` standard
    errors of their difference. Models with fewer than two scored responses are left out.
    """
    sums = db.evaluations.groupBy("response_id").agg(*score_sums()).select("response_id", exact_mean().alias("score"))
    rows = (
        db.ai_responses.select("response_id", "prompt_id", "model_id", "latency_ms")
        .join(db.llm_models.select("model_id", "model_name"), "model_id")
        .join(db.prompts.select("prompt_id", "category"), "prompt_id")
        .join(sums, "response_id", "left")
    )
    score = F.col("score").cast("double")
    models = rows.groupBy("category", "model_name").agg(
        F.count("score").alias("num_responses"),
        F.avg(score).alias("mean_score"),
        (F.stddev_samp(score) / F.sqrt(F.count("score"))).alias("std_error"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    ).where("num_responses >= 2")
    rivals = F.collect_list(F.struct("mean_score", "std_error")).over(Window.partitionBy("category"))
    error = F.col("std_error")
    beaten = F.exists(
        "rivals",
        lambda r: r.mean_score - F.col("mean_score") > EVEN_WITHIN * F.sqrt(r.std_error * r.std_error + error * error),
    )
    judged = models.withColumn("rivals", rivals).withColumn("is_even", ~beaten).drop("rivals")
    order = Window.partitionBy("category").orderBy(F.desc("is_even"), F.asc_nulls_last("avg_latency_ms"), "model_name")
    return judged.withColumn("is_recommended", F.row_number().over(order) == 1)


def _redraw(pdf: pd.DataFrame, draws: np.ndarray, seed: int) -> pd.DataFrame:
    """Score sums of each model in every redraw of one bucket of prompts; ``draws`` has the prompts to draw."""
    bucket = int(pdf["bucket"].iloc[0])
    prompt, prompts = pd.factorize(pdf["prompt_id"], sort=True, use_na_sentinel=False)
    model, models = pd.factorize(pdf["model_name"], sort=True, use_na_sentinel=False)
    sums = np.zeros((2, len(prompts), len(models)))
    sums[0, prompt, model] = pdf["s10"]
    sums[1, prompt, model] = pdf["n_scores"]
    rng = np.random.default_rng([seed, bucket])
    even = np.full(len(prompts), 1 / len(prompts))
    step = max(1, REDRAW_CELLS // len(prompts))
    parts = [rng.multinomial(draws[k : k + step, bucket], even) @ sums for k in range(0, len(draws), step)]
    s10, n = np.concatenate(parts, axis=1)
    return pd.DataFrame({"model_name": models, "s10": list(s10.T), "n": list(n.T)})


def leaderboard_rank_certainty(db: EvalTables, resamples: int = 1000, seed: int = 0) -> DataFrame:
    """How often each model ranks first, and its mean rank, when the prompts are drawn again with replacement.

    Each of ``resamples`` redraws takes as many prompts as there are. Prompts are hashed into buckets, whose number grows with the data: first
    the number of draws per bucket is drawn, then the prompts within each bucket, which together
    equals drawing from all prompts at once. The result depends only on the data and ``seed``.
    """
    spark = db.evaluations.sparkSession
    path = f"{new_output_dir(spark, 'leaderboard_rank_certainty')}/prompt_scores.parquet"
    prompt_scores(db).write.parquet(path)
    scores = spark.read.parquet(path)
    buckets = max(REDRAW_BUCKETS, scores.count() // REDRAW_ROWS)
    scores = scores.withColumn("bucket", F.pmod(F.xxhash64("prompt_id"), F.lit(buckets)).cast("int"))
    sizes = np.zeros(buckets)
    for r in scores.select("bucket", "prompt_id").distinct().groupBy("bucket").count().collect():
        sizes[r["bucket"]] = r["count"]
    total = int(sizes.sum())
    draws = np.random.default_rng(seed).multinomial(total, sizes / max(total, 1), size=resamples)
    redrawn = scores.groupBy("bucket").applyInPandas(
        lambda pdf: _redraw(pdf, draws, seed), "model_name string, s10 array<double>, n array<double>"
    )
    each = redrawn.select("model_name", F.posexplode(F.arrays_zip("s10", "n")).alias("resample", "sums"))
    each = each.groupBy("resample", "model_name").agg(F.sum("sums.s10").alias("s10"), F.sum("sums.n").alias("n")).where("n > 0")
    place = F.rank().over(Window.partitionBy("resample").orderBy(F.desc(F.col("s10") / F.col("n"))))
    ranks = each.select("model_name", place.alias("place")).groupBy("model_name").agg(
        F.avg((F.col("place") == 1).cast("double")).alias("share_first"), F.avg("place").alias("mean_rank")
    )
    means = scores.groupBy("model_name").agg(
        F.count("*").alias("num_prompts"), exact_mean(F.sum("s10"), F.sum("n_scores")).cast("double").alias("mean_score")
    )
    found = means.join(ranks.withColumnRenamed("model_name", "name"), F.col("model_name").eqNullSafe(F.col("name")), "left")
    return found.select("model_name", "num_prompts", "mean_score", "share_first", "mean_rank")
