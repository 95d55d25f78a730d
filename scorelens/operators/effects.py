"""Additive score model: which of model, prompt category, difficulty, criterion and evaluator
move scores, and by how much.

``score = intercept + model + category + difficulty + criterion + evaluator`` is fitted by least
squares over the non-null scores. Rows are first reduced to one cell per distinct combination of
levels (count, score total); the normal equations are then sums over cells of
products of their (at most five) levels, so their size is the number of levels squared no matter
how many scores there are. They are solved by distributed conjugate gradients, and each factor's effects are
centred to a count-weighted mean of zero, the mean moving into the intercept.
Categories are compared after trimming spaces and lower-casing; a missing level is its own level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.operators.solvers import conjugate_gradient
from scorelens.sources.storage import new_output_dir, write_all

FACTORS = ("model", "category", "difficulty", "criterion", "evaluator")


def _level(c):
    return F.coalesce(c.cast("string"), F.lit("(missing)"))


def score_rows(evaluations: DataFrame, responses: DataFrame, prompts: DataFrame) -> DataFrame:
    """Non-null scores with their five factor levels as strings."""
    r = responses.select("response_id", "prompt_id", "model_id")
    p = prompts.select("prompt_id", "category", "difficulty_level")
    j = evaluations.where(F.col("score").isNotNull()).join(r, "response_id").join(p, "prompt_id")
    return j.select(
        "response_id",
        F.col("score").cast("double").alias("y"),
        _level(F.col("model_id")).alias("model"),
        _level(F.lower(F.trim(F.col("category")))).alias("category"),
        _level(F.col("difficulty_level")).alias("difficulty"),
        _level(F.col("criteria_id")).alias("criterion"),
        _level(F.col("evaluator_id")).alias("evaluator"),
    )


def fit_score_effects(rows: DataFrame) -> DataFrame:
    """Effects per factor level (and the intercept) fitted on ``score_rows`` output.

    Levels that the scores cannot tell apart share their effect.
    """
    spark = rows.sparkSession
    out = new_output_dir(spark, "score_effects")
    cells = rows.groupBy(*FACTORS).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"))
    levels = [F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in FACTORS]
    intercept = F.struct(F.lit("intercept").alias("factor"), F.lit("").alias("level"))
    cells = cells.select(F.array(intercept, *levels).alias("levels"), "n", "sy")
    one = cells.select(F.explode("levels").alias("i"), "n", "sy")
    two = cells.select(F.explode("levels").alias("i"), "levels", "n").select("i", F.explode("levels").alias("j"), "n")
    write_all([
        (one.groupBy("i").agg(F.sum("n").alias("n"), F.sum("sy").alias("sy")), f"{out}/levels"),
        (two.groupBy("i", "j").agg(F.sum("n").alias("n")), f"{out}/pairs"),
    ])
    counts = spark.read.parquet(f"{out}/levels")
    entries = spark.read.parquet(f"{out}/pairs").select("i", "j", F.col("n").cast("double").alias("a"))
    solved = conjugate_gradient(entries, counts.select("i", F.col("sy").alias("b"), F.col("n").alias("d")))
    return _centred(counts.join(solved, "i").select("i.factor", "i.level", F.col("x").alias("effect"), "n"))


def _centred(effects: DataFrame) -> DataFrame:
    """``effects`` with a count-weighted mean of zero per factor, the means moved into the intercept."""
    is_level = F.col("factor") != "intercept"
    means = effects.where(is_level).groupBy("factor").agg((F.sum(F.col("effect") * F.col("n")) / F.sum("n")).alias("mean"))
    shift = means.agg(F.sum("mean")).scalar()
    return effects.join(means, "factor", "left").select(
        "factor",
        "level",
        F.when(is_level, F.col("effect") - F.col("mean")).otherwise(F.col("effect") + shift).alias("effect"),
        F.col("n").cast("bigint").alias("num_scores"),
    )


def predict(rows: DataFrame, effects: DataFrame) -> DataFrame:
    """``rows`` with the model's prediction ``y_hat``; unseen levels contribute 0."""
    intercept = effects.where(F.col("factor") == "intercept").select(F.col("effect")).scalar()
    out = rows.withColumn("y_hat", intercept)
    for f in FACTORS:
        e = effects.where(F.col("factor") == f).select(F.col("level").alias(f), F.col("effect").alias(f"_e_{f}"))
        out = out.join(e, f, "left").withColumn("y_hat", F.col("y_hat") + F.coalesce(F.col(f"_e_{f}"), F.lit(0.0))).drop(f"_e_{f}")
    return out
