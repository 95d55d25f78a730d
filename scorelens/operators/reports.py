"""Score reports over the joined evaluation model.

Every report joins scores to responses, models and (where needed) prompts by inner joins over the
tables as given, counts every joined row, and averages the non-null scores exactly. Grouping is by
``model_name``, which is not unique: model versions sharing a name form one group.

Plan shape. Scores are first reduced to additive partial sums per response (and per criterion or
evaluator where a report needs it). That aggregation is partial on the map side, so the fact table
shuffles only a few numbers per response, and its output is already partitioned by
``response_id`` for the join with ``ai_responses``. Dimension joins are plain equi-joins; Spark
broadcasts a side only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(and adaptive execution re-plans on runtime sizes), otherwise it shuffles. Final groups are few
(model names, categories, days), so windows over them are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.functions.scores import (
    exact_mean,
    merge_sums,
    round_half_up,
    rounded_mean,
    sample_stddev,
    score_sums,
)
from scorelens.sources.tables import EvalTables

QUALITY_TIERS = ("Excellent", "Good", "Average", "Needs Improvement")


def response_sums(db: EvalTables, *keys: str) -> DataFrame:
    """Partial score sums per response (and extra evaluation ``keys``) with the response's
    prompt, model name and generation time; responses or models that do not exist drop out."""
    sums = db.evaluations.groupBy("response_id", *keys).agg(*score_sums())
    responses = db.ai_responses.select("response_id", "prompt_id", "model_id", "generated_at")
    models = db.llm_models.select("model_id", "model_name")
    return sums.join(responses, "response_id").join(models, "model_id")


def with_prompt(df: DataFrame, db: EvalTables, *columns: str) -> DataFrame:
    """Inner join of ``df`` with prompt attributes on ``prompt_id``."""
    return df.join(db.prompts.select("prompt_id", *columns), "prompt_id")


def _grouped(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*merge_sums())


def quality_tier(avg_score: Column, cuts: tuple[float, float, float] = (9, 7, 5)) -> Column:
    """Tier label of a rounded average: Excellent, Good, Average, otherwise Needs Improvement."""
    excellent, good, average = cuts
    return (
        F.when(avg_score >= excellent, QUALITY_TIERS[0])
        .when(avg_score >= good, QUALITY_TIERS[1])
        .when(avg_score >= average, QUALITY_TIERS[2])
        .otherwise(QUALITY_TIERS[3])
    )


def rank_desc_nulls_first(partition: str | list[str], key: str) -> Column:
    """Rank with gaps by ``key`` descending, a null key counting as highest."""
    return F.rank().over(Window.partitionBy(partition).orderBy(F.col(key).desc_nulls_first())).cast(
        "bigint"
    )


def model_leaderboard(db: EvalTables) -> DataFrame:
    """Overall average score per model name with the number of evaluations behind it."""
    g = _grouped(response_sums(db), "model_name")
    return g.select(
        "model_name",
        rounded_mean().alias("avg_score"),
        F.col("n_rows").cast("bigint").alias("num_evaluations"),
    )


def model_criterion_scores(db: EvalTables) -> DataFrame:
    """Average score of each model name on each criterion."""
    g = response_sums(db, "criteria_id").join(
        db.evaluation_criteria.select("criteria_id", "criteria_name"), "criteria_id"
    )
    g = _grouped(g, "model_name", "criteria_name")
    return g.select("model_name", "criteria_name", rounded_mean().alias("avg_score"))


def model_category_sums(db: EvalTables) -> DataFrame:
    """Partial sums per (stored category, model name)."""
    return _grouped(with_prompt(response_sums(db), db, "category"), "category", "model_name")


def weak_model_categories(db: EvalTables, below: float = 6) -> DataFrame:
    """(model name, category) pairs whose exact mean is strictly below ``below``, worst first."""
    g = model_category_sums(db)
    # Compare exactly: s10 / (10 n) < below  <=>  s10 < 10 * below * n.
    weak = g.where(
        (F.col("n_scores") > 0)
        & (F.col("s10").cast("decimal(38,4)") < F.col("n_scores").cast("decimal(38,4)") * F.lit(below * 10).cast("decimal(20,4)"))
    )
    return weak.select(
        "model_name",
        "category",
        rounded_mean().alias("avg_score"),
        F.col("n_rows").cast("bigint").alias("num_scores"),
    ).orderBy(F.col("avg_score").asc_nulls_last(), "model_name", "category")


def rank_models_in_category(db: EvalTables) -> DataFrame:
    """Rank of each model name within each stored category by unrounded mean (ties share)."""
    g = model_category_sums(db).withColumn("mean", exact_mean())
    return g.select(
        "category",
        "model_name",
        round_half_up(F.col("mean")).alias("avg_score"),
        rank_desc_nulls_first("category", "mean").alias("rank_in_category"),
    ).orderBy("category", "rank_in_category", "model_name")


def per_response(db: EvalTables, with_category: bool = False) -> DataFrame:
    """One row per scored (response, model name), with its sums; optionally its category."""
    df = response_sums(db)
    if with_category:
        df = with_prompt(df, db, "category")
        return _grouped(df, "response_id", "model_name", "category")
    return _grouped(df, "response_id", "model_name")


def above_average_responses(db: EvalTables, n: int | None = 20) -> DataFrame:
    """Top ``n`` responses whose exact mean beats the exact mean of all scores in the table."""
    overall = db.evaluations.agg(*score_sums()).select(
        F.struct(
            F.col("s10").cast("decimal(38,0)").alias("s"), F.col("n_scores").cast("decimal(38,0)").alias("n")
        )
    ).scalar()
    r = per_response(db)
    # mean_r > overall  <=>  s10_r * n_all > s10_all * n_r, exact in decimals.
    beats = (
        (F.col("n_scores") > 0)
        & (overall.getField("n") > 0)
        & (
            F.col("s10").cast("decimal(38,0)") * overall.getField("n")
            > overall.getField("s") * F.col("n_scores").cast("decimal(38,0)")
        )
    )
    out = (
        r.where(beats)
        .select("response_id", "model_name", rounded_mean().alias("avg_score"))
        .orderBy(F.col("avg_score").desc_nulls_first(), "response_id")
    )
    return out.limit(n) if n is not None else out


def response_quality_tiers(db: EvalTables, cuts=(9, 7, 5), n: int | None = 30) -> DataFrame:
    """Top ``n`` responses by rounded mean (nulls first) with their quality tier."""
    r = per_response(db, with_category=True).withColumn("avg_score", rounded_mean())
    out = r.select(
        "response_id",
        "model_name",
        "category",
        "avg_score",
        quality_tier(F.col("avg_score"), cuts).alias("quality_tier"),
    ).orderBy(F.col("avg_score").desc_nulls_first(), "response_id")
    return out.limit(n) if n is not None else out


def quality_tier_counts(db: EvalTables, cuts=(9, 7, 5)) -> DataFrame:
    """Number of scored responses per model name in each quality tier."""
    r = per_response(db).withColumn("quality_tier", quality_tier(rounded_mean(), cuts))
    return r.groupBy("model_name", "quality_tier").agg(F.count(F.lit(1)).alias("num_responses"))


def rank_responses_in_category(db: EvalTables) -> DataFrame:
    """Rank of every response within its stored category by unrounded mean.

    A window over all responses of a category would put a whole category into one task. Instead
    responses are counted per distinct (category, mean); the rank of a mean is one plus the number
    of responses with a strictly higher mean, a cumulative sum over the distinct means only. The
    ranks are joined back on (category, mean), null-safely so that null means rank first.
    """
    r = per_response(db, with_category=True).withColumn("mean", exact_mean())
    counts = r.groupBy("category", "mean").agg(F.count(F.lit(1)).alias("n"))
    better = Window.partitionBy("category").orderBy(F.col("mean").desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        F.col("category").alias("rank_category"),
        F.col("mean").alias("rank_mean"),
        (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).cast("bigint").alias("rank_in_category"),
    )
    joined = r.join(
        ranks,
        F.col("category").eqNullSafe(F.col("rank_category")) & F.col("mean").eqNullSafe(F.col("rank_mean")),
    )
    return joined.select(
        "category",
        "model_name",
        "response_id",
        round_half_up(F.col("mean")).alias("avg_score"),
        "rank_in_category",
    )


def running_model_score(db: EvalTables) -> DataFrame:
    """Daily mean per model name by response date, and the running mean of daily means."""
    days = _grouped(
        response_sums(db).withColumn("response_date", F.to_date("generated_at")), "model_name", "response_date"
    )
    return running_from_daily(days)


def running_from_daily(days: DataFrame) -> DataFrame:
    """Daily and running averages from per (model_name, response_date) sums."""
    d = days.withColumn("daily_mean", exact_mean())
    upto = Window.partitionBy("model_name").orderBy("response_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_sum = F.sum("daily_mean").over(upto)
    run_cnt = F.count("daily_mean").over(upto)
    return d.select(
        "model_name",
        "response_date",
        round_half_up(F.col("daily_mean")).alias("daily_avg_score"),
        round_half_up(F.when(run_cnt > 0, run_sum / run_cnt.cast("decimal(20,0)"))).alias("running_avg_score"),
    ).orderBy("model_name", "response_date")


def evaluator_disagreement(db: EvalTables, n: int | None = 20) -> DataFrame:
    """Responses whose scores spread most (sample stddev pooled over criteria), among responses
    with more than one distinct evaluator; top ``n``, nulls last."""
    per_eval = db.evaluations.groupBy("response_id", "evaluator_id").agg(*score_sums())
    sums = per_eval.groupBy("response_id").agg(
        *merge_sums(), F.count(F.lit(1)).alias("num_evaluators")
    )
    responses = db.ai_responses.select("response_id", "model_id")
    models = db.llm_models.select("model_id", "model_name")
    r = sums.join(responses, "response_id").join(models, "model_id")
    r = r.groupBy("response_id", "model_name").agg(
        *merge_sums(), F.max("num_evaluators").alias("num_evaluators")
    )
    out = (
        r.where(F.col("num_evaluators") > 1)
        .select(
            "response_id",
            "model_name",
            round_half_up(sample_stddev()).alias("score_disagreement"),
            F.col("num_evaluators").cast("bigint").alias("num_evaluators"),
        )
        .orderBy(F.col("score_disagreement").desc_nulls_last(), "response_id")
    )
    return out.limit(n) if n is not None else out


def model_performance_summary(db: EvalTables) -> DataFrame:
    """Average score and evaluation count per (model name, stored category, criterion)."""
    df = with_prompt(response_sums(db, "criteria_id"), db, "category").join(
        db.evaluation_criteria.select("criteria_id", "criteria_name"), "criteria_id"
    )
    return summary_from_sums(_grouped(df, "model_name", "category", "criteria_name"))


def summary_from_sums(g: DataFrame) -> DataFrame:
    """Summary columns from per (model_name, category, criteria_name) sums."""
    return g.select(
        "model_name",
        "category",
        "criteria_name",
        rounded_mean().alias("avg_score"),
        F.col("n_rows").cast("bigint").alias("num_evaluations"),
    )


def publish_summary(db: EvalTables, view_name: str = "model_performance_summary") -> DataFrame:
    """Register the performance summary as a temporary view and return it."""
    summary = model_performance_summary(db)
    summary.createOrReplaceTempView(view_name)
    return summary


def summary_page(summary: DataFrame, n: int | None = 20) -> DataFrame:
    """The first ``n`` summary rows in key order."""
    out = summary.orderBy("model_name", "category", "criteria_name")
    return out.limit(n) if n is not None else out


def criterion_score_spread(db: EvalTables) -> DataFrame:
    """Sample standard deviation of the scores of each criterion."""
    sums = db.evaluations.groupBy("criteria_id").agg(*score_sums())
    g = _grouped(sums.join(db.evaluation_criteria.select("criteria_id", "criteria_name"), "criteria_id"), "criteria_name")
    return g.select("criteria_name", round_half_up(sample_stddev()).alias("score_stddev"))


def model_score_range(db: EvalTables) -> DataFrame:
    """Lowest and highest stored score per model name."""
    per = db.evaluations.groupBy("response_id").agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    r = per.join(db.ai_responses.select("response_id", "model_id"), "response_id").join(
        db.llm_models.select("model_id", "model_name"), "model_id"
    )
    return r.groupBy("model_name").agg(F.min("lo").alias("min_score"), F.max("hi").alias("max_score"))


def category_leaders(db: EvalTables) -> DataFrame:
    """Best model name(s) per stored category by exact mean, with the number of rated names."""
    g = model_category_sums(db).where(F.col("n_scores") > 0).withColumn("mean", exact_mean())
    w = Window.partitionBy("category")
    g = g.withColumn("best", F.max("mean").over(w)).withColumn("num_models", F.count(F.lit(1)).over(w))
    return g.where(F.col("mean") == F.col("best")).select(
        "category",
        "model_name",
        round_half_up(F.col("mean")).alias("avg_score"),
        F.col("num_models").cast("bigint").alias("num_models"),
    )


def category_model_spread(db: EvalTables) -> DataFrame:
    """Best and worst model means per stored category and the gap between them."""
    g = model_category_sums(db).where(F.col("n_scores") > 0).withColumn("mean", exact_mean())
    a = g.groupBy("category").agg(
        F.max("mean").alias("hi"), F.min("mean").alias("lo"), F.count(F.lit(1)).alias("num_models")
    )
    return a.select(
        "category",
        round_half_up(F.col("hi")).alias("best_avg_score"),
        round_half_up(F.col("lo")).alias("worst_avg_score"),
        round_half_up(F.col("hi") - F.col("lo")).alias("spread"),
        F.col("num_models").cast("bigint").alias("num_models"),
    )


def model_score_standard_error(db: EvalTables) -> DataFrame:
    """Mean score per model name with standard error and a 95% normal interval (unrounded)."""
    g = _grouped(response_sums(db), "model_name")
    mean = exact_mean().cast("double")
    sd = sample_stddev()
    se = sd / F.sqrt(F.col("n_scores").cast("double"))
    return g.select(
        "model_name",
        F.col("n_scores").cast("bigint").alias("num_scores"),
        mean.alias("mean_score"),
        sd.alias("score_stddev"),
        se.alias("std_error"),
        (mean - F.lit(1.96) * se).alias("ci_low"),
        (mean + F.lit(1.96) * se).alias("ci_high"),
    )


def evaluator_type_model_scores(db: EvalTables) -> DataFrame:
    """Average score per model name and evaluator type (as stored)."""
    df = response_sums(db, "evaluator_id").join(
        db.evaluators.select("evaluator_id", "evaluator_type"), "evaluator_id"
    )
    g = _grouped(df, "model_name", "evaluator_type")
    return g.select(
        "model_name",
        "evaluator_type",
        rounded_mean().alias("avg_score"),
        F.col("n_rows").cast("bigint").alias("num_evaluations"),
    )


def model_difficulty_scores(db: EvalTables) -> DataFrame:
    """Average score per model name and stored difficulty level."""
    g = _grouped(with_prompt(response_sums(db), db, "difficulty_level"), "model_name", "difficulty_level")
    return g.select(
        "model_name",
        "difficulty_level",
        rounded_mean().alias("avg_score"),
        F.col("n_rows").cast("bigint").alias("num_evaluations"),
    )


def evaluation_coverage(db: EvalTables) -> DataFrame:
    """Responses per model name and how many of them have at least one evaluation row."""
    scored = db.evaluations.select("response_id").distinct().withColumn("scored", F.lit(1))
    r = db.ai_responses.select("response_id", "model_id").join(scored, "response_id", "left")
    per_model = r.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("scored").alias("e")
    )
    m = db.llm_models.select("model_id", "model_name").join(per_model, "model_id", "left")
    g = m.groupBy("model_name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_responses"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("num_evaluated"),
    )
    return g.select(
        "model_name",
        "num_responses",
        "num_evaluated",
        (F.col("num_responses") - F.col("num_evaluated")).alias("num_unevaluated"),
        F.when(F.col("num_responses") > 0, F.col("num_evaluated") / F.col("num_responses")).alias(
            "share_evaluated"
        ),
    )


def response_details(db: EvalTables, n: int | None = 10) -> DataFrame:
    """Any ``n`` joined responses with model name and prompt category (lowest ids here)."""
    r = db.ai_responses.select("response_id", "prompt_id", "model_id")
    j = r.join(db.llm_models.select("model_id", "model_name"), "model_id").join(
        db.prompts.select("prompt_id", "category"), "prompt_id"
    )
    chosen = j if n is None else j.orderBy("response_id").limit(n)
    # Texts are joined last, so only those shown are moved.
    texts = db.ai_responses.select("response_id", "response_text")
    return texts.join(chosen, "response_id").orderBy("response_id").select("model_name", "category", "response_text")


def score_distribution(db: EvalTables) -> DataFrame:
    """Number of joined rows per model name and stored score value (null its own group)."""
    per = db.evaluations.groupBy("response_id", "score").agg(F.count(F.lit(1)).alias("n"))
    r = per.join(db.ai_responses.select("response_id", "model_id"), "response_id").join(
        db.llm_models.select("model_id", "model_name"), "model_id"
    )
    return r.groupBy("model_name", "score").agg(F.sum("n").cast("bigint").alias("num_scores"))


def model_latency_profile(db: EvalTables) -> DataFrame:
    """Latency summary per model name: counts, exact mean, minimum and maximum."""
    per = db.ai_responses.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("latency_ms").alias("nn"),
        F.sum(F.col("latency_ms").cast("long")).alias("s"),
        F.min("latency_ms").alias("lo"),
        F.max("latency_ms").alias("hi"),
    )
    g = per.join(db.llm_models.select("model_id", "model_name"), "model_id").groupBy("model_name").agg(
        F.sum("n").alias("n"), F.sum("nn").alias("nn"), F.sum("s").alias("s"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    return g.select(
        "model_name",
        F.col("n").cast("bigint").alias("num_responses"),
        (F.col("n") - F.col("nn")).cast("bigint").alias("num_null_latency"),
        F.when(F.col("nn") > 0, F.col("s").cast("decimal(38,0)") / F.col("nn").cast("decimal(20,0)")).cast("double").alias("avg_latency_ms"),
        F.col("lo").alias("min_latency_ms"),
        F.col("hi").alias("max_latency_ms"),
    )


def review_delay_profile(db: EvalTables) -> DataFrame:
    """How long after generation responses are scored, per evaluator type: median and 95th
    percentile hours (from a quantile sketch), re-reviews more than 30 days later, and rows scored
    before the response was generated (clock skew)."""
    e = db.evaluations.select("response_id", "evaluator_id", "evaluated_at")
    r = db.ai_responses.select("response_id", "generated_at")
    t = db.evaluators.select("evaluator_id", "evaluator_type")
    j = e.join(r, "response_id").join(t, "evaluator_id", "left")
    hours = F.timestamp_diff("MICROSECOND", F.col("generated_at"), F.col("evaluated_at")) / 3.6e9
    j = j.withColumn("hours", hours)
    return j.groupBy("evaluator_type").agg(
        F.count(F.lit(1)).alias("num_scores"),
        F.percentile_approx("hours", 0.5, 10000).alias("median_hours"),
        F.percentile_approx("hours", 0.95, 10000).alias("p95_hours"),
        F.count(F.when(F.col("hours") > 24 * 30, 1)).alias("num_late_reviews"),
        F.count(F.when(F.col("hours") < 0, 1)).alias("num_before_generation"),
    )


def criterion_correlation(db: EvalTables) -> DataFrame:
    """Pearson correlation between the mean scores a response receives on two criteria, over
    responses scored on both; pairs are formed per response among its criteria (at most the
    number of criteria squared per response)."""
    per = db.evaluations.where(F.col("score").isNotNull()).groupBy("response_id", "criteria_id").agg(
        F.avg(F.col("score").cast("double")).alias("x")
    )
    names = db.evaluation_criteria.select("criteria_id", "criteria_name")
    per = per.join(names, "criteria_id")
    a = per.select("response_id", F.col("criteria_name").alias("criterion_a"), F.col("x").alias("xa"))
    b = per.select("response_id", F.col("criteria_name").alias("criterion_b"), F.col("x").alias("xb"))
    pairs = a.join(b, "response_id").where(F.col("criterion_a") < F.col("criterion_b"))
    return pairs.groupBy("criterion_a", "criterion_b").agg(
        F.count(F.lit(1)).alias("num_responses"), F.corr("xa", "xb").alias("correlation")
    )


def difficulty_gap_over_time(db: EvalTables) -> DataFrame:
    """Mean scores on easy, medium and hard prompts per model name and month of generation, how far hard
    prompts lie above easy ones, and how that gap changed since the model's last month that has one.

    Prompts of any other difficulty do not count.
    """
    levels = ("easy", "medium", "hard")
    rows = with_prompt(response_sums(db), db, "difficulty_level").where(
        F.col("difficulty_level").isin(*levels) & (F.col("n_scores") > 0)
    )
    month = F.trunc(F.to_date("generated_at"), "month").alias("month")

    def mean_of(level: str) -> Column:
        chosen = F.col("difficulty_level") == level
        return exact_mean(F.sum(F.when(chosen, F.col("s10"))), F.sum(F.when(chosen, F.col("n_scores")))).alias(level)

    months = rows.groupBy("model_name", month).agg(F.sum("n_scores").alias("num_scores"), *map(mean_of, levels))
    months = months.withColumn("gap", F.col("hard") - F.col("easy"))
    earlier = Window.partitionBy("model_name").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("gap") - F.last("gap", ignorenulls=True).over(earlier)
    return months.select(
        "model_name",
        "month",
        "num_scores",
        *[F.col(level).cast("double").alias(f"{level}_score") for level in levels],
        F.col("gap").cast("double").alias("hard_gap"),
        change.cast("double").alias("gap_change"),
    )
