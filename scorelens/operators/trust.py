"""How far scores can be trusted: do evaluators agree beyond chance, do automated judges prefer the
answers that people prefer, and does a single evaluator decide the leaderboard.

Scores shrink to one mean per response, criterion and evaluator before they are compared. Pairs of
answers are counted from sorted scores, never formed, so a prompt with very many answers costs no
more than sorting its distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelens.functions.scores import exact_mean, score_sums
from scorelens.operators.raters import ITEM, JUDGE_TYPES, PERSON_TYPES, item_scores
from scorelens.sources.tables import EvalTables


def criterion_reliability(db: EvalTables) -> DataFrame:
    """Krippendorff's alpha for interval data per criterion: 1 is full agreement, about 0 is chance.

    A rating is an evaluator's mean score of a response; responses with one rating do not count. The
    squared differences over all pairs of m values are 2m times their squared deviations from
    the mean, so both parts of alpha come from variances. Alpha is null if all ratings are equal.
    """
    x = F.col("x").cast("double")
    responses = item_scores(db.evaluations).groupBy(*ITEM).agg(
        F.count("*").alias("m"),
        F.avg(x).alias("mean"),
        F.var_samp(x).alias("variance"),
        F.min("x").alias("lowest"),
        F.max("x").alias("highest"),
    ).where("m > 1")
    grand = responses.groupBy("criteria_id").agg((F.sum(F.col("m") * F.col("mean")) / F.sum("m")).alias("grand"))
    deviations = (F.col("m") - 1) * F.col("variance") + F.col("m") * (F.col("mean") - F.col("grand")) ** 2
    totals = responses.join(grand, "criteria_id").groupBy("criteria_id").agg(
        F.count("*").alias("num_responses"),
        F.sum("m").alias("num_ratings"),
        F.sum(F.col("m") * F.col("variance")).alias("within"),
        F.sum(deviations).alias("total"),
        (F.min("lowest") < F.max("highest")).alias("varies"),
    )
    n = F.col("num_ratings")
    alpha = F.when(F.col("varies"), 1 - (F.col("within") / n) / (F.col("total") / (n - 1)))
    return totals.join(db.evaluation_criteria.select("criteria_id", "criteria_name"), "criteria_id").select(
        "criteria_id", "criteria_name", "num_responses", "num_ratings", alpha.alias("alpha")
    )


def judge_preference_agreement(db: EvalTables) -> DataFrame:
    """How often each automated judge prefers the answer that people prefer, per criterion.

    Compared are all pairs of answers to one prompt that people score differently. A pair that the
    judge scores equally counts half.

    Agreeing pairs are counted bit by bit. The judge's scores of a prompt are numbered in ascending order.
    Of two different numbers, the higher one has a 1 in the first bit in which they differ. So each answer
    with a 1 there counts the answers with a 0 there, and the same bits before it, that people score lower.
    """
    kind = F.when(F.col("evaluator_type").isin(*JUDGE_TYPES), F.col("evaluator_id"))
    known = db.evaluators.where(F.col("evaluator_type").isin(*JUDGE_TYPES, *PERSON_TYPES))
    scores = db.evaluations.where("score is not null").join(known.select("evaluator_id", kind.alias("judge")), "evaluator_id")
    means = scores.groupBy(*ITEM, "judge").agg(*score_sums()).select(*ITEM, "judge", exact_mean().alias("x"))
    people = F.max(F.when(F.col("judge").isNull(), F.col("x"))).over(Window.partitionBy(*ITEM))
    both = means.withColumn("people", people).where("judge is not null and people is not null")

    group = ["judge", "criteria_id", "prompt_id"]
    answers = both.join(db.ai_responses.select("response_id", "prompt_id"), "response_id")
    cells = answers.groupBy(*group, "people", "x").agg(F.count("*").alias("n"))
    within = Window.partitionBy(*group)
    cells = cells.select(
        *group,
        "n",
        F.dense_rank().over(within.orderBy("people")).alias("people"),
        (F.dense_rank().over(within.orderBy("x")) - 1).alias("x"),
    )
    cells = cells.withColumn("top", F.max("x").over(within)).withColumn("all_n", F.sum("n").over(within))
    same_people = F.sum("n").over(Window.partitionBy(*group, "people"))
    same_judge = F.sum("n").over(Window.partitionBy(*group, "x"))
    n = F.col("n")
    counted = cells.withColumn("same_people", same_people).withColumn("same_judge", same_judge)
    # Every pair is counted from both of its sides.
    sums = counted.groupBy("judge", "criteria_id").agg(
        F.sum(n * (F.col("all_n") - F.col("same_people"))).alias("pairs"),
        F.sum(n * (F.col("same_judge") - n)).alias("ties"),
    )

    bits = F.sequence(F.lit(0), F.length(F.bin("top")).cast("int") - 1)
    split = cells.where("top > 0").select(*group, "n", "people", "x", F.explode(bits).alias("bit"))
    split = split.withColumn("before", F.expr("shiftright(x, bit + 1)")).withColumn("high", F.expr("shiftright(x, bit) & 1"))
    lower = Window.partitionBy(*group, "bit", "before").orderBy("people").rangeBetween(Window.unboundedPreceding, -1)
    beaten = F.coalesce(F.sum(F.when(F.col("high") == 0, n)).over(lower), F.lit(0))
    agreeing = split.select("judge", "criteria_id", (n * F.col("high") * beaten).alias("agree"))
    agreeing = agreeing.groupBy("judge", "criteria_id").agg(F.sum("agree").alias("num_agree"))

    found = sums.where("pairs > 0").join(agreeing, ["judge", "criteria_id"], "left").select(
        F.col("judge").alias("evaluator_id"),
        "criteria_id",
        (F.col("pairs") / 2).cast("bigint").alias("num_pairs"),
        F.coalesce("num_agree", F.lit(0)).cast("bigint").alias("num_agree"),
        (F.col("ties") / 2).cast("bigint").alias("num_ties"),
    )
    return found.withColumn("agreement", (F.col("num_agree") + F.col("num_ties") / 2) / F.col("num_pairs"))


def evaluator_influence(db: EvalTables) -> DataFrame:
    """What changes on the leaderboard if one evaluator's scores are left out, for each evaluator.

    The scores are read once, into sums per evaluator and model name. Each evaluator's sums are then taken off
    the totals, of which there is one per model name.
    """
    named = (
        db.evaluations.where("score is not null").select("response_id", "evaluator_id", "score")
        .join(db.ai_responses.select("response_id", "model_id"), "response_id")
        .join(db.llm_models.select("model_id", "model_name"), "model_id")
    )
    own = named.groupBy("evaluator_id", "model_name").agg(*score_sums()).select("evaluator_id", "model_name", "s10", "n_scores")
    totals = own.groupBy("model_name").agg(F.sum("s10").alias("all_s10"), F.sum("n_scores").alias("all_n"))
    board = totals.agg(F.collect_list(F.struct("model_name", "all_s10", "all_n"))).scalar()

    mine = F.map_from_entries(F.collect_list(F.struct("model_name", F.struct("s10", "n_scores"))))
    evaluators = own.groupBy("evaluator_id").agg(F.sum("n_scores").alias("num_scores"), mine.alias("mine"))
    rows = evaluators.select("evaluator_id", "num_scores", "mine", F.inline(board))
    taken = F.try_element_at("mine", F.col("model_name"))
    n = F.col("all_n") - F.coalesce(taken["n_scores"], F.lit(0))
    s10 = F.col("all_s10") - F.coalesce(taken["s10"], F.lit(0))
    rows = rows.select(
        "evaluator_id", "num_scores", exact_mean("all_s10", "all_n").alias("old"), exact_mean(s10, n).alias("new")
    )
    each = Window.partitionBy("evaluator_id")
    rows = rows.withColumn("old_rank", F.rank().over(each.orderBy(F.desc("old")))).withColumn(
        "new_rank", F.when(F.col("new").isNotNull(), F.rank().over(each.orderBy(F.desc_nulls_last("new"))))
    )
    moved = ~F.col("old_rank").eqNullSafe(F.col("new_rank"))
    return rows.groupBy("evaluator_id", "num_scores").agg(
        F.max(F.abs(F.col("new") - F.col("old"))).cast("double").alias("max_change"),
        F.count_if(moved).alias("num_moved"),
        F.max(moved & ((F.col("old_rank") == 1) | F.coalesce(F.col("new_rank") == 1, F.lit(False)))).alias("is_leader_changed"),
    )
