"""Alarms for evaluators whose scale shifts for good, kept up to date while scores stream in.

A score's deviation is its distance from the mean of what other evaluators gave the same response on the same criterion. Every new score of
an item changes the deviations of all others there. So a micro-batch takes out what the items it touches have counted so far
and counts them anew. What is stored are sums per evaluator and day. Deviations are fractions of whole tenths, and
their numerators are summed by denominator, so that any number of changes adds up exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.sources.storage import new_output_dir, path_exists
from scorelens.streaming.common import evaluation_stream, run_to_end, source_path, unique_evaluations

ITEM = ["response_id", "criteria_id"]
SCORES = "response_id bigint, criteria_id int, evaluator_id int, day date, tenths bigint"
SUMS = ("n", "above", "squares")


def deviation_sums(scores: DataFrame) -> DataFrame:
    """Deviations of all ``scores`` summed per evaluator, day and number of others' scores (``others``).

    ``above`` sums the numerators and ``squares`` their squares. Scores without others to compare with are left out.
    """
    # An item has few scores, so its windows are small.
    item, own = Window.partitionBy(*ITEM), Window.partitionBy(*ITEM, "evaluator_id")
    others = (F.count("*").over(item) - F.count("*").over(own)).alias("others")
    sum_others = (F.sum("tenths").over(item) - F.sum("tenths").over(own)).alias("sum_others")
    rows = scores.select("evaluator_id", "day", "tenths", others, sum_others).where(F.col("others") > 0)
    above = F.col("tenths") * F.col("others") - F.col("sum_others")
    return rows.groupBy("evaluator_id", "day", "others").agg(
        F.count("*").alias("n"), F.sum(above).alias("above"), F.sum(above * above).alias("squares")
    )


def _added(sums: DataFrame) -> DataFrame:
    return sums.groupBy("evaluator_id", "day", "others").agg(*[F.sum(c).alias(c) for c in SUMS])


def shift_alarms(sums: DataFrame, min_scores: int = 20, limit: float = 4.0) -> DataFrame:
    """Each evaluator's strongest shift between two periods of ``min_scores`` deviations or more, and whether it is an alarm."""
    tenths = F.col("others") * 10.0
    days = _added(sums).where(F.col("n") > 0).groupBy("evaluator_id", "day").agg(
        F.sum("n").alias("n"), F.sum(F.col("above") / tenths).alias("total"), F.sum(F.col("squares") / (tenths * tenths)).alias("squares")
    )
    # One row per evaluator and day from here on.
    whole = Window.partitionBy("evaluator_id")
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rows = days.select(
        "evaluator_id",
        "day",
        F.sum("n").over(before).alias("n1"),
        F.sum("total").over(before).alias("total1"),
        *[F.sum(c).over(whole).alias(c) for c in ("n", "total", "squares")],
    ).withColumn("n2", F.col("n") - F.col("n1"))
    spread = F.col("squares") - F.col("total") * F.col("total") / F.col("n")
    # Sums of equal deviations differ by rounding only.
    rows = rows.where((F.col("n1") >= min_scores) & (F.col("n2") >= min_scores) & (spread > 1e-9 * F.greatest("squares", F.lit(1.0))))
    change = (F.col("total") - F.col("total1")) / F.col("n2") - F.col("total1") / F.col("n1")
    strength = F.abs("change") * F.sqrt(F.col("n1") * F.col("n2") / F.col("n")) / F.sqrt(spread / (F.col("n") - 1))
    rated = rows.withColumn("change", change).withColumn("strength", strength)
    first = F.struct("strength", F.negative(F.unix_date("day")), "day", "change")
    best = rated.groupBy("evaluator_id").agg(F.max(first).alias("best"))
    return best.select(
        "evaluator_id",
        F.col("best.day").alias("shift_date"),
        "best.change",
        "best.strength",
        (F.col("best.strength") >= limit).alias("is_alarm"),
    )


def run_rater_shift_alarms(
    spark: SparkSession, source: str, state: str, min_scores: int = 20, limit: float = 4.0, max_files: int | None = None
) -> DataFrame:
    """Stream ``source`` into ``state`` and return the strongest shift of each evaluator; a later call continues.

    Alarms are at ``state/alarms/batch=<id>`` after each micro-batch.
    """
    stream = unique_evaluations(evaluation_stream(spark, source, max_files))
    scores = stream.where(F.col("score").isNotNull()).select(
        *ITEM, "evaluator_id", F.to_date("evaluated_at").alias("day"), (F.col("score") * 10).cast("bigint").alias("tenths")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        own = f"{state}/scores/batch={batch_id}"
        batch.write.mode("overwrite").parquet(own)
        new = spark.read.schema(SCORES).parquet(own)
        changes = [deviation_sums(new)]
        earlier = [p for i in range(batch_id) if path_exists(spark, p := f"{state}/scores/batch={i}")]
        if earlier:
            # Stored scores are filtered by the items of the batch, not shuffled.
            touched = spark.read.schema(SCORES).parquet(*earlier).join(new.select(*ITEM).distinct(), ITEM, "left_semi")
            taken_out = deviation_sums(touched).withColumns({c: -F.col(c) for c in SUMS})
            changes = [deviation_sums(touched.unionByName(new)), taken_out]
        before = f"{state}/sums/batch={batch_id - 1}"
        if path_exists(spark, before):
            changes.append(spark.read.parquet(before))
        sums = f"{state}/sums/batch={batch_id}"
        _added(reduce(DataFrame.unionByName, changes)).write.mode("overwrite").parquet(sums)
        alarms = shift_alarms(spark.read.parquet(sums), min_scores, limit).withColumn("last_batch", F.lit(batch_id))
        alarms.write.mode("overwrite").parquet(f"{state}/alarms/batch={batch_id}")

    run_to_end(scores.writeStream.foreachBatch(write), f"{state}/checkpoint")
    found = spark.read.parquet(f"{state}/alarms")
    return found.where(F.col("batch") == found.agg(F.max("batch")).scalar()).drop("batch", "last_batch")


def stream_rater_shift_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Shifts in the scale of each evaluator, from a stream over the stored scores."""
    return run_rater_shift_alarms(spark, source_path(folder), new_output_dir(spark, "stream_rater_shift_alarms"))
