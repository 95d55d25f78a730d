"""Merging delivered score batches into evaluations.

A submission is added when its score is null or in range, its response, evaluator and criterion
exist, no stored evaluation has its (response, evaluator, criterion), and it has the lowest
submission id among valid submissions with that key. Exact re-deliveries count once. A later batch may hold a lower submission
id for a key that an earlier one has added; its row then takes the place of the earlier one.

Added rows get evaluation ids from a range of their own, far above those that the source hands out as its table grows. Within
the range, an id follows from the submission id alone, so it does not depend on how deliveries are grouped into runs.

State lives in one folder: the merged evaluations table, added rows, quarantined submissions by run, and a log of committed
batches. A run first writes all it will change to a staging folder, then logs its batches, and then brings the tables up to date
from there. If it stops before the log entry, nothing has happened. If it stops later, the next run repeats the last step, which replaces whole
partitions. So reruns and restarts add nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.schema import EVALUATIONS, SCORE_MAX, SCORE_MIN
from scorelens.sources.storage import new_output_dir, path_exists
from scorelens.sources.tables import load_table
from scorelens.sources.writes import EVALUATION_KEY, assign_ids as _assign_ids, insert_if_absent as _insert_if_absent

#: Added rows get ids above the next multiple of this, which leaves the source room for as many rows.
ID_RANGE = 1 << 48
#: Added rows that share a partition, about. Partitions then grow in number with the rows, not with the batches, which may be small.
PARTITION_ROWS = 1_000_000
REJECT_REASONS = ("score_range", "unknown_response", "unknown_evaluator", "unknown_criterion", "existing_key", "repeated_key")


def classify_submissions(
    batches: DataFrame,
    evaluations: DataFrame,
    responses: DataFrame,
    evaluators: DataFrame,
    criteria: DataFrame,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Each distinct submission with ``reason`` (null when it is to be added) and ``home``.

    ``earlier`` has submissions that were added before, with the partition (``home``) that holds each. They compete with the new ones
    for their keys and are returned too. A new submission that wins takes over the home of the row that it replaces. Others have none yet.

    Pending batches are small next to evaluations and responses, so the large tables are only
    filtered by semi joins against the keys the batches name (the batch keys are the side Spark
    can broadcast); the large tables are scanned but never shuffled.
    """
    subs = batches.dropDuplicates(["submission_id"])

    def flag(df: DataFrame, table: DataFrame, cols: list[str], mark: str) -> DataFrame:
        wanted = df.select(*cols).distinct()
        found = table.select(*cols).join(wanted, cols, "left_semi").distinct().withColumn(mark, F.lit(True))
        return df.join(found, cols, "left")

    subs = flag(subs, responses, ["response_id"], "_r")
    subs = flag(subs, evaluators, ["evaluator_id"], "_e")
    subs = flag(subs, criteria, ["criteria_id"], "_c")
    subs = flag(subs, evaluations, list(EVALUATION_KEY), "_x")
    reason = (
        F.when(F.col("score").isNotNull() & ~F.col("score").between(SCORE_MIN, SCORE_MAX), "score_range")
        .when(F.col("_r").isNull(), "unknown_response")
        .when(F.col("_e").isNull(), "unknown_evaluator")
        .when(F.col("_c").isNull(), "unknown_criterion")
        .when(F.col("_x").isNotNull(), "existing_key")
    )
    subs = subs.withColumn("reason", reason).drop("_r", "_e", "_c", "_x")
    subs = subs.withColumn("home", F.lit(None).cast("bigint"))
    if earlier is not None:
        subs = subs.unionByName(earlier.withColumn("reason", F.lit(None).cast("string")))
    # A window reads the checked submissions once; joining them with their own minimum would repeat all checks.
    rivals = Window.partitionBy(*EVALUATION_KEY)
    first_of = lambda column: F.min(F.when(F.col("reason").isNull(), F.col(column))).over(rivals)
    subs = subs.withColumns({"_first": first_of("submission_id"), "_home": first_of("home")}).withColumn("home", F.coalesce("home", "_home"))
    subs = subs.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & (F.col("submission_id") != F.col("_first")), "repeated_key").otherwise(
            F.col("reason")
        ),
    )
    return subs.drop("_first", "_home")


def merge_evaluations(spark: SparkSession, stored: DataFrame, added: DataFrame, target: str) -> None:
    """Bring the evaluations table at ``target`` up to date with ``stored`` rows and the rows of batches.

    Stored rows are copied once, in slices of increasing id. Added rows replace the partition of their ``home``.
    """
    columns = [f.name for f in EVALUATIONS.fields]
    copied = 0
    if path_exists(spark, target):
        parts = spark.read.schema("part string").parquet(target).where("part like 'stored-%'")
        copied = parts.agg(F.max(F.substring("part", 8, 20).cast("bigint"))).first()[0] or 0
    top = stored.agg(F.max("evaluation_id")).first()[0] or 0
    # The first copy takes every row, with or without an id.
    fresh = stored.where(F.col("evaluation_id") > copied) if copied else stored
    fresh = fresh.select(*columns, F.lit(f"stored-{top}").alias("part"))
    new = added.select(*columns, F.concat(F.lit("batch-"), "home").alias("part"))
    fresh.unionByName(new).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(target)


def _housed(winners: DataFrame, previous: DataFrame | None) -> DataFrame:
    """``winners`` with a new partition as ``home`` where they have none: one for about every ``PARTITION_ROWS``, by increasing id."""
    last = previous.agg(F.max("home")).first()[0] if previous is not None else None
    new = winners.where(F.col("home").isNull())
    found = new.agg(F.count("*").alias("n"), F.min("submission_id").alias("low"), F.max("submission_id").alias("high")).first()
    parts = -(-found.n // PARTITION_ROWS)
    low = found.low or 0
    place = F.floor((F.col("submission_id") - low) / ((found.high or 0) - low + 1) * parts)
    place = F.least(F.coalesce(place, F.lit(0)), F.lit(max(parts - 1, 0)))
    return winners.withColumn("home", F.coalesce("home", F.lit((last or 0) + 1) + place).cast("bigint"))


SUBMISSION = ("submission_id", "batch_id", *EVALUATION_KEY, "score", "comments", "evaluated_at", "received_at")


def _apply(spark: SparkSession, folder: str, state_dir: str, run: str) -> None:
    """Bring all tables up to date with what ``run`` has staged. Doing so again changes nothing."""
    staged = f"{state_dir}/_staging/{run}"
    replace = lambda df: df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    added = spark.read.parquet(f"{staged}/added")
    replace(added).partitionBy("home").parquet(f"{state_dir}/added")
    merge_evaluations(spark, load_table(spark, folder, "evaluations"), added, f"{state_dir}/evaluations.parquet")
    rejected = spark.read.parquet(f"{staged}/submissions").where(F.col("reason").isNotNull())
    replace(rejected.drop("home").withColumn("run", F.lit(run))).partitionBy("run").parquet(f"{state_dir}/quarantine")
    spark.createDataFrame([(run,)], "run string").write.mode("append").parquet(f"{state_dir}/applied")


def run_ingest(spark: SparkSession, folder: str, state_dir: str) -> DataFrame:
    """Ingest every batch under ``folder`` not yet committed in ``state_dir``; return all added rows."""
    added_path, log_path, applied_path = (f"{state_dir}/{name}" for name in ("added", "committed", "applied"))
    batches = load_table(spark, folder, "score_batches")
    evaluations = load_table(spark, folder, "evaluations")
    previous, log = None, spark.createDataFrame([], "batch_id bigint, run string")
    if path_exists(spark, log_path):
        log = spark.read.parquet(log_path)
        runs = log.select("run").distinct()
        if path_exists(spark, applied_path):
            runs = runs.join(spark.read.parquet(applied_path), "run", "left_anti")
        for unfinished in runs.collect():
            _apply(spark, folder, state_dir, unfinished.run)
        previous = spark.read.parquet(added_path).withColumn("home", F.col("home").cast("bigint"))
    pending = batches.join(log, "batch_id", "left_anti")
    delivered = pending.select("batch_id").distinct()
    rivals = None
    if previous is not None:
        pending = pending.join(previous.select("submission_id"), "submission_id", "left_anti")
        rivals = previous.join(pending.select(*EVALUATION_KEY).distinct(), list(EVALUATION_KEY), "left_semi").select(*SUBMISSION, "home")
    classified = classify_submissions(
        pending.select(*SUBMISSION),
        evaluations,
        load_table(spark, folder, "ai_responses"),
        load_table(spark, folder, "evaluators"),
        load_table(spark, folder, "evaluation_criteria"),
        rivals,
    )
    run = uuid.uuid4().hex
    stage = f"{state_dir}/_staging/{run}"
    classified.write.mode("errorifexists").parquet(f"{stage}/submissions")
    staged = spark.read.parquet(f"{stage}/submissions")
    last = previous.first() if previous is not None else None
    if last:
        base = last.evaluation_id - last.submission_id
    else:
        top = evaluations.agg(F.max("evaluation_id")).first()[0] or 0
        base = (top // ID_RANGE + 1) * ID_RANGE
    winners = _housed(staged.where(F.col("reason").isNull()), previous)
    if previous is not None:
        # Partitions are replaced as a whole, so the rows that share one with a winner are written again.
        rest = previous.join(winners.select("home").distinct(), "home", "left_semi")
        rest = rest.join(staged.select("submission_id").distinct(), "submission_id", "left_anti")
        winners = winners.select(*SUBMISSION, "home").unionByName(rest.select(*SUBMISSION, "home"))
    new_id = (F.lit(base) + F.col("submission_id")).cast("bigint").alias("evaluation_id")
    # Each partition's rows lie in one staged file, or one for every million ids. Otherwise every task would add a file to every partition.
    tasks = spark.sparkContext.defaultParallelism
    dealt = winners.select(*SUBMISSION, new_id, "home").repartition(tasks, "home", F.floor(F.col("submission_id") / 1_000_000))
    dealt.write.parquet(f"{stage}/added")
    delivered.withColumn("run", F.lit(run)).write.parquet(f"{stage}/batches")
    spark.read.parquet(f"{stage}/batches").coalesce(1).write.mode("append").parquet(log_path)
    _apply(spark, folder, state_dir, run)
    out = spark.read.parquet(added_path)
    return out.select("submission_id", "batch_id", *EVALUATION_KEY, "score", "evaluated_at", "evaluation_id")


def ingest_score_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored score batches into a new ingest state; return the added submissions."""
    return run_ingest(spark, folder, new_output_dir(spark, "ingest_score_batches"))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New evaluation ids for the distinct submissions, continuing after the stored ones."""
    subs = load_table(spark, folder, "score_batches").select("submission_id").distinct()
    evaluations = load_table(spark, folder, "evaluations")
    return _assign_ids(subs, evaluations, "submission_id", "new_id", "evaluation_id")


def insert_if_absent(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Batch rows with new (response, evaluator, criterion) keys, appended to an evaluations table.

    ``target`` is the table to extend. If it does not exist yet (by default it is a new table in the
    shared folder), it starts as a copy of the stored evaluations. Keys and ids are checked against the
    target, so a second run adds nothing. The input tables are not modified.
    """
    batch = load_table(spark, folder, "score_batches")
    target = target or f"{new_output_dir(spark, 'insert_if_absent')}/evaluations.parquet"
    if not path_exists(spark, target):
        load_table(spark, folder, "evaluations").write.parquet(target)
    evaluations = spark.read.schema(EVALUATIONS).parquet(target)
    added = _insert_if_absent(batch, evaluations)
    added = _assign_ids(added, evaluations, "submission_id", "evaluation_id")
    stage = f"{target}.staging-{uuid.uuid4().hex}"
    added.write.mode("errorifexists").parquet(stage)
    staged = spark.read.parquet(stage)
    staged.select(
        "evaluation_id", *EVALUATION_KEY, "score", "comments", "evaluated_at"
    ).write.mode("append").parquet(target)
    return staged.select(*EVALUATION_KEY, "submission_id", "score")
