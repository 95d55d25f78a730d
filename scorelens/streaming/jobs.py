"""Streaming reports.

Each job has a ``run_*`` function that processes whatever is available in a source folder into a
state folder (checkpoint plus result tables) and can be called again later to continue, and a
``(spark, folder)`` function that streams a stored table from scratch into a new state folder.

The leaderboard and running-score jobs keep additive sums (per model name, or per model and day). Each
micro-batch adds its sums to those of the batch before it, stores them in its own folder and then replaces
the result table, so a late score revises its day and every later running value; the daily volume keeps its sums in the state store and
writes the complete, small result on every micro-batch. Row-level sinks write each micro-batch to its own folder, replaced on
replay, so a batch retried after a failure is not written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.scores import merge_sums, rounded_mean, score_sums
from scorelens.operators.reports import running_from_daily
from scorelens.schema import SCORE_MAX, SCORE_MIN
from scorelens.sources.storage import new_output_dir, path_exists
from scorelens.sources.tables import load_table
from scorelens.streaming.common import (
    evaluation_stream,
    overwrite_each_batch,
    run_to_end,
    source_path,
    unique_evaluations,
)

QUARANTINE_REASONS = ("score_range", "unknown_response", "unknown_evaluator", "unknown_criterion")


def _sums_by_model(spark: SparkSession, tables: str, keys: list[str], state: str, finish: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function that keeps score sums per ``keys`` and the result table made from them.

    Sums of all batches up to this one go to ``state/batch_sums/batch=<id>``. A replayed batch starts again from
    the batch before it, so nothing counts twice. ``finish`` turns the sums into the table at ``state/result``.

    Responses are looked up only for the response ids the batch names (a semi join against the
    batch's keys), so the response table is scanned but not shuffled per micro-batch.
    """
    responses = load_table(spark, tables, "ai_responses").select("response_id", "model_id", "generated_at")
    models = load_table(spark, tables, "llm_models").select("model_id", "model_name")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice below
        per_response = batch.groupBy("response_id").agg(*score_sums())
        named = responses.join(per_response.select("response_id"), "response_id", "left_semi")
        joined = per_response.join(named, "response_id").join(models, "model_id")
        joined = joined.withColumn("response_date", F.to_date("generated_at"))
        sums = joined.groupBy(*keys).agg(*merge_sums())
        before, own = (f"{state}/batch_sums/batch={i}" for i in (batch_id - 1, batch_id))
        if path_exists(spark, before):
            sums = spark.read.parquet(before).unionByName(sums).groupBy(*keys).agg(*merge_sums())
        sums.write.mode("overwrite").parquet(own)
        batch.unpersist()
        finish(spark.read.parquet(own)).write.mode("overwrite").parquet(f"{state}/result")

    return write


def _leaderboard(sums: DataFrame) -> DataFrame:
    return sums.select(
        "model_name", rounded_mean().alias("avg_score"), F.col("n_rows").cast("bigint").alias("num_evaluations")
    )


def run_model_leaderboard(spark: SparkSession, source: str, tables: str, state: str, max_files: int | None = None) -> DataFrame:
    """Stream ``source`` into the leaderboard at ``state/result``, current after each micro-batch; return it."""
    stream = unique_evaluations(evaluation_stream(spark, source, max_files))
    write = _sums_by_model(spark, tables, ["model_name"], state, _leaderboard)
    run_to_end(stream.writeStream.foreachBatch(write), f"{state}/checkpoint")
    return spark.read.parquet(f"{state}/result")


def run_running_model_score(spark: SparkSession, source: str, tables: str, state: str, max_files: int | None = None) -> DataFrame:
    """Stream ``source`` into the daily and running means at ``state/result``; return them."""
    stream = unique_evaluations(evaluation_stream(spark, source, max_files))
    write = _sums_by_model(spark, tables, ["model_name", "response_date"], state, running_from_daily)
    run_to_end(stream.writeStream.foreachBatch(write), f"{state}/checkpoint")
    return spark.read.parquet(f"{state}/result")


def run_daily_evaluation_volume(spark: SparkSession, source: str, tables: str, state: str, max_files: int | None = None) -> DataFrame:
    """Stream ``source`` into score counts per evaluation day and evaluator type."""
    stream = unique_evaluations(evaluation_stream(spark, source, max_files))
    types = load_table(spark, tables, "evaluators").select("evaluator_id", "evaluator_type")
    per_day = (
        stream.join(types, "evaluator_id", "left")
        .withColumn("evaluation_date", F.to_date("evaluated_at"))
        .groupBy("evaluation_date", "evaluator_type")
        .agg(*score_sums())
    )
    result = f"{state}/result"
    run_to_end(per_day.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(result)), f"{state}/checkpoint")
    return spark.read.parquet(result).select(
        "evaluation_date",
        "evaluator_type",
        F.col("n_rows").cast("bigint").alias("num_scores"),
        (F.col("n_rows") - F.col("n_scores")).cast("bigint").alias("num_null_scores"),
        rounded_mean().alias("avg_score"),
    )


def run_dedup_evaluations(spark: SparkSession, source: str, state: str, max_files: int | None = None) -> DataFrame:
    """Append each evaluation id once to the sink under ``state``; return the sink."""
    stream = unique_evaluations(evaluation_stream(spark, source, max_files))
    sink = f"{state}/evaluations"
    run_to_end(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), f"{state}/checkpoint")
    return spark.read.schema(stream.schema).parquet(sink)


def quarantine_reason(df: DataFrame) -> F.Column:
    """The first failing check of a flagged row, or null for a valid row."""
    return (
        F.when(F.col("score").isNotNull() & ~F.col("score").between(SCORE_MIN, SCORE_MAX), QUARANTINE_REASONS[0])
        .when(F.col("_response").isNull(), QUARANTINE_REASONS[1])
        .when(F.col("_evaluator").isNull(), QUARANTINE_REASONS[2])
        .when(F.col("_criterion").isNull(), QUARANTINE_REASONS[3])
    )


def run_score_quarantine(spark: SparkSession, source: str, tables: str, state: str, max_files: int | None = None) -> DataFrame:
    """Split the stream into a clean evaluations sink and a quarantine with reasons.

    Lookups run inside each micro-batch: the batch's keys are small, so the response, evaluator
    and criterion tables are only filtered by semi joins against them, never shuffled per batch.
    """
    stream = unique_evaluations(evaluation_stream(spark, source, max_files))
    columns = stream.columns
    parents = {
        "response_id": load_table(spark, tables, "ai_responses").select("response_id"),
        "evaluator_id": load_table(spark, tables, "evaluators").select("evaluator_id"),
        "criteria_id": load_table(spark, tables, "evaluation_criteria").select("criteria_id"),
    }
    marks = {"response_id": "_response", "evaluator_id": "_evaluator", "criteria_id": "_criterion"}
    valid_path, quarantine_path = f"{state}/valid", f"{state}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        flagged = batch
        for col, table in parents.items():
            found = table.join(batch.select(col).distinct(), col, "left_semi").distinct().withColumn(marks[col], F.lit(True))
            flagged = flagged.join(found, col, "left")
        flagged = flagged.withColumn("reason", quarantine_reason(flagged)).select(*columns, "reason").persist()
        flagged.where(F.col("reason").isNull()).select(*columns).write.mode("overwrite").parquet(
            f"{valid_path}/batch={batch_id}"
        )
        flagged.where(F.col("reason").isNotNull()).select("evaluation_id", "reason").write.mode("overwrite").parquet(
            f"{quarantine_path}/batch={batch_id}"
        )
        flagged.unpersist()
        batch.unpersist()

    run_to_end(stream.writeStream.foreachBatch(write), f"{state}/checkpoint")
    return spark.read.schema("evaluation_id bigint, reason string").parquet(quarantine_path).select("evaluation_id", "reason")


def stream_model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard kept by a stream over the stored evaluations."""
    return run_model_leaderboard(spark, source_path(folder), folder, new_output_dir(spark, "stream_model_leaderboard"))


def stream_running_model_score(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and running means kept by a stream over the stored evaluations."""
    return run_running_model_score(spark, source_path(folder), folder, new_output_dir(spark, "stream_running_model_score"))


def stream_daily_evaluation_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume per evaluator type kept by a stream over the stored evaluations."""
    return run_daily_evaluation_volume(
        spark, source_path(folder), folder, new_output_dir(spark, "stream_daily_evaluation_volume")
    )


def stream_dedup_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    """The stored evaluations streamed into a sink with each id once."""
    return run_dedup_evaluations(spark, source_path(folder), new_output_dir(spark, "stream_dedup_evaluations"))


def stream_score_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined evaluation ids and reasons from a stream over the stored evaluations."""
    return run_score_quarantine(spark, source_path(folder), folder, new_output_dir(spark, "stream_score_quarantine"))
