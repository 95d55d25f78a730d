"""Following responses and their scores as both arrive, to flag responses that nobody scores in time.

All that a response's status needs is its deadline and its earliest score. Earliest scores merge in any order, and merging
one twice changes nothing. So each micro-batch only stores what it has seen of each response, whichever stream is ahead,
and a score that arrives late still counts. Every few micro-batches, these pieces are merged into one table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.sources.storage import new_output_dir, path_exists
from scorelens.sources.tables import table_path
from scorelens.streaming.common import run_to_end, table_stream

LIMIT_HOURS = 72
#: Micro-batches after which their pieces are merged.
MERGE_EVERY = 16

SEEN = "response_id bigint, response struct<generated_at:timestamp_ntz,model_id:int>, first_evaluated_at timestamp_ntz, latest_at timestamp_ntz"


def _merged(seen: DataFrame) -> DataFrame:
    """One row per response from any number of pieces."""
    return seen.groupBy("response_id").agg(
        F.min("response").alias("response"),
        F.min("first_evaluated_at").alias("first_evaluated_at"),
        F.max("latest_at").alias("latest_at"),
    )


def _pieces(spark: SparkSession, state: str, last: int) -> DataFrame:
    """What has been seen up to micro-batch ``last``: the newest merged table and the pieces after it."""
    start = (last + 1) // MERGE_EVERY * MERGE_EVERY
    paths = [f"{state}/merged/before={start}"] if start else []
    paths += [f"{state}/seen/batch={i}" for i in range(start, last + 1)]
    return reduce(DataFrame.unionByName, [spark.read.schema(SEEN).parquet(p) for p in paths if path_exists(spark, p)])


def review_status(seen: DataFrame, hours: int = LIMIT_HOURS) -> DataFrame:
    """The status of each response that has arrived: reviewed, overdue, or open while its time runs."""
    rows = _merged(seen)
    now = rows.agg(F.max("latest_at").alias("now"))
    deadline = F.col("response.generated_at") + F.make_dt_interval(hours=F.lit(hours))
    first = F.when(F.col("first_evaluated_at") <= deadline, F.col("first_evaluated_at"))
    status = F.when(first.isNotNull(), "reviewed").when(F.col("now") > deadline, "overdue").otherwise("open")
    return rows.where(F.col("response").isNotNull()).join(F.broadcast(now)).select(
        "response_id", "response.model_id", "response.generated_at", first.alias("first_evaluated_at"), status.alias("status")
    )


def run_review_deadlines(
    spark: SparkSession, responses: str, evaluations: str, state: str, hours: int = LIMIT_HOURS, max_files: int | None = None
) -> DataFrame:
    """Stream both tables into ``state`` and return the status of every response; a later call continues."""
    none = lambda kind: F.lit(None).cast(kind)
    made = table_stream(spark, responses, "ai_responses", max_files).select(
        "response_id", F.struct("generated_at", "model_id").alias("response"), none("timestamp_ntz").alias("first_evaluated_at"),
        F.col("generated_at").alias("latest_at"),
    )
    scored = table_stream(spark, evaluations, "evaluations", max_files).select(
        "response_id", none("struct<generated_at:timestamp_ntz,model_id:int>").alias("response"),
        F.col("evaluated_at").alias("first_evaluated_at"), F.col("evaluated_at").alias("latest_at"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _merged(batch).write.mode("overwrite").parquet(f"{state}/seen/batch={batch_id}")
        if (batch_id + 1) % MERGE_EVERY == 0:
            # Up to here, the pieces start from the table merged last time.
            before = batch_id + 1 - MERGE_EVERY
            parts = [f"{state}/merged/before={before}"] * (before > 0) + [f"{state}/seen/batch={i}" for i in range(before, batch_id + 1)]
            own = reduce(DataFrame.unionByName, [spark.read.schema(SEEN).parquet(p) for p in parts])
            _merged(own).write.mode("overwrite").parquet(f"{state}/merged/before={batch_id + 1}")
        spark.createDataFrame([(batch_id,)], "last int").coalesce(1).write.mode("overwrite").parquet(f"{state}/last")

    run_to_end(made.unionByName(scored).writeStream.foreachBatch(write), f"{state}/checkpoint")
    last = spark.read.parquet(f"{state}/last").first()
    return review_status(_pieces(spark, state, last["last"]), hours)


def stream_review_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    """Which responses were scored within three days, from streams over the stored responses and scores."""
    state = new_output_dir(spark, "stream_review_deadlines")
    return run_review_deadlines(spark, table_path(folder, "ai_responses"), table_path(folder, "evaluations"), state)
