"""Intermediate tables of jobs with several steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scorelens.sources.storage import new_output_dir


#: Bytes of rows that Spark hands to a Python worker at a time.
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in batches of ``BATCH_BYTES`` at most, for the rest of the session.

    Spark's own limit is 64 MB, which the executor and each of its Python workers hold several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes what a query has shuffled as soon as the query ends.

    Otherwise it does so at some later time, and the steps of a job pile up on disk. It suits steps that store their results.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did it, and Spark plans
    them by the true size of the table: small ones are broadcast, and large joins can split hot keys.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
