"""Stream sources, sinks and runners shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorelens.schema import SCHEMAS
from scorelens.sources.tables import conform, table_path


def table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files at ``path`` (a folder of files, or one file) as a stream with the declared schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if _is_file(spark, path):
        # A file stream source lists a folder; a single stored file is matched by a one-element glob.
        parent, file = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{file}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(path), name)


def evaluation_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The evaluations at ``path`` as a stream."""
    return table_stream(spark, path, "evaluations", max_files_per_trigger)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def unique_evaluations(stream: DataFrame) -> DataFrame:
    """Each ``evaluation_id`` once, however late its copy arrives."""
    return stream.dropDuplicates(["evaluation_id"])


def overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces the table at ``path`` with the batch.

    Used with complete output, where every batch carries the whole result; replaying a batch
    writes the same table again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_to_end(writer, checkpoint: str) -> None:
    """Start a query on everything available now, wait for it, and raise its error if any."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def source_path(folder: str) -> str:
    """Where the evaluations of ``folder`` are read from."""
    return table_path(folder, "evaluations")
