"""Incremental refresh of the stored performance summary.

The summary is stored as additive sums per (model name, category, criterion). Evaluations are taken
in slices of increasing ``evaluation_id``; each slice's sums are merged into the stored sums and
written as a new version, and only then is the slice's upper bound recorded in the progress log.
A restart reads the log, continues after the last recorded bound and ignores any version written
after it, so no slice is merged twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.scores import SUM_COLUMNS, merge_sums
from scorelens.operators.reports import response_sums, summary_from_sums, with_prompt
from scorelens.sources.storage import new_output_dir, path_exists
from scorelens.sources.tables import EvalTables, load_tables

SUMMARY_KEYS = ("model_name", "category", "criteria_name")


def slice_sums(db: EvalTables, lo: int, hi: int) -> DataFrame:
    """Summary sums of the evaluations with ``lo < evaluation_id <= hi``."""
    part = db.replace(evaluations=db.evaluations.where((F.col("evaluation_id") > lo) & (F.col("evaluation_id") <= hi)))
    df = with_prompt(response_sums(part, "criteria_id"), part, "category").join(
        part.evaluation_criteria.select("criteria_id", "criteria_name"), "criteria_id"
    )
    return df.groupBy(*SUMMARY_KEYS).agg(*merge_sums())


def refresh_summary(spark: SparkSession, folder: str, state_dir: str, slice_width: int, max_slices: int | None = None) -> DataFrame:
    """Merge pending slices of width ``slice_width`` ids into the summary stored in ``state_dir``.

    ``max_slices`` bounds the slices merged in this run (a planned stop); the next run resumes.
    Returns the current summary.
    """
    db = load_tables(spark, folder)
    log_path = f"{state_dir}/progress"
    done = 0
    last_version = None
    if path_exists(spark, log_path):
        progress = spark.read.parquet(log_path).orderBy(F.col("upper").desc()).first()
        done, last_version = int(progress["upper"]), progress["version"]
    top = db.evaluations.agg(F.max("evaluation_id")).first()[0] or 0
    merged = 0
    while done < top and (max_slices is None or merged < max_slices):
        # Rows that arrive later start above the largest id seen now, so the log must not go beyond it.
        hi = min(done + slice_width, top)
        new = slice_sums(db, done, hi)
        if last_version is not None:
            new = spark.read.parquet(f"{state_dir}/versions/{last_version}").unionByName(new).groupBy(*SUMMARY_KEYS).agg(
                *merge_sums()
            )
        version = uuid.uuid4().hex
        new.select(*SUMMARY_KEYS, *SUM_COLUMNS).write.mode("errorifexists").parquet(f"{state_dir}/versions/{version}")
        spark.createDataFrame([(hi, version)], "upper long, version string").write.mode("append").parquet(log_path)
        done, last_version, merged = hi, version, merged + 1
    if last_version is None:
        return summary_from_sums(slice_sums(db, 0, 0))
    return summary_from_sums(spark.read.parquet(f"{state_dir}/versions/{last_version}"))


def incremental_summary_refresh(spark: SparkSession, folder: str, num_slices: int = 4) -> DataFrame:
    """Build the summary from scratch in ``num_slices`` id slices; equals the batch summary."""
    db = load_tables(spark, folder)
    top = db.evaluations.agg(F.max("evaluation_id")).first()[0] or 0
    width = max(1, -(-int(top) // num_slices))
    return refresh_summary(spark, folder, new_output_dir(spark, "incremental_summary_refresh"), width)
