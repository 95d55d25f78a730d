"""Cleaning job: remove duplicate prompts with their responses and scores, normalise categories,
trim response text and fill missing word counts, and write the cleaned tables to a new folder.

The duplicate ids are computed once and written, so the three removals reuse one small table
instead of recomputing the text aggregation. Responses to remove are taken from the responses
before removal. The input folder is never modified, and running the job on its own output
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators import cleaning as C
from scorelens.sources.storage import new_output_dir, write_all
from scorelens.sources.tables import EvalTables, load_table, load_tables, table_path

CLEANED_TABLES = ("prompts", "ai_responses", "evaluations")


def clean_tables(spark: SparkSession, db: EvalTables, work_dir: str) -> EvalTables:
    """Cleaned prompts, responses and evaluations (dimensions unchanged)."""
    dup_path = f"{work_dir}/duplicate_prompt_ids.parquet"
    C.duplicate_prompt_ids(db.prompts).write.mode("overwrite").parquet(dup_path)
    dup_ids = spark.read.parquet(dup_path)
    evaluations = C.cascade_evaluations(db.evaluations, db.ai_responses, dup_ids)
    responses = C.impute_word_counts(C.trim_responses(C.cascade_responses(db.ai_responses, dup_ids)))
    prompts = C.normalize_categories(C.dedup_prompts(db.prompts, dup_ids))
    return db.replace(prompts=prompts, ai_responses=responses, evaluations=evaluations)


def write_tables(db: EvalTables, folder: str) -> None:
    """Write all six tables under ``folder``, as concurrent jobs."""
    write_all((df, table_path(folder, name)) for name, df in db.items())


def run_clean(spark: SparkSession, folder: str, out_dir: str | None = None) -> tuple[str, DataFrame]:
    """Clean the tables under ``folder`` into ``out_dir``; return it with per-table row counts."""
    out_dir = out_dir or new_output_dir(spark, "clean_evaluation_data")
    db = load_tables(spark, folder)
    cleaned = clean_tables(spark, db, f"{out_dir}/_work")
    write_tables(cleaned, f"{out_dir}/tables")
    counts = None
    for name in CLEANED_TABLES:
        row = _count_row(spark, name, getattr(db, name), load_table(spark, f"{out_dir}/tables", name))
        counts = row if counts is None else counts.unionByName(row)
    return f"{out_dir}/tables", counts


def _count_row(spark: SparkSession, name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    b = before.agg(F.count(F.lit(1)).alias("n")).scalar()
    a = after.agg(F.count(F.lit(1)).alias("n")).scalar()
    return spark.range(1).select(
        F.lit(name).alias("table_name"), b.cast("bigint").alias("rows_before"), a.cast("bigint").alias("rows_after")
    )


def clean_evaluation_data(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the stored tables into a new folder and report rows before and after per table."""
    _, counts = run_clean(spark, folder)
    return counts


def cleaning_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the stored tables into a new folder and write beside them what was removed or changed.

    The log lets people review the loss before reports rely on the cleaned tables.
    """
    out = new_output_dir(spark, "cleaning_change_log")
    run_clean(spark, folder, out)
    db = load_tables(spark, folder)
    dup_ids = spark.read.parquet(f"{out}/_work/duplicate_prompt_ids.parquet")
    C.cleaning_changes(db.prompts, db.ai_responses, db.evaluations, dup_ids).write.parquet(f"{out}/change_log.parquet")
    return spark.read.parquet(f"{out}/change_log.parquet")
