"""The full run: clean the stored tables into a new folder, audit the cleaned tables, and rank
each model name within each normalised prompt category.

Scores that break the rules and keys without parents are reported by the audit, not removed;
the ranking's inner joins drop broken keys on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelens.operators.reports import rank_models_in_category
from scorelens.operators.validation import validate_all
from scorelens.plans.clean import run_clean
from scorelens.sources.storage import new_output_dir, write_all
from scorelens.sources.tables import load_tables


def run_end_to_end(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Run clean, audit and ranking into ``out_dir``; return the paths written."""
    cleaned, _ = run_clean(spark, folder, f"{out_dir}/clean")
    findings = f"{out_dir}/audit/findings.parquet"
    ranking = f"{out_dir}/report/category_ranking.parquet"
    db = load_tables(spark, cleaned)
    # The audit and the ranking both read the cleaned tables and run as concurrent jobs.
    write_all([(validate_all(db), findings), (rank_models_in_category(db), ranking)])
    return {"cleaned": cleaned, "findings": findings, "ranking": ranking}


def end_to_end_evaluation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, audit and rank; return the stored category ranking."""
    paths = run_end_to_end(spark, folder, new_output_dir(spark, "end_to_end_evaluation_run"))
    return spark.read.parquet(paths["ranking"])
