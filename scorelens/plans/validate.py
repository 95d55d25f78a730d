"""Audit job: every key, required-column, domain, length and foreign-key violation of the six
tables, written to an audit table and returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelens.operators.validation import validate_all
from scorelens.sources.storage import new_output_dir
from scorelens.sources.tables import load_tables


def write_findings(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Audit the tables under ``folder`` and write the findings to ``out_path``."""
    validate_all(load_tables(spark, folder)).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def validate_evaluation_data(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the stored tables into a new audit table and return its findings."""
    out = new_output_dir(spark, "validate_evaluation_data")
    return write_findings(spark, folder, f"{out}/findings.parquet")
