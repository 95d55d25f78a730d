"""Typed scans of the evaluation tables.

Tables are stored as Parquet, one dataset per table named ``<table>.parquet`` under a folder.
Every scan reads with the declared schema and selects the declared columns with their declared
types; Catalyst prunes unused columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.schema import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` from ``df`` with their declared types."""
    schema = SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Typed scan of one stored table; no row is dropped, added or changed.

    The declared schema is handed to the reader, so planning a query reads no file footers (about a
    second per query on six tables). Stored columns must have the declared physical types or ones
    the Parquet reader widens to them (such as int to bigint).
    """
    return conform(spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name)), name)


@dataclass(frozen=True)
class EvalTables:
    """The six tables of the evaluation model, as DataFrames."""

    llm_models: DataFrame
    prompts: DataFrame
    ai_responses: DataFrame
    evaluators: DataFrame
    evaluation_criteria: DataFrame
    evaluations: DataFrame

    def replace(self, **tables: DataFrame) -> "EvalTables":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(tables)
        return EvalTables(**values)

    def items(self):
        return [(k, getattr(self, k)) for k in self.__dataclass_fields__]


def load_tables(spark: SparkSession, folder: str) -> EvalTables:
    """Lazy typed scans of the six tables stored under ``folder``."""
    return EvalTables(
        **{name: load_table(spark, folder, name) for name in EvalTables.__dataclass_fields__}
    )


def spread(df: DataFrame) -> DataFrame:
    """``df`` split over at least the session's default parallelism before CPU-heavy per-row work.

    A large table already arrives in many splits and is returned as is; a table stored as a few
    big row groups would otherwise run its per-row work (text shingling, row generation) in one or
    two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
