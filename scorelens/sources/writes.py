"""Appending rows and giving them ids.

Stored tables are Parquet datasets. Appends add files (``mode("append")``); nothing is rewritten in
place. Ids continue after the largest existing id by an offset, so they are unique, increase with
the ordering key, and do not depend on partitioning or task order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelens.schema import PRIMARY_KEYS, SCHEMAS

# Columns that default to the insertion time when a new row omits them.
DEFAULT_NOW_COLUMNS = ("created_at", "generated_at", "evaluated_at")

EVALUATION_KEY = ("response_id", "evaluator_id", "criteria_id")


def max_id(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the largest value of ``column`` (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("m")).scalar()


def assign_ids(rows: DataFrame, existing: DataFrame, order_by: str, id_col: str, existing_id: str | None = None) -> DataFrame:
    """Give each row a new id ``max(existing id) + order_by``.

    ``order_by`` must be a unique positive integer key of ``rows`` (such as a submission id). The new
    ids are unique, greater than every existing id and increase with ``order_by``; the same input
    gives the same ids on any partitioning, and no global sort or single-task window is needed.
    """
    base = max_id(existing, existing_id or id_col)
    return rows.withColumn(id_col, (base + F.col(order_by)).cast("bigint"))


def new_rows(
    spark: SparkSession,
    existing: DataFrame,
    table: str,
    rows: Sequence[dict],
    now,
) -> DataFrame:
    """Rows to append to ``table``: given columns as they are, omitted timestamps set to ``now``,
    other omitted columns null, and (unless given) ids continuing after the largest existing id
    in the given order."""
    schema = SCHEMAS[table]
    pk = PRIMARY_KEYS[table]
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    if unknown:
        raise ValueError(f"unknown columns for {table}: {sorted(unknown)}")
    given = [c for c in names if any(c in r for r in rows)]
    fields = [f for f in schema.fields if f.name in given]
    data = [tuple([i + 1] + [r.get(f.name) for f in fields]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, T.StructType([T.StructField("_seq", T.LongType())] + fields))
    if pk not in given:
        df = assign_ids(df, existing, "_seq", pk)
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in DEFAULT_NOW_COLUMNS:
            cols.append(F.lit(now).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_prompts(
    spark: SparkSession,
    prompts: DataFrame,
    rows: Sequence[tuple[str, str, str | None]],
    now,
) -> DataFrame:
    """New prompt rows for ``rows`` of (prompt_text, category, difficulty_level), created at ``now``.

    Ids continue after the largest existing prompt id in the given order.
    """
    keys = ("prompt_text", "category", "difficulty_level")
    return new_rows(spark, prompts, "prompts", [dict(zip(keys, r)) for r in rows], now)


def insert_if_absent(batch: DataFrame, table: DataFrame, key: Iterable[str] = EVALUATION_KEY, order_by: str = "submission_id") -> DataFrame:
    """Batch rows whose key is absent from ``table``; among batch rows sharing a new key, the one
    with the lowest ``order_by`` (exact copies count once)."""
    key = list(key)
    # Only stored keys that the batch names matter; finding them with a semi join against the
    # (small) batch keys scans the stored table without shuffling it.
    named = table.select(*key).join(batch.select(*key).distinct(), key, "left_semi").distinct()
    new = batch.join(named, key, "left_anti")
    first = new.groupBy(*key).agg(F.min(order_by).alias(order_by))
    return new.join(first, [*key, order_by], "left_semi").dropDuplicates([order_by])



def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)
