"""Loading job: read the six raw tables with their declared types, enforce the declared
constraints parents first, write accepted rows as typed tables and quarantine the rest.

A row is rejected, in this order of rules, when a required column is null, a text is longer than
declared, a constrained value is outside its list or range, a foreign key has no accepted parent,
or it repeats a unique key of an earlier (lower-id) row. Each table is classified in one pass and
written once, partitioned by status, so accepted and rejected rows come from the same computation.
Children are checked against the accepted parents read back from storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.operators.validation import domain_rules, not_null_rules
from scorelens.schema import CORE_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, UNIQUE_KEYS
from scorelens.sources.storage import new_output_dir
from scorelens.sources.tables import load_table


def _first_rule(rules: list[tuple[str, Column]]) -> Column:
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in rules]) if rules else F.lit(None).cast("string")


def classify(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` with a ``rule`` column naming the first broken rule, null for accepted rows."""
    out = df.withColumn("rule", _first_rule(not_null_rules(table) + domain_rules(table)))
    for fk in FOREIGN_KEYS:
        if fk.child != table:
            continue
        keys = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct()
        keys = keys.withColumn(f"_has_{fk.column}", F.lit(True))
        out = out.join(keys, fk.column, "left").withColumn(
            "rule",
            F.coalesce(F.col("rule"), F.when(F.col(f"_has_{fk.column}").isNull(), F.lit(f"fk:{fk.column}"))),
        ).drop(f"_has_{fk.column}")
    pk = PRIMARY_KEYS[table]
    for key in ((pk,), *UNIQUE_KEYS.get(table, ())):
        out = _reject_repeats(out, pk, key)
    return out.select(*df.columns, "rule")


def _reject_repeats(df: DataFrame, pk: str, key: tuple[str, ...]) -> DataFrame:
    """Among surviving rows sharing ``key``, keep one copy of the lowest-``pk`` row.

    The lowest id per key is a map-side-combined aggregate; only exact copies of that row are then
    ranked, within their own id, so no task holds a whole hot key.
    """
    name = "unique:" + ",".join(key)
    alive = F.col("rule").isNull()
    first = df.where(alive).groupBy(*key).agg(F.min(pk).alias("_first"))
    out = df.join(first, list(key), "left")
    # Only surviving rows are ranked within their id; rejected rows are spread by a row hash so
    # that, say, many rows with a null id never share one window partition.
    spread = F.when(F.col("_alive"), F.lit(0)).otherwise(F.xxhash64(*df.columns))
    copies = F.row_number().over(Window.partitionBy(pk, "_alive", spread).orderBy(F.lit(1)))
    out = out.withColumn("_alive", alive)
    out = out.withColumn(
        "rule",
        F.when(F.col("rule").isNotNull(), F.col("rule"))
        .when(F.col(pk) != F.col("_first"), F.lit(name))
        .when(copies > 1, F.lit(name)),
    )
    return out.drop("_first", "_alive")


# Tables in dependency waves: each wave's parents are all in earlier waves.
LOAD_WAVES = (
    ("llm_models", "prompts", "evaluators", "evaluation_criteria"),
    ("ai_responses",),
    ("evaluations",),
)


def _load_one(spark: SparkSession, folder: str, out_dir: str, table: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """Classify and write one table against already accepted parents; return its counts row."""
    raw = load_table(spark, folder, table)
    staged = f"{out_dir}/staging/{table}"
    classify(raw, table, accepted).withColumn(
        "status", F.when(F.col("rule").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    ).write.mode("errorifexists").partitionBy("status").parquet(staged)
    rows = spark.read.parquet(staged)
    good = rows.where(F.col("status") == "accepted").drop("status", "rule")
    good.write.mode("errorifexists").parquet(f"{out_dir}/accepted/{table}.parquet")
    rows.where(F.col("status") == "rejected").select(
        F.lit(table).alias("table_name"),
        "rule",
        F.col(PRIMARY_KEYS[table]).cast("bigint").alias("row_id"),
        F.to_json(F.struct(*raw.columns)).alias("record"),
    ).write.mode("errorifexists").parquet(f"{out_dir}/rejected/{table}.parquet")
    return rows.groupBy().agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("status") == "accepted", 1)).alias("rows_accepted"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rows_rejected"),
    ).select(F.lit(table).alias("table_name"), "rows_read", "rows_accepted", "rows_rejected")


def run_load(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load, classify and write every table, parents first; return per-table counts.

    Tables of one dependency wave run as concurrent jobs. Accepted rows land in
    ``accepted/<table>.parquet`` and all rejected rows, with table name and rule, in
    ``quarantine.parquet``.
    """
    accepted: dict[str, DataFrame] = {}
    counts: dict[str, DataFrame] = {}
    for wave in LOAD_WAVES:
        with ThreadPoolExecutor(max_workers=len(wave)) as pool:
            done = {t: pool.submit(_load_one, spark, folder, out_dir, t, dict(accepted)) for t in wave}
            for t, fut in done.items():
                counts[t] = fut.result()
        for t in wave:
            accepted[t] = spark.read.parquet(f"{out_dir}/accepted/{t}.parquet")
    rejected = [spark.read.parquet(f"{out_dir}/rejected/{t}.parquet") for t in CORE_TABLES]
    reduce(lambda a, b: a.unionByName(b), rejected).write.mode("errorifexists").parquet(f"{out_dir}/quarantine.parquet")
    return reduce(lambda a, b: a.unionByName(b), [counts[t] for t in CORE_TABLES])


def load_evaluation_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored tables into accepted and quarantined tables; report counts per table."""
    return run_load(spark, folder, new_output_dir(spark, "load_evaluation_tables"))
