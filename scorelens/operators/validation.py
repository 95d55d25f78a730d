"""Audits. Each returns the offending rows, so an empty result passes.

The table-wide audits share one output shape, ``table_name, rule, row_id``, where ``row_id`` is the
row's first-column id as bigint; identical findings appear once. Each audit scans a table once and
emits its findings with ``explode`` over an array of rule names, so adding a rule adds no scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.functions.text import word_count
from scorelens.schema import (
    DIFFICULTY_LEVELS,
    EVALUATOR_TYPES,
    FOREIGN_KEYS,
    MAX_LENGTHS,
    PRIMARY_KEYS,
    REQUIRED,
    SCORE_MAX,
    SCORE_MIN,
    UNIQUE_KEYS,
)
from scorelens.sources.tables import EvalTables

FINDING_COLUMNS = ("table_name", "rule", "row_id")


def incomplete_responses(responses: DataFrame) -> DataFrame:
    """Responses missing text, word count or latency."""
    missing = F.col("response_text").isNull() | F.col("word_count").isNull() | F.col("latency_ms").isNull()
    return responses.where(missing).select("response_id", "prompt_id", "model_id")


def out_of_range_scores(evaluations: DataFrame, lo: float = SCORE_MIN, hi: float = SCORE_MAX) -> DataFrame:
    """Rows whose non-null score lies outside [lo, hi]."""
    return evaluations.where(F.col("score").isNotNull() & ~F.col("score").between(lo, hi))


def unevaluated_responses(responses: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Responses with no evaluation row at all (null scores count as evaluated)."""
    scored = evaluations.select("response_id").distinct()
    return responses.join(scored, "response_id", "left_anti").select("response_id", "model_id", "prompt_id")


def orphan_responses(responses: DataFrame, prompts: DataFrame) -> DataFrame:
    """Responses whose prompt id matches no prompt."""
    return responses.join(prompts.select("prompt_id"), "prompt_id", "left_anti").select("response_id")


def duplicate_generations(responses: DataFrame) -> DataFrame:
    """(prompt, model) pairs with more than one response, and the lowest response id."""
    return (
        responses.groupBy("prompt_id", "model_id")
        .agg(F.count(F.lit(1)).alias("num_responses"), F.min("response_id").alias("first_response_id"))
        .where(F.col("num_responses") > 1)
    )


def word_count_mismatch(responses: DataFrame) -> DataFrame:
    """Responses whose recorded word count differs from the count of words in the text."""
    r = responses.where(F.col("response_text").isNotNull() & F.col("word_count").isNotNull())
    r = r.withColumn("computed_count", word_count("response_text"))
    return r.where(F.col("word_count") != F.col("computed_count")).select(
        "response_id", "word_count", "computed_count"
    )


def _findings(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows of ``df`` matching any rule, one finding per (row, rule), duplicates removed."""
    if not rules:
        return _empty(df)
    pk = PRIMARY_KEYS[table]
    hits = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return (
        df.select(F.col(pk).cast("bigint").alias("row_id"), hits.alias("rules"))
        .where(F.size("rules") > 0)
        .select(F.lit(table).alias("table_name"), F.explode("rules").alias("rule"), "row_id")
        .distinct()
    )


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "table_name string, rule string, row_id bigint")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def not_null_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED[table]]


def domain_rules(table: str) -> list[tuple[str, Column]]:
    rules: list[tuple[str, Column]] = []
    if table == "prompts":
        rules.append(("domain:difficulty_level", ~F.col("difficulty_level").isin(*DIFFICULTY_LEVELS)))
    if table == "evaluators":
        rules.append(("domain:evaluator_type", ~F.col("evaluator_type").isin(*EVALUATOR_TYPES)))
    if table == "evaluations":
        rules.append(("domain:score", ~F.col("score").between(SCORE_MIN, SCORE_MAX)))
    for col, limit in MAX_LENGTHS.get(table, {}).items():
        rules.append((f"length:{col}", F.length(col) > limit))
    # A null comparison is null, which never fires: nulls pass domain checks.
    return [(name, F.coalesce(cond, F.lit(False))) for name, cond in rules]


def check_not_null(db: EvalTables) -> DataFrame:
    """Nulls in required columns and primary keys of the six tables."""
    return _union([_findings(df, t, not_null_rules(t)) for t, df in db.items()])


def check_domains(db: EvalTables) -> DataFrame:
    """Values outside their lists or range, and texts longer than declared."""
    return _union([_findings(df, t, domain_rules(t)) for t, df in db.items() if domain_rules(t)])


def unique_findings(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """Every row of a group whose non-null key occurs in more than one row."""
    rule = "unique:" + ",".join(key)
    pk = PRIMARY_KEYS[table]
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    rows = df.where(present)
    repeated = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(*key)
    if key == (pk,):
        return repeated.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(pk).cast("bigint").alias("row_id"))
    return (
        rows.join(repeated, list(key), "left_semi")
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(pk).cast("bigint").alias("row_id"))
        .distinct()
    )


def check_unique(db: EvalTables) -> DataFrame:
    """Repeated primary keys, criterion names and evaluation (response, evaluator, criterion)."""
    parts = []
    for t, df in db.items():
        parts.append(unique_findings(df, t, (PRIMARY_KEYS[t],)))
        for key in UNIQUE_KEYS.get(t, ()):
            parts.append(unique_findings(df, t, key))
    return _union(parts)


def fk_findings(child: DataFrame, parent: DataFrame, table: str, column: str, parent_column: str) -> DataFrame:
    """Child rows whose non-null foreign key has no parent."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    pk = PRIMARY_KEYS[table]
    return (
        child.where(F.col(column).isNotNull())
        .join(keys, column, "left_anti")
        .select(F.lit(table).alias("table_name"), F.lit(f"fk:{column}").alias("rule"), F.col(pk).cast("bigint").alias("row_id"))
        .distinct()
    )


def check_foreign_keys(db: EvalTables) -> DataFrame:
    """Broken foreign keys of responses and evaluations."""
    return _union(
        [
            fk_findings(getattr(db, fk.child), getattr(db, fk.parent), fk.child, fk.column, fk.parent_column)
            for fk in FOREIGN_KEYS
        ]
    )


def validate_all(db: EvalTables) -> DataFrame:
    """Every finding of the four table audits, each once.

    Required-column and domain rules share one scan per table. Each part is already free of
    repeats and the parts have different rule names, so their union needs no further shuffle.
    """
    row_rules = [_findings(df, t, not_null_rules(t) + domain_rules(t)) for t, df in db.items()]
    return _union(row_rules + [check_unique(db), check_foreign_keys(db)])
