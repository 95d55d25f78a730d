"""Symmetric positive semi-definite linear systems stored as DataFrames.

The evaluator-bias and score-effect models reduce to ``A x = b`` with one unknown per evaluator or
factor level. Conjugate gradients solve it at every size: a round is one join of the sparse entries with
the current residual and one aggregation by unknown. The vectors have one row per unknown and are written
every round, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.sources.storage import new_output_dir

VECTORS = ("x", "r", "p", "s", "w")


def _with_product(entries: DataFrame, state: DataFrame) -> DataFrame:
    """``state`` with ``w = A r``. An unknown without entries gets 0."""
    residual = state.select(F.col("i").alias("j"), F.col("r").alias("value"))
    products = entries.join(residual, "j").select("i", (F.col("a") * F.col("value")).alias("w"))
    rows = state.withColumn("w", F.lit(0.0)).unionByName(products, allowMissingColumns=True)
    return rows.groupBy("i").agg(*[F.sum(v).alias(v) for v in VECTORS])


def conjugate_gradient(entries: DataFrame, rhs: DataFrame, tol: float = 1e-10, max_iter: int = 1000) -> DataFrame:
    """Solve ``A x = b`` for entries (i, j, a) of a symmetric PSD ``A``, and ``b`` and the diagonal ``d`` of ``A`` as (i, b, d).

    Unknowns are scaled by the root of their diagonal entry, which lets rare and frequent ones converge alike. If a consistent
    system has many solutions, the result is the one with the least sum of ``d x^2``. Both scalar products of a round come
    from one pass over its stored vectors. A system that is not solved to a relative residual of ``tol`` within
    ``max_iter`` rounds is an error.
    """
    spark = rhs.sparkSession
    out = new_output_dir(spark, "conjugate_gradient")
    root = F.sqrt("d")
    scaled = entries.join(rhs.select("i", root.alias("root_i")), "i").join(rhs.select(F.col("i").alias("j"), root.alias("root_j")), "j")
    scaled.select("i", "j", (F.col("a") / F.col("root_i") / F.col("root_j")).alias("a")).write.parquet(f"{out}/entries")
    entries = spark.read.parquet(f"{out}/entries")
    zero = F.lit(0.0)
    state = rhs.select("i", zero.alias("x"), (F.col("b") / root).alias("r"), zero.alias("p"), zero.alias("s"))
    start = rr = alpha = None
    beta = 0.0
    for k in range(max_iter):
        _with_product(entries, state).write.parquet(f"{out}/round-{k}")
        state = spark.read.parquet(f"{out}/round-{k}")
        r = F.col("r")
        new_rr, rw = state.agg(F.coalesce(F.sum(r * r), zero), F.coalesce(F.sum(r * F.col("w")), zero)).first()
        start = new_rr if start is None else start
        if new_rr <= tol**2 * start:
            return state.join(rhs, "i").select("i", (F.col("x") / root).alias("x"))
        if rr is None:
            alpha = new_rr / rw
        else:
            beta = new_rr / rr
            alpha = new_rr / (rw - beta * new_rr / alpha)
        rr = new_rr
        p, s = r + beta * F.col("p"), F.col("w") + beta * F.col("s")
        state = state.select("i", (F.col("x") + alpha * p).alias("x"), (r - alpha * s).alias("r"), p.alias("p"), s.alias("s"))
    raise RuntimeError(f"no solution within {max_iter} rounds")


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id that each ``i`` is linked with, directly or through others, as (i, group).

    ``links`` holds (i, j) in both directions and each id with itself. Each round passes the smallest id on to the neighbours, and
    then takes over what that id has found, so long chains need few rounds.
    """
    spark = links.sparkSession
    out = new_output_dir(spark, "linked_groups")
    groups = links.groupBy("i").agg(F.min("j").alias("group"))
    changed, k = True, 0
    while changed:
        near = links.join(groups.withColumnRenamed("i", "j"), "j").groupBy("i").agg(F.min("group").alias("near"))
        ahead = groups.select(F.col("i").alias("near"), F.col("group").alias("ahead"))
        moved = near.join(ahead, "near").join(groups, "i")
        moved.select("i", F.least("near", "ahead").alias("group"), F.col("group").alias("old")).write.parquet(f"{out}/round-{k}")
        stored = spark.read.parquet(f"{out}/round-{k}")
        changed = not stored.where(F.col("group") != F.col("old")).isEmpty()
        groups, k = stored.select("i", "group"), k + 1
    return groups
