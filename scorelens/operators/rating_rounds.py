"""Planning who rates what next, with an even load.

Each response that lacks ratings gets one more rater at a time. Each time, the open responses stand in a circle, grouped by a
rater they already have, with the most frequent of these raters last. The raters take equal arcs of the same circle, in the same order. Turning
the arcs until each one begins where its own rater's group has ended keeps everyone away from what they have rated before,
whenever that is possible at all with an even load. The few pairs left over are given to other raters one by one.

Only counts per rater reach the driver. A response's place comes from counts of hash buckets, so no group is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Responses per bucket in which places are counted off.
BUCKET_ROWS = 50_000


def _places(open_rows: DataFrame, n: int) -> DataFrame:
    """``open_rows`` with ``place``, counting from 0 within each ``group`` in an order that depends on the ids alone."""
    bucket = F.pmod(F.xxhash64("response_id"), F.lit(n // BUCKET_ROWS + 1))
    rows = open_rows.withColumn("bucket", bucket)
    sizes = rows.groupBy("group", "bucket").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("group").orderBy("bucket")) - F.col("size")
    own = F.row_number().over(Window.partitionBy("group", "bucket").orderBy(F.xxhash64("response_id"), "response_id")) - 1
    return rows.join(sizes.select("group", "bucket", before.alias("before")), ["group", "bucket"]).withColumn("place", F.col("before") + own)


def assign_once(open_rows: DataFrame, raters: list[int]) -> DataFrame:
    """``response_id``, ``taken`` and ``evaluator_id``: one more rater for each row of ``open_rows``.

    ``taken`` lists the raters that a response already has; none of them is chosen. Rows without any other rater are left out. Loads
    differ by one at most, unless the raters' past makes that impossible.
    """
    known = F.array_sort(F.array_intersect("taken", F.lit(raters).cast("array<int>")))
    rows = open_rows.select("response_id", "taken", F.get(known, F.lit(0)).alias("holder"))
    sizes = {r.holder: r["count"] for r in rows.groupBy("holder").count().collect()}
    total = sum(sizes.values())
    order = sorted(raters, key=lambda r: (sizes.get(r, 0), r))
    if not total or not order:
        return open_rows.select("response_id", "taken", F.lit(None).cast("int").alias("evaluator_id")).limit(0)
    # Group 0 has no rater yet; group i belongs to rater i of the order.
    starts, turn = [0], 0
    for i, size in enumerate([sizes.get(None, 0), *(sizes.get(r, 0) for r in order)]):
        starts.append(starts[-1] + size)
        if i:
            turn = max(turn, starts[-1] - (i - 1) * total // len(order))
    everyone = F.lit(order).cast("array<int>")
    placed = _places(rows.withColumn("group", F.coalesce(F.array_position(everyone, F.col("holder")), F.lit(0))), total)
    at: Column = F.get(F.lit(starts).cast("array<bigint>"), F.col("group").cast("int")) + F.col("place")
    placed = placed.withColumn("at", at).withColumn("arc", F.pmod(F.col("at") - turn, F.lit(total)) * len(order))
    chosen = F.get(everyone, F.expr(f"cast(arc div {total} as int)"))
    others = F.array_except(everyone, F.col("taken"))
    other = F.get(others, F.pmod("at", F.greatest(F.size(others), F.lit(1))).cast("int"))
    rater = F.when(F.array_contains("taken", chosen), other).otherwise(chosen)
    return placed.select("response_id", "taken", rater.alias("evaluator_id")).where(F.col("evaluator_id").isNotNull())


def open_responses(responses: DataFrame, evaluations: DataFrame, target: int) -> DataFrame:
    """``response_id`` and ``taken``, its evaluators so far, for responses with fewer than ``target`` of them."""
    # A response has few scores, so its set of evaluators is small.
    scored = evaluations.groupBy("response_id").agg(F.collect_set("evaluator_id").alias("taken"))
    rows = responses.select("response_id").where(F.col("response_id").isNotNull()).distinct().join(scored, "response_id", "left")
    taken = F.coalesce("taken", F.array().cast("array<int>"))
    return rows.select("response_id", taken.alias("taken")).where(F.size("taken") < target)
