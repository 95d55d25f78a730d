"""Searching a table of vectors for a set of queries, block by block.

Vectors are dealt into shards and queries into blocks, both of bounded size. Every shard meets every block in
one Python call, which returns a few best vectors for each query. The blocks' results are merged by rank. So
neither side has to fit in memory, and no pair of a query and a vector becomes a row unless it may win.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelens.llm.steps import stored

#: Numbers that a shard or a block holds at most, half a gigabyte as doubles while they are worked on.
SIDE_NUMBERS = 8_000_000
#: Rows that are worth a task of their own.
LEAST_ROWS = 4096


def usable_vectors(vectors: DataFrame, zero_allowed: bool) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that can take part in a search.

    Left out are vectors that are null or empty, hold null or non-finite components, have another length than most
    or, unless ``zero_allowed``, are zero everywhere. Rows without an id are left out too.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = rows.filter((F.size("embedding") > 0) & F.forall("embedding", finite) & F.col("vec_id").isNotNull())
    if not zero_allowed:
        rows = rows.filter(F.exists("embedding", lambda x: x != 0))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("embedding") == (length.length if length else 0))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if column.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest ``scores``, ties to smaller ``ids``, in that order."""
    if len(scores) > k:
        limit = np.partition(scores, k - 1)[k - 1]
        near = np.flatnonzero(scores <= limit)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], scores[near]))[:k]]


def search_blocks(
    queries: DataFrame, vectors: DataFrame, k: int, search: Callable, score_type: str, largest: bool
) -> DataFrame:
    """The ``k`` best vectors of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``search(query_ids, queries, vector_ids, vectors)`` gets arrays and returns the places of queries, the ids of vectors and the scores of a
    superset of the best ``k`` of these vectors. A query never finds its own id. Queries that repeat an id count once, with their
    smallest vector. Vectors that repeat an id are all candidates. Ties go to the smaller ``vec_id``.
    """
    vectors = stored(vectors, "vectors")
    queries = stored(queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")
    length = len((vectors.first() or ("", [0]))[1])
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    total, asked = vectors.count(), queries.count()
    # Few large parts, since every row is sent once to each part of the other side, but enough to keep all cores busy.
    shards = max(-(-total * length // SIDE_NUMBERS), min(2 * cores, -(-total // LEAST_ROWS)))
    blocks = -(-asked * length // SIDE_NUMBERS)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    # Vectors that repeat are spread by what else there is to tell them apart: their place in the table.
    part = lambda n: F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(max(n, 1))).cast("int")
    left = queries.select("vec_id", "embedding", part(blocks).alias("block")).withColumn("shard", each(shards))
    right = vectors.select("vec_id", "embedding", part(shards).alias("shard")).withColumn("block", each(blocks))
    kind = {"double": pa.float64(), "bigint": pa.int64()}[score_type]

    def meet(own: pa.Table, other: pa.Table) -> pa.Table:
        query_ids, vector_ids = own.column("vec_id").to_numpy(), other.column("vec_id").to_numpy()
        if len(query_ids) and len(vector_ids):
            q, found, score = search(query_ids, matrix(own.column("embedding")), vector_ids, matrix(other.column("embedding")))
        else:
            q, found, score = (np.empty(0, np.int64) for _ in range(3))
        return pa.table({"query_id": query_ids[q], "vec_id": found, "score": pa.array(score, kind)})

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        meet, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if largest else F.asc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
