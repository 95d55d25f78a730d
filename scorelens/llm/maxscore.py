"""Exact top-k search by inner product with MaxScore pruning.

Each dimension of a query is a term. A term's largest and smallest contribution within a shard bound what it can add
to a score. Terms whose bounds together cannot lift a vector over the current ``k``-th score are not essential. The
essential terms are added up for all vectors; the others are looked up only for vectors that can still
win, largest bound first. Bounds never cut off a winner, so results are exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.vectors import best_rows, search_blocks, usable_vectors

#: Terms that are looked up before vectors are ruled out again.
TERMS_PER_STEP = 8


def top_products(query: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of vectors that include the ``k`` largest products with ``query``, ties included.

    ``vectors`` has a row for each dimension; ``low`` and ``high`` are the least and greatest value of each.
    """
    most, least = np.maximum(query * low, query * high), np.minimum(query * low, query * high)
    terms = np.argsort(least - most, kind="stable")  # widest range first
    count = vectors.shape[1]
    if count <= k:
        return np.arange(count), query @ vectors
    # The k-th best of a few vectors is a first bound on the k-th best of all.
    tried = query @ vectors[:, : 8 * k]
    bar = np.partition(tried, len(tried) - k)[len(tried) - k]
    # What the terms from each place on can add, at most, to a vector that has the least of all the others.
    rest = np.append(np.cumsum((most - least)[terms][::-1])[::-1], 0)
    essential = max(1, int(np.argmax(rest + least.sum() < bar)) if (rest + least.sum() < bar).any() else len(terms))
    own = terms[:essential]
    alive, score = np.arange(count), query[own] @ vectors[own]
    for i in range(essential, len(terms) + TERMS_PER_STEP, TERMS_PER_STEP):
        left = terms[min(i, len(terms)) :]
        safe = score + least[left].sum()
        if len(safe) >= k:
            bar = max(bar, np.partition(safe, len(safe) - k)[len(safe) - k])
        wins = score + most[left].sum() >= bar
        alive, score = alive[wins], score[wins]
        step = left[:TERMS_PER_STEP]
        if not len(step):
            break
        score = score + query[step] @ vectors[np.ix_(step, alive)]
    return alive, score


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` largest inner products of each query: ``query_id``, ``rank``, ``vec_id`` and ``score`` (bigint).

    Both tables have ``vec_id`` and ``embedding``. Components count as ``floor(scale * x)``. Null and non-finite vectors
    take no part.
    """

    def search(query_ids, own, vector_ids, other):
        own, other = np.floor(own * scale), np.ascontiguousarray(np.floor(other * scale).T)
        low, high = other.min(axis=1), other.max(axis=1)
        places, ids, scores = [], [], []
        for i, query in enumerate(own):
            # One more than asked for, as the query itself may be among them.
            same = int((vector_ids == query_ids[i]).sum())
            found, score = top_products(query, other, low, high, k + same)
            keep = vector_ids[found] != query_ids[i]
            found, score = found[keep], score[keep]
            best = best_rows(-score, vector_ids[found], k)
            places.append(np.full(len(best), i))
            ids.append(vector_ids[found][best])
            scores.append(score[best])
        return np.concatenate(places), np.concatenate(ids), np.concatenate(scores).astype(np.int64)

    usable = lambda df: usable_vectors(df, zero_allowed=True)
    return search_blocks(usable(queries), usable(vectors), k, search, "bigint", largest=True)


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest integer products of every twentieth embedding under ``folder`` with all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return largest_products(vectors.filter("vec_id % 20 = 0"), vectors)
