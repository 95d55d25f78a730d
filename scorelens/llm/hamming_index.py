"""Approximate nearest neighbours by multi-index hashing.

A rotation learned from a sample (iterative quantization) turns each vector into a short binary code, so
that near vectors get codes that differ in few bits. Codes are cut into substrings, and each substring has an
index of its own. If two codes differ in at most ``radius`` bits, then they differ in at most
``radius // substrings`` bits in one of their substrings. Probing all values that near in every index thus
finds every code within the radius. The candidates are then ranked by their true distances.
"""

from __future__ import annotations

from dataclasses import dataclass

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.steps import stored
from scorelens.llm.vectors import best_rows, search_blocks, usable_vectors

SUBSTRING_BITS = 8
SAMPLE_VECTORS = 10_000
BIT_COUNTS = np.array([x.bit_count() for x in range(256)], dtype=np.uint8)


@dataclass(frozen=True)
class Coder:
    """Turns vectors into binary codes, and knows how far the codes of neighbours lie apart."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    @staticmethod
    def fit(sample: np.ndarray, k: int = 10, bits: int = 256, rounds: int = 30, coverage: float = 0.99) -> "Coder":
        """Learn from ``sample``. The radius covers that share of the ``k`` nearest neighbours within the sample;
        in a larger table, neighbours are nearer still. Codes longer than the vectors tell near from far more sharply."""
        mean = sample.mean(axis=0)
        centred = sample - mean
        axes = np.linalg.svd(centred.T @ centred)[0]
        axes = np.resize(axes.T, (bits, sample.shape[1])).T  # repeats axes if there are fewer than bits
        projected = centred @ axes
        turn = np.linalg.qr(np.random.default_rng(7).standard_normal((bits, bits)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
            turn = (u @ v).T
        coder = Coder(mean, axes @ turn, bits)
        probes = sample[:: max(1, len(sample) // 500)]
        codes, own = coder.encode(sample), coder.encode(probes)
        apart = []
        for vector, code in zip(probes, own):
            near = np.argsort(((sample - vector) ** 2).sum(axis=1))[1 : k + 1]
            apart += BIT_COUNTS[codes[near] ^ code].sum(axis=1).tolist()
        return Coder(mean, axes @ turn, int(np.quantile(apart, coverage)) if apart else bits)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes; each byte is a substring."""
        return np.packbits((vectors - self.mean) @ self.rotation >= 0, axis=1)


class HammingIndex:
    """An index over each byte of ``codes``."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(codes[:, j], kind="stable") for j in range(codes.shape[1])]
        self.starts = [np.searchsorted(codes[o, j], np.arange(257)) for j, o in enumerate(self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes that differ from ``code`` in at most ``radius`` bits."""
        near = np.flatnonzero(BIT_COUNTS <= radius // len(code))
        hit = np.zeros(len(self.codes), dtype=bool)
        for j, value in enumerate(code):
            starts = self.starts[j]
            for v in (near ^ value).tolist():
                hit[self.order[j][starts[v] : starts[v + 1]]] = True
        found = np.flatnonzero(hit)
        return found[BIT_COUNTS[self.codes[found] ^ code].sum(axis=1) <= radius]


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10, coverage: float = 0.99) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by Euclidean distance: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. Null, zero and non-finite vectors take no part. The codes are fitted to about
    ``SAMPLE_VECTORS`` vectors, drawn by a hash of their ids; every vector is indexed. Queries that find fewer than ``k`` vectors
    within the radius search the table again with a wider one, so none comes back short. Ties go to the smaller ``vec_id``. Vectors of another
    length than most take no part. Vectors that repeat an id are all candidates, and a query with a repeated id counts once.
    """
    vectors, queries = usable_vectors(vectors, zero_allowed=False), usable_vectors(queries, zero_allowed=False)
    share = SAMPLE_VECTORS / max(vectors.count(), 1)
    draw = F.pmod(F.xxhash64("vec_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    sample = vectors.filter(draw < share).orderBy("vec_id").limit(2 * SAMPLE_VECTORS).collect()
    sample = sample or vectors.limit(1).collect()
    coder = Coder.fit(np.array([r.embedding for r in sample]), k, coverage=coverage) if sample else None

    def search(radius, query_ids, own, vector_ids, other):
        index = HammingIndex(coder.encode(other))
        places, ids, scores = [], [], []
        for i, code in enumerate(coder.encode(own)):
            near = index.within(code, radius)
            near = near[vector_ids[near] != query_ids[i]]
            distance = np.sqrt(((other[near] - own[i]) ** 2).sum(axis=1))
            best = best_rows(distance, vector_ids[near], k)
            places.append(np.full(len(best), i))
            ids.append(vector_ids[near][best])
            scores.append(distance[best])
        return np.concatenate(places), np.concatenate(ids), np.concatenate(scores)

    bits = coder.rotation.shape[1] if coder else 0
    radius, complete = (coder.radius, []) if coder else (0, [])
    while True:
        found = stored(search_blocks(queries, vectors, k, partial(search, radius), "double", largest=False), "neighbours")
        if radius >= bits:
            return reduce(DataFrame.union, complete, found)
        full = found.filter(F.col("rank") == k).select("query_id")
        complete.append(found.join(full, "query_id", "left_semi"))
        queries = stored(queries.join(full, queries.vec_id == full.query_id, "left_anti"), "short-queries")
        if queries.isEmpty():
            return reduce(DataFrame.union, complete)
        radius = bits if radius > 0.7 * bits else (radius + bits) // 2


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding under ``folder``, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors)
