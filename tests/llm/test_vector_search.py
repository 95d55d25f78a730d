"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from scorelens.llm import vectors as blocks
from scorelens.llm.hamming_index import nearest_neighbours
from scorelens.llm.maxscore import largest_products
from tests.conftest import data_dir

SCHEMA = "vec_id bigint, embedding array<float>, block int"


@pytest.fixture(scope="module")
def points():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 32))
    x = (centres[draw.integers(0, 12, 1500)] + 0.4 * draw.normal(size=(1500, 32))).astype(np.float32)
    x[7] = x[8] = x[9]  # ties
    return x


@pytest.fixture(scope="module")
def table(spark, points):
    rows = [(i, v.tolist(), 0) for i, v in enumerate(points)]
    odd = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    return spark.createDataFrame(rows + [(2000 + i, v, 0) for i, v in enumerate(odd)], SCHEMA).repartition(3).cache()


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "SIDE_NUMBERS", 32 * 40)


def best(scores: np.ndarray, own: int, k: int) -> list[int]:
    order = np.lexsort((np.arange(len(scores)), scores))
    return [int(i) for i in order if i != own][:k]


def found(df) -> dict[int, list[tuple]]:
    out: dict[int, list[tuple]] = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return out


def test_products_are_exact(table, points):
    got = found(largest_products(table.filter("vec_id % 20 = 0 or vec_id = 7"), table))
    whole = np.floor(64 * points.astype(float))
    assert sorted(got) == sorted({*range(0, 1500, 20), 7})
    for q, rows in got.items():
        product = whole @ whole[q]
        expected = best(-product, q, 20)
        assert rows == [(k, i, int(product[i])) for k, i in enumerate(expected, 1)]


def test_neighbours_are_nearly_all_found(table, points):
    got = found(nearest_neighbours(table.filter("vec_id % 20 = 0"), table))
    x, hits = points.astype(float), 0
    for q, rows in got.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        assert [r[0] for r in rows] == list(range(1, 11))
        assert np.allclose([r[2] for r in rows], distance[[r[1] for r in rows]], rtol=0, atol=1e-12)
        hits += len({r[1] for r in rows} & set(best(distance, q, 10)))
    assert len(got) == 75 and hits / 750 >= 0.9


@pytest.mark.parametrize("search", [largest_products, nearest_neighbours])
def test_few_or_no_vectors(spark, search):
    few = spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [2.0, 1.0], 0), (2, None, 0)], SCHEMA)
    assert {(r.query_id, r["rank"], r.vec_id) for r in search(few, few).collect()} == {(0, 1, 1), (1, 1, 0)}
    assert search(few.limit(0), few.limit(0)).count() == 0


def test_neighbours_in_a_large_sample(spark):
    """Recall on the supplied embeddings, whose neighbours are hardly nearer than other vectors."""
    table = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").select("vec_id", "embedding")
    rows = [r for r in table.collect() if r.embedding and None not in r.embedding]
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    got = found(nearest_neighbours(table.filter("vec_id % 20 = 0"), table))
    hits = 0
    for q, near in got.items():
        own = int(np.flatnonzero(ids == q)[0])
        hits += len({r[1] for r in near} & {int(ids[i]) for i in best(((x - x[own]) ** 2).sum(axis=1), own, 10)})
    assert hits >= 0.95 * 10 * len(got) > 0


@pytest.mark.parametrize("search", [largest_products, nearest_neighbours])
def test_repeated_ids(spark, search):
    rows = [(i // 2, [1.0 + i, 2.0, 0.5 * (i % 3)], 0) for i in range(40)]
    got = found(search(spark.createDataFrame(rows[4:6], SCHEMA), spark.createDataFrame(rows, SCHEMA)))
    assert list(got) == [2] and all(r[1] != 2 for r in got[2])
    # Both vectors of an id are candidates.
    assert len(got[2]) > len({r[1] for r in got[2]})
