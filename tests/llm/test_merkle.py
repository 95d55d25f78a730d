"""Merkle manifests against a tree built level by level in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from scorelens.llm import merkle
from tests.llm.rows import documents, odd_documents, sentences


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])])


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of ``nodes``, and for each the siblings on its path."""
    beside, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    beside[i] += [nodes[j] for j in run if j != k]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
        below = [[i for k in run for i in below[k]] for run in runs]
    return nodes[0], beside


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([x[2] for x in sorted(groups[g], key=lambda x: x[:3])]) for g in order}
    root, above = climb([trees[g][0] for g in order])
    return sorted(
        (str(x[3]), x[2], digest(*trees[g][1][i], *above[k]), trees[g][0], root)
        for k, g in enumerate(order)
        for i, x in enumerate(sorted(groups[g], key=lambda x: x[:3]))
    )


def found(docs, **how) -> list[tuple]:
    out = merkle.manifest(docs, **how).withColumn("same", merkle.folded(F.col("leaf"), F.col("proof")) == F.col("root"))
    rows = out.select("doc_id", "leaf", merkle.proof_digest(F.col("proof")).alias("p"), "subroot", "root", "same").collect()
    assert all(r.same for r in rows)
    return sorted((str(r.doc_id), r.leaf, r.p, r.subroot, r.root) for r in rows)


def test_odd_rows_with_clashing_columns(spark):
    rows = odd_documents()
    assert found(documents(spark, rows, clashing=True)) == expected(rows)


@pytest.mark.parametrize("sizes", [(8, 1), (65, 7, 513)])
def test_groups_of_many_sizes_over_several_blocks(spark, sizes):
    rows = [(i, f"t{i}", f"l{k}", "web", i) for k, n in enumerate(sizes) for i in range(n)]
    assert found(documents(spark, rows).repartition(3), block_levels=1) == expected(rows)


def test_a_changed_row_fails_and_an_empty_table_has_no_rows(spark):
    rows = [(i, sentences(i, 5), "xx", "web", 5) for i in range(20)]
    kept = merkle.manifest(documents(spark, rows)).withColumn("other", merkle.leaf_digest(F.lit("forged")))
    assert kept.filter(merkle.folded(F.col("other"), F.col("proof")) == F.col("root")).count() == 0
    assert merkle.manifest(documents(spark, [])).count() == 0
