"""Near-duplicate classes and components against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from scorelens.llm.components import connected_components
from scorelens.llm.dart_minhash import near_duplicate_classes, signature
from tests.llm.rows import documents, odd_documents, sentences


def smallest_of_component(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def runs(text: str) -> Counter[tuple[str, ...]]:
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def test_components(spark):
    draw = random.Random(5)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    links = [(a, b) for a, b in links if a != b]
    assert got == smallest_of_component(links, {n for link in links for n in link})


def test_signatures_agree_as_often_as_weighted_sets():
    a, b = np.arange(60, dtype=np.uint64), np.arange(20, 80, dtype=np.uint64)
    weights = lambda x: 1.0 + (x % np.uint64(4)).astype(float)
    size = 4000
    agree = (signature(a, weights(a), size) == signature(b, weights(b), size)).mean()
    both, either = np.intersect1d(a, b), np.union1d(a, b)
    assert abs(agree - weights(both).sum() / weights(either).sum()) < 0.04


@pytest.mark.parametrize("counted", [False, True])
def test_classes_are_those_of_all_pairs(spark, counted):
    draw = random.Random(11)
    passage = sentences(99, 60)
    texts = [sentences(i, 120) for i in range(20)]
    for i in range(8):  # copies of a text with changes at different places, some of them far apart from each other
        for _ in range(12):
            words = texts[i].split()
            for _ in range(draw.choice([0, 1, 2, 3])):
                words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [f"{passage} {sentences(200 + i, 12)}" for i in range(40)]  # a passage that unlike texts share
    # Pairs that only weights tell apart: a passage that one text repeats and the other does not.
    for i in range(4):
        once, twice = sentences(300 + i, 50), sentences(400 + i, 10)
        texts += [f"{once} {twice}", f"{once} {' '.join([twice] * 12)}"]
    sets = [runs(t) if counted else Counter(set(runs(t))) for t in texts]
    similar = lambda x, y: (x & y).total() >= 0.8 * (x | y).total()
    links = [(i, j) for i in range(len(texts)) for j in range(i) if similar(sets[i], sets[j])]
    docs = documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)]).repartition(3)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs, counted=counted).collect()}
    assert got == smallest_of_component(links, range(len(texts)))


def test_classes_of_odd_documents(spark):
    got = near_duplicate_classes(documents(spark, odd_documents(), clashing=True)).collect()
    assert len(got) == len(odd_documents())
    of = {(r.doc_id, r.text_key): r for r in got}
    assert {r.class_id for r in got if r.doc_id in (0, 8)} == {0, 8}  # null texts are alone
    assert sum(r.class_id == 3 for r in got) == 4  # "one" three times, and another text with the same id
    assert sum(r.class_id == 9 for r in got) == 2
    assert len({(r.doc_id, r.text_key) for r in got if r.is_first}) <= len(of)


def test_classes_of_no_documents(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
