"""Token ids, their files, and packed sequences, against the tokenizer itself."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorelens.llm.packing import best_cuts, pack_documents
from scorelens.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from tests.llm.rows import documents, odd_documents, sentences


def encoded(texts: list[str | None], end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id] for t in texts]


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, dtype="<u4").tolist()


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_round_trip(bits):
    for ids in ([], [0], [0, 0, 0], [2**32 - 1, 5, 70_000], list(range(1000))):
        block = np.array(ids, dtype="<u4")
        assert from_planes(to_planes(block, bits), len(ids), bits).tolist() == ids


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_hold_all_ids_in_order(spark, tmp_path, bits):
    rows = odd_documents()
    write_token_files(documents(spark, rows, clashing=True).repartition(3), str(tmp_path / "ids"), plane_bits=bits)
    got = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    assert [r.doc_id for r in got] == [r[0] for r in ordered]
    expected = encoded([r[1] for r in ordered], 1)
    assert [ids_of(r.ids) for r in got] == expected
    assert [r.start for r in got] == [sum(map(len, expected[:i])) for i in range(len(expected))]


def test_token_files_of_no_documents(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "ids"))
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0


def test_cuts_are_the_cheapest():
    draw = random.Random(3)
    for _ in range(50):
        places = np.cumsum([0] + [draw.randint(1, 9) for _ in range(30)])
        penalties = np.array([draw.choice([0, 3, 8]) for _ in places])
        cost = [0.0] + [float("inf")] * 30
        for j in range(1, 31):
            cost[j] = min(cost[i] + 20 + penalties[j] for i in range(j) if places[j] - places[i] <= 20)
        cuts = best_cuts(places, penalties, 20)
        assert sum(20 + penalties[j] for j in cuts) == cost[-1]
        assert cuts[-1] == 30 and max(np.diff(places[[0, *cuts]])) <= 20


def test_packed_pieces_cover_every_document_once(spark):
    rows = odd_documents()
    got = pack_documents(documents(spark, rows, clashing=True).coalesce(2), limit=64).collect()
    sequences = defaultdict(list)
    for r in got:
        assert len(ids_of(r.ids)) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    # In stored order, a document begins at each piece that starts at 0.
    whole = []
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        if r.start == 0:
            whole.append((r.doc_id, []))
        assert r.start == len(whole[-1][1])
        whole[-1][1].extend(ids_of(r.ids))
    expected = zip([r[0] for r in rows], encoded([r[1] for r in rows], 2))
    assert sorted(whole, key=repr) == sorted(expected, key=repr)


def test_packing_needs_hardly_more_sequences_than_ids_fill(spark):
    rows = [(i, sentences(i, 100 + 37 * i % 900), None, None, None) for i in range(100)]
    total = spark.createDataFrame(pack_documents(documents(spark, rows).coalesce(1)).drop("ids").collect())
    ids, sequences = total.selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert sequences <= -(-ids // 4096) + 1


def test_packing_no_documents(spark):
    assert pack_documents(documents(spark, [])).count() == 0
