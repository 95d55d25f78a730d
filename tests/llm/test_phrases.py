"""Collocations against a count of all phrases in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa

from scorelens.llm import phrases
from tests.llm.rows import documents, odd_documents, sentences


def expected(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            own = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(k for p, k in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in found.items():
            longer = [b for q, b in found.items() if len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, i, p.decode(), -a, l, r, n, -score))
    return sorted(out)


def test_phrases_with_frequent_words_and_odd_rows(spark):
    # A vocabulary this small makes most words so frequent that their stripes are split.
    prose = [(100 + i, sentences(i, 400, vocabulary=5 + i % 20).replace(" ", "\t" if i % 3 else " "), f"l{i % 2}", None, None) for i in range(30)]
    rows = [*odd_documents(), *prose, (1, "A B, a b! É A\x0bB   a b " * 12, "xx", None, None)]
    docs = documents(spark, rows, clashing=True).repartition(3)
    for top in (2000, 5):
        got = phrases.collocations(docs, min_count=4, top=top)
        assert sorted(map(tuple, got.collect())) == expected(rows, 4, top)


def test_stripes_are_whole_wherever_memory_is_cleared(monkeypatch):
    monkeypatch.setattr(phrases, "BATCH_WORDS", 50)
    monkeypatch.setattr(phrases, "STEP_WORDS", 7)
    texts = [sentences(1, 300, 9), None, sentences(2, 2, 9), "one"]
    batch = pa.RecordBatch.from_pydict({"lang": ["a"] * 4, "text": texts})
    got = Counter()
    for rows in phrases._stripes(iter([batch]), {}, 5):
        for r in rows.to_pylist():
            for first, after, n in zip(r["firsts"], r["nexts"], r["counts"]):
                got[f"{first} {after}".strip()] += n
    want = Counter()
    for text in texts:
        for piece in (text or "").split("."):
            own = [*piece.split(), ""]
            want.update(" ".join(own[i : i + 3]).strip() for i in range(len(own) - 2))
    assert got == want


def test_no_documents(spark):
    assert phrases.collocations(documents(spark, [])).count() == 0
