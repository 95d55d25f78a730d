"""Personal data by patterns against plain Python, and by trees on unusual forms.

All addresses, numbers and names here are made up for the test.
"""

from __future__ import annotations

import random
import re

from scorelens.llm.pii import KINDS, PersonalDataModel, find_personal_data, train
from tests.llm.rows import documents, odd_documents, sentences


def luhn(digits: str) -> bool:
    worth = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in worth) % 10 == 0


def base(text: str | None) -> list[tuple]:
    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    )
    return [(KINDS[i], *m.span()) for i, (p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m[0])]


def found(docs, model) -> list[list[tuple]]:
    rows = find_personal_data(docs, model).select("doc_id", "text", "personal").collect()
    return [(r.text, [(KINDS[s.kind], s.start, s.end) for s in r.personal]) for r in rows]


def card(draw: random.Random) -> str:
    start = "4" + "".join(draw.choices("0123456789", k=14))
    return next(start + c for c in "0123456789" if luhn(start + c))


def test_patterns_equal_plain_expressions(spark):
    draw = random.Random(3)
    pieces = ["a.b@c.de", "x_@y.z", "@", ".", "1.2.3.4", "300.1.1.1", "0001.2.3.255", "+1 (20) 555-01", "+", "4111 1111 1111 1111", "-", " ", "é", "123", "😀", "(", "_"]
    texts = ["".join(draw.choices(pieces, k=12)) for _ in range(400)]
    texts += ["7" * 60_000, "a." * 30_000 + "@b.c", "1 2-" * 20_000, "a@" + "b." * 20_000 + "c", "1." * 9999 + "1"]
    rows = [*odd_documents(), *[(i, t, None, None, None) for i, t in enumerate(texts)]]
    for text, spans in found(documents(spark, rows, clashing=True), PersonalDataModel()):
        assert spans == base(text), text and text[:200]


def test_trees_add_unusual_forms_and_no_plain_numbers(spark):
    draw = random.Random(5)
    rows = []
    for i in range(1500):
        number = "".join(draw.choices("0123456789", k=9))
        own = [f"+49 ({number[:3]}) 555-{number[3:7]}", f"{sentences(i, 1)[:9]}{number[:2]}@mail.example.com", card(draw), f"order {number}", f"9{number}{number[:6]}"][i % 5]
        rows.append((i, f"{sentences(i, 12)} {own} {sentences(i + 1, 9)}", "xx", None, None))
    model = train(documents(spark, rows))
    cases = {"49 (170) 555-1234": ["number"], "anna7 [at] mail [dot] example [dot] com": ["address"], "order 123456789": [], "9234567890123456": []}
    for text, spans in found(documents(spark, [(i, f"et ma {t} on", None, None, None) for i, t in enumerate(cases)]), model):
        assert [kind for kind, *_ in spans] == cases[text[6:-3]], (text, spans)


def test_too_few_examples_confirm_nothing(spark):
    assert not train(documents(spark, [])).thresholds
    assert not train(documents(spark, odd_documents())).thresholds


def test_rare_examples_in_a_large_corpus_all_count(spark):
    draw = random.Random(7)
    rows = []
    for i in range(900):
        number = "".join(draw.choices("0123456789", k=9))
        own = f"order {number}" if i % 3 == 0 else f"+49 ({number[:3]}) 555-{number[3:7]}"
        rows.append((i, f"{sentences(i, 3)} {own} {sentences(i + 1, 2)}", "xx", None, None))
    plain = spark.range(100_000).selectExpr("concat('page ', id) AS text")
    assert train(documents(spark, rows).select("text").union(plain)).thresholds
