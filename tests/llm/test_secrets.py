"""Random keys among paths, slugs, names, numbers and dashed lines."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from scorelens.llm.secrets import ACCESS_KEY, ASSIGNMENT, HEX_RUN, KINDS, departure_p_value, find_secrets, redact
from tests.llm.rows import documents, sentences


def test_a_single_key_is_found_among_ordinary_runs(spark):
    draw = random.Random(4)
    # The key is made up for the test.
    key = "".join(draw.choices(string.ascii_letters + string.digits, k=40))
    texts = []
    for i in range(60):
        w = sentences(i, 8).replace(".", "").split()
        texts += ["/".join(["", "usr", *w]), "-".join([*w, "2024"]), "_".join(w), "".join(x.title() for x in w) * 2]
        texts += ["-" * (20 + i), "".join(draw.choices(string.digits, k=20 + i % 4)), "-_" * 15]
    rows = [(i, f"see {t} here", None, None, None) for i, t in enumerate([*texts, key])]
    spans = lambda docs: {r.doc_id: [KINDS[s.kind] for s in r.secrets if KINDS[s.kind] == "random"] for r in docs.collect()}
    found = spans(find_secrets(documents(spark, rows)))
    assert [i for i, kinds in found.items() if kinds] == [len(texts)]
    assert spans(find_secrets(documents(spark, rows[-1:]))) == {len(texts): ["random"]}


def test_many_keys_in_one_text(spark):
    draw = random.Random(6)
    # All keys are made up for the test.
    kinds = (("0123456789abcdef", 40), (string.ascii_letters + string.digits, 43), (string.ascii_uppercase + "234567", 32))
    keys = ["".join(draw.choices(chars, k=n)) for chars, n in kinds * 6667]
    keys[::50] = [f"token = {k}" for k in keys[::50]]
    text = " é\n".join(keys)
    docs = find_secrets(documents(spark, [(1, text, None, None, None)])).select("secrets", redact(F.col("text"), F.col("secrets"), "#").alias("kept"))
    row = docs.first()
    base = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGNMENT.replace("((?i)", "((?i:").replace("api_?key)", "api_?key))"), text)]
    base += [(m.start(), k, m.end()) for k, p in ((1, ACCESS_KEY), (2, HEX_RUN)) for m in re.finditer(p, text)]
    found = [tuple(s) for s in row.secrets]
    assert [s for s in found if s[1] < 3] == sorted(base)
    added = {s[::2] for s in found if s[1] == 3}
    at, expected = 0, set()
    for i, key in enumerate(keys):
        if i % 3 and i % 50:
            expected.add((at, at + len(key)))
        at += len(key) + 3
    assert added <= expected and len(added) > 0.995 * len(expected)
    assert row.kept.count("#") > 0.995 * len(keys) and len(row.kept) < 5 * len(keys)


def test_departures_have_the_p_values_of_chi_squared(spark):
    # Upper 50, 5 and 0.1 percent points with three degrees of freedom.
    row = spark.range(1).select(*[departure_p_value(F.lit(x)) for x in (2.365974, 7.814728, 16.26624)]).first()
    assert all(abs(p - q) < 1e-6 for p, q in zip(row, (0.5, 0.05, 0.001)))
