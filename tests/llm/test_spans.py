"""Matches, overlaps and masks against plain Python, on texts long enough to be worked out piece by piece."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from scorelens.llm.spans import apart, masked, matches


def test_spans_of_any_length(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab1é😀 ", k=n)) for n in (0, 1, 5, 50, 3000, 9000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", matches(F.col("t"), "[ab]+", 3).alias("one"), matches(F.col("t"), "b[a1é]+").alias("two"))
    out = out.select("*", apart(F.col("one"), F.col("two")).alias("free"), masked(F.col("t"), F.array_sort(F.concat("one", "two")), "#").alias("kept"))
    for row in out.collect():
        one, two = ([(*m.span(), m[0]) for m in re.finditer(p, row.t)] for p in ("[ab]+", "b[a1é]+"))
        assert [tuple(m)[:3] for m in row.one] == one
        assert [tuple(m)[:3] for m in row.two] == two
        assert all(row.t[: m.start].endswith(m.before) for m in row.one)
        assert [tuple(m)[:3] for m in row.free] == [m for m in one if not any(m[0] < o[1] and o[0] < m[1] for o in two)]
        kept, at = "", 0
        for start, end, _ in sorted(one + two):
            if start >= at:
                kept += row.t[at:start] + "#"
            at = max(at, end)
        assert row.kept == kept + row.t[at:]
