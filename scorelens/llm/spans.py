"""Finding and masking parts of texts with DataFrame functions only, in time that grows with the text.

A span is a struct whose ``start`` and ``end`` count code points from 0; the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Appending to an array copies it, so long arrays are built from pieces of this size.
PIECE = 256


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def pieces(values: Column) -> Column:
    """``values`` (a bound array with elements) as arrays of up to ``PIECE`` elements."""
    last = F.floor((F.size(values) - 1) / PIECE).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * PIECE + 1, F.lit(PIECE)))


def running(values: Column, start: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """The states (of type ``kind``) after each of ``values``: ``step`` makes the next one from the last one and a value."""
    last = lambda states, other: F.when(F.size(states) > 0, F.element_at(states, -1)).otherwise(other)

    def add(done: Column, piece: Column) -> Column:
        before = last(last(done, F.array().cast(f"array<{kind}>")), start)
        grown = lambda own, v: F.concat(own, F.array(step(last(own, before), v).cast(kind)))
        return F.concat(done, F.array(F.aggregate(piece, F.array().cast(f"array<{kind}>"), grown)))

    whole = lambda v: F.flatten(F.aggregate(pieces(v), F.array().cast(f"array<array<{kind}>>"), add))
    return bound(values, lambda v: F.when(F.size(v) > 0, whole(v)).otherwise(F.array().cast(f"array<{kind}>")))


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern``: spans with their ``value`` and up to ``context`` characters ``before`` it."""
    kind = "struct<start:int,end:int,value:string,before:string>"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found, F.split(text, pattern, -1)).cast("array<struct<value:string,gap:string>>")

    def step(last: Column, pair: Column) -> Column:
        start = last["end"] + F.length(pair["gap"])
        before = F.right(pair["gap"], F.lit(context)) if context else F.lit("")
        return F.struct(start, start + F.length(pair["value"]), pair["value"], before)

    start = F.struct(F.lit(0), F.lit(0), F.lit(""), F.lit("")).cast(kind)
    # The text after the last match has no value.
    all_found = running(F.filter(pairs, lambda p: p["value"].isNotNull()), start, step, kind)
    return F.when(text.rlike(pattern), all_found).otherwise(F.array().cast(f"array<{kind}>"))


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``. Both are bound arrays; an empty span overlaps nothing."""
    edge = "struct<start:int,own:boolean,end:int,i:int>"
    edges = lambda found, own: F.transform(
        found, lambda s, i: F.struct(s["start"], F.lit(own), s["end"], i)
    ).cast(f"array<{edge}>")

    def free(line: Column) -> Column:
        # How far the others before each span reach, and where the next one after it starts.
        reach = running(line, F.lit(0), lambda r, s: F.when(s["own"], r).otherwise(F.greatest(r, s["end"])), "int")
        following = running(F.reverse(line), F.lit(2**31 - 1), lambda r, s: F.when(s["own"], r).otherwise(s["start"]), "int")
        rated = F.arrays_zip(line, reach, F.reverse(following)).cast(f"array<struct<s:{edge},reach:int,following:int>>")
        kept = F.filter(rated, lambda x: x["s"]["own"] & (x["reach"] <= x["s"]["start"]) & (x["s"]["end"] <= x["following"]))
        return F.transform(kept, lambda x: F.element_at(spans, x["s"]["i"] + 1))

    line = F.array_sort(F.concat(edges(spans, True), edges(others, False)))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), bound(line, free)).otherwise(spans)


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with ``mask`` in place of every one of ``spans``, which are in order; overlapping ones share a mask."""
    kind = "struct<at:int,start:int,end:int>"

    def cut(line: Column) -> Column:
        # ``at`` is where the text kept before a span begins; spans inside earlier ones keep none.
        step = lambda s, x: F.struct(s["end"], x["start"], F.greatest(s["end"], x["end"]))
        reached = running(line, F.struct(F.lit(0), F.lit(0), F.lit(0)).cast(kind), step, kind)
        return bound(reached, lambda r: F.concat(F.flatten(F.transform(pieces(r), parts)), F.array(F.substr(text, F.element_at(r, -1)["end"] + 1))))

    def parts(piece: Column) -> Column:
        # Finding a place in a long text takes time, so each piece cuts its own part of the text first.
        first, last = F.element_at(piece, 1)["at"], F.element_at(piece, -1)
        own = F.substr(text, first + 1, F.greatest(last["at"], last["start"]) - first)
        heads = F.filter(piece, lambda s: s["start"] >= s["at"])
        kept = lambda t: F.transform(heads, lambda s: F.concat(F.substr(t, s["at"] - first + 1, s["start"] - s["at"]), F.lit(mask)))
        return bound(own, kept)

    return F.when(F.size(spans) > 0, F.array_join(bound(spans, cut), "")).otherwise(text)
