"""Phrases whose words occur together more often than each part alone would suggest.

Every run of words that starts a phrase keys a stripe: a counter of the words that come next. Stripes are built in memory
for many texts at a time and merged element by element. A merged stripe gives the counts of the longer phrases (its elements)
and of the phrase itself (their sum).

Stripes are dealt to groups of bounded size by their first words. Some words hold a large share of all text. If both words
of a stripe are that frequent, its elements are dealt one by one, and only their sums meet again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.llm.steps import limit_batches, stored
from scorelens.llm.tokens import slices, texts_of

#: Signs that end a run of words. In prepared text, all of them are a full stop that stands alone.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + BREAKS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(BREAKS))
#: Words of which the stripes are built at a time, and how many of them may be added at once. Numbers of words have 21 bits.
BATCH_WORDS = 1_500_000
STEP_WORDS = 500_000
#: Elements per group in which stripes are merged.
GROUP_WORDS = 1_000_000
UNKNOWN = "und"


def words(texts: list[bytes | None]) -> list[bytes]:
    """The lower-case words of ``texts`` with a full stop wherever a run of words ends."""
    # Only spaces, tabs and breaks part words; splitting knows no other white space in bytes.
    return b".".join([*(t or b"" for t in texts), b""]).translate(_LOWER).replace(b".", b" . ").split()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of up to 256 texts at a time."""
    for batch in slices(batches):
        rows = sorted(zip(batch.column("lang").to_pylist(), texts_of(batch)), key=lambda r: r[0])
        for lang, own in groupby(rows, key=lambda r: r[0]):
            yield lang, words([t for _, t in own])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``phrase`` and ``n`` of single words, more than once where memory would run short."""
    counts: dict[str, Counter] = {}

    def flushed() -> Iterator[pa.RecordBatch]:
        for lang, count in counts.items():
            count.pop(b".", None)
            own = pa.array(list(count), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(own)), own, pa.array(count.values(), pa.int64())], names=["lang", "phrase", "n"])
        counts.clear()

    for lang, own in _by_language(batches):
        counts.setdefault(lang, Counter()).update(own)
        if sum(map(len, counts.values())) > BATCH_WORDS // 2:
            yield from flushed()
    yield from flushed()


class _Stripes:
    """Stripes of texts in one language: how often each word follows each two words."""

    def __init__(self, frequent: frozenset[str], groups: int) -> None:
        self.frequent, self.groups = frequent, groups
        self.last: list[bytes] = []
        self.clear()

    def clear(self) -> None:
        """Forget all but the last two words, whose stripes are not complete."""
        self.ids: dict[bytes, int] = {b".": 0}
        self.runs: list[np.ndarray] = []
        self.held = 0
        self.add(self.last)

    def add(self, own: list[bytes]) -> None:
        for word in set(own).difference(self.ids):
            self.ids[word] = len(self.ids)
        self.runs.append(np.fromiter(map(self.ids.__getitem__, own), np.int64, len(own)))
        self.held += len(own)
        self.last = [*self.last, *own[-2:]][-2:]

    def by_group(self) -> Iterator[tuple[int, pa.Array, pa.Array, pa.Array]]:
        """For each group: its number, two words, the next word (empty at the end of a run) and the count."""
        stream = np.concatenate(self.runs)
        one, two, three = stream[:-2], stream[1:-1], stream[2:]
        is_pair = (one > 0) & (two > 0)
        code, n = np.unique((one[is_pair] << 42) | (two[is_pair] << 21) | three[is_pair], return_counts=True)
        one, two, three = code >> 42, (code >> 21) & 0x1FFFFF, code & 0x1FFFFF
        mixed = np.array([crc32(w) for w in self.ids], dtype=np.int64)
        texts = pa.array(self.ids, pa.binary()).cast(pa.string())
        is_frequent = np.array(pc.is_in(texts, pa.array(self.frequent, pa.string())))
        group = mixed[one] * 31 + mixed[two] * 17 + np.where(is_frequent[one] & is_frequent[two], mixed[three] * 7, 0)
        group = (group ^ (group >> 15)) % self.groups
        order = np.argsort(group, kind="stable")
        cuts = np.append(np.flatnonzero(np.diff(group[order], prepend=-1)), len(order))
        after = pc.if_else(pc.equal(texts, "."), "", texts)
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = order[a:b]
            first = pc.binary_join_element_wise(texts.take(pa.array(one[own])), texts.take(pa.array(two[own])), " ")
            yield int(group[own[0]]), first, after.take(pa.array(three[own])), pa.array(n[own])


def _stripes(batches: Iterator[pa.RecordBatch], frequent: dict[str, frozenset[str]], groups: int) -> Iterator[pa.RecordBatch]:
    """The stripes of some texts in each group, as three lists of equal length: ``firsts``, ``nexts`` and ``counts``."""
    held: dict[str, _Stripes] = {}

    def flushed() -> Iterator[pa.RecordBatch]:
        for lang, stripes in held.items():
            for group, *lists in stripes.by_group():
                lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in lists]
                yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([lang]), *lists], names=["part", "lang", "firsts", "nexts", "counts"])
            stripes.clear()

    for lang, own in _by_language(batches):
        stripes = held.setdefault(lang, _Stripes(frequent.get(lang, frozenset()), groups))
        for i in range(0, len(own), STEP_WORDS):
            stripes.add(own[i : i + STEP_WORDS])
            if sum(s.held for s in held.values()) > BATCH_WORDS:
                yield from flushed()
    yield from flushed()


def _merged(table: pa.Table, frequent: dict[str, frozenset[str]], min_count: int) -> pa.Table:
    """Phrases of two and three words in one group of stripes.

    Those below ``min_count`` are left out, unless other groups may hold more of the same stripe.
    """
    lang = table.column("lang")[0]
    flat = {c: pa.chunked_array([x.flatten() for x in table.column(c + "s").chunks]) for c in ("first", "next", "count")}
    elements = pa.table(flat).group_by(["first", "next"]).aggregate([("count", "sum")])
    longer = elements.filter((pc.field("count_sum") >= min_count) & (pc.field("next") != ""))
    pairs = elements.group_by("first").aggregate([("count_sum", "sum")])
    keep = pc.greater_equal(pairs.column("count_sum_sum"), min_count)
    if known := frequent.get(lang.as_py()):
        both = pc.split_pattern(pairs.column("first"), " ")
        common = [pc.is_in(pc.list_element(both, i), pa.array(known, pa.string())) for i in (0, 1)]
        keep = pc.or_(keep, pc.and_(*common))
    pairs = pairs.filter(keep)
    phrase = pc.binary_join_element_wise(longer.column("first"), longer.column("next"), " ")
    phrases = pa.chunked_array([*phrase.chunks, *pairs.column("first").chunks], pa.string())
    counts = pa.chunked_array([*longer.column("count_sum").chunks, *pairs.column("count_sum_sum").chunks], pa.int64())
    size = pa.array([3] * len(longer) + [2] * len(pairs), pa.int32())
    return pa.table({"lang": pa.repeat(lang, len(size)), "phrase": phrases, "size": size, "n": counts})


def phrase_counts(docs: DataFrame, min_count: int = 10) -> tuple[DataFrame, DataFrame]:
    """Two tables of ``lang``, ``phrase``, ``size`` (in words) and ``n`` (occurrences).

    The first has all single words, the second all phrases of two or three words that occur ``min_count`` times or more.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(_word_counts, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    single = stored(counted.select("lang", "phrase", F.lit(1).alias("size"), "n"), "words")
    total = single.agg(F.sum("n")).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(4 * tasks, total // GROUP_WORDS)
    # Words with more than a task's share of all text; there are fewer of them than tasks.
    frequent: dict[str, frozenset[str]] = {}
    for row in single.filter(F.col("n") * tasks > total).collect():
        frequent[row.lang] = frequent.get(row.lang, frozenset()) | {row.phrase}
    stripes = texts.mapInArrow(
        lambda b: _stripes(b, frequent, groups), "part bigint, lang string, firsts array<string>, nexts array<string>, counts array<bigint>"
    )
    merged = stripes.groupBy("part", "lang").applyInArrow(
        lambda t: _merged(t, frequent, min_count), "lang string, phrase string, size int, n bigint"
    )
    summed = merged.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    return single, stored(summed, "phrases")


def collocations(docs: DataFrame, min_count: int = 10, max_covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words in each language whose words attract each other most.

    Texts are lower-cased (A-Z only) and split into words at spaces and tabs; no phrase spans a full stop, comma, semicolon, colon,
    question or exclamation mark or line end. ``a`` is how often a phrase occurs, ``l`` and ``r`` how often its two parts do. ``score``
    is the least of floor(1000000 * a * a / (l * r)) over all ways to cut it in two; the shorter left part wins ties.
    Left out are phrases that occur less than ``min_count`` times, and those of which a longer such phrase covers ``max_covered`` percent or more.
    ``n`` counts all words of the language. Phrases with the same score are ranked by ``a`` and then by their bytes.

    A null ``lang`` counts as "und", a null text as empty, and repeated rows count each time. Other columns are ignored. A language without
    such phrases has no rows.
    """
    single, phrases = phrase_counts(docs, min_count)
    parts = single.filter(F.col("n") >= min_count).union(phrases.filter("size = 2")).select("lang", "phrase", "n")
    part = lambda name, count: parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"),
        "right": F.expr("substring_index(phrase, ' ', k - size)"),
    })
    cut = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    # Decimals of 38 digits hold these products, which 64 bits do not.
    cut = cut.select("*", (whole("n") * whole("n") * F.lit(1_000_000)).alias("above"), (whole("l") * whole("r")).alias("below"))
    best = cut.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.expr("min(struct(above div below as score, k, l, r))").alias("best"))

    inside = F.array(F.expr("substring_index(phrase, ' ', 2)"), F.expr("substring_index(phrase, ' ', -2)"))
    longer = phrases.filter("size = 3").select("lang", F.explode(inside).alias("phrase"), F.col("n").alias("covered"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("covered").alias("covered"))
    kept = best.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("covered") < max_covered * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    # Compared as it is, the row number lets every task drop what cannot be among the first before rows meet.
    ranked = kept.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top)
    total = single.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("place").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents under ``folder``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
