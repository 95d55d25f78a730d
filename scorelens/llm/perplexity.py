"""Text quality by the perplexity of an interpolated modified Kneser-Ney model of words.

The model predicts each word of a text from the two words before it. It is trained on trusted text only. Words are
hashed to 32 bits, and a run of up to three words is held in two columns: ``head`` has all words but the last (0 if there are none)
and ``last`` the last one.

The logarithm of a word's probability is a sum with one term for each run that ends there or serves as history,
and runs that the model has not seen add nothing. All runs around one position share its middle word. So the runs of three words are dealt by that
word, from trusted and other texts alike. Each part of them then holds all that its share of the model is made of and all that this share is to
score, and the model is never stored. Words with too many runs for one part are dealt by the word before them as well.

All runs together take more space than the texts. They are therefore packed, with short numbers for frequent words, and dealt in several passes over
the texts, each of which frees its disk space before the next one starts.

Word order alone does not tell a page that repeats one common word from prose, since common words are likely anywhere. Texts are
therefore scored as collections of runs: the i-th occurrence of the same three words in a text costs another log(i).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.steps import freed_shuffles, limit_batches, stored
from scorelens.llm.tokens import slices, texts_of

#: Stands before the first word of a text and after the last.
EDGE = 1
WORD_MASK = (1 << 32) - 1
#: Frequent words are packed as numbers below this one, all others as they are.
SHORT = 1 << 16
#: Tables of more rows (about 120 bytes each in memory) are joined by shuffling both sides instead of being sent to every executor.
MAX_BROADCAST_ROWS = 1_000_000
#: Passes over the texts. Each needs disk space for its share of the runs only.
PASSES = 4
#: Runs that a part should hold, about 100 bytes each in memory, and parts of a pass at least.
PART_RUNS = 3_000_000
MIN_PARTS = 8
#: Words that a task packs at a time.
BLOCK_WORDS = 2_000_000

# White space is 0, signs are 1, and letters, digits and everything beyond ASCII are 2.
_KIND = np.array([2 if c > 127 or chr(c).isalnum() or c == 95 else int(c > 32) for c in range(256)], dtype=np.int8)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT, _LOW, _END = np.uint64(32), np.uint64(WORD_MASK), np.uint64(2**64 - 1)
_BYTE = (np.arange(1, 257, dtype=np.uint64) * _ODD) ^ ((np.arange(1, 257, dtype=np.uint64) * _ODD) >> np.uint64(29))
_BYTE[_KIND == 0] = 0
_PLACE = 0xD6E8FEB86659FD93


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_PLACE`` to the powers 1 to ``n`` and 0 to 1 - ``n``, modulo 2^64."""
    up, down = (np.cumprod(np.full(n, x, dtype=np.uint64)) for x in (_PLACE, pow(_PLACE, -1, 2**64)))
    return up, np.append(np.uint64(1), down[:-1])


_POWERS = _powers(1 << 16)


def words(text: bytes) -> np.ndarray:
    """The words of ``text`` as numbers from ``SHORT`` to 2^32 - 1. Signs between words are words too.

    Characters from U+2000 to U+9FFF (typographic signs, kana, Chinese) count one by one, as no spaces part them.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    kind = _KIND.take(data)
    single = (data >= 0xE2) & (data <= 0xE9)
    start = single.copy()
    start[:1] = True
    start[1:] |= kind[1:] != kind[:-1]
    start[3:] |= single[:-3]
    first = np.flatnonzero(start & (kind > 0))
    if not len(first):
        return np.zeros(0, dtype=np.int64)
    # A word's bytes are weighted by their places in the text, and their sum is then moved to the start. White space adds nothing.
    up, down = _POWERS if len(data) <= len(_POWERS[0]) else _powers(len(data))
    total = np.append(np.uint64(0), np.cumsum(_BYTE.take(data) * up[: len(data)]))
    code = np.diff(total[np.append(first, len(data))]) * down[first]
    code = (code ^ (code >> np.uint64(32))) * _ODD
    code = (code >> np.uint64(32)).astype(np.int64)
    return np.where(code < SHORT, code + SHORT, code)


def runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``head``, ``last`` and count of the distinct runs of three words of ``text``, edges included."""
    own = words(text)
    if not len(own):
        return own, own, own
    padded = np.concatenate([[EDGE, EDGE], own, [EDGE]])
    head, last = (padded[:-2] << 32) | padded[1:-1], padded[2:]
    order = np.lexsort((last, head))
    head, last = head[order], last[order]
    new = np.flatnonzero(np.append(True, (head[1:] != head[:-1]) | (last[1:] != last[:-1])))
    return head[new], last[new], np.diff(new, append=len(head))


def _sized(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcasting if it is small enough to fit every executor."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


class Rates(NamedTuple):
    """What all parts of the model share: discounts of runs of one to three words, how many pairs of words there are, and
    the logarithm of an unknown word's probability."""

    discounts: list[np.ndarray]
    pairs: int
    unknown: float


class ShorterRuns(NamedTuple):
    """``pairs`` (``pair``, and ``n`` different words before it) and ``words`` (``word``, ``n``) of the trusted text."""

    pairs: DataFrame
    words: DataFrame
    rates: Rates


class Deal(NamedTuple):
    """How runs are dealt: ``parts`` in each pass, and the middle words (sorted) that are spread over several ``shares``.

    ``short`` has an edge and the words that are packed as their places there, most frequent first.
    """

    parts: int
    frequent: np.ndarray
    shares: np.ndarray
    short: np.ndarray


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Discounts of sequences seen never, once, twice, and more often, from how many were seen 1 to 4 times."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [i - (i + 1) * y * b / a if a else i / 2 for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0.0] + [min(max(d, 0.1), i - 0.05) for i, d in enumerate(raw, 1)])


def _pieces(to: np.ndarray, columns: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """The rows of ``columns`` (32-bit numbers) that go to each part: part, number of rows, and the packed rows."""
    order = np.argsort(to.astype(np.min_scalar_type(int(to.max(initial=0)))), kind="stable")
    to, columns = to[order], columns[:, order]
    cuts = np.flatnonzero(np.diff(to, prepend=-1))
    for start, end in zip(cuts, np.append(cuts[1:], len(to))):
        yield int(to[start]), end - start, _pack(columns[:, start:end])


def _pack(columns: np.ndarray) -> bytes:
    """Columns of 32-bit numbers, compressed. Their first bytes come first, as the others are mostly 0 in small numbers."""
    planes = np.ascontiguousarray(columns).view(np.uint8).reshape(*columns.shape, 4).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, columns: int, size: int) -> np.ndarray:
    """The ``columns`` of ``size`` packed rows."""
    flat = pa.decompress(data, decompressed_size=4 * columns * size, codec="zstd", asbytes=True)
    planes = np.frombuffer(flat, np.uint8).reshape(columns, 4, size).transpose(0, 2, 1)
    return np.ascontiguousarray(planes).view(np.uint32).reshape(columns, size)


def _shortened(run: np.ndarray, short: np.ndarray) -> np.ndarray:
    """``run`` with words replaced by their places in ``short``. Of words that start with the same 20 bits, only the first is."""
    place = np.zeros(1 << 20, dtype=np.uint32)
    place[short[::-1] >> np.uint32(12)] = np.arange(len(short), dtype=np.uint32)[::-1]
    own = place[run >> np.uint32(12)]
    return np.where(short[own] == run, own, run)


#: Packed runs of trusted text, and what is counted of them.
LEARNED = "part int, n bigint, data binary"
PAIRS = "pair bigint, n bigint, n1 bigint, n2 bigint, n3 bigint, n4 bigint"


def _learned(runs_of: Iterator[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Runs of three words, packed and dealt by their last two words."""
    for run in runs_of:
        pair = (run[1].astype(np.uint64) << _SHIFT) | run[2]
        to = ((pair ^ (pair >> _SHIFT)) * _ODD >> np.uint64(33)).astype(np.int64) % parts
        rows = list(_pieces(to, run))
        part, n, data = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(n, pa.int64()), pa.array(data, pa.binary())], names=["part", "n", "data"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words of a partition of packed runs, and how many different words stand before each.

    How many runs of three words occur 1 to 4 times is in the first row, for all of the partition.
    """

    def distinct() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pair, first = (np.concatenate(x) for x in zip(*held))
        pair, at = np.unique(pair, return_inverse=True)
        return pair, *np.unique((first << _SHIFT) | at.astype(np.uint64), return_counts=True)

    held, size, most = [(np.zeros(0, np.uint64),) * 2], 0, 2 * PART_RUNS
    for batch in batches:
        for n, data in zip(batch.column("n").to_pylist(), batch.column("data")):
            a, b, c = _unpacked(data.as_py(), 3, n).astype(np.uint64)
            held.append(((b << _SHIFT) | c, a))
            size += n
            if size > most:
                # Whether a run occurs five times or more often makes no difference.
                pair, run, n = distinct()
                run = np.repeat(run, np.minimum(n, 5))
                held, size = [(pair[run & _LOW], run >> _SHIFT)], len(run)
                most = max(most, 2 * size)
    pair, run, n = distinct()
    columns = np.zeros((6, len(pair)), np.int64)
    columns[0], columns[1] = pair.astype(np.int64), np.bincount((run & _LOW).astype(np.int64), minlength=len(pair))
    columns[2:, :1] = np.bincount(np.minimum(n, 5), minlength=6)[1:5, None]
    for start in range(0, len(pair), 1 << 17):
        yield pa.RecordBatch.from_arrays([pa.array(c[start : start + (1 << 17)]) for c in columns], names=["pair", "n", "n1", "n2", "n3", "n4"])


def _learned_parts(size: int) -> int:
    """Parts for ``size`` runs of trusted text."""
    return max(MIN_PARTS, -(-size // PART_RUNS))


def _shorter_runs(learned: DataFrame, parts: int) -> ShorterRuns:
    """Pairs and single words of the trusted text, from its packed runs of three words, which are dealt to ``parts``."""
    seen = [F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]
    pairs = stored(learned.repartitionById(parts, "part").mapInArrow(_counted, PAIRS), "word-pairs")
    word = F.col("pair").bitwiseAND(WORD_MASK).alias("word")
    words = stored(pairs.groupBy(word).agg(F.count("*").alias("n")), "words")
    total, *found = pairs.agg(F.count("*"), *seen, *[F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in (1, 2, 3, 4)]).first()
    known, n1, n2, *more = words.agg(F.count("*"), *seen).first()
    discounts = [_discounts(n1, n2, *more), _discounts(*found[:4]), _discounts(*found[4:])]
    left = discounts[0][1:] @ [n1, n2, known - n1 - n2]
    unknown = float(np.log((left / total if total else 1.0) / (known + 1)))
    return ShorterRuns(pairs.select("pair", "n"), _sized(words), Rates(discounts, total, unknown))


def _deal(model: ShorterRuns, size: int) -> Deal:
    """A deal of about ``size`` runs of three words."""
    parts = max(MIN_PARTS, -(-size // (PART_RUNS * PASSES)))
    most = PART_RUNS // 4
    runs_of = model.pairs.groupBy(F.shiftrightunsigned("pair", 32).alias("word")).agg(F.sum("n").alias("n"))
    # At most one word for every ``most`` runs.
    found = sorted((r.word, min(parts, r.n // most + 1)) for r in runs_of.filter(F.col("n") > most).collect())
    short = model.words.filter(F.col("word") != EDGE).orderBy(F.desc("n"), "word").limit(SHORT - 1).select("word").collect()
    frequent, shares = (np.array([x[i] for x in found], dtype=np.int64) for i in (0, 1))
    return Deal(parts, frequent, shares, np.array([EDGE, *[r.word for r in short]], dtype=np.uint32))


#: A row for a part is a block of ``n`` pairs of words, with how often each and its last word count, or of runs from ``n`` texts. A pair that counts 0 is a word.
BLOCK = "part int, kind int, n bigint, data binary"
PAIR, TRUSTED, OTHER = range(3)


def _blocks(part: np.ndarray, kind: np.ndarray, n: list[int], data: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array(part, pa.int32()), pa.array(kind, pa.int32()), pa.array(n, pa.int64()), pa.array(data, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["part", "kind", "n", "data"])


def _pair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of pairs (``part``, ``pair``, ``n``, ``n_last``)."""

    def packed() -> pa.RecordBatch:
        to, pair, n, n_last = np.concatenate(held, axis=1)
        part, n, data = zip(*_pieces(to, np.stack([pair >> 32, pair, n, n_last]).astype(np.uint32)))
        return _blocks(np.array(part), np.full(len(part), PAIR), n, data)

    held, size = [], 0
    for batch in batches:
        held.append(np.stack([c.to_numpy().astype(np.int64) for c in batch.columns]))
        size += batch.num_rows
        if size >= BLOCK_WORDS:
            yield packed()
            held, size = [], 0
    if size:
        yield packed()


def _parts(model: ShorterRuns, blocks: DataFrame, deal: Deal, i: int) -> DataFrame:
    """The rows of pass ``i``, one part in each partition: first pairs and words, then trusted blocks, then others."""
    spark = blocks.sparkSession
    # Only the pairs and words of this pass are joined.
    own = lambda df, word: df.withColumn("word", word).filter(F.col("word") % PASSES == i)
    last = model.words.select(F.col("word").alias("last"), F.col("n").alias("n_last"))
    pairs = own(model.pairs, F.shiftrightunsigned("pair", 32)).withColumn("last", F.col("pair").bitwiseAND(WORD_MASK))
    pairs = pairs.join(last, "last").select("word", "pair", "n", "n_last")
    words = own(model.words, F.col("word")).select("word", F.shiftleft("word", 32).alias("pair"), F.lit(0).cast("bigint").alias("n"), F.col("n").alias("n_last"))
    rows, share = pairs.union(words), F.lit(0)
    if len(deal.frequent):
        spread = spark.createDataFrame(list(zip(deal.frequent.tolist(), deal.shares.tolist())), "word bigint, shares bigint")
        rows = rows.join(F.broadcast(spread), "word", "left")
        share = F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1))
    part = (F.floor(F.col("word") / PASSES) + F.col("share")) % deal.parts
    rows = rows.select("*", share.alias("share")).select(part.alias("part"), "pair", "n", "n_last").mapInArrow(_pair_blocks, BLOCK)
    return rows.union(blocks).repartitionById(deal.parts, "part").sortWithinPartitions("kind")


def _packed(line: np.ndarray, middle: np.ndarray, text: np.ndarray, keys: np.ndarray, trusted: np.ndarray, deal: Deal) -> Iterator[pa.RecordBatch]:
    """Blocks of the runs around the places ``middle`` of ``line``, with the ascending numbers of their texts in ``keys`` and ``trusted``."""
    run = _around(line, middle)
    to = (run[1] // np.uint32(PASSES)).astype(np.int64)
    if len(deal.frequent):
        at = np.minimum(np.searchsorted(deal.frequent, run[1]), len(deal.frequent) - 1)
        spread = np.flatnonzero(deal.frequent[at] == run[1])
        to[spread] += (run[0, spread].astype(np.uint64) * _ODD >> np.uint64(33)).astype(np.int64) % deal.shares[at[spread]]
    to = to % deal.parts * 2 + ~trusted[text]
    order = np.argsort(to.astype(np.min_scalar_type(2 * deal.parts)), kind="stable")
    run, text, to = _shortened(run[:, order], deal.short), text[order], to[order]
    cuts = np.flatnonzero(np.diff(to, prepend=-1))
    rows = []
    for start, end in zip(cuts, np.append(cuts[1:], len(to))):
        first = np.flatnonzero(np.diff(text[start:end], prepend=-1))
        sizes = np.diff(first, append=end - start).astype(np.uint32)
        rows.append((to[start], len(first), keys[text[start + first]].tobytes() + sizes.tobytes() + _pack(run[:, start:end])))
    to, n, data = zip(*rows) if rows else ((), (), ())
    to = np.array(to, dtype=np.int32)
    yield _blocks(to // 2, TRUSTED + to % 2, n, data)


class Line(NamedTuple):
    """The words of several texts in a row, with edges. ``inner`` tells which are in the middle of a run, ``ends`` where each text ends."""

    words: np.ndarray
    inner: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    trusted: np.ndarray


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Line]:
    """All texts (``text_key``, ``text``, ``trusted``) that have words, about ``BLOCK_WORDS`` at a time."""

    def line() -> Line:
        edges = np.array([EDGE, EDGE, EDGE], dtype=np.uint32)
        ends = np.cumsum([len(own) + 3 for own in found])
        inner = np.ones(ends[-1], dtype=bool)
        # The first and last words of a text's line are in the middle of no run.
        inner[ends - 1] = inner[np.append(0, ends[:-1])] = False
        return Line(np.concatenate([x for own in found for x in (edges[:2], own, edges[:1])]), inner, ends, np.array(keys), np.array(trusted))

    found, keys, trusted, size = [], [], [], 0
    for batch in slices(batches):
        for key, text, good in zip(batch.column("text_key").to_pylist(), texts_of(batch), batch.column("trusted").to_pylist()):
            own = words(text).astype(np.uint32)
            if len(own):
                found.append(own)
                keys.append(key)
                trusted.append(good)
                size += len(own)
            if size >= BLOCK_WORDS:
                yield line()
                found, keys, trusted, size = [], [], [], 0
    if found:
        yield line()


def _around(line: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """The runs of three words around the places ``middle``."""
    return np.stack([line[middle - 1], line[middle], line[middle + 1]])


def _text_blocks(batches: Iterator[pa.RecordBatch], deal: Deal, i: int) -> Iterator[pa.RecordBatch]:
    """Blocks of pass ``i`` with the runs of three words of all texts (``text_key``, ``text``, ``trusted``)."""
    for line in _lines(batches):
        middle = np.flatnonzero(line.inner & (line.words % np.uint32(PASSES) == i))
        yield from _packed(line.words, middle, np.searchsorted(line.ends, middle, side="right"), line.keys, line.trusted, deal)


def _opened(n: int, data: bytes, short: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the ``n`` texts of a block, their numbers of runs, and the runs."""
    keys, sizes = np.frombuffer(data, np.int64, n), np.frombuffer(data, np.uint32, n, 8 * n)
    size = int(sizes.sum())
    run = _unpacked(data[12 * n :], 3, size)
    return keys, sizes, np.where(run < SHORT, short[np.minimum(run, len(short) - 1)], run).astype(np.uint64)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``wanted`` are in the sorted ``keys``, which end with ``_END``. That is also where missing ones are."""
    # Neighbours are found faster one after another.
    order = np.argsort(wanted)
    at = np.empty(len(wanted), dtype=np.int64)
    at[order] = np.searchsorted(keys, wanted[order])
    return np.where(keys[at] == wanted, at, len(keys) - 1)


def _spare(group: np.ndarray, n: np.ndarray, discounts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted groups of runs with one history: their starts, and for each run its history's total count and spare share (logarithm)."""
    start = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    if not len(start):
        return start, np.zeros(0), np.zeros(0)
    size = np.diff(start, append=len(group))
    total = np.add.reduceat(n, start)
    spare = np.log(np.add.reduceat(discounts[np.minimum(n, 3)], start) / total)
    return start, np.repeat(total, size), np.repeat(spare, size)


class _Model:
    """One part of the model: sorted keys and terms of its words, pairs, runs of three words and their histories."""

    def __init__(self, pairs: np.ndarray, learned: list[np.ndarray], rates: Rates):
        d1, d2, d3 = rates.discounts
        pair, n, n_last = pairs[:, np.argsort(pairs[0].astype(np.uint64))]
        log_p = np.log((n_last - d1[np.minimum(n_last, 3)]) / max(rates.pairs, 1) + np.exp(rates.unknown))
        pair, single = pair.astype(np.uint64), n == 0
        self.words = np.append(pair[single] >> _SHIFT, _END)
        self.word_terms = np.append(log_p[single] - rates.unknown, 0.0)
        pair, n, log_p = pair[~single], n[~single], log_p[~single]
        self.pairs = np.append(pair, _END)
        middle = _find(self.words, pair >> _SHIFT)
        start, total, spare = _spare(middle, n, d2)
        self.word_spares = np.zeros(len(self.words))
        self.word_spares[middle[start]] = spare[start]
        rest = spare + log_p
        log_p = np.log((n - d2[np.minimum(n, 3)]) / total + np.exp(rest))
        self.pair_terms = np.append(log_p - rest, 0.0)

        # Pairs are numbered in the order of their words, so runs sorted by first word and pair are sorted by history too.
        keys = [(a << _SHIFT) | _find(self.pairs, (b << _SHIFT) | c).astype(np.uint64) for a, b, c in learned]
        run, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)
        at = (run & _LOW).astype(np.int64)
        history = (run >> _SHIFT << _SHIFT) | middle[at].astype(np.uint64)
        start, total, spare = _spare(history, n, d3)
        rest = spare + log_p[at]
        self.runs = np.append(run, _END)
        self.run_terms = np.append(np.log((n - d3[np.minimum(n, 3)]) / total + np.exp(rest)) - rest, 0.0)
        self.histories = np.append(history[start], _END)
        self.spares = np.append(spare[start], 0.0)

    def terms(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        """Sum of the terms of each run abc, its parts ab and bc, and b.

        The term of c alone is counted where c is in the middle. Over a text this is the same, as it ends with an edge and starts with one.
        """
        word, pair = _find(self.words, b), _find(self.pairs, (b << _SHIFT) | c)
        run = _find(self.runs, (a << _SHIFT) | pair.astype(np.uint64))
        history = _find(self.histories, (a << _SHIFT) | word.astype(np.uint64))
        return self.word_terms[word] + self.word_spares[word] + self.pair_terms[pair] + self.run_terms[run] + self.spares[history]

    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``head``, ``last`` and ``term`` of all runs and histories."""
        word, pair, run, history = self.words[:-1], self.pairs[:-1], self.runs[:-1], self.histories[:-1]
        own, low = self.pairs[run & _LOW], lambda x: x & _LOW
        head = [0 * word, 0 * word, pair >> _SHIFT, (run >> _SHIFT << _SHIFT) | (own >> _SHIFT), history >> _SHIFT]
        last = [word, word, low(pair), low(own), self.words[low(history)]]
        term = [self.word_terms, self.word_spares, self.pair_terms, self.run_terms, self.spares]
        return np.concatenate(head).astype(np.int64), np.concatenate(last).astype(np.int64), np.concatenate([t[:-1] for t in term])


def _modelled(batches: Iterator[pa.RecordBatch], rates: Rates, short: np.ndarray) -> Iterator[tuple[_Model, tuple]]:
    """The part of the model that a partition holds, with each of its blocks. Only trusted blocks are held in memory together."""
    pairs, learned, model = [np.zeros((3, 0), np.int64)], [], None
    for batch in batches:
        for kind, n, data in zip(batch.column("kind").to_pylist(), batch.column("n").to_pylist(), batch.column("data")):
            if kind == PAIR:
                first, last, *counts = _unpacked(data.as_py(), 4, n).astype(np.int64)
                pairs.append(np.stack([(first << 32) | last, *counts]))
                continue
            block = _opened(n, data.as_py(), short)
            if kind == TRUSTED:
                learned.append(block)
                continue
            if model is None:
                model = _Model(np.concatenate(pairs, axis=1), [run for *_, run in learned], rates)
                yield from ((model, own) for own in learned)
                learned = []
            yield model, block
    if model is None:
        model = _Model(np.concatenate(pairs, axis=1), [run for *_, run in learned], rates)
        yield from ((model, own) for own in learned)


def _scored(batches: Iterator[pa.RecordBatch], rates: Rates, short: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum of terms, less the cost of repeated runs, and number of runs of each text in each block."""
    for model, (keys, sizes, (a, b, c)) in _modelled(batches, rates, short):
        text = np.repeat(np.arange(len(keys), dtype=np.uint64), sizes)
        total = np.bincount(text.astype(np.int64), model.terms(a, b, c), len(keys))
        # The same run in the same text has the same key: 22 bits for the text, 42 of a hash of the run.
        key = (((b << _SHIFT) | c) * _ODD ^ a) * np.uint64(_PLACE)
        key = np.sort((text << np.uint64(42)) | ((key ^ (key >> _SHIFT)) * _ODD >> np.uint64(22)))
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        n = np.diff(start, append=len(key))
        logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n.max() + 1)))])
        total -= np.bincount((key[start] >> np.uint64(42)).astype(np.int64), logs[n], len(keys))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(total), pa.array(sizes.astype(np.int64))], names=["text_key", "total", "n"])


def kneser_ney(counts: DataFrame) -> tuple[DataFrame, float]:
    """The terms of the model (``head``, ``last``, ``term``) and the logarithm of an unknown word's probability.

    ``counts`` has the trusted text's distinct runs of three words and how often each occurs (``n``). Shorter runs count the
    different words seen before them. The logarithm of the probability of c after a and b is that of an unknown word plus all terms
    of the runs abc, ab, bc, b (as history) and c. A run may have two terms, as history and as a run of its own. All words never seen share
    the probability of one unknown word.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            head, last, n = (batch.column(c).to_numpy() for c in ("head", "last", "n"))
            yield np.repeat(np.stack([head >> 32, head & WORD_MASK, last], axis=1).astype(np.uint32), n, axis=0)

    counts = counts.select("head", "last", "n")
    parts = _learned_parts(counts.agg(F.sum("n")).first()[0] or 0)
    model = _shorter_runs(counts.mapInArrow(lambda b: _learned((x.T for x in lines(b)), parts), LEARNED), parts)
    rates = model.rates
    deal = _deal(model, rates.pairs)

    def blocks(batches: Iterator[pa.RecordBatch], i: int) -> Iterator[pa.RecordBatch]:
        for line in lines(batches):
            line = line[line[:, 1] % np.uint32(PASSES) == i].ravel()
            middle = np.arange(1, len(line), 3)
            yield from _packed(line, middle, np.zeros(len(middle), np.int64), np.zeros(1, np.int64), np.ones(1, bool), deal)

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model_part, _ in list(_modelled(batches, rates, deal.short))[:1]:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in model_part.table()], names=["head", "last", "term"])

    terms = None
    for i in range(PASSES):
        own = _parts(model, counts.mapInArrow(lambda b, i=i: blocks(b, i), BLOCK), deal, i)
        own = own.mapInArrow(table, "head bigint, last bigint, term double")
        terms = own if terms is None else terms.union(own)
    # Frequent words are in several parts.
    return terms.distinct(), rates.unknown


def text_perplexity(docs: DataFrame, trusted: Column) -> DataFrame:
    """``doc_id``, ``lang``, ``held_out`` and ``perplexity`` per word of each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``trusted`` tells which rows are known to be good; null means no. The model learns from four fifths of them. The others,
    drawn by a hash of their ids, are ``held_out`` to show how good text scores that the model has not seen. Every text is
    scored whole, and repeated runs of words raise its perplexity. A null or blank text has none. Other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    fold = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(5))
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("lang").cast("string").alias("lang"),
        F.coalesce(trusted & (fold != 0), F.lit(False)).alias("trusted"),
        F.coalesce(trusted & (fold == 0), F.lit(False)).alias("held_out"),
        text.alias("text"),
        F.xxhash64(text).alias("text_key"),
    )
    texts = rows.select("text_key", "text", "trusted")
    with freed_shuffles(docs.sparkSession):
        # A word and the space after it take about five bytes.
        size = {r.trusted: r.bytes // 5 for r in rows.groupBy("trusted").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()}
        parts = _learned_parts(size.get(True, 0))
        runs_of = lambda batches: (_around(x.words, np.flatnonzero(x.inner)) for x in _lines(batches))
        model = _shorter_runs(texts.filter("trusted").mapInArrow(lambda b: _learned(runs_of(b), parts), LEARNED), parts)
        rates = model.rates
        deal = _deal(model, sum(size.values()))
        sums = []
        for i in range(PASSES):
            blocks = texts.mapInArrow(lambda b, i=i: _text_blocks(b, deal, i), BLOCK)
            scored = _parts(model, blocks, deal, i).mapInArrow(lambda b: _scored(b, rates, deal.short), "text_key bigint, total double, n bigint")
            sums.append(stored(scored.groupBy("text_key").agg(F.sum("total").alias("total"), F.sum("n").alias("n")), "text-sums"))
        for more in sums[1:]:
            sums[0] = sums[0].union(more)
        # Rows with the same text add up under one key, in both sums alike.
        mean = F.sum("total") / F.sum("n")
        scores = stored(sums[0].groupBy("text_key").agg(F.exp(-mean - rates.unknown).alias("perplexity")), "text-scores")
    return rows.join(_sized(scores), "text_key", "left").select("doc_id", "lang", "held_out", "perplexity")


def rate_quality(docs: DataFrame, trusted: Column, quantile: float = 0.99, slack: float = 1.25) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``keep`` for each row of ``docs``.

    A text is kept if its perplexity is at most ``slack`` times the ``quantile`` of held-out trusted texts of its language. The slack
    allows for languages with few of them. Null is a language of its own. A language without held-out text has no threshold
    and keeps everything but blank texts.
    """
    scored = stored(text_perplexity(docs, trusted), "perplexity")
    limits = scored.filter("held_out").groupBy(F.col("lang").alias("of")).agg(
        (F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("threshold")
    )
    known = scored.join(_sized(stored(limits, "thresholds")), F.col("lang").eqNullSafe(F.col("of")), "left")
    keep = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return known.select("doc_id", "lang", "perplexity", "threshold", keep.alias("keep"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document under ``folder``, learned from those labelled as good."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").alias("good_id")).distinct()
    marked = docs.join(_sized(stored(good, "good-documents")), F.col("doc_id") == F.col("good_id"), "left")
    return rate_quality(marked, F.col("good_id").isNotNull())
