"""Packing documents into fixed-length training sequences.

Documents keep their stored order. The windows that become sequences may start and end at document
ends, at sentence ends or, in long stretches without either, every ``STRETCH`` ids. Among all such cuts
a dynamic program picks those with the least padding plus penalties for cutting a document. The
cheapest window that ends at a boundary starts at one of the boundaries within reach, so a monotone
queue over the sliding range of starts finds it in constant time on average.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.tokens import binary_array, share_tokenizer, slices, text_encoder, texts_of

#: Cost, in ids of padding, of ending a sequence inside a document: at a sentence end, elsewhere.
SENTENCE_PENALTY = 24
WORD_PENALTY = 96
#: Longest stretch of ids without a place to cut.
STRETCH = 256
#: Ids packed at a time; what the last open window holds is carried over.
BLOCK_IDS = 1_000_000

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
)


def best_cuts(places: np.ndarray, penalties: np.ndarray, limit: int) -> list[int]:
    """Indexes of the ``places`` at which the cheapest windows of at most ``limit`` ids end.

    ``places`` ascend from 0 by steps of at most ``limit``; the last one is always a cut. A window costs its padding plus
    the penalty of its end. Padding adds up to ``limit`` per window less the ids, which are the same
    for every choice, so each window simply costs ``limit`` plus its penalty.
    """
    at, price = places.tolist(), (penalties + limit).tolist()
    cost, came = [0] * len(at), [0] * len(at)
    queue = deque([0])  # starts within reach, by ascending cost
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > limit:
            queue.popleft()
        came[j] = queue[0]
        cost[j] = mine = cost[queue[0]] + price[j]
        while queue and cost[queue[-1]] >= mine:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j)
        j = came[j]
    return cuts[::-1]


def _places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, stretch: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may end among ``ids``, and the penalty of each place."""
    known = ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]
    sentence = np.flatnonzero(known) + 1
    places = np.union1d(np.append(sentence, len(ids)), np.append(doc_ends, 0))
    gaps = np.diff(places)
    wide = np.flatnonzero(gaps > stretch)
    extra = [np.arange(places[i] + stretch, places[i + 1], stretch) for i in wide]
    inner = np.concatenate(extra) if extra else np.empty(0, dtype=np.int64)
    places = np.union1d(places, inner)
    penalties = np.full(len(places), SENTENCE_PENALTY)
    penalties[np.isin(places, inner, assume_unique=True)] = WORD_PENALTY
    penalties[np.isin(places, doc_ends)] = 0
    return places, penalties


def _pack(batches: Iterator[pa.RecordBatch], definition, limit: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = text_encoder(definition.value)
    sequence = TaskContext.get().partitionId() << 33
    # Documents not yet packed whole: id, ids before what is left, ids in all. ``parts`` has what is left.
    docs: list[tuple] = []
    parts: list[bytes] = []
    size = 0

    def packed(last: bool) -> pa.RecordBatch | None:
        nonlocal sequence, docs, parts, size
        ids = np.frombuffer(b"".join(parts), dtype="<u4")
        doc_ends = np.cumsum([len(p) // 4 for p in parts])
        places, penalties = _places(ids, doc_ends, encode.ends_sentence, min(STRETCH, limit))
        cuts = places[best_cuts(places, penalties, limit)]
        if not last:
            cuts = cuts[:-1]
        edges = np.union1d(np.append(cuts, 0), doc_ends[doc_ends <= cuts[-1]])
        begin, length = edges[:-1], np.diff(edges)
        doc = np.searchsorted(doc_ends, begin, side="right")
        window = np.searchsorted(cuts, begin, side="right")
        doc_begin = np.append(0, doc_ends)[doc]
        before = np.array([d[1] for d in docs], dtype=np.int64)
        total = np.array([d[2] for d in docs], dtype=np.int64)
        out = pa.RecordBatch.from_arrays(
            [
                pa.array([docs[i][0] for i in doc.tolist()], pa.int64()),
                pa.array(before[doc] + begin - doc_begin),
                pa.array(length),
                pa.array(total[doc]),
                pa.array(sequence + window),
                pa.array(begin - np.append(0, cuts)[window]),
                binary_array(edges * 4, ids[: edges[-1]]),
            ],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )
        sequence += len(cuts)
        first = int(np.searchsorted(doc_ends, cuts[-1], side="right"))
        if first < len(docs):
            used = int(cuts[-1] - np.append(0, doc_ends)[first])
            doc_id, started, tokens = docs[first]
            docs = [(doc_id, started + used, tokens), *docs[first + 1 :]]
            parts = [parts[first][4 * used :], *parts[first + 1 :]]
        else:
            docs, parts = [], []
        size = sum(map(len, parts)) // 4
        return out

    for batch in slices(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
            parts.append(encode(text, end_id))
            docs.append((doc_id, 0, len(parts[-1]) // 4))
            size += docs[-1][2]
            if size >= max(BLOCK_IDS, 2 * limit):
                yield packed(last=False)
    encode.forget()
    if parts:
        yield packed(last=True)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, limit: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every document into sequences of at most ``limit`` ids; one row per piece of a document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty, and each
    document ends with ``end_id``, so it has at least one piece. Rows that share an id, or have none, are
    packed as separate documents. Each input partition fills its own sequences, so nothing is
    shuffled; only the last sequence of a partition may be short.

    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence) and ``ids`` (little-endian unsigned 32-bit integers).
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _pack(batches, definition, limit, end_id), PIECE_SCHEMA)


def with_digest(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents under ``folder`` into sequences of 4096 ids and digest each piece."""
    return with_digest(pack_documents(spark.read.parquet(f"{folder}/documents.parquet")))
