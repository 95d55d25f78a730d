"""Token ids stored as compressed bit or byte planes.

A token file is a Parquet dataset whose rows are chunks: runs of whole documents in ascending
``doc_id`` order. The ids of a chunk are cut into blocks of a fixed size. Each block is transposed
into planes (all lowest bytes, then all second bytes, and so on), and each plane is compressed with
zstandard by itself: the high planes of small ids are nearly constant and shrink to almost nothing.
The columns beside the planes are the chunk index. Parquet reads them without the planes, so a
reader finds the documents it wants before it fetches any ids.

Columns: ``shard`` and ``chunk`` (position of the chunk), ``shard_start`` (ids before the chunk in its
shard), ``n_ids``, ``doc_ids`` and ``doc_lengths`` (its documents in order), ``plane_bits`` (1 or 8) and
``blocks`` (the compressed planes of each block, least significant first).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.tokens import binary_array, share_tokenizer, slices, text_encoder, texts_of
from scorelens.sources.storage import new_output_dir

BLOCK_IDS = 65_536
CHUNK_IDS = 4 * BLOCK_IDS

CHUNK_SCHEMA = (
    "shard int, chunk int, shard_start bigint, n_ids bigint, doc_ids array<bigint>, "
    "doc_lengths array<bigint>, plane_bits int, blocks array<array<binary>>"
)


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """The compressed planes of one block of unsigned 32-bit ids, without trailing all-zero planes."""
    octets = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 8:
        planes = octets.T
    elif plane_bits == 1:
        planes = np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1)
    else:
        raise ValueError("plane_bits must be 1 or 8")
    used = max((k + 1 for k, plane in enumerate(planes) if plane.any()), default=0)
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(plane.tobytes()) for plane in planes[:used]]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int = 8) -> np.ndarray:
    """The ids of a block of ``n_ids`` ids."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = [np.frombuffer(unpack(p), dtype=np.uint8) for p in planes]
    octets = np.zeros((n_ids, 4), dtype=np.uint8)
    if plane_bits == 8:
        for k, row in enumerate(rows):
            octets[:, k] = row
    elif rows:
        bits = np.zeros((n_ids, 32), dtype=np.uint8)
        for k, row in enumerate(rows):
            bits[:, k] = np.unpackbits(row, count=n_ids)
        octets = np.packbits(bits, axis=1, bitorder="little")
    return octets.view("<u4").ravel()


def _chunks(batches: Iterator[pa.RecordBatch], definition, end_id: int, plane_bits: int) -> Iterator[pa.RecordBatch]:
    encode = text_encoder(definition.value)
    schema = pa.schema(
        [
            ("shard", pa.int32()), ("chunk", pa.int32()), ("shard_start", pa.int64()), ("n_ids", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())), ("plane_bits", pa.int32()),
            ("blocks", pa.list_(pa.list_(pa.binary()))),
        ]
    )
    shard, chunk, start = TaskContext.get().partitionId(), 0, 0
    doc_ids: list = []
    parts: list[bytes] = []
    size = 0

    def closed() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), dtype="<u4")
        blocks = [to_planes(ids[i : i + BLOCK_IDS], plane_bits) for i in range(0, len(ids), BLOCK_IDS)]
        lengths = [len(p) // 4 for p in parts]
        row = dict(zip(schema.names, (shard, chunk, start, len(ids), doc_ids, lengths, plane_bits, blocks)))
        return pa.RecordBatch.from_pylist([row], schema=schema)

    for batch in slices(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
            doc_ids.append(doc_id)
            parts.append(encode(text, end_id))
            size += len(parts[-1]) // 4
            if size >= CHUNK_IDS:
                yield closed()
                chunk, start, size, doc_ids, parts = chunk + 1, start + size, 0, [], []
    encode.forget()
    if parts:
        yield closed()


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1, plane_bits: int = 8
) -> None:
    """Encode every whole text of ``docs`` and store the ids at ``path`` in ascending ``doc_id`` order.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty, and each
    document ends with ``end_id``. Null ids come first; rows that share an id are separate documents in
    the order of their texts. Texts are shuffled once, by ranges of ``doc_id``, before they are encoded.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), "text"
    )
    chunks = ordered.mapInArrow(lambda batches: _chunks(batches, definition, end_id, plane_bits), CHUNK_SCHEMA)
    chunks.write.option("compression", "uncompressed").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            c = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            left, parts = c["n_ids"], []
            for planes in c["blocks"]:
                parts.append(from_planes(planes, min(left, BLOCK_IDS), c["plane_bits"]))
                left -= len(parts[-1])
            lengths = np.array(c["doc_lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(c["doc_ids"], pa.int64()),
                    pa.array(c["start"] + ends - lengths),
                    pa.array(lengths),
                    binary_array(np.append(0, ends) * 4, np.concatenate(parts)),
                ],
                names=["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files at ``path``: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    Only the chunk index is read to place the shards: one total for each file that was written.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    totals = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect()
    starts = np.cumsum([0] + [r.n for r in totals]).tolist()
    offsets = spark.createDataFrame(
        [(r.shard, s) for r, s in zip(totals, starts)], "shard int, before bigint"
    )
    placed = chunks.join(offsets, "shard").withColumn("start", F.col("before") + F.col("shard_start"))
    return placed.select("doc_ids", "doc_lengths", "n_ids", "plane_bits", "blocks", "start").mapInArrow(
        _documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Store the token ids of all documents under ``folder``, read them back and digest each document:
    ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    path = new_output_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
