"""Token ids of whole texts with a word-level BPE tokenizer.

The tokenizer lower-cases, drops white space and never joins characters across it, so the ids of a
text are the ids of its words in order. Words repeat far more often than texts, so each task
remembers the ids of the words it has met. The memory is a cache: it is emptied when it is
full, and results never depend on it.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Words and runs of letters or signs remembered per task, about 200 bytes each.
MAX_WORDS = 600_000
MAX_RUNS = 1_000_000

# Latin letters, and ASCII signs and digits without the apostrophe (which starts contractions).
# The tokenizer always cuts between the two kinds, so their runs can be encoded one by one.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
SIGNS = r"!-&(-@\[-`{-~"
RUNS = re.compile(f"[{LETTERS}]+|[{SIGNS}]+")
PLAIN = re.compile(f"[{LETTERS}{SIGNS}]*")
WORD = re.compile(f"[{LETTERS}]+")


class _Words(dict):
    """Ids of white-space separated words as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.runs: dict[str, bytes] = {}
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        letters = [c for c in map(chr, range(256)) if WORD.fullmatch(c) and c == c.lower()]
        self.as_bytes = str.maketrans({c: split(c)[0][0] for c in letters})

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        runs = RUNS.findall(text) if PLAIN.fullmatch(text) else [text]
        ids = self[word] = b"".join([self.runs.get(r) or self.encode(r) for r in runs])
        return ids

    def encode(self, run: str) -> bytes:
        if WORD.fullmatch(run):
            ids = [t.id for t in self.tokenizer.model.tokenize(run.lower().translate(self.as_bytes))]
        else:
            ids = self.tokenizer.encode(run, add_special_tokens=False).ids
        out = self.runs[run] = np.array(ids, dtype="<u4").tobytes()
        return out


class TextEncoder:
    """Encodes texts given as UTF-8 bytes."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # Strings of special tokens in a text are found before it is split into words.
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(self.tokenizer)

    def __call__(self, text: bytes | None, end_id: int) -> bytes:
        """Ids of ``text`` (null counts as empty), then ``end_id``, as little-endian uint32."""
        end = end_id.to_bytes(4, "little")
        if not text:
            return end
        if b"<|" in text and any(s in text for s in self.special):
            ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes() + end
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        if len(self.words.runs) > MAX_RUNS:
            self.words.runs.clear()
        return b"".join(map(self.words.__getitem__, text.split())) + end

    def forget(self) -> None:
        """Free the words met so far. Tasks do so when they end, since Python workers outlive them."""
        self.words.clear()
        self.words.runs.clear()

    @functools.cached_property
    def ends_sentence(self) -> np.ndarray:
        """For each id, whether its token closes a sentence."""
        vocab = self.tokenizer.get_vocab()
        ends = np.zeros(max(vocab.values()) + 1, dtype=bool)
        ends[[i for token, i in vocab.items() if re.search(r"[.!?][\"')\]]*</w>$", token)]] = True
        return ends


@functools.lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer."""
    return TextEncoder(definition)


def share_tokenizer(spark: SparkSession, path: str | None = None):
    """Broadcast of the tokenizer definition (a file of fixed size that only the driver must see).

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """The texts of an Arrow batch as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """Arrow binary values cut from one buffer at byte ``offsets``."""
    cuts = pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int32))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, cuts, pa.py_buffer(data)])
