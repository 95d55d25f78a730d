"""Language identification with a string kernel.

Two windows of text are similar if they have many short byte sequences in common: the kernel counts the
sequences of 1 to ``MAX_GRAM`` bytes that occur in both (a blended presence spectrum), divided by the geometric
mean of how many each has. Kernel ridge regression learns one score per language against the rest. It
compares a window only with a fixed number of landmark windows (Nyström's approximation), so scoring a batch
of windows takes two matrix products. A text's score is the mean over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.steps import limit_batches

MAX_GRAM = 3
#: Sequences are hashed to this many columns of a presence matrix.
COLUMNS = 4096
WINDOW_BYTES = 2048
WINDOWS_PER_BATCH = 256
TEXTS_PER_BATCH = 128
UNKNOWN = "und"

# Everything in ASCII but letters separates words; capitals become small.
_FOLD = np.full(256, ord(" "), dtype=np.uint8)
_FOLD[128:] = np.arange(128, 256)
for _c in range(ord("a"), ord("z") + 1):
    _FOLD[_c] = _FOLD[_c - 32] = _c


def presence(windows: list[bytes]) -> np.ndarray:
    """One row per window with 1 in the column of each sequence that occurs in it."""
    out = np.zeros((len(windows), COLUMNS), dtype=np.float32)
    joined = _FOLD[np.frombuffer(b"".join(windows), dtype=np.uint8)].astype(np.uint32)
    lengths = np.array([len(w) for w in windows])
    rows = np.repeat(np.arange(len(windows), dtype=np.int64) * COLUMNS, lengths)
    code = np.zeros(len(joined), dtype=np.uint32)
    for n in range(1, MAX_GRAM + 1):
        code = code[: len(joined) - n + 1] * np.uint32(257) + joined[n - 1 :]
        column = (code * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(32 - 12)
        inside = rows[: len(code)] == rows[n - 1 :]
        out.ravel()[(rows[: len(code)] + column)[inside]] = 1
    return out


def kernel(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Similarity of each row of ``x`` to each row of ``y``, from 0 to 1."""
    size = lambda m: np.sqrt(np.maximum(m.sum(axis=1), 1))
    return (x @ y.T) / np.outer(size(x), size(y))


@dataclass(frozen=True)
class LanguageModel:
    """Landmark windows and the weight of each for each language."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    @staticmethod
    def fit(texts: list[bytes], languages: list[str], landmarks: int = 128, ridge: float = 1e-3) -> "LanguageModel":
        """Fit on one window per text. Landmarks are spread evenly over the languages; each has one at least."""
        names = tuple(sorted(set(languages)))
        x = presence([t[:WINDOW_BYTES] for t in texts])
        own = [[i for i, lang in enumerate(languages) if lang == name] for name in names]
        turns = [group[k] for k in range(max(map(len, own), default=0)) for group in own if k < len(group)]
        marks = x[turns[: max(landmarks, len(names))]]
        across, among = kernel(x, marks).astype(float), kernel(marks, marks).astype(float)
        target = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
        left = across.T @ across + ridge * len(x) * among + 1e-6 * np.eye(len(marks))
        return LanguageModel(names, marks, np.linalg.solve(left, across.T @ target).astype(np.float32))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Score of each text for each language: near 1 for its language and near 0 for others."""
        windows = [t[i : i + WINDOW_BYTES] for t in texts for i in range(0, max(len(t), 1), WINDOW_BYTES)]
        parts = [
            kernel(presence(windows[i : i + WINDOWS_PER_BATCH]), self.landmarks) @ self.weights
            for i in range(0, len(windows), WINDOWS_PER_BATCH)
        ]
        counts = np.array([-(-max(len(t), 1) // WINDOW_BYTES) for t in texts])
        # A short last window says less than a full one.
        size = np.array([len(w) for w in windows], dtype=float)[:, None] + 1e-9
        first = np.cumsum(counts) - counts
        total = np.add.reduceat(np.concatenate(parts) * size, first) / np.add.reduceat(size, first)
        return np.clip((total + 1) / 2, 0, 1)


def fold_of(doc_id: Column) -> Column:
    """Fold 0 to 4 of a document, from the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def train_language_model(docs: DataFrame, per_language: int = 500, landmarks: int = 128) -> LanguageModel:
    """Fit a model to ``docs`` (``doc_id``, ``text``, ``lang``), on about ``per_language`` documents of each language.

    All languages are counted, and each document is drawn by a hash of its id and text. One window of each drawn text, at a hashed place,
    reaches the driver. Rows that repeat both id and text count as one, both in the counts and in the sample. So its size does not depend on the
    data, whether ids are missing, repeated or unique.
    Rows without text or language are left out. If none is left, the model knows no language.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    rows = rows.filter(r"lang is not null and text rlike '\\p{L}'")
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text", F.lit("draw")))
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()}
    if not counts:
        return LanguageModel((), np.zeros((0, COLUMNS), np.float32), np.zeros((0, 0), np.float32))
    draw = F.pmod("key", F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / max(n, 1)))])
    place = F.pmod(F.xxhash64("key"), F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0)) + 1)
    drawn = rows.filter(draw < share[F.col("lang")]).select(
        "lang", "key", F.substr("text", (place + 1).cast("int"), F.lit(WINDOW_BYTES)).cast("binary").alias("text")
    ).distinct()
    sample = sorted((r.lang, bytes(r.text)) for r in drawn.collect())
    return LanguageModel.fit([t for _, t in sample], [lang for lang, _ in sample], landmarks)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole ``text``.

    A null text, or one without a letter, gets ``und`` and score 0, and so does every text if the model knows no language.
    Input columns of these names are replaced.
    """
    if not model.languages:
        unknown = [F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")]
        return docs.select(*docs.drop("lang_pred", "score").columns, *unknown)
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<name:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        few = range(0, len(texts), TEXTS_PER_BATCH)
        parts = [shared.value.scores([t.encode() for t in texts[i : i + TEXTS_PER_BATCH]]) for i in few]
        scores = np.concatenate(parts)
        names = np.array(shared.value.languages, dtype=object)
        return pd.DataFrame({"name": names[scores.argmax(axis=1)], "score": scores.max(axis=1)})

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(
        F.struct(*docs.drop("lang_pred", "score").columns).alias("doc"),
        text.rlike(r"\p{L}").alias("lettered"),
        predict(text).alias("best"),
    )
    return found.select(
        "doc.*",
        F.when(F.col("lettered"), F.col("best.name")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("best.score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document under ``folder``, learned from four of five folds of the same documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    fold = fold_of(F.col("doc_id"))
    model = train_language_model(docs.filter(fold != 0))
    held_out = F.coalesce(fold == 0, F.lit(False)).alias("held_out")
    return predict_languages(docs, model).select("doc_id", held_out, "lang_pred", "score")
