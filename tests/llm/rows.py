"""Small tables for the tests, all made up here."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Names that the operators use inside; as input columns they must do no harm.
CLASHING = ("doc", "n", "copy", "band", "node", "key", "score", "rate", "secrets", "text_key")


def sentences(seed: int, words: int, vocabulary: int = 500, letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Made-up prose of ``words`` words."""
    own, draw = random.Random(letters), random.Random(seed)
    known = ["".join(own.choices(letters, k=own.randint(2, 9))) for _ in range(vocabulary)]
    return " ".join(draw.choice(known) + ("." if draw.random() < 0.1 else "") for _ in range(words))


def odd_documents() -> list[tuple]:
    """Null, blank, repeated and very long texts, null and repeated ids."""
    texts = [None, "", "  \n", "one", "one", sentences(1, 30_000), "né 😀 über", "<|endoftext|> it's", None, sentences(2, 80)]
    rows = [(i, t, "xx" if i % 2 else None, None if i % 3 else "web", None) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[9], (None, "no id", None, "web", 5), (3, "same id", "xx", "web", 8)]


def documents(spark: SparkSession, rows: list[tuple], clashing: bool = False) -> DataFrame:
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    return docs.selectExpr("*", *[f"'x' as {c}" for c in CLASHING]) if clashing else docs
