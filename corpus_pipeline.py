"""Preparing a training corpus from raw documents, stage by stage.

Each stage takes the documents that the stage before it has kept and written. It returns them with the
same columns, except for the last one, which returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.dart_minhash import near_duplicate_classes
from scorelens.llm.language import UNKNOWN, predict_languages, train_language_model
from scorelens.llm.mixing import mix_sources
from scorelens.llm.packing import pack_documents, with_digest
from scorelens.llm.secrets import find_secrets, redact
from scorelens.llm.steps import stored

#: Noise scores below this for every language. Very short texts score near 0.5.
MIN_LANGUAGE_SCORE = 0.4


def _replaced(docs: DataFrame, **new: Column) -> list[Column]:
    """The columns of ``docs``, held in a struct ``doc``, with ``new`` ones in their places."""
    return [new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language. A missing ``lang`` is filled in.

    If no document has a ``lang`` to learn from, all documents with a letter are kept as they are.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(docs.select("text", F.struct("*").alias("doc")), model)
    kept = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return kept.select(_replaced(docs, lang=F.coalesce("doc.lang", "lang_pred")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id."""
    first = near_duplicate_classes(docs).filter("is_first and text_key is not null")
    first = stored(first.groupBy("doc_id", "text_key").agg(F.count("*").alias("n")), "first-documents")
    key = F.unhex(F.md5(F.col("text").cast("binary")))
    own = docs.select(F.struct("*").alias("doc"), key.alias("key"), F.col("doc_id").alias("id"))
    kept = own.join(first, (F.col("key") == first.text_key) & F.col("id").eqNullSafe(first.doc_id))
    # Only rows that repeat both id and text are still there more than once.
    once = kept.filter("n = 1").select("doc.*")
    repeated = kept.filter("n > 1").dropDuplicates(["key", "id"]).select("doc.*")
    return once.union(repeated).union(docs.filter("text is null"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts masked."""
    found = find_secrets(docs.select("text", F.struct("*").alias("doc")))
    masked = found.select("doc", "secrets", redact(F.col("text"), F.col("secrets")).alias("text"))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))
    return masked.select(_replaced(docs, text=F.col("text"), n_chars=n_chars))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or dropped so that small sources weigh more, in random order."""
    return mix_sources(docs, copy_column=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 ids."""
    return with_digest(pack_documents(docs))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
