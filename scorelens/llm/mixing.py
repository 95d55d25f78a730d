"""Mixing document sources to target weights by repeating and dropping documents.

A source whose share of the text should double gets a mean repetition rate of 2. Each document is
repeated a Poisson number of times with that mean, so every source meets its target in expectation
without any count being coordinated across tasks. The draw inverts the Poisson distribution at a
uniform number hashed from the seed and the document: the same documents and seed always give the
same mixture, on any partitioning and after any retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.steps import stored

#: Means beyond this are drawn as a sum of smaller ones, where exp(-mean) is still exact.
MEAN_PER_DRAW = 500.0


def poisson_count(mean: Column, seed: int, *key: Column) -> Column:
    """A Poisson draw with ``mean`` (0 if null or negative), fixed by ``seed`` and ``key``."""
    mean = F.greatest(F.coalesce(mean, F.lit(0.0)), F.lit(0.0))
    draws = F.greatest(F.ceil(mean / MEAN_PER_DRAW), F.lit(1)).cast("int")
    each = mean / draws

    def one(draw: Column) -> Column:
        bits = F.xxhash64(F.lit(seed), draw, *key).bitwiseAND((1 << 53) - 1)
        u = (bits.cast("double") + 0.5) / float(1 << 53)
        # Ten standard deviations and a margin beyond the mean hold all of the probability.
        steps = F.sequence(F.lit(1), F.ceil(each + 10 * F.sqrt(each) + 20).cast("int"))
        start = F.struct(F.exp(-each).alias("p"), F.exp(-each).alias("below"), F.lit(0).alias("n"))

        def step(s: Column, k: Column) -> Column:
            p = s["p"] * each / k
            return F.struct(p.alias("p"), (s["below"] + p).alias("below"), F.when(s["below"] < u, k).otherwise(s["n"]).alias("n"))

        return F.aggregate(steps, start, step, lambda s: s["n"])

    return F.aggregate(F.transform(F.sequence(F.lit(1), draws), one), F.lit(0), lambda a, b: a + b)


def source_rates(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.7, by: str = "source") -> DataFrame:
    """Mean repetition rate of each source, as (``source``, ``rate``).

    A source's size is the number of characters of its texts. ``weights`` has columns ``by`` and ``weight``;
    sources without a weight get none. Without ``weights``, a source's target is its size to the power of
    ``exponent``, which lifts small sources. The mixture keeps the total size of the input.
    """
    sizes = docs.groupBy(F.col(by).alias("source")).agg(F.sum(F.length("text")).cast("double").alias("size"))
    sizes = sizes.filter("size > 0")
    if weights is None:
        targets = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        wanted = weights.select(F.col(by).alias("wanted"), F.col("weight").cast("double").alias("weight"))
        targets = sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted")))
    targets = stored(targets.select("source", "size", "weight"), "source-sizes")
    total = targets.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    rate = F.col("weight") / F.lit(total.weight) * F.lit(total.size) / F.col("size")
    return targets.select("source", rate.cast("double").alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    exponent: float = 0.7,
    by: str = "source",
    seed: int = 17,
    copy_column: str | None = "copy",
) -> DataFrame:
    """The documents repeated to the target weights of their sources, in random order.

    ``docs`` has ``doc_id``, ``text`` and ``by``. All its columns are kept. ``copy_column``, unless it is None,
    numbers the copies of a document from 1 and replaces an input column of that name. A null source is a source of its own. Sources without text, or
    without a weight, disappear. Equal rows draw the same number of copies.

    The rates have one row per source. They are stored first, so that Spark sees their size and
    sends them to the documents instead of shuffling texts by source.
    """
    rates = stored(source_rates(docs, weights, exponent, by), "source-rates")
    doc = (docs.drop(copy_column) if copy_column else docs).select(F.struct("*").alias("doc"))
    key = [F.col("doc.doc_id"), F.xxhash64("doc.text")]
    counted = doc.join(rates, F.col(f"doc.{by}").eqNullSafe(F.col("source"))).select(
        "doc", poisson_count(F.col("rate"), seed, *key).alias("n")
    )
    copies = counted.filter("n > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), *key, F.col("copy"))
    shuffled = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select("doc.*", *([F.col("copy").alias(copy_column)] if copy_column else []))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents under ``folder``, repeated so that small sources weigh more, in random order."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
