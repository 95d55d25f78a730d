"""Near-duplicate documents by weighted minwise signatures (DartMinHash) and banded joining.

Each element of a weighted set throws darts at a plane of weight and rank. Where a dart lands depends only on
the element, so equal elements of two documents throw equal darts. A document keeps the darts below its
elements' weights and, for each coordinate of the signature, the one of lowest rank. Two documents agree in
a coordinate with the probability of their weighted Jaccard similarity. The time grows with the elements plus
the coordinates, not with their product.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.llm.components import connected_components
from scorelens.llm.steps import limit_batches, stored
from scorelens.llm.tokens import slices, texts_of

SHINGLE_WORDS = 5
#: A pair with similarity 0.8 shares a band with probability 0.998, one with 0.4 with 0.04.
BANDS, BAND_ROWS = 28, 7
#: Shingles in at least so many texts count as frequent.
FREQUENT = 16

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-mixed 64-bit hash of each value (the splitmix64 finalizer)."""
    x = x + np.uint64((salt + 1) * int(ODD) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in [0, 1)."""
    return (x >> np.uint64(11)) * 2.0**-53


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD6E8FEB86659FD93
    power = np.full(n, base, dtype=np.uint64)
    inverse = np.full(n, pow(base, -1, 2**64), dtype=np.uint64)
    power[0] = inverse[0] = 1
    return np.cumprod(power), np.cumprod(inverse)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each white-space separated word, all at once from prefix sums over the bytes."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.concatenate(([False], data > 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(1 << max(16, len(data).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * power[: len(data)])))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingles(text: bytes, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of runs of ``words`` words, and how often each occurs. A shorter text is one run."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes, np.empty(0, np.int64)
    n = max(len(hashes) - words + 1, 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(min(words, len(hashes))):
        out = mix(out ^ hashes[k : k + n], k)
    return np.unique(out, return_counts=True)


@functools.lru_cache(maxsize=64)
def _poisson(mean: float) -> np.ndarray:
    """Cumulative Poisson probabilities."""
    steps = np.arange(1, ceil(mean + 12 * mean**0.5 + 20))
    return np.exp(np.cumsum(np.concatenate(([-mean], np.log(mean) - np.log(steps))))).cumsum()


def _levels(limit: float) -> list[tuple[float, float]]:
    """The ranges [0, 1), [1, 2), [2, 4), ... up to ``limit``."""
    out = [(0.0, 1.0)]
    while out[-1][1] < limit:
        out.append((out[-1][1], 2 * out[-1][1]))
    return out


def signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` coordinates of a weighted set with distinct ``elements`` and positive ``weights``.

    Darts fall with one per unit of weight and rank on average. Ranks are first searched as far as is likely
    to fill all coordinates, and twice as far each time that one stays empty.
    """
    reach = (size * log(size) + 2 * size) / weights.sum()
    best = np.full(size, np.inf)
    out = np.zeros(size, dtype=np.uint64)
    done = 0
    while np.isinf(best).any():
        rank_levels = _levels(reach)
        for r in range(done, len(rank_levels)):
            low, high = rank_levels[r]
            for w, (light, heavy) in enumerate(_levels(weights.max())):
                own = np.flatnonzero(weights > light) if light else np.arange(len(elements))
                seeds = mix(elements[own], 1000 + 64 * r + w)
                mean = (high - low) * (heavy - light)
                pieces = ceil(mean / 500)  # beyond that, the smallest probabilities vanish
                for p in range(pieces):
                    seed = mix(seeds, p)
                    thrown = np.searchsorted(_poisson(mean / pieces), uniform(seed), side="right")
                    owner = np.repeat(np.arange(len(own)), thrown)
                    number = np.arange(len(owner)) - np.repeat(np.cumsum(thrown) - thrown, thrown)
                    dart = mix(seed[owner] + number.astype(np.uint64) * ODD)
                    kept = light + uniform(mix(dart, 1)) * (heavy - light) < weights[own[owner]]
                    dart = dart[kept]
                    rank = low + uniform(mix(dart, 2)) * (high - low)
                    order = np.argsort(-rank)  # the lowest rank is written last
                    dart, rank = dart[order], rank[order]
                    slot = (mix(dart, 3) % np.uint64(size)).astype(np.int64)
                    new = np.full(size, np.inf)
                    new[slot] = rank
                    value = np.zeros(size, dtype=np.uint64)
                    value[slot] = dart
                    better = new < best
                    best[better], out[better] = new[better], value[better]
        done, reach = len(rank_levels), 2 * rank_levels[-1][1]
    return out


def band_keys(sign: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of the signature."""
    rows = sign.reshape(bands, -1)
    out = np.arange(bands, dtype=np.uint64)
    for k in range(rows.shape[1]):
        out = mix(out ^ rows[:, k], k)
    return out.view(np.int64)


def _banded(batches: Iterator[pa.RecordBatch], bands: int, rows: int, words: int, counted: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        out = []
        for text in texts_of(batch):
            elements, counts = shingles(text, words)
            weights = counts.astype(float) if counted else np.ones(len(elements))
            out.append(band_keys(signature(elements, weights, bands * rows), bands) if len(elements) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(out, pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "bands"],
        )


def occurrences(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash for the first, second, ... occurrence of each element.

    What two texts have in common of these is what they have in common of the weighted elements.
    """
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(elements, counts) + number.astype(np.uint64) * ODD)


def _shingled(batches: Iterator[pa.RecordBatch], words: int, counted: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [occurrences(e, c if counted else np.ones_like(c)) for e, c in (shingles(t, words) for t in texts_of(batch))]
        short = pa.array([e.astype(np.uint32).view(np.int32) for e in sets], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("node"), short], names=["node", "elements"])


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose exact similarity is at least ``threshold``."""
    side = lambda c: sets.select(F.col("node").alias(c), F.col("elements").alias(f"{c}_set"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    sizes = F.size("a_set") + F.size("b_set")
    # shared / (sizes - shared) >= threshold, with room for rounding
    return both.filter(shared * (1 + threshold) >= sizes * threshold - 1e-9).select("a", "b")


def _rarest(nodes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles of each of the ``nodes``: ``node``, ``element``, ``rest`` (how many are as
    frequent or more), ``total`` and ``is_rarest``.

    So many are taken that the others are less than ``threshold`` of the ``total``. Two texts that are similar enough
    therefore have one of these in common. In the shorter text that one ``is_rarest``: the common part must be still more of
    it. Texts that only share a frequent passage have no such shingle in common.
    """
    own = sets.join(nodes, "node", "left_semi").select(
        "node", F.explode("elements").alias("element")
    )
    # Any order will do that is the same for all texts, so elements that few texts have need no exact count.
    frequent = stored(own.groupBy("element").agg(F.count("*").alias("n")).filter(F.col("n") >= FREQUENT), "frequent-shingles")
    ranked = own.join(frequent, "element", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    text = Window.partitionBy("node")
    from_here = F.count("*").over(text.orderBy(F.desc("n"), F.desc("element")))
    placed = ranked.select("node", "element", from_here.alias("rest"), F.count("*").over(text).alias("total"))
    share = F.col("rest") / F.col("total") + 1e-9
    is_rarest = (share >= 2 * threshold / (1 + threshold)).alias("is_rarest")
    return placed.filter(share >= threshold).select("node", "element", "rest", "total", is_rarest)


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    counted: bool = True,
) -> DataFrame:
    """The class of each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``text_key``, ``class_id`` and ``is_first``.

    Texts are linked if the weighted Jaccard similarity of their runs of ``words`` words is at least ``threshold``; letter
    case and white space do not count. A run weighs as much as it occurs in the text, or always the same unless ``counted``. Classes are the connected
    groups of links, named by their smallest ``doc_id``. ``text_key`` is the MD5 of the text. ``is_first`` marks the
    smallest (``doc_id``, ``text_key``) of each class; repeated rows share the mark.

    Equal texts, also empty ones, form a class. A null text is alone: it has no ``text_key``, and its
    ``class_id`` is its ``doc_id``. Rows that share a ``doc_id`` are separate documents. Other columns are ignored.

    Equal texts are handled once. Texts that share a band are first compared with the one among them that shares most
    with other texts, which joins most large groups at once. Wherever texts of a band are still in different groups, pairs across groups are compared if
    they share one of their rarest runs of words, as all similar texts do. So no link between texts that share a band is
    lost, no group is expanded into all its pairs, and texts with a frequent passage in common are not compared for it.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.lower(F.col("text").cast("string")).alias("text"),
        F.unhex(F.md5(F.col("text").cast("string").cast("binary"))).alias("text_key"),
    )
    known = rows.filter("text is not null")
    signed = stored(
        known.mapInArrow(
            lambda b: _banded(b, bands, band_rows, words, counted), "doc_id bigint, text_key binary, bands array<bigint>"
        ).withColumn("row", F.monotonically_increasing_id()),
        "signatures",
    )
    # A node is a distinct text, known by one of its rows.
    texts = stored(
        signed.groupBy("text_key").agg(F.min("row").alias("node"), F.min("doc_id").alias("doc_id")), "texts"
    )
    members = signed.join(texts.select(F.col("node").alias("row")), "row", "left_semi").select(
        F.col("row").alias("node"), F.explode("bands").alias("band")
    )
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(members.join(stored(sizes, "bands"), "band"), "members")
    # The text that shares most with others is the likely source of a group's copies.
    ranks = members.groupBy("node").agg(F.sum("n").alias("rank"))
    hubs = members.join(stored(ranks, "ranks"), "node").groupBy("band").agg(
        F.min_by("node", F.struct(-F.col("rank"), "node")).alias("hub")
    )
    tried = stored(
        members.join(stored(hubs, "hubs"), "band").filter("node <> hub")
        .select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct(),
        "pairs",
    )

    # Shingles are made only for texts with a candidate. Joining by text and id spreads out copies of one text.
    wanted = texts.join(members.select("node").distinct(), "node", "left_semi")
    sources = known.join(
        wanted.select("node", "text_key", F.col("doc_id").alias("first_id")),
        (known.text_key == wanted.text_key) & known.doc_id.eqNullSafe(F.col("first_id")),
    ).select("node", "text")
    sets = stored(
        sources.mapInArrow(lambda b: _shingled(b, words, counted), "node bigint, elements array<int>")
        .dropDuplicates(["node"]),
        "shingles",
    )
    links = stored(_similar(tried, sets, threshold), "similar")
    roots = connected_components(links)

    placed = stored(
        members.select("band", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed"
    )
    sizes = placed.groupBy("band", "root").agg(F.count("*").alias("n"))
    open_bands = stored(
        sizes.groupBy("band").agg(F.max_by("root", "n").alias("largest"), F.count("*").alias("groups"))
        .filter("groups > 1").select("band", "largest"),
        "open-bands",
    )
    inside = stored(placed.join(open_bands, "band"), "open-members")
    rare = stored(_rarest(inside.select("node").distinct(), sets, threshold), "rare-shingles")
    known_rare = stored(inside.join(rare, "node"), "open-members")

    def across(shorter: DataFrame, longer: DataFrame) -> DataFrame:
        """Pairs from different groups with a band and a rare shingle in common."""
        x = shorter.filter("is_rarest").select(
            "band", "element", F.col("node").alias("x"), F.col("root").alias("x_root"),
            F.col("total").alias("x_total"), F.col("rest").alias("x_rest"),
        )
        # From their first common shingle on, similar texts have enough left to share.
        enough = F.least("x_rest", "rest") * (1 + threshold) >= (F.col("x_total") + F.col("total")) * threshold - 1e-9
        return x.join(longer, ["band", "element"]).filter("x_root <> root and x_total <= total").filter(enough).select(
            F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")
        )

    others = known_rare.filter("root <> largest")
    found = across(others, known_rare).union(across(known_rare.filter("root = largest"), others))
    rest = stored(found.distinct().join(tried, ["a", "b"], "left_anti"), "pairs")
    more = stored(_similar(rest, sets, threshold), "similar")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    grouped = texts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = grouped.groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    classes = stored(
        stored(grouped, "grouped").join(stored(first, "first"), "root").select(
            "text_key", F.col("first.doc_id").alias("class_id"), F.col("first.text_key").alias("first_key")
        ),
        "classes",
    )
    found = signed.select("doc_id", "text_key").join(classes, "text_key").select(
        "doc_id", "text_key", "class_id",
        (F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("first_key"))).alias("is_first"),
    )
    alone = rows.filter("text is null").select("doc_id", "text_key", F.col("doc_id").alias("class_id"), F.lit(True).alias("is_first"))
    return found.union(alone)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document under ``folder``."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id")
