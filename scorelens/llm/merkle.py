"""A Merkle manifest of a table: one root that changes with any row, and a proof for every row.

Rows are the leaves of one tree per group (such as a language), in the order of their ids. While a tree has more than one
node, every ``ARITY`` consecutive nodes become their digest. The roots of the groups, in order, are the leaves of one
more tree. Whoever knows only the final root can check any row from its proof: the digests beside its path.

Trees are built by appending. Each node under an open run holds a partial proof, and when the run is complete, all of its
nodes extend theirs by the digests of their siblings. Aligned blocks of leaves are appended independently. The roots of
the blocks are then appended in the same way, and their proofs extend those of all leaves below them. So no task holds more than
one block of a group, however large that is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelens.llm.steps import limit_batches, stored

ARITY = 8
#: Levels of a tree that one block covers: it has up to 4096 nodes.
BLOCK_LEVELS = 4

#: The digests left and right of a node among those that are hashed together, level by level.
PROOF = "array<struct<left:string,right:string>>"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for null, otherwise the number of UTF-8 bytes, a colon and the value."""
    text = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class GrowingTree:
    """A tree that grows by appending digests, and the proof of each of them so far."""

    def __init__(self) -> None:
        self.proofs: list[list[tuple[str, str]]] = []
        #: Per level, the nodes of the open run: their digest and their first leaf.
        self.open: list[list[tuple[str, int]]] = [[]]

    def append(self, digest: str) -> None:
        self.proofs.append([])
        self._add(0, digest, len(self.proofs) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, first))
        if len(self.open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.proofs)]
        for i, ((_, first), end) in enumerate(zip(run, ends)):
            siblings = ("".join(digests[:i]), "".join(digests[i + 1 :]))
            for proof in self.proofs[first:end]:
                proof.append(siblings)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def root(self, levels: int) -> str:
        """Complete the open runs of the first ``levels`` levels and return the node above them."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]


def levels_of(nodes: int) -> int:
    """Levels between ``nodes`` leaves (one or more) and their root."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // ARITY), levels + 1
    return levels


def _grown(digests: list[str], nodes: int, levels: int) -> tuple[GrowingTree, str]:
    """The tree of one block in a group of ``nodes`` nodes, and its root, at most ``levels`` above them."""
    tree = GrowingTree()
    for digest in digests:
        tree.append(digest)
    return tree, tree.root(min(levels_of(nodes), levels))


def _block_roots(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, nodes = batch.column("digests"), batch.column("nodes").to_pylist()
        roots = [_grown(digests[i].as_py(), n, levels)[1] for i, n in enumerate(nodes)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(roots, pa.string())], names=[*batch.schema.names, "root"])


def _block_proofs(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """One row per leaf with its proof inside the block, in one batch per block."""
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    for batch in batches:
        for i, nodes in enumerate(batch.column("nodes").to_pylist()):
            tree, _ = _grown(batch.column("digests")[i].as_py(), nodes, levels)
            n = len(tree.proofs)
            proofs = pa.array([[{"left": a, "right": b} for a, b in p] for p in tree.proofs], kind)
            same = [pa.repeat(batch.column(c)[i], n) for c in ("part_of", "block")]
            yield pa.RecordBatch.from_arrays([*same, batch.column("rows")[i].values, proofs], names=["part_of", "block", "row", "proof"])


def grow(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """The leaves of many trees with their proofs (``part_of``, ``row``, ``proof``), and the trees' roots (``part_of``, ``root``).

    ``nodes`` has the tree (``part_of``), the position in it (``at``, without gaps from 0), the number of
    nodes in that tree (``nodes``), the ``digest``, and a struct ``row`` to carry along. Blocks are ``levels`` high.
    """
    size = ARITY**levels
    block = F.floor(F.col("at") / size).cast("bigint").alias("block")
    # A block has at most ``size`` rows, so collecting them is bounded.
    packed = nodes.groupBy("part_of", "nodes", block).agg(F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("all"))
    packed = packed.select("part_of", "nodes", "block", F.col("all.digest").alias("digests"), F.col("all.row").alias("rows"))
    blocks = stored(packed.mapInArrow(lambda b: _block_roots(b, levels), T.StructType([*packed.schema, T.StructField("root", T.StringType())])), "merkle-blocks")
    whole = F.col("nodes") <= size
    tops = blocks.filter(whole).select("part_of", "block", F.array().cast(PROOF).alias("outer"), "root")
    parts = blocks.filter(~whole)
    if not parts.isEmpty():
        count = F.ceil(F.col("nodes") / size).cast("bigint").alias("nodes")
        above = parts.select("part_of", F.col("block").alias("at"), count, F.col("root").alias("digest"), F.struct("block").alias("row"))
        outer, roots = grow(above, levels)
        tops = tops.union(outer.join(roots, "part_of").select("part_of", "row.block", "proof", "root"))
    tops = stored(tops, "merkle-tops")
    row = packed.schema["rows"].dataType.elementType.simpleString()
    inner = blocks.drop("root").mapInArrow(lambda b: _block_proofs(b, levels), f"part_of string, block bigint, row {row}, proof {PROOF}")
    leaves = inner.join(tops.drop("root"), ["part_of", "block"])
    return leaves.select("part_of", "row", F.concat("proof", "outer").alias("proof")), tops.filter("block = 0").select("part_of", "root")


def positions(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their positions ``at`` within ``part_of``, by ``id`` and digest, and the number of ``nodes``."""
    order = ["part_of", F.col("id").asc_nulls_first(), "digest", "copy"]
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = stored(dealt.withColumn("place", F.monotonically_increasing_id()), "merkle-leaves")
    # The upper bits of a place tell the partition.
    task = F.shiftright("place", 33)
    runs = dealt.groupBy("part_of", task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("part_of")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    starts = runs.select("part_of", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes"))
    found = dealt.withColumn("task", task).join(starts, ["part_of", "task"])
    return found.withColumn("at", F.col("place") + F.col("shift"))


def manifest(
    docs: DataFrame,
    columns: tuple[str, ...] = COLUMNS,
    group: str = "lang",
    order: str = "doc_id",
    carried: tuple[str, ...] = (),
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """One row per row of ``docs``: ``leaf``, ``proof``, ``subroot``, ``root``, and the columns ``order`` and ``carried``.

    ``columns`` are the values that the manifest covers; others are ignored. Each value of ``group`` has a tree of its own, with rows
    by ``order`` (nulls first, rows with the same id by their digests), whose root is ``subroot``. Null is a group, and comes first.
    An empty table has no rows and no root. ``block_levels`` sets how much is appended in one go and changes no result.
    """
    limit_batches(docs.sparkSession)
    # Null becomes the least key, and other values keep their order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("part_of"),
        F.col(order).alias("id"),
        leaf_digest(*[F.col(c) for c in columns]).alias("digest"),
        F.struct(F.col(order).alias(order), *carried).alias("own"),
        # Rows that are equal in all columns are told apart only to deal them evenly.
        F.monotonically_increasing_id().alias("copy"),
    )
    placed = positions(stored(leaves, "merkle-digests"))
    grown, subroots = grow(placed.select("part_of", "at", "nodes", "digest", F.struct("own", F.col("digest").alias("leaf")).alias("row")), block_levels)
    # From here on there is one row per group.
    place = (F.row_number().over(Window.orderBy("part_of")) - 1).cast("bigint").alias("at")
    row = F.struct("part_of", F.col("root").alias("subroot")).alias("row")
    tops = subroots.select(F.lit("").alias("part_of"), place, F.lit(subroots.count()).cast("bigint").alias("nodes"), F.col("root").alias("digest"), row)
    outer, roots = grow(tops, block_levels)
    outer = outer.select("row.*", F.col("proof").alias("outer")).join(roots.select("root"))
    whole = grown.join(stored(outer, "merkle-groups"), "part_of")
    return whole.select("row.own.*", "row.leaf", F.concat("proof", "outer").alias("proof"), "subroot", "root")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from ``leaf`` and the digests beside its path."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all digests of ``proof`` in their order."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), "").cast("binary"), 256)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the documents under ``folder``, and whether a tampered copy of them would pass.

    Every third document (by a checksum of its id) has its capital letters A-Z lowered in the copy. ``folded_root`` is the root that
    the copy's row and the original proof lead to; ``verified`` tells whether it is the original root.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(*COLUMNS)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.col("text"), capitals, capitals.lower())
    is_tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    copy = F.when(is_tampered, leaf_digest(*[lowered if c == "text" else F.col(c) for c in COLUMNS]))
    listed = manifest(docs.withColumn("copy", copy), carried=("copy",))
    found = listed.withColumn("folded_root", folded(F.coalesce("copy", "leaf"), F.col("proof")))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
