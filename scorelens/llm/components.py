"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.llm.steps import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of each node's component, as (``node``, ``root``), for all nodes of ``links`` (``a``, ``b``).

    Each round sends every node to its smallest neighbour, from there on to that one's, and so on to the end. Only the
    links between such ends are kept, so at least half of the nodes go in each round. Every round is stored, and no
    node's neighbours are gathered: they are only reduced to their minimum.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    merged = roots = _ends(links)
    while True:
        to = lambda c: merged.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
        moved = links.join(to("a"), "a").join(to("b"), "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        links = stored(moved.filter("a <> b").distinct(), "links")
        if links.isEmpty():
            return roots
        merged = _ends(links)
        step = merged.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots")


def _ends(links: DataFrame) -> DataFrame:
    """Where each node of ``links`` ends up by going to the smallest neighbour until none is smaller."""
    both = links.select("a", "b").union(links.select("b", "a"))
    ends = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "ends")
    while True:
        step = ends.select(F.col("node").alias("root"), F.col("root").alias("next"))
        ahead = ends.join(step, "root").select("node", F.col("next").alias("root"), (F.col("next") < F.col("root")).alias("moved"))
        ahead = stored(ahead, "ends")
        ends = ahead.select("node", "root")
        if ahead.filter("moved").isEmpty():
            return ends
