"""Keyed random draws for synthetic data.

A draw is a pure function of the seed, a tag naming the draw, and the row's keys: 32 bits of a
64-bit xxHash of them, scaled to [0, 1). It does not depend on partitioning or task order, so the
same seed gives the same rows on any cluster, and it stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(seed: int, tag: str, *keys: str | Column) -> Column:
    """Uniform draw on [0, 1) keyed by ``seed``, ``tag`` and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)
    return F.shiftrightunsigned(h, 32).cast("double") / F.lit(4294967296.0)


def pick(values: Sequence[str], u: Column) -> Column:
    """The element of ``values`` chosen by a uniform draw ``u``."""
    idx = (F.floor(u * len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)
