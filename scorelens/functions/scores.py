"""Exact score arithmetic.

Scores are ``decimal(3,1)``, so every score is a whole number of tenths. Reports keep four
additive partial sums per group and derive means and spreads from them at the end:

* ``n_rows``: rows, null scores included
* ``n_scores``: non-null scores
* ``s10``: sum of scores in tenths (an exact integer)
* ``s100``: sum of squared scores in hundredths (an exact integer)

Because the sums are additive they can be computed once per response, before joining the
response, model and prompt tables, and merged again at any coarser grain. A key repeated on the
dimension side simply replicates the sums, which is what the inner join would do to the raw rows.
Means are exact decimals; ``avg_score`` values are rounded half up to two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_COLUMNS = ("n_rows", "n_scores", "s10", "s100")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_sums(score: str | Column = "score") -> list[Column]:
    """Aggregate expressions for the four partial sums of a score column."""
    tenths = (_col(score) * 10).cast("bigint")
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(_col(score)).alias("n_scores"),
        F.sum(tenths).alias("s10"),
        F.sum(tenths * tenths).alias("s100"),
    ]


def merge_sums() -> list[Column]:
    """Aggregate expressions that merge partial sums into a coarser group."""
    return [F.sum(c).alias(c) for c in SUM_COLUMNS]


def exact_mean(s10: str | Column = "s10", n: str | Column = "n_scores") -> Column:
    """Mean score as ``decimal(38,18)``; null when there is no score.

    The division is carried out in decimals, so means that differ are ordered correctly and
    ranks use the unrounded value.
    """
    n = _col(n)
    return F.when(
        n > 0,
        _col(s10).cast("decimal(20,0)") / (n * 10).cast("decimal(20,0)"),
    )


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round half up (away from zero) and return a double."""
    return F.round(value, places).cast("double")


def rounded_mean(s10: str | Column = "s10", n: str | Column = "n_scores") -> Column:
    """``avg_score``: the exact mean rounded half up to two places, as a double."""
    return round_half_up(exact_mean(s10, n), 2)


def sample_stddev(
    s10: str | Column = "s10", s100: str | Column = "s100", n: str | Column = "n_scores"
) -> Column:
    """Sample standard deviation of the scores behind the sums; null with fewer than two.

    ``n * s100 - s10^2`` is computed exactly in decimals before the square root.
    """
    n = _col(n)
    nd = n.cast("decimal(38,0)")
    num = nd * _col(s100).cast("decimal(38,0)") - _col(s10).cast("decimal(38,0)") * _col(s10).cast(
        "decimal(38,0)"
    )
    var = num.cast("double") / (n.cast("double") * (n - 1).cast("double")) / 100.0
    return F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0))))
