"""Small hand-built tables for unit tests, written as Parquet under a fresh folder."""

from __future__ import annotations

import datetime
import decimal
import tempfile

from scorelens.schema import SCHEMAS
from scorelens.sources.tables import table_path

T0 = datetime.datetime(2025, 3, 1, 9, 0, 0)


def d(x) -> decimal.Decimal | None:
    return None if x is None else decimal.Decimal(str(x))


def write_tables(spark, **rows) -> str:
    """Write the given rows (lists of tuples in schema order) and empty tables for the rest."""
    folder = tempfile.mkdtemp(prefix="scorelens-case-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(table_path(folder, name))
    return folder


def models(*names):
    return [(i + 1, n, None, None, None) for i, n in enumerate(names)]


def prompt(pid, text="p", category="coding", difficulty="easy"):
    return (pid, text, category, difficulty, T0)


def response(rid, pid, mid, text="r", words=1, latency=100, at=T0):
    return (rid, pid, mid, text, words, latency, at)


def score(eid, rid, evaluator, criterion, value, at=T0):
    return (eid, rid, evaluator, criterion, d(value), None, at)
