"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, columns=None):
    """Both sides as multisets of normalized tuples; reports a few differences on failure."""
    a, e = normalized(actual), normalized(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"rows differ (columns {columns}): {sum(a.values())} vs {sum(e.values())} expected;"
            f" missing {missing}; unexpected {extra}"
        )


def plan_text(df) -> str:
    """The physical plan of a result, as text."""
    return df._jdf.queryExecution().executedPlan().toString()
