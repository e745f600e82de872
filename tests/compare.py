"""Row-set comparison of Spark results against expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def normalize(value):
    """Comparable form of a value: floats rounded, aware times made naive UTC, lists as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        return normalize(value.asDict())
    if isinstance(value, dict):
        return tuple((k, normalize(value[k])) for k in sorted(value))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df, columns):
    return [tuple(normalize(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duckdb_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    missing = set(columns) - set(names)
    assert not missing, f"expected rows lack columns {missing}"
    pos = [names.index(c) for c in columns]
    return [tuple(normalize(r[i]) for i in pos) for r in rows]


def assert_same_rows(actual, expected, label=""):
    a, e = Counter(actual), Counter(expected)
    if a == e:
        return
    only_a = list((a - e).elements())[:8]
    only_e = list((e - a).elements())[:8]
    raise AssertionError(
        f"{label}: {len(actual)} rows vs {len(expected)} expected\n"
        f"  only in result: {only_a}\n  only in expected: {only_e}")
