"""Order-insensitive comparison of a Spark result with DuckDB rows, with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import math

REL = 1e-9
ABS = 1e-9


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(row):
    def k(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else f"{v:.4g}"
        if isinstance(v, tuple):
            return tuple(k(x) for x in v)
        return repr(v)

    return repr(tuple(k(v) for v in row))


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL, abs_tol=ABS)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_result) -> None:
    cols = spark_df.columns
    left = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_key)
    names = [d[0] for d in duck_result.description]
    idx = [names.index(c) for c in cols]
    right = sorted((tuple(_norm(r[i]) for i in idx) for r in duck_result.fetchall()), key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), f"rows differ:\n{a}\n{b}"
