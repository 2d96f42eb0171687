"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in (_norm(v) for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_rows, duck_rows, spark_columns, duck_columns):
    assert spark_columns == duck_columns
    assert len(spark_rows) == len(duck_rows)
    left = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(r) for r in duck_rows), key=_sort_key)
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
