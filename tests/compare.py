"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import Row


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, places) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Row):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        if all(isinstance(k, str) for k in v):
            # A struct as DuckDB returns it: values in declared field order.
            return tuple(norm(x, places) for x in v.values())
        return tuple(sorted((norm(k, places), norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def bag(rows, places: int = 6) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in rows)


def close(x, y, tol: float = 2e-6) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b, tol) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    return x == y


def assert_same(spark_rows, duck_rows, places: int = 6):
    a, b = bag(spark_rows, places), bag(duck_rows, places)
    if a == b:
        return
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    # Rows that differ only by rounding at the last place still match within tolerance.
    unmatched = []
    for row in only_a:
        for i, other in enumerate(only_b):
            if close(row, other):
                only_b.pop(i)
                break
        else:
            unmatched.append(row)
    if unmatched or only_b:
        raise AssertionError(
            f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark {unmatched[:5]}; only in SQL {only_b[:5]}"
        )
