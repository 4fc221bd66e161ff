"""Distances and statistics over ARRAY<DOUBLE> columns, written as higher-order functions.

A distance is any ``f(a: Column, b: Column) -> Column``; operators take one as
an argument, so the measure can be swapped without touching the operator.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Distance = Callable[[Column, Column], Column]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def squared_euclidean(a: str | Column, b: str | Column) -> Column:
    return _sum(F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y)))


def euclidean(a: str | Column, b: str | Column) -> Column:
    return F.sqrt(squared_euclidean(a, b))


def euclidean_entries(a: str | Column, b: str | Column, dims: int) -> Column:
    """``euclidean`` for vectors of ``dims`` entries, written out entry by entry: Spark compiles it, which pays off over many pairs."""
    a, b = _c(a), _c(b)
    total = F.lit(0.0)
    for i in range(dims):
        total = total + (a[i] - b[i]) * (a[i] - b[i])
    return F.sqrt(total)


def manhattan(a: str | Column, b: str | Column) -> Column:
    return _sum(F.zip_with(_c(a), _c(b), lambda x, y: F.abs(x - y)))


def weighted_manhattan(weights: Sequence[float]) -> Distance:
    """Sum of weight x |difference| per entry; weights are bound literals."""
    w = F.array(*[F.lit(float(v)) for v in weights])

    def distance(a: str | Column, b: str | Column) -> Column:
        diffs = F.zip_with(_c(a), _c(b), lambda x, y: F.abs(x - y))
        return _sum(F.zip_with(diffs, w, lambda d, v: d * v))

    return distance


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation; null when either side has zero variance; error on unequal lengths."""
    a, b = _c(a), _c(b)
    n = F.size(a).cast("double")
    sa, sb = _sum(a), _sum(b)
    saa = _sum(F.transform(a, lambda x: x * x))
    sbb = _sum(F.transform(b, lambda x: x * x))
    sab = _sum(F.zip_with(a, b, lambda x, y: x * y))
    cov = sab - sa * sb / n
    va = saa - sa * sa / n
    vb = sbb - sb * sb / n
    value = F.when((va <= F.lit(0.0)) | (vb <= F.lit(0.0)), F.lit(None).cast("double")).otherwise(
        cov / F.sqrt(va * vb)
    )
    return F.when(F.size(a) != F.size(b), F.raise_error(F.lit("vectors of unequal length"))).otherwise(value)


def pearson_minus_one(a: str | Column, b: str | Column) -> Column:
    return pearson(a, b) - F.lit(1.0)


def mean_vector(col: str | Column, dims: int) -> Column:
    """Aggregate: entry-wise mean of fixed-length vectors (one pass, no explode)."""
    c = _c(col)
    return F.array(*[F.avg(c[i]) for i in range(dims)])


def format_entries(col: str | Column, decimals: bool = True) -> Column:
    """Vector entries joined by ', '; integers without decimals when ``decimals`` is False."""
    c = _c(col)
    if decimals:
        return F.array_join(F.transform(c, lambda x: x.cast("string")), ", ")
    return F.array_join(F.transform(c, lambda x: x.cast("bigint").cast("string")), ", ")
