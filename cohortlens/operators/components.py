"""Principal components of very wide sparse 0/1 rows, by randomised subspace iteration.

The rows are a table of (row, column) entries; a column is never given a number, and none is left
out.  A few more directions than wanted start at random.  Each round multiplies them by the
centred rows and back, which are two joins with sums, and makes them orthonormal again.  The driver sees
only products of directions with each other, a dozen numbers squared, however wide the rows are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _names(n: int) -> list[str]:
    return [f"w{i}" for i in range(n)]


def _times(table: DataFrame, matrix: np.ndarray) -> list[Column]:
    """The columns w0, w1, ... of ``table`` times ``matrix``."""
    return [sum((F.col(w) * F.lit(float(x)) for w, x in zip(_names(len(matrix)), column)), F.lit(0.0)).alias(f"w{i}") for i, column in enumerate(matrix.T)]


def _products(table: DataFrame, n: int) -> np.ndarray:
    """Sums of products of every two of the columns w0 to w(n-1)."""
    cells = [F.sum(F.col(a) * F.col(b)) for a in _names(n) for b in _names(n)]
    return np.array([x or 0.0 for x in table.agg(*cells).first()]).reshape(n, n)


def _orthonormal(table: DataFrame, n: int, times: int = 1) -> DataFrame:
    """``table`` with orthonormal columns of the same span; a direction that is missing is all 0.

    A second time removes what rounding left of the first.
    """
    for _ in range(times):
        values, vectors = np.linalg.eigh(_products(table, n))
        scale = np.where(values > 1e-12 * max(values.max(), 1e-300), 1 / np.sqrt(np.maximum(values, 1e-300)), 0.0)
        table = table.select("column", *_times(table, vectors * scale))
    return table


def _scores(entries: DataFrame, directions: DataFrame, n: int) -> DataFrame:
    return entries.join(directions, "column").groupBy("row").agg(*(F.sum(w).alias(w) for w in _names(n)))


def principal_coordinates(entries: DataFrame, rows: DataFrame, k: int = 2, extra: int = 8, rounds: int = 8) -> DataFrame:
    """(row, pc1, pc2, ...): dot products of each row with the ``k`` orthonormal directions of largest variance.

    ``entries`` has a (row, column) pair for every 1, each once; ``rows`` lists all rows, those without any 1 too.
    The rows are centred to find the directions, but not in the result.
    """
    n = k + extra
    entries = cut_lineage(entries.select("row", "column"))
    total = rows.count()
    start = [(F.xxhash64("column", F.lit(i)) / F.lit(2.0**63)).alias(f"w{i}") for i in range(n)]
    directions = cut_lineage(_orthonormal(entries.select("column").distinct().select("column", *start), n))
    for left in range(rounds, 0, -1):
        scores = cut_lineage(_scores(entries, directions, n))
        means = [x or 0.0 for x in scores.agg(*(F.sum(w) / max(total, 1) for w in _names(n))).first()]
        # Rows without any 1 have no entries to send back, but their centred scores still count in the sums below.
        centred = scores.select("row", *((F.col(w) - m).alias(w) for w, m in zip(_names(n), means)))
        back = entries.join(centred, "row").groupBy("column").agg(*(F.sum(w).alias(w) for w in _names(n)))
        directions = cut_lineage(_orthonormal(cut_lineage(back), n, times=2 if left == 1 else 1))
    scores = cut_lineage(_scores(entries, directions, n))
    sums = np.array([x or 0.0 for x in scores.agg(*(F.sum(w) for w in _names(n))).first()])
    variance = _products(scores, n) - np.outer(sums, sums) / max(total, 1)
    best = np.linalg.eigh(variance)[1][:, ::-1][:, :k]
    found = scores.select("row", *(c.alias(f"pc{i + 1}") for i, c in enumerate(_times(scores, best))))
    return rows.select("row").join(found, "row", "left").na.fill(0.0)
