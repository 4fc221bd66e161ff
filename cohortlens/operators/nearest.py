"""The patients with the most similar alleles, exactly and without a table of all pairs.

A task compares two blocks of patients (``gram_kernel``) and returns only each patient's nearest.  So the
output grows with the patients and the number wanted.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .gram_kernel import Counts, compare_patients
from .ids import dense_ids

_FOUND = "pid long, other long, distance double, shared long"


def _best(distance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` smallest finite distances in each row, ties to the smaller column."""
    if k < distance.shape[1]:
        near = distance <= np.partition(distance, k - 1, axis=1)[:, k - 1 : k]
    else:
        near = np.ones(distance.shape, dtype=bool)
    rows, columns = np.nonzero(near & np.isfinite(distance))
    order = np.lexsort((columns, distance[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def _nearest(k: int):
    def emit(block: int):
        def nearest(counts: Counts) -> Iterator[pa.RecordBatch]:
            sides = [(counts.one, counts.two, counts.sizes, counts.shared, counts.equal)]
            if counts.one == counts.two:
                np.fill_diagonal(counts.equal, 0)
            else:
                sides.append((counts.two, counts.one, counts.sizes[::-1], counts.shared.T, counts.equal.T))
            for own, other, sizes, held, equal in sides:
                for start in range(0, block, 256):
                    rows = slice(start, start + 256)
                    same = equal[rows]
                    either = sizes[0][rows, None] + sizes[1][None, :] - held[rows]
                    distance = np.where(same > 0, (either - same) / np.maximum(either, 1), np.inf)
                    r, c = _best(distance, k)
                    found = own * block + start + r, other * block + c, distance[r, c], same[r, c].astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["pid", "other", "distance", "shared"])

        return nearest

    return emit


def nearest_by_alleles(alleles: DataFrame, k: int = 10, block: int | None = None, width: int = 8192) -> DataFrame:
    """(id, rank, neighbour, distance, shared): for each patient the ``k`` others with the smallest distance.

    ``alleles`` has one allele per patient and position.  With u positions where either of two has one, and shared those where
    both have the same, their distance is (u - shared) / u.  Ties go to the smaller id; who shares nothing is no neighbour.
    """
    alleles = cut_lineage(alleles)
    ids = cut_lineage(dense_ids(alleles, "patient", id_column="pid"))
    found = compare_patients(alleles, _nearest(k), _FOUND, block=block, width=width)
    order = Window.partitionBy("pid").orderBy("distance", "other")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = ids.select(F.col("pid").alias("other"), F.col("patient").alias("neighbour"))
    return best.join(ids, "pid").join(names, "other").select(F.col("patient").alias("id"), "rank", "neighbour", "distance", "shared")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
