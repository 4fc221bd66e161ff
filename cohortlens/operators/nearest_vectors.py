"""The nearest points of every point, exactly and without a table of all pairs.

Points are put into cells by their nearest pivot.  Each point is first compared with its own
cell, which bounds how far its neighbours can lie.  By the triangle inequality most
other cells lie beyond that bound as a whole, and only the remaining ones are compared.
Equal points are compared once, so a vector that many patients share costs no more than a rare one.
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
from .ids import dense_ids

ROWS = 512  # points that are compared at once
_SLACK = 1e-9  # relative; no cell is ruled out by a rounding error


def _distances(one: np.ndarray, two: np.ndarray, metric: str) -> np.ndarray:
    total = np.zeros((len(one), len(two)))
    for x, y in zip(one.T, two.T):
        gap = np.abs(x[:, None] - y[None, :])
        total += gap if metric == "manhattan" else gap * gap
    return total if metric == "manhattan" else np.sqrt(total)


def _vectors(rows: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    column = rows.column("features")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), width)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _into_cells(points: DataFrame, pivots: np.ndarray, metric: str) -> DataFrame:
    """``points`` with the nearest pivot's number as ``cell`` and the distance to it as ``reach``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            far = _distances(_vectors(piece, pivots.shape[1]), pivots, metric)
            columns = [*piece.columns, pa.array(far.argmin(1)), pa.array(far.min(1))]
            yield pa.RecordBatch.from_arrays(columns, names=["pid", "features", "first", "cell", "reach"])

    return points.select("pid", "features", "first").mapInArrow(run, "pid long, features array<double>, first boolean, cell long, reach double")


def _other_cells(asked: DataFrame, pivots: np.ndarray, sizes: np.ndarray, reach: np.ndarray, k: int, metric: str) -> DataFrame:
    """(pid, features, within, cell): the cells beside its own where a point's ``k`` nearest may lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            far = _distances(_vectors(piece, pivots.shape[1]), pivots, metric)
            own = piece.column("cell").to_numpy()
            # The nearest whole cells that hold k points together bound the distance, too.
            order = np.argsort(far + reach, axis=1)
            held = np.cumsum(sizes[order], axis=1) >= k
            last = np.take_along_axis(order, held.argmax(1)[:, None], 1)
            whole = np.where(held.any(1), np.take_along_axis(far + reach, last, 1)[:, 0], np.inf)
            within = np.minimum(piece.column("within").to_numpy(), whole) * (1 + _SLACK)
            # A point of another cell is at least as near to that cell's pivot as to this one's.
            least = np.maximum(far - reach, (far - np.take_along_axis(far, own[:, None], 1)) / 2)
            wanted = least <= within[:, None] + _SLACK * far
            wanted[np.arange(len(own)), own] = False
            row, cell = np.nonzero(wanted)
            columns = [piece.column("pid").take(pa.array(row)), piece.column("features").take(pa.array(row)), pa.array(within[row]), pa.array(cell)]
            yield pa.RecordBatch.from_arrays(columns, names=["pid", "features", "within", "cell"])

    return asked.select("pid", "features", "within", "cell").mapInArrow(run, "pid long, features array<double>, within double, cell long")


def _compared(points: DataFrame, asked: DataFrame, layout: DataFrame, k: int, width: int, metric: str) -> DataFrame:
    """(pid, other, distance): what each visit of a point to a cell finds, its ``k`` nearest there and their ties.

    A task holds one part of a cell at a time and reads the visitors in batches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, pids, vectors = None, [], None, None
        for batch in batches:
            keys, visits = batch.column("part").to_numpy(), batch.column("visits").to_numpy(zero_copy_only=False)
            borders = np.flatnonzero((keys[1:] != keys[:-1]) | (visits[1:] != visits[:-1])) + 1
            for a, b in zip([0, *borders.tolist()], [*borders.tolist(), len(keys)]):
                if a == b:
                    continue
                if not visits[a]:
                    waiting = [*waiting, batch.slice(a, b - a)] if keys[a] == part else [batch.slice(a, b - a)]
                    part, vectors = keys[a], None
                elif keys[a] == part:
                    if vectors is None:
                        held = pa.Table.from_batches(waiting)
                        pids, vectors = held.column("pid").to_numpy(), _vectors(held, width)
                    for piece in _pieces(iter([batch.slice(a, b - a)])):
                        far = _distances(_vectors(piece, width), vectors, metric)
                        limit = piece.column("within").to_numpy()
                        if len(pids) > k:
                            limit = np.minimum(limit, np.partition(far, k - 1, axis=1)[:, k - 1])
                        row, column = np.nonzero(far <= limit[:, None])
                        columns = [piece.column("pid").take(pa.array(row)), pa.array(pids[column]), pa.array(far[row, column])]
                        yield pa.RecordBatch.from_arrays(columns, names=["pid", "other", "distance"])

    small = F.broadcast(layout.select("cell", "parts"))  # one row per pivot
    own = F.pmod(F.xxhash64("pid"), F.col("parts"))
    held = points.join(small, "cell").select(F.xxhash64("cell", own).alias("part"), F.lit(False).alias("visits"), "pid", "features", F.lit(0.0).alias("within"))
    every = asked.join(small, "cell").withColumn("own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    visitors = every.select(F.xxhash64("cell", "own").alias("part"), F.lit(True).alias("visits"), "pid", "features", "within")
    rows = held.unionByName(visitors).repartition("part").sortWithinPartitions("part", "visits")
    return rows.mapInArrow(run, "pid long, other long, distance double")


def _closest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("pid").orderBy("distance", "other")
    return found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")


def nearest_by_distance(points: DataFrame, k: int = 10, metric: str = "euclidean", cell: int = 2048, max_pivots: int = 2048) -> DataFrame:
    """(id, rank, neighbour, distance): for each of (id, features) the ``k`` others with the smallest distance.

    ``metric`` is ``euclidean`` or ``manhattan``; all vectors must have one length.
    Ties go to the smaller id.  Rows without an id, or whose vector is null or has
    a null or non-finite entry, take no part; of several vectors of one id the smallest
    counts.  Cells hold about ``cell`` points, and only their pivots, at most
    ``max_pivots``, reach the driver; larger cells are compared in parts.
    """
    if metric not in ("euclidean", "manhattan") or k < 1:
        raise ValueError("metric must be euclidean or manhattan, and k at least 1")
    finite = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    own = points.where(F.col("id").isNotNull() & F.col("features").isNotNull() & finite)
    own = cut_lineage(own.groupBy("id").agg(F.min(F.col("features").cast("array<double>")).alias("features")))
    ids = cut_lineage(dense_ids(own, "id", id_column="pid"))
    own = cut_lineage(own.join(ids, "id"))
    # Of equal points k + 1 are enough: a point's k nearest and perhaps itself.
    order = F.row_number().over(Window.partitionBy("features").orderBy("pid"))
    kept = own.select("pid", "features", order.alias("n")).where(F.col("n") <= k + 1).select("pid", "features", (F.col("n") == 1).alias("first"))
    kept = cut_lineage(kept)
    n_pivots = min(max_pivots, -(-kept.count() // cell))
    chosen = kept.where("first").orderBy(F.xxhash64("features"), "pid").limit(max(n_pivots, 1)).collect()
    pivots = np.array([r["features"] for r in chosen], dtype=float).reshape(len(chosen), -1) if chosen else np.zeros((1, 1))

    placed = cut_lineage(_into_cells(kept, pivots, metric))
    stats = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("reach").alias("reach"))
    layout = cut_lineage(stats.withColumn("parts", F.ceil(F.col("n") / (2 * cell)).cast("long")))
    sizes, reach = np.zeros(len(pivots), dtype=np.int64), np.zeros(len(pivots))
    for r in layout.collect():
        sizes[r["cell"]], reach[r["cell"]] = r["n"], r["reach"]

    asked = placed.where("first").select("pid", "features", "cell", F.lit(float("inf")).alias("within"))
    width = pivots.shape[1]
    near = cut_lineage(_closest(_compared(placed, asked, layout, k + 1, width, metric), k + 1))
    bounds = near.groupBy("pid").agg(F.when(F.count(F.lit(1)) > k, F.max("distance")).otherwise(float("inf")).alias("within"))
    visits = _other_cells(asked.drop("within").join(bounds, "pid"), pivots, sizes, reach, k + 1, metric)
    more = _compared(placed, visits, layout, k + 1, width, metric)
    lists = _closest(near.unionByName(more), k + 1).groupBy(F.col("pid").alias("alike")).agg(F.sort_array(F.collect_list(F.struct("distance", "other"))).alias("near"))

    alike = own.groupBy("features").agg(F.min("pid").alias("alike"))
    members = own.join(alike, "features").select("id", "pid", "alike").join(lists, "alike")
    others = F.slice(F.filter("near", lambda x: x["other"] != F.col("pid")), 1, k)
    rows = members.select("id", F.posexplode(others).alias("i", "n")).select("id", (F.col("i") + 1).alias("rank"), F.col("n.other").alias("pid"), "n.distance")
    return rows.join(ids.withColumnRenamed("id", "neighbour"), "pid").select("id", "rank", "neighbour", "distance")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
