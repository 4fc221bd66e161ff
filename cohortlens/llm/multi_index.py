"""Nearest vectors by inner product with an inverted multi-index.

Each half of a vector is quantised on its own, by ``k`` centroids, so that k * k pairs
of centroids divide the vectors into cells.  A search takes the pairs from a heap, nearest
first by the sum of both distances, until their cells hold enough vectors, and
compares these exactly.  The distance of a half is its negative inner product.

How many vectors are enough is measured, not guessed: a few hundred trial searches are
answered exactly, in one pass over all vectors, and the smallest number that finds the
wanted share of their neighbours holds for every search.  Vectors without any structure need large
numbers; the nearer true neighbours lie together, the fewer.

Cells lie in shards of bounded size: a large cell is spread over several, and a search goes once to each
shard that holds a cell of its own.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

#: Sums of products in another order differ by less than this, relative to the vectors' lengths.
SLACK = 1e-9
_FOUND = "query_id long, vec_id long, score double"


@dataclass
class MultiIndex:
    """Centroids of both halves, the number of vectors in every cell, and the cells' shards."""

    centroids: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray
    shard_rows: int

    @property
    def k(self) -> int:
        return len(self.centroids[0])

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.centroids[0].shape[1]
        return vectors[:, :cut], vectors[:, cut:]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: its nearest pair of centroids by Euclidean distance."""
        first, second = (nearest(x, c) for x, c in zip(self.halves(vectors), self.centroids))
        return first * self.k + second

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(-(x.astype(float) @ c.T.astype(float)) for x, c in zip(self.halves(vectors), self.centroids))

    def layout(self) -> tuple[np.ndarray, np.ndarray]:
        """First shard of every cell, and over how many shards it is spread."""
        return (np.cumsum(self.counts) - self.counts) // self.shard_rows, np.maximum(1, -(-self.counts // self.shard_rows))

    def traverse(self, first: np.ndarray, second: np.ndarray, enough: int) -> tuple[float, list[int]]:
        """The cells nearest to a search that hold ``enough`` vectors together, and the last one's distance.

        ``first`` and ``second`` are the distances of the search's halves to all centroids.
        """
        one, two = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
        a, b, sizes, k = first.tolist(), second.tolist(), self.counts, self.k
        heap, taken, seen, far = [(a[one[0]] + b[two[0]], 0, 0)], [], 0, 0.0
        while heap and seen < enough:
            far, i, j = heapq.heappop(heap)
            cell = one[i] * k + two[j]
            if sizes[cell]:
                taken.append(cell)
                seen += int(sizes[cell])
            if j + 1 < k:
                heapq.heappush(heap, (a[one[i]] + b[two[j + 1]], i, j + 1))
            if j == 0 and i + 1 < k:
                heapq.heappush(heap, (a[one[i + 1]] + b[two[0]], i + 1, 0))
        return far, taken


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids * centroids).sum(axis=1) - 2 * (vectors @ centroids.T)).argmin(axis=1)


def _learn_centroids(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """K-Means; a centroid without vectors stays where it is."""
    centroids = vectors[np.random.default_rng(5).permutation(len(vectors))[:k]].copy()
    for _ in range(rounds):
        own = nearest(vectors, centroids)
        sums = np.zeros((len(centroids), vectors.shape[1]))
        np.add.at(sums, own, vectors)
        sizes = np.bincount(own, minlength=len(centroids))
        centroids[sizes > 0] = (sums[sizes > 0] / sizes[sizes > 0, None]).astype(vectors.dtype)
    return centroids


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _top(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each owner's ``k`` best scores, ties to smaller ids, each id once."""
    order = np.lexsort((-scores, ids, owner))
    again = np.zeros(len(order), dtype=bool)
    again[1:] = (owner[order][1:] == owner[order][:-1]) & (ids[order][1:] == ids[order][:-1])
    order = order[~again]
    order = order[np.lexsort((ids[order], -scores[order], owner[order]))]
    sorted_owner = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_owner, sorted_owner) < k]


class Shard:
    """The vectors of one shard, cell by cell, and the exact comparison of searches with them.

    Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest, so no others stay.
    """

    def __init__(self, index: MultiIndex, cells: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        as_bytes = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
        copies = np.unique(as_bytes, return_inverse=True)[1].ravel()
        order = np.lexsort((ids, copies))
        group = copies[order]
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (group[1:] != group[:-1]) | (ids[order][1:] != ids[order][:-1])
        order, group = order[fresh], group[fresh]
        order = order[np.arange(len(order)) - np.searchsorted(group, group) <= k]
        order = order[np.argsort(cells[order], kind="stable")]
        self.index, self.k, self.ids, self.vectors = index, k, ids[order], vectors[order]
        self.cells, self.starts = np.unique(cells[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))
        self.longest = float(np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1).max()))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, vector id, score) of the best vectors in the cells within each search's radius."""
        first, second = self.index.distances(queries)
        meets = first[:, self.cells // self.index.k] + second[:, self.cells % self.index.k] <= radius[:, None] + SLACK
        wide = queries.astype(float)
        slack = SLACK * self.longest * np.sqrt((wide**2).sum(axis=1))
        floor = np.full(len(queries), -np.inf)
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
        waiting = 0
        for c, (start, end) in enumerate(zip(self.starts.tolist(), self.ends.tolist())):
            rows = np.flatnonzero(meets[:, c])
            for at in range(start, end if len(rows) else start, 2048):
                part = self.vectors[at : min(at + 2048, end)].astype(float)
                rough = wide[rows] @ part.T
                low = floor[rows]
                if len(part) > self.k + 1:
                    low = np.maximum(low, np.partition(rough, -self.k - 1, axis=1)[:, -self.k - 1])
                r, v = np.nonzero(rough >= (low - slack[rows])[:, None])
                for i in range(0, len(r), 65536):
                    q, x = rows[r[i : i + 65536]], v[i : i + 65536]
                    # One product after the other in the same order for every pair: equal vectors get equal scores.
                    score = np.einsum("ij,ij->i", wide[q], part[x])
                    other = self.ids[at + x] != query_ids[q]
                    best.append((q[other], self.ids[at + x][other], score[other]))
                    waiting += len(q)
                if waiting > 1 << 18:
                    best, waiting = [self._merge(best, floor)], 0
        return self._merge(best, floor)

    def _merge(self, best: list, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner, ids, scores = (np.concatenate(c) for c in zip(*best))
        keep = _top(owner, ids, scores, self.k)
        owner, ids, scores = owner[keep], ids[keep], scores[keep]
        full = np.flatnonzero(np.bincount(owner, minlength=len(floor)) >= self.k)
        last = np.searchsorted(owner, full, side="right") - 1
        floor[full] = scores[last]
        return owner, ids, scores


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of rows with an id and a finite vector that is not zero, in the length that most rows have."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    # NaN and both infinities times zero are NaN; a null makes the whole sum null.
    sound = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * 0.0) == 0.0
    rows = rows.where(F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == F.lit(length or 0))


def _trial_neighbours(rows: DataFrame, index: MultiIndex, ids: np.ndarray, trial: np.ndarray, k: int) -> DataFrame:
    """(query row, vector id, score, cell) of each trial search's exact neighbours, in one pass."""
    everywhere = np.full(len(trial), np.inf)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0, dtype=np.int64))]
        for batch in batches:
            if batch.num_rows:
                found, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
                cells = index.cells(vectors)
                owner, near, score = Shard(index, np.zeros_like(cells), found, vectors, k).search(ids, trial, everywhere)
                order = np.argsort(found, kind="stable")
                kept.append((owner, near, score, cells[order[np.searchsorted(found[order], near)]]))
                owner, near, score, cell = (np.concatenate(c) for c in zip(*kept))
                best = _top(owner, near, score, k)
                kept = [(owner[best], near[best], score[best], cell[best])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept[0]], names=["query", "vec_id", "score", "cell"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(compare, "query long, vec_id long, score double, cell long")
    return found.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k)


def build_index(rows: DataFrame, sample_rows: int = 20_000, most_centroids: int = 512) -> MultiIndex | None:
    """Centroids from the ``sample_rows`` rows of smallest hashed id, and the size of each cell over all rows.

    The number of centroids grows with the fourth root of the number of rows.
    """
    n = rows.count()
    if n == 0:
        return None
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    vectors = _matrix(sample.column(0).combine_chunks())
    k = min(most_centroids, len(vectors), 2 ** round(math.log2(n) / 4 + 1))
    cut = (vectors.shape[1] + 1) // 2
    centroids = (_learn_centroids(vectors[:, :cut], k), _learn_centroids(vectors[:, cut:], k))
    index = MultiIndex(centroids, np.zeros(k * k, dtype=np.int64), min(400_000, max(8192, 32 * math.isqrt(n))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(k * k, dtype=np.int64)
        for batch in batches:
            sizes += np.bincount(index.cells(_matrix(batch.column(0))), minlength=k * k) if batch.num_rows else 0
        cells = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sizes[cells])], names=["cell", "n"])

    sizes = rows.select("vector").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    index.counts[sizes.column("cell").to_numpy()] = sizes.column("n").to_numpy()
    return index


def enough_for(rows: DataFrame, queries: DataFrame, index: MultiIndex, k: int, recall: float, trials: int = 256) -> int:
    """How many vectors a search must compare so that ``trials`` searches find the share ``recall`` of their neighbours."""
    trial = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(trials).toArrow()
    if trial.num_rows == 0:
        return 0
    vectors = _matrix(trial.column("vector").combine_chunks())
    true = _trial_neighbours(rows, index, trial.column("vec_id").to_numpy(), vectors, k).select("query", "cell").toArrow()
    owner, cell = true.column(0).to_numpy(), true.column(1).to_numpy()
    needed = []
    for row, (first, second) in enumerate(zip(*index.distances(vectors))):
        far = (first[:, None] + second[None, :]).ravel()
        order = np.argsort(far, kind="stable")
        place = np.searchsorted(far[order], far[cell[owner == row]], side="right")
        needed.append(np.cumsum(index.counts[order])[place - 1])
    needed = np.sort(np.concatenate(needed))
    return int(needed[min(len(needed) - 1, math.ceil(recall * len(needed)))]) if len(needed) else 0


def _to_shards(rows: DataFrame, index: MultiIndex, enough: int | None) -> DataFrame:
    """Rows with their shard: vectors where ``enough`` is None, else searches, once for each shard they must see."""
    first, parts = index.layout()
    kind = rows.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
            if enough is None:
                cells = index.cells(vectors)
                mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
                shards = first[cells] + mixed.astype(np.int64) % parts[cells]
                take, radius = np.arange(len(ids)), np.zeros(len(ids))
            else:
                cells, shards, take, radius = None, [], [], []
                for row, (a, b) in enumerate(zip(*index.distances(vectors))):
                    far, near = index.traverse(a, b, enough)
                    seen = {s for c in near for s in range(first[c], first[c] + parts[c])}
                    shards += seen
                    take += [row] * len(seen)
                    radius += [far] * len(seen)
                cells = np.zeros(len(take), dtype=np.int64)
            columns = [
                pa.array(shards, pa.int64()), pa.array([enough is not None] * len(take)), pa.array(cells, pa.int64()),
                pa.array(radius, pa.float64()), *(c.take(pa.array(take, pa.int64())) for c in batch.columns[:2]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["shard", "asks", "cell", "radius", "vec_id", "vector"])

    return rows.mapInArrow(place, f"shard long, asks boolean, cell long, radius double, vec_id long, vector {kind}")


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the largest inner products for each query.

    All rows are indexed, but for those without an id and those whose vector is null, zero, of another
    length than most, or holds a null or non-finite entry; these are neither found nor search.  A query never
    finds its own id.  Scores are exact, in double precision; ties go to the smaller id.  ``recall`` is
    the share of true neighbours that trial searches must find (see the module).  Rows that share an id count as
    one, by their best score.  Empty tables give no rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = cut_lineage(usable(vectors, id_col, vector_col))
    asked = usable(queries, id_col, vector_col)
    index = build_index(rows)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked = asked.where(F.size("vector") == sum(c.shape[1] for c in index.centroids))
    enough = enough_for(rows, asked, index, k, recall)
    shards = int(index.layout()[0].max()) + 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, shard = None, [], None
        for batch in batches:
            key = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy(zero_copy_only=False)
            borders = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for a, b in zip(borders[:-1], borders[1:]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if key[a] // 2 != number:
                    number, waiting, shard = key[a] // 2, [], None
                if not key[a] % 2:
                    waiting.append((part.column(2).to_numpy(), part.column(4).to_numpy(), _matrix(part.column(5))))
                    continue
                if shard is None and waiting:
                    shard, waiting = Shard(index, *(np.concatenate(c) for c in zip(*waiting)), k), []
                for at in range(0, part.num_rows if shard else 0, 1024):
                    some = part.slice(at, 1024)
                    ids = some.column(4).to_numpy()
                    owner, found, scores = shard.search(ids, _matrix(some.column(5)), some.column(3).to_numpy())
                    yield pa.RecordBatch.from_arrays([pa.array(ids[owner]), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"])

    both = _to_shards(rows, index, None).unionByName(_to_shards(asked, index, enough))
    dealt = both.repartition(2 * shards, "shard").sortWithinPartitions("shard", "asks")
    found = dealt.mapInArrow(search, _FOUND).repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
