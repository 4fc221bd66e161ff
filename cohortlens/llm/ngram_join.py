"""Group documents whose sets of word n-grams are similar, by a blocked sparse matrix product.

The documents by n-grams incidence matrix, times its transpose, holds the
overlap of every pair.  Only few of its entries can reach a Jaccard similarity
of, say, 0.85, so the product is taken in blocks:

1. Documents with equal n-gram sets are one row of the matrix, a class.
2. Classes that can be similar are brought together: rows that share one of 32
   keys, each of four minimal hashes, and agree in enough of 128 minimal hashes,
   are put into one block.  A pair at a similarity of 0.85 is missed with a
   chance below 1e-9, a pair at 0.8 with one below 1e-7.
3. In each block a row times the matrix gives the exact overlaps with all rows
   not yet reached.  Sizes bound the overlap, so rows too small or too large are
   left out, and what stays below the bound is dropped.  Rows already linked
   through others are not compared again, so a group of near copies costs one
   product for each link, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.groups import in_block_pairs, whole_groups
from cohortlens.llm.textblocks import Powers, blocks, mix, shingles, words_of
from cohortlens.operators.graph import connected_components
from cohortlens.session import cut_lineage

KEYS, ROWS = 32, 4
_FACTORS = np.random.default_rng(7).integers(1 << 16, 1 << 32, KEYS * ROWS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def _minima(found: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The smallest value of each set under KEYS * ROWS hash functions; sets must not be empty."""
    low, high = found.astype(np.uint32), (found >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(before) - 1, len(_FACTORS)), dtype=np.uint32)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat(low * factor + high, before[:-1])
    return out


def _sets(part: pa.RecordBatch, text: int, width: int, powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams, the number before each text, and a hash of each text's whole set (0: empty)."""
    found, before = shingles(words_of(part.column(text), powers), width)
    sums = np.concatenate([[0], np.cumsum(mix(found), dtype=np.uint64)]).astype(np.uint64)
    label = mix((sums[before[1:]] - sums[before[:-1]]) + np.diff(before).astype(np.uint64))
    return found, before, np.where(np.diff(before) > 0, label.view(np.int64), 0)


def describe(texts: DataFrame, width: int) -> DataFrame:
    """(doc_id, address, n, label, keys, sketch) of every row of (text, doc_id, address)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in blocks(batches, 0):
            found, before, label = _sets(part, 0, width, powers)
            n = np.diff(before)
            some = np.flatnonzero(n)
            keys, sketch = [None] * len(n), [None] * len(n)
            if len(some):
                least = _minima(found, np.append(before[some], before[-1]))
                key = np.broadcast_to(np.arange(KEYS, dtype=np.uint64), (len(some), KEYS))
                for r in range(ROWS):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + least[:, r::ROWS])
                for i, k, s in zip(some.tolist(), key.view(np.int64), least.astype(np.uint8)):
                    keys[i], sketch[i] = k, s.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(1),
                    part.column(2),
                    pa.array(n, pa.int64()),
                    pa.array(label, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(sketch, pa.binary()),
                ],
                names=["doc_id", "address", "n", "label", "keys", "sketch"],
            )

    return texts.mapInArrow(run, "doc_id long, address string, n long, label long, keys array<long>, sketch binary")


def _reach(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links of a spanning forest: ``near(i, others)`` tells which of the others row i is linked with."""
    links, rest = [], np.arange(size)
    while len(rest) > 1:
        open_rows, rest = [int(rest[0])], rest[1:]
        while open_rows and len(rest):
            row = open_rows.pop()
            hit = near(row, rest)
            reached = rest[hit].tolist()
            links += [(row, other) for other in reached]
            open_rows += reached
            rest = rest[~hit]
    return links


def _links(rows: DataFrame, make_near: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """(src, dst) labels linked within the parts of ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_groups(batches):
            labels = table.column("label").to_numpy()
            src, dst = [], []
            for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
                if b - a > 1:
                    for i, j in _reach(b - a, make_near(table.slice(a, b - a))):
                        src.append(labels[a + i])
                        dst.append(labels[a + j])
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return rows.mapInArrow(run, "src long, dst long").where("src <> dst").distinct()


def _candidate_links(classes: DataFrame, similarity: float, block: int) -> DataFrame:
    least = (similarity - 0.25) * KEYS * ROWS  # over six standard deviations below the expected agreement

    def by_sketch(table: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, KEYS * ROWS)
        return lambda row, rest: (sketch[rest] == sketch[row]).sum(1) >= least

    shared = classes.select("label", F.explode("keys").alias("key"))
    together = shared.join(shared.groupBy("key").count().where("count > 1").select("key"), "key")
    return _links(in_block_pairs(together.join(classes.select("label", "sketch"), "label"), "key", "label", block), by_sketch)


def _exact_links(sets: DataFrame, percent: int, block: int) -> DataFrame:
    def by_product(table: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        grams = [np.frombuffer(s, dtype=np.uint64) for s in table.column("grams").to_pylist()]
        size = np.array([len(g) for g in grams])
        column = np.unique(np.concatenate(grams), return_inverse=True)[1]
        first = np.concatenate([[0], np.cumsum(size)])
        used = np.zeros(int(column.max()) + 1, dtype=np.int64)

        def near(row: int, rest: np.ndarray) -> np.ndarray:
            hit = (100 * size[rest] >= percent * size[row]) & (100 * size[row] >= percent * size[rest])
            own = column[first[row] : first[row + 1]]
            used[own] = 1
            if hit.any():
                overlap = np.add.reduceat(used[column], first[:-1])[rest]
                hit &= (100 + percent) * overlap >= percent * (size[row] + size[rest])
            used[own] = 0
            return hit

        return near

    return _links(in_block_pairs(sets, "cluster", "label", block), by_product)


def similar_groups(
    docs: DataFrame, width: int = 4, percent: int = 85, block: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, address, n_shingles, component_id, component), one row per row of ``docs``.

    Two texts are linked when their sets of ``width``-word n-grams share at least
    ``percent`` percent of their union; ``component_id`` is the smallest id
    reachable over links.  ``address`` is the MD5 of the text, which tells rows
    with one id apart, and ``component`` tells groups apart whose ids are null
    or equal.  Null and empty texts, and texts without words, have no
    n-grams, no links and a null ``component``.  Rows with equal texts are linked; null ids count only
    where a group has no other.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(text.alias("text"), F.col(id_col).cast("long").alias("doc_id"), F.md5(text).alias("address"))
    rows = cut_lineage(describe(texts, width))
    named = rows.where("n > 0").groupBy("label").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "address")).alias("of")
    )
    named = named.select("label", "of.doc_id", "of.address")
    classes = cut_lineage(rows.where("n > 0").select("label", "keys", "sketch").dropDuplicates(["label"]))

    maybe = cut_lineage(_candidate_links(classes, percent / 100, block))
    ends = maybe.select(F.col("src").alias("label")).union(maybe.select("dst")).distinct()
    clusters = connected_components(ends, maybe, "label").withColumnRenamed("component", "cluster")

    wanted = clusters.join(named, "label").select("label", "cluster", F.col("address").alias("a"), F.col("doc_id").alias("d"))
    found = texts.join(wanted, (F.col("address") == F.col("a")) & F.col("doc_id").eqNullSafe(F.col("d")))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in blocks(batches, 0):
            grams_of, before, _ = _sets(part, 0, width, powers)
            sets = [grams_of[a:b].tobytes() for a, b in zip(before[:-1].tolist(), before[1:].tolist())]
            yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), pa.array(sets, pa.binary())], names=["label", "cluster", "grams"])

    sets = found.select("text", "label", "cluster").mapInArrow(grams, "label long, cluster long, grams binary")
    links = cut_lineage(_exact_links(sets, percent, block))
    groups = connected_components(clusters, links, "label")
    best = groups.join(named, "label").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    reached = groups.join(best, "component").select("label", "component", "component_id")
    own = named.select("label", F.col("doc_id").alias("own")).join(reached, "label", "left")
    own = own.select("label", F.coalesce("component", "label").alias("component"), F.coalesce("component_id", "own").alias("component_id"))
    return rows.join(own, "label", "left").select(
        "doc_id",
        "address",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "component",
    )


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the smallest id of every group of similar documents, with all columns of ``docs``.

    Documents without words stay.  Of rows that agree in id and text one stays.
    """
    groups = similar_groups(docs, width, percent, id_col=id_col, text_col=text_col)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "address")
    alone = F.when(F.col("n_shingles") == 0, F.xxhash64("doc_id", "address"))
    first = groups.groupBy("component", alone.alias("alone")).agg(F.min(place).alias("of"))
    # One key for id and text: the join and the removal of repeated rows then share one shuffle of the texts.
    kept = first.select(F.concat_ws(":", "of.address", "of.doc_id").alias("_key"))
    address = F.md5(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rows = docs.withColumn("_key", F.concat_ws(":", address, F.col(id_col).cast("long")))
    return rows.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
