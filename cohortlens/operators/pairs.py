"""Pairwise work: blocked pair generation, distances, variant mismatch, scaling.

Dense pairs are produced by a *blocked* equi-join instead of a cartesian
product: each element is hashed to one of ``t`` tiles, replicated to the
tiles it meets, and joined on the tile pair.  Every join key then carries at
most ``(n / t)^2`` pairs, the shuffle grows as ``n * t`` and no broadcast of
an unbounded side is needed.

Variant distances never build alleles per pair: shared and matching
positions are counted for two blocks of patients at a time (``gram_kernel``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import Distance, euclidean, euclidean_entries
from ..session import cut_lineage
from .gram_kernel import all_counts, compare_patients
from .ids import dense_ids

PAIR_COUNTS = "id1 string, id2 string, u long, m long"


def tile_count(df: DataFrame, tiles: int | None) -> int:
    if tiles:
        return max(1, int(tiles))
    # About a thousand elements a tile: a task makes at most a million or so pairs, and
    # the number of tasks follows the elements.  Small inputs still use several tasks.
    n = df.count()
    return max(1, math.ceil(n / 1000), min(4, math.ceil(n / 50)))


def join_on_tiles(left: DataFrame, right: DataFrame, parts: int) -> DataFrame:
    """Join on the tile pair, with a number of partitions that AQE does not merge.

    The inputs are small and the output is not, so sizes would suggest one task.
    """
    sides = [side.repartition(parts, "_a", "_b") for side in (left, right)]
    return sides[0].hint("shuffle_hash").join(sides[1], on=["_a", "_b"], how="inner")


def blocked_pairs(
    elements: DataFrame,
    key: str = "id",
    mode: str = "unordered",
    tiles: int | None = None,
) -> DataFrame:
    """All pairs of rows of ``elements``, with every column suffixed ``1`` and ``2``.

    mode: ``unordered``  one row per pair with key1 < key2;
          ``ordered``    both orders, no self pairs;
          ``diagonal``   both orders plus the self pair of every element.
    """
    t = tile_count(elements, tiles)
    cols = elements.columns
    tile = F.pmod(F.xxhash64(F.col(key)), F.lit(t)).cast("int")
    tagged = elements.withColumn("_tile", tile)
    # Left copy of an element in tile a goes to every pair (a, b) with b >= a,
    # right copy of an element in tile b to every pair (a, b) with a <= b.
    left = tagged.select(
        *[F.col(c).alias(f"{c}1") for c in cols],
        F.col("_tile").alias("_a"),
        F.explode(F.sequence(F.col("_tile"), F.lit(t - 1))).alias("_b"),
    )
    right = tagged.select(
        *[F.col(c).alias(f"{c}2") for c in cols],
        F.explode(F.sequence(F.lit(0), F.col("_tile"))).alias("_a"),
        F.col("_tile").alias("_b"),
    )
    joined = join_on_tiles(left, right, t * (t + 1) // 2)
    k1, k2 = F.col(f"{key}1"), F.col(f"{key}2")
    # Within one tile keep key1 < key2; across tiles every pair meets exactly once.
    once = joined.where((F.col("_a") != F.col("_b")) | (k1 < k2))
    if mode == "unordered":
        swap = k1 > k2
        return once.select(
            *[F.when(swap, F.col(f"{c}2")).otherwise(F.col(f"{c}1")).alias(f"{c}1") for c in cols],
            *[F.when(swap, F.col(f"{c}1")).otherwise(F.col(f"{c}2")).alias(f"{c}2") for c in cols],
        )
    forward = once.select(*[F.col(f"{c}1") for c in cols], *[F.col(f"{c}2") for c in cols])
    backward = once.select(
        *[F.col(f"{c}2").alias(f"{c}1") for c in cols], *[F.col(f"{c}1").alias(f"{c}2") for c in cols]
    )
    both = forward.unionByName(backward)
    if mode == "ordered":
        return both
    if mode == "diagonal":
        diag = elements.select(*[F.col(c).alias(f"{c}1") for c in cols], *[F.col(c).alias(f"{c}2") for c in cols])
        return both.unionByName(diag)
    raise ValueError(f"unknown mode {mode!r}")


def cross_product(left: DataFrame, right: DataFrame, left_key: str, right_key: str, tiles: int | None = None) -> DataFrame:
    """Every row of ``left`` with every row of ``right``, as a tiled equi-join."""
    t = tile_count(left, tiles)
    lt = F.pmod(F.xxhash64(F.col(left_key)), F.lit(t)).cast("int")
    rt = F.pmod(F.xxhash64(F.col(right_key)), F.lit(t)).cast("int")
    lcols, rcols = left.columns, right.columns
    l2 = left.select(*lcols, lt.alias("_a"), F.explode(F.sequence(F.lit(0), F.lit(t - 1))).alias("_b"))
    r2 = right.select(*rcols, F.explode(F.sequence(F.lit(0), F.lit(t - 1))).alias("_a"), rt.alias("_b"))
    return join_on_tiles(l2, r2, t * t).select(*lcols, *rcols)


def all_pairs(ids: DataFrame, key: str = "id", tiles: int | None = None) -> DataFrame:
    """Unordered pairs id1 < id2 of distinct ids."""
    return blocked_pairs(ids.select(key).distinct(), key=key, mode="unordered", tiles=tiles)


def pairs_by_row(elements: DataFrame, key: str = "id", rows: int = 1024, width: int = 16384) -> DataFrame:
    """Every ordered pair of rows, self pairs included, with columns suffixed ``1`` and ``2``; ``key`` numbers the elements from 0.

    A task pairs up to ``rows`` elements with up to ``width`` others, one after another.  So all pairs of an
    element lie in n / width runs, and neither they nor anything else of their number is shuffled.
    """
    n = elements.count()
    rows = max(1, min(rows, math.ceil(n / 8)))
    high, wide = max(1, math.ceil(n / rows)), max(1, math.ceil(n / width))
    down, across = (F.floor(F.col(key) / size).cast("int") for size in (rows, width))
    left = elements.select(*[F.col(c).alias(f"{c}1") for c in elements.columns], down.alias("_a"), F.explode(F.sequence(F.lit(0), F.lit(wide - 1))).alias("_b"))
    right = elements.select(*[F.col(c).alias(f"{c}2") for c in elements.columns], F.explode(F.sequence(F.lit(0), F.lit(high - 1))).alias("_a"), across.alias("_b"))
    # The left side of the join is held, the right one passes by.
    return join_on_tiles(right, left, high * wide).drop("_a", "_b")


def pairs_by_value(elements: DataFrame, value: str, key: str = "id") -> DataFrame:
    """``pairs_by_row`` of elements in the order of ``value``, ties by ``key``, which is unique.

    An element meets the same thousand others, in the same order, as the one before it, and what follows from two values
    hardly changes from row to row.  So files hold the pairs in little room.
    """
    ranked = dense_ids(elements.select(F.struct(value, key).alias("_v")), "_v", id_column="_rank")
    return pairs_by_row(cut_lineage(ranked.select("_rank", "_v.*")), key="_rank", rows=16384, width=1024).drop("_rank1", "_rank2")


def pair_distances(
    vectors: DataFrame,
    distance: Distance = euclidean,
    key: str = "id",
    features: str = "features",
    mode: str = "unordered",
    tiles: int | None = None,
    value_name: str = "dist",
) -> DataFrame:
    """(id1, id2, dist) for pairs of vectors under a pluggable distance."""
    pairs = blocked_pairs(vectors.select(key, features), key=key, mode=mode, tiles=tiles)
    return pairs.select(
        F.col(f"{key}1").alias("id1"),
        F.col(f"{key}2").alias("id2"),
        distance(F.col(f"{features}1"), F.col(f"{features}2")).alias(value_name),
    )


# ---------------------------------------------------------------------------
# Variant mismatch through an inverted index on position


def alleles_per_position(quality_calls: DataFrame) -> DataFrame:
    """(patient, pos, allele): one allele per patient and position, the smallest text."""
    return quality_calls.groupBy("patient", "pos").agg(F.min("alternative").alias("allele"))


def shared_position_stats(alleles: DataFrame, block: int | None = None, width: int = 8192) -> DataFrame:
    """(id1, id2, u, m) for patients sharing at least one position, id1 < id2.

    u = positions held by either, m = shared positions with equal allele.  See ``gram_kernel`` for
    the blocks of patients and the chunks of about ``width`` positions.
    """
    return compare_patients(alleles, all_counts(every=False), PAIR_COUNTS, block=block, width=width)


def variant_mismatch_share(alleles: DataFrame) -> DataFrame:
    """(id1, id2, dist) with dist = (u - m) / u for pairs sharing a position."""
    s = shared_position_stats(alleles)
    return s.select("id1", "id2", ((F.col("u") - F.col("m")) / F.col("u")).alias("dist"))


def variant_mismatch_euclid(alleles: DataFrame) -> DataFrame:
    """(id1, id2, dist) with dist = sqrt(u - m) for pairs sharing a position."""
    s = shared_position_stats(alleles)
    return s.select("id1", "id2", F.sqrt((F.col("u") - F.col("m")).cast("double")).alias("dist"))


def dense_variant_distance(alleles: DataFrame, patients: DataFrame | None = None, block: int | None = None) -> DataFrame:
    """Mismatch share for every unordered pair, 1.0 for pairs sharing no position."""
    counts = compare_patients(alleles, all_counts(every=True), PAIR_COUNTS, patients, block)
    share = F.when(F.col("u") > 0, (F.col("u") - F.col("m")) / F.col("u")).otherwise(1.0)
    return counts.select("id1", "id2", share.alias("dist"))


def least_similar_pair(distances: DataFrame) -> DataFrame:
    """The pair of largest distance (ties to the smallest (id1, id2)), value = -dist."""
    best = distances.agg(
        F.min_by(
            F.struct("id1", "id2", "dist"),
            F.struct((-F.col("dist")).alias("v"), F.col("id1"), F.col("id2")),
        ).alias("b")
    )
    return best.select(F.col("b.id1").alias("id1"), F.col("b.id2").alias("id2"), (-F.col("b.dist") + F.lit(0.0)).alias("value"))


# ---------------------------------------------------------------------------
# Scaling negative distances into similarities


def scale_by_minimum(raw: DataFrame, value: str = "raw", out: str = "sim") -> DataFrame:
    """sim = raw / (-min raw) + 1, so the least similar pair gets 0; all 1.0 when min is 0."""
    lo = raw.agg(F.min(value)).scalar()
    sim = F.when(lo == F.lit(0.0), F.lit(1.0)).otherwise(F.col(value) / (-lo) + F.lit(1.0))
    return raw.select(*[c for c in raw.columns if c != value], sim.alias(out))


def _ends(raw: DataFrame, lo: Column, hi: Column) -> tuple[Column, Column]:
    """Both values from one pass over the pairs."""
    ends = raw.agg(F.struct(lo.alias("lo"), hi.alias("hi"))).scalar()
    return ends.getField("lo"), ends.getField("hi")


def scale_tight(raw: DataFrame, value: str = "raw", out: str = "sim", margin: float = 0.0001) -> DataFrame:
    """sim = (raw - lo) / (hi + margin - lo), hi = largest non-zero raw (0 if none)."""
    largest = F.coalesce(F.max(F.when(F.col(value) != F.lit(0.0), F.col(value))), F.lit(0.0))
    lo, hi = _ends(raw, F.min(value), largest)
    sim = (F.col(value) - lo) / (hi + F.lit(margin) - lo)
    return raw.select(*[c for c in raw.columns if c != value], sim.alias(out))


def scale_max_min(raw: DataFrame, value: str = "raw", out: str = "sim") -> DataFrame:
    """sim = raw / (max - min) + 1; all 1.0 when max equals min."""
    lo, hi = _ends(raw, F.min(value), F.max(value))
    sim = F.when(hi == lo, F.lit(1.0)).otherwise(F.col(value) / (hi - lo) + F.lit(1.0))
    return raw.select(*[c for c in raw.columns if c != value], sim.alias(out))


def largest_distance(vectors: DataFrame, dims: int, key: str = "id") -> float:
    """The largest Euclidean distance of any two vectors, 0 without a pair."""
    pairs = blocked_pairs(vectors.select(key, "features"), key=key)
    return pairs.agg(F.max(euclidean_entries("features1", "features2", dims))).first()[0] or 0.0


def similarity_of_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """(id1, id2, sim) over all ordered pairs: 1 - distance / largest distance, 1.0 if that is 0.  Ids count from 0.

    The pairs are made twice, for the largest distance and for the result, and never stored on the way.
    """
    largest = largest_distance(vectors, dims)
    sim = F.lit(1.0) - euclidean_entries("features1", "features2", dims) / F.lit(largest or 1.0)
    return pairs_by_row(vectors).select("id1", "id2", sim.alias("sim"))


def similarity_from_distance(distances: DataFrame, elements: DataFrame, key: str = "id") -> DataFrame:
    """Full ordered matrix: raw = -dist off the diagonal, 0 on it, scaled by the minimum.

    ``distances`` holds one row per unordered pair (id1 < id2).  It is read for
    both halves and for the minimum, so it is materialised once first.
    """
    distances = cut_lineage(distances)
    forward = distances.select("id1", "id2", (-F.col("dist")).alias("raw"))
    backward = distances.select(F.col("id2").alias("id1"), F.col("id1").alias("id2"), (-F.col("dist")).alias("raw"))
    diag = elements.select(F.col(key).alias("id1"), F.col(key).alias("id2"), F.lit(0.0).alias("raw"))
    raw = forward.unionByName(backward).unionByName(diag)
    return scale_by_minimum(raw).select("id1", "id2", "sim")


def matrix_rows(matrix: DataFrame) -> DataFrame:
    """(id1, row): each row of a sparse matrix as a map id2 -> sim."""
    return matrix.groupBy("id1").agg(
        F.map_from_entries(F.collect_list(F.struct("id2", "sim"))).alias("row")
    )
