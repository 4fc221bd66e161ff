"""Nearest points by distance against brute force over small tables that the tests build."""

from __future__ import annotations

import math
import random

import pytest

from cohortlens.operators.nearest_vectors import nearest_by_distance
from cohortlens.plans import jobs as J
from cohortlens.plans.inputs import cadd_points

SCHEMA = "id string, features array<double>"


def _distance(a, b, metric):
    total = 0.0  # sum() would round differently
    for x, y in zip(a, b):
        total += abs(x - y) if metric == "manhattan" else (x - y) * (x - y)
    return total if metric == "manhattan" else math.sqrt(total)


def _brute(points: dict, k: int, metric: str = "euclidean") -> set:
    out = set()
    for p, a in points.items():
        near = sorted((_distance(a, b, metric), q) for q, b in points.items() if q != p)[:k]
        out |= {(p, r, q, d) for r, (d, q) in enumerate(near, 1)}
    return out


def _found(df) -> set:
    rows = [tuple(r) for r in df.select("id", "rank", "neighbour", "distance").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def _points() -> dict:
    """Clumps of different density, a grid with many ties, far single points and one vector that a third of all share."""
    rng = random.Random(3)
    vectors = [[rng.gauss(c, s), rng.gauss(-c, s), rng.gauss(0, s)] for c, s in ((0, 0.1), (5, 1), (40, 9)) for _ in range(40)]
    vectors += [[float(x), float(y), 0.0] for x in range(6) for y in range(6)] + [[1e6, 0.0, 0.0], [-1e6, 3.0, 0.0]]
    vectors += [[2.5, 2.5, 0.0]] * (len(vectors) // 2)
    rng.shuffle(vectors)
    return {f"P{i:04}": v for i, v in enumerate(vectors)}


@pytest.mark.parametrize(("metric", "cell", "max_pivots"), [("euclidean", 2048, 2048), ("euclidean", 8, 2048), ("manhattan", 8, 4)])
def test_nearest_points_meet_brute_force(spark, metric, cell, max_pivots):
    points = _points()
    df = spark.createDataFrame(list(points.items()), SCHEMA).repartition(4)
    assert _found(nearest_by_distance(df, 4, metric, cell, max_pivots)) == _brute(points, 4, metric)


def test_odd_points_take_no_part(spark):
    rows = [("a", [0.0]), ("b", [3.0]), ("b", [1.0]), ("b", [1.0]), ("c", [2.0]), (None, [0.0]), ("d", None), ("e", [None]), ("f", [math.nan]), ("g", [-math.inf])]
    df = spark.createDataFrame(rows, SCHEMA)
    assert _found(nearest_by_distance(df, 5)) == _brute({"a": [0.0], "b": [1.0], "c": [2.0]}, 5)
    assert nearest_by_distance(df.where("id = 'a'")).count() == 0
    assert nearest_by_distance(df.limit(0)).count() == 0


def test_patients_nearest_by_scores(spark, tiny):
    points = {r["id"]: r["features"] for r in cadd_points(spark, tiny, without_rejects=True).collect()}
    found = {(p, r): d for p, r, _, d in _found(J.nearest_patients_by_scores(spark, tiny, 3))}
    assert found == pytest.approx({(p, r): d for p, r, _, d in _brute(points, 3)})
