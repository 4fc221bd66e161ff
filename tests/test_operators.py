"""Operators without a SQL statement of their result, checked against brute force.

Every input is a handful of rows built here, with the awkward cases included:
duplicate points, isolated nodes, ties, one hot group holding most rows.
"""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from cohortlens.operators import kmeans as K
from cohortlens.operators import pairs as PR
from cohortlens.operators import pca as PCA
from cohortlens.operators.graph import connected_components
from cohortlens.operators.ids import dense_ids


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(40))
    # A chain, a star around a hub, random extra edges, a self loop, a repeated edge; 30..39 stay isolated.
    edges = [(i, i + 1) for i in range(0, 9)] + [(10, j) for j in range(11, 20)]
    edges += [(rng.randrange(20, 30), rng.randrange(20, 30)) for _ in range(8)]
    edges += [(5, 5), (3, 4), (3, 4)]
    nd = spark.createDataFrame([(n,) for n in nodes], "id INT")
    ed = spark.createDataFrame(edges, "src INT, dst INT")
    got = {r["id"]: r["component"] for r in connected_components(nd, ed).collect()}
    assert got == _union_find(nodes, edges)


def _random_similarity(n, rng, zero_share=0.5):
    s = np.eye(n)
    for i, j in itertools.combinations(range(n), 2):
        v = 0.0 if rng.random() < zero_share else rng.random()
        s[i, j] = s[j, i] = v
    return s


def _matrix(spark, sim):
    rows = [(i, j, float(sim[i, j])) for i in range(len(sim)) for j in range(len(sim)) if sim[i, j] > 0]
    return spark.createDataFrame(rows, "id1 INT, id2 INT, sim DOUBLE")


def _check_clusters(sim, found, thresholds):
    """Every member reaches the threshold, and nobody outside a cluster, or in a later one, could join it."""
    n = len(sim)
    assert sorted((r["threshold"], r["id"]) for r in found) == [(t, i) for t in thresholds for i in range(n)]
    clusters = {}
    for r in found:
        clusters.setdefault((r["threshold"], r["head"]), []).append(r["id"])
    for (t, head), members in clusters.items():
        assert (sim[np.ix_(members, members)].mean(axis=1) >= t - 1e-7).all()
        later = [r["id"] for r in found if r["threshold"] == t and r["head"] > head]
        assert (sim[np.ix_(later, members)].mean(axis=1) < t + 1e-7).all()
    return clusters


def _brute_rand(pairs):
    agree = total = 0
    for (c1, l1), (c2, l2) in itertools.combinations(pairs, 2):
        total += 1
        agree += (c1 == c2) == (l1 == l2)
    return agree / total if total else 1.0


def _brute_lloyd(points, centres, rounds):
    cs = {k: np.array(v) for k, v in centres.items()}
    assign = {}
    for _ in range(rounds):
        for i, p in points.items():
            best = min(cs, key=lambda k: (float(np.sum((np.array(p) - cs[k]) ** 2)), k))
            assign[i] = best
        for k in list(cs):
            mem = [points[i] for i in points if assign[i] == k]
            if mem:
                cs[k] = np.mean(np.array(mem), axis=0)
    return assign, cs


def test_lloyd_rounds_match_numpy(spark):
    rng = random.Random(9)
    pts = {i: [rng.gauss(i % 3 * 4.0, 1.0), rng.gauss(0.0, 1.0), rng.gauss(-(i % 3), 0.5)] for i in range(50)}
    pts[50] = list(pts[1])  # duplicate of a point
    df = spark.createDataFrame([(i, v) for i, v in pts.items()], "id INT, features ARRAY<DOUBLE>")
    init = K.initial_centres_from_smallest(df, 4)
    start = {r["cluster"]: r["center"] for r in init.collect()}
    assert start == {k: pts[k] for k in range(4)}
    assigned, centres = K.lloyd(df, init, dims=3, rounds=3)
    want_assign, want_centres = _brute_lloyd(pts, start, 3)
    assert {r["id"]: r["cluster"] for r in assigned.collect()} == want_assign
    for r in centres.collect():
        assert r["center"] == pytest.approx(list(want_centres[r["cluster"]]), abs=1e-9)


def test_nearest_centre_ties_go_to_lower_cluster(spark):
    pts = spark.createDataFrame([(1, [0.0, 0.0])], "id INT, features ARRAY<DOUBLE>")
    centres = spark.createDataFrame([(2, [1.0, 0.0]), (0, [-1.0, 0.0]), (1, [0.0, 5.0])], "cluster INT, center ARRAY<DOUBLE>")
    row = K.nearest_centre(pts, centres).first()
    assert (row["cluster"], row["dist"]) == (0, 1.0)


def test_kmeans_fit_recovers_separated_groups(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(10.0 * (i % 3), 0.2), rng.gauss(-10.0 * (i % 3), 0.2)]) for i in range(60)]
    df = spark.createDataFrame(rows, "id INT, features ARRAY<DOUBLE>")
    labels = {r["id"]: r["cluster"] for r in K.best_of(df, 3, runs=2, max_iter=20, seed=1).collect()}
    for a, b in itertools.combinations(range(60), 2):
        assert (labels[a] == labels[b]) == (a % 3 == b % 3)


def test_pruned_kmeans_drops_singleton_outlier(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(5.0 * (i % 2), 0.1), rng.gauss(0.0, 0.1)]) for i in range(30)]
    rows.append((99, [500.0, 500.0]))  # a lone far point
    df = spark.createDataFrame(rows, "id INT, features ARRAY<DOUBLE>")
    assignment, fits = K.pruned(df, 3, limit=1, seed=1)
    kept = {r["id"] for r in assignment.collect()}
    assert 99 not in kept
    assert fits >= 2


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 2))
    x = np.column_stack([base[:, 0], base[:, 0] * 2 + base[:, 1] * 0.1, base[:, 1], rng.normal(size=40) * 0.01])
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id INT, features ARRAY<DOUBLE>")
    cov = {(r["i"], r["j"]): r["value"] for r in PCA.covariance(df, 4).collect()}
    want = np.cov(x, rowvar=False)
    for (i, j), v in cov.items():
        assert v == pytest.approx(want[i, j], abs=1e-9)
    model = PCA.fit(df, 2, 4)
    pc = model.pc.toArray()
    vals, vecs = np.linalg.eigh(want)
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for c in range(2):
        assert abs(float(np.dot(pc[:, c], top[:, c]))) == pytest.approx(1.0, abs=1e-6)
    proj = {r["id"]: (r["x"], r["y"]) for r in PCA.project(model, df, ["id"]).collect()}
    for i, row in enumerate(x):
        assert proj[i] == pytest.approx(tuple(row @ pc[:, :2]), abs=1e-9)


@pytest.mark.parametrize("block,width", [(2, 4), (3, 1000), (None, 32768)])
def test_shared_position_stats_match_sets(spark, block, width):
    rng = random.Random(12)
    calls = {}
    for p in ["p1", "p2", "p3", "p4", "p5", "p7", "p8"]:
        for pos in rng.sample(range(30), 12):
            calls[(p, pos)] = rng.choice(["A", "C"])
    for p in ["p1", "p2", "p3", "p4", "p5", "p7", "p8"]:
        calls[(p, 500)] = "T"  # a position every patient but one carries
    calls[("p6", 1000)] = "G"  # shares nothing
    df = spark.createDataFrame([(p, pos, a) for (p, pos), a in calls.items()], "patient STRING, pos INT, allele STRING")
    stats = PR.shared_position_stats(df, block=block, width=width)
    got = {(r["id1"], r["id2"]): (r["u"], r["m"]) for r in stats.collect()}
    pats = sorted({p for p, _ in calls})
    want = {}
    for a, b in itertools.combinations(pats, 2):
        pa = {pos for p, pos in calls if p == a}
        pb = {pos for p, pos in calls if p == b}
        if pa & pb:
            m = sum(calls[(a, x)] == calls[(b, x)] for x in pa & pb)
            want[(a, b)] = (len(pa | pb), m)
    assert got == want


def test_dense_ids_are_gapless_in_sort_order(spark):
    vals = ["d", "a", "c", "a", None, "b", "e", "e"]
    df = spark.createDataFrame([(v,) for v in vals], "v STRING").repartition(5)
    got = sorted((r["id"], r["v"]) for r in dense_ids(df, "v").collect())
    assert got == list(enumerate(["a", "b", "c", "d", "e"]))
