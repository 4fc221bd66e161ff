"""Alleles: nearest patients, components and clusters against brute force; outputs and text files."""

from __future__ import annotations

import itertools
import os
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators import pairs as PR
from cohortlens.operators.components import principal_coordinates
from cohortlens.operators.nearest import nearest_by_alleles
from cohortlens.plans import jobs as J
from cohortlens.plans import variant_jobs as V
from cohortlens.sources.outputs import current_output, replace_output
from cohortlens.sources.tables import read_tsv

from .conftest import odd_dir


def _calls(rng: random.Random, n: int, groups: int) -> dict[str, dict[int, str]]:
    """Alleles of n patients; those of one group share most of them."""
    common = [{pos: rng.choice("ACGT") for pos in rng.sample(range(300), 60)} for _ in range(groups)]
    out = {}
    for i in range(n):
        own = {pos: a for pos, a in common[i % groups].items() if rng.random() < 0.8}
        out[f"P{i:03}"] = own | {rng.randrange(300): rng.choice(["A", "C", "GG"]) for _ in range(8)}
    return out


def _brute_nearest(calls: dict, k: int) -> set:
    out = set()
    for p, a in calls.items():
        near = []
        for q, b in calls.items():
            shared, either = sum(b.get(pos) == x for pos, x in a.items()), len(a.keys() | b.keys())
            if p != q and shared:
                near.append((Fraction(either - shared, either), q, shared))
        out |= {(p, r, q, float(d), s) for r, (d, q, s) in enumerate(sorted(near)[:k], 1)}
    return out


@pytest.mark.parametrize(("block", "width"), [(512, 8192), (7, 50)])
def test_nearest_patients_meet_brute_force(spark, block, width):
    calls = _calls(random.Random(1), 30, 3) | {"Q1": {999: "A"}, "Q2": {5: "TTT"}}
    calls["Q3"] = dict(calls["P004"])
    rows = [(p, pos, a) for p, own in calls.items() for pos, a in own.items()]
    df = spark.createDataFrame(rows, "patient string, pos int, allele string").repartition(4)
    found = {tuple(r) for r in nearest_by_alleles(df, 4, block, width).select("id", "rank", "neighbour", "distance", "shared").collect()}
    assert found == _brute_nearest(calls, 4)


def test_distances_of_all_pairs_are_not_shuffled(spark):
    calls = _calls(random.Random(4), 40, 3) | {"Q1": {999: "A"}}
    rows = [(p, pos, a) for p, own in calls.items() for pos, a in own.items()]
    df = spark.createDataFrame(rows, "patient string, pos int, allele string")
    patients = spark.createDataFrame([(p,) for p in [*calls, "Q2"]], "patient string")
    distances = PR.dense_variant_distance(df, patients, block=16)
    assert "Join" not in distances._jdf.queryExecution().optimizedPlan().toString()
    want = {}
    for p, q in itertools.combinations(sorted([*calls, "Q2"]), 2):
        a, b = calls.get(p, {}), calls.get(q, {})
        either = len(a.keys() | b.keys())
        want[p, q] = (either - sum(b.get(pos) == x for pos, x in a.items())) / either
    assert {(r["id1"], r["id2"]): r["dist"] for r in distances.collect()} == want
    farthest = min(want, key=lambda pair: (-want[pair], pair))
    assert tuple(PR.least_similar_pair(distances).first()) == (*farthest, -want[farthest])


def test_components_agree_with_numpy(spark):
    rng = np.random.default_rng(2)
    groups = rng.random((4, 900)) < 0.15
    x = np.array([groups[i % 4] ^ (rng.random(900) < 0.03) for i in range(50)])
    x[49] = False
    entries = spark.createDataFrame([(int(r), int(c)) for r, c in np.argwhere(x)], "row int, column int")
    got = {r["row"]: (r["pc1"], r["pc2"]) for r in principal_coordinates(entries, spark.range(50).select(F.col("id").cast("int").alias("row"))).collect()}
    coordinates = np.array([got[i] for i in range(50)])
    wide = x.astype(float)
    best = np.linalg.svd(wide - wide.mean(axis=0), compute_uv=False)[:2] ** 2 / 50
    variance = coordinates.var(axis=0)
    assert variance == pytest.approx(best, rel=0.02) and got[49] == (0.0, 0.0)
    for i, j in itertools.combinations(range(50), 2):
        assert np.linalg.norm(coordinates[i] - coordinates[j]) <= np.linalg.norm(wide[i] - wide[j]) + 1e-6


def test_clusters_of_separable_groups(spark):
    calls = _calls(random.Random(3), 40, 2)
    rows = [(p, pos, a) for p, own in calls.items() for pos, a in own.items()] + [("P999", 7, "TTT")]
    vectors = V.sparse_allele_vectors(spark.createDataFrame(rows, "patient string, pos int, allele string"))
    found = {r["id"]: r["cluster"] for r in V.cluster_vectors(vectors, 2).collect()}
    assert len(found) == 41
    assert all((found[p] == found["P000"]) == (int(p[1:]) % 2 == 0) for p in calls)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_variant_clusters_keep_their_promises(spark, tiny, folder):
    data = tiny if folder == "tiny" else odd_dir()
    if data is None:
        pytest.skip("no odd-row tables")
    alleles = V.patient_alleles(spark, data).collect()
    patients = sorted({r["patient"] for r in alleles})
    columns = {c: i for i, c in enumerate(sorted({(r["pos"], r["allele"]) for r in alleles if r["allele"] in ("A", "C", "T", "G")}))}
    x = np.zeros((len(patients), len(columns)))
    for r in alleles:
        if (r["pos"], r["allele"]) in columns:
            x[patients.index(r["patient"]), columns[r["pos"], r["allele"]]] = 1
    rows = {r["id"]: r for r in V.kmeans_aligned_variants(spark, data).collect()}
    assert sorted(rows) == patients
    own = np.array([rows[p]["cluster"] for p in patients])
    assert len(set(own)) > 1
    means = {c: x[own == c].mean(axis=0) for c in set(own)}
    far = np.array([[np.linalg.norm(v - m) for m in means.values()] for v in x])
    mine = np.array([np.linalg.norm(v - means[c]) for v, c in zip(x, own)])
    assert (far.min(axis=1) < mine - 0.001).mean() <= 0.05
    pairs = list(itertools.combinations(rows.values(), 2))
    assert rows[patients[0]]["rand_disease"] == pytest.approx(sum((a["cluster"] == b["cluster"]) == (a["disease"] == b["disease"]) for a, b in pairs) / len(pairs))


def test_metadata_clusters_are_full_and_tight(spark, tiny, monkeypatch):
    from cohortlens.plans.inputs import cadd_points

    monkeypatch.setattr(J.CAST, "StoredSimilarity", None)  # no table of pairs is made
    points = {r["id"]: np.array(r["features"]) for r in cadd_points(spark, tiny, without_rejects=True).collect()}
    found = {r["id"]: r["cluster"] for r in J.cast_metadata_clusters(spark, tiny).collect()}
    ids = sorted(points)
    assert sorted(found) == ids and set(found.values()) == set(range(max(found.values()) + 1))
    far = np.array([[np.linalg.norm(points[a] - points[b]) for b in ids] for a in ids])
    sim, own = 1 - far / far.max(), np.array([found[i] for i in ids])
    for c in set(own):
        to = sim[:, own == c].mean(axis=1)
        assert (to[own == c] >= 0.8 - 1e-6).all() and (to[own > c] < 0.8 + 1e-6).all()


def test_a_new_version_replaces_the_earlier_one(spark, tmp_path):
    root = str(tmp_path)
    os.makedirs(f"{root}/table/mine")  # something else under the output's name
    for n in (3, 5):
        path = replace_output(spark, "table", lambda p, n=n: spark.range(n).write.parquet(p), root)
        assert current_output(spark, "table", root) == path and spark.read.parquet(path).count() == n
    with pytest.raises(RuntimeError):
        replace_output(spark, "table", _fail, root)
    assert current_output(spark, "table", root) == path and os.path.isdir(f"{root}/table/mine")


def _fail(path: str) -> None:
    raise RuntimeError("the run breaks off")


def test_tab_separated_lines(spark, tmp_path):
    lines = ["1\ta\\tb\\\\t\\\\\\n\t5", "2\t\\N\t6", "3\t\t7", "4\tx", "y5\tx\t1", "6\tx\t1\t2", "", "7\t N\r\t-8"]
    (tmp_path / "in.tsv").write_text("\n".join(lines) + "\n", newline="")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("at", T.TimestampType())])
    rows = read_tsv(spark, str(tmp_path / "in.tsv"), schema).select("id", "name", F.unix_micros("at"), "bad_line").collect()
    good = [(1, "a\tb\\t\\\n", 5, None), (2, None, 6, None), (3, "", 7, None), (7, " N\r", -8, None)]
    assert sorted(map(tuple, rows), key=str) == sorted(good + [(None, None, None, x) for x in lines[3:7]], key=str)
