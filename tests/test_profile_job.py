"""The K-Means phenotype profile against the same counts made in plain Python."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from cohortlens.operators import features as C
from cohortlens.operators import kmeans as K
from cohortlens.operators import profile as G
from cohortlens.plans import jobs as J
from cohortlens.plans.inputs import cadd_points, table

from .conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def tiny(request):
    """The smallest tables, and their copy with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def test_kmeans_phenotype_profile_matches_python_counts(spark, tiny):
    got = {r["cluster"]: r for r in J.kmeans_phenotype_profile(spark, tiny).collect()}

    # The same seeded, pruned fit on the same input gives the same assignment.
    assignment, _ = K.pruned(cadd_points(spark, tiny, without_rejects=True), 5, 0, 20, 1)
    cluster_of = {r["id"]: r["cluster"] for r in assignment.collect()}
    terms = {r["patient"]: list(r["terms"]) for r in G.latest_terms(table(spark, tiny, "phenotype_records")).collect()}

    assert set(got) == set(cluster_of.values())
    for c, row in got.items():
        members = [p for p, k in cluster_of.items() if k == c]
        assert row["n_members"] == len(members)
        assert row["avg_terms"] == pytest.approx(sum(len(terms.get(p, [])) for p in members) / len(members))
        carried = Counter(t for p in members for t in terms.get(p, []))
        if carried:
            best = min(carried.items(), key=lambda kv: (-kv[1], kv[0]))
            assert (row["top_term"], row["top_term_count"]) == best
        else:
            assert row["top_term"] is None


def test_kmeans_population_profile_matches_python_counts(spark, tiny):
    got = {(r["cluster"], r["population"]): r for r in J.kmeans_population_profile(spark, tiny).collect()}
    assignment, _ = K.pruned(cadd_points(spark, tiny, without_rejects=True), 5, 0, 20, 1)
    cluster_of = {r["id"]: r["cluster"] for r in assignment.collect()}
    panel = {(r["individual_id"], r["population"]) for r in table(spark, tiny, "population_panel").collect()}
    pairs = Counter((cluster_of[p], pop) for p, pop in panel if p in cluster_of)
    assert set(got) == set(pairs)
    for (c, pop), n in pairs.items():
        in_cluster = sum(v for (c2, _), v in pairs.items() if c2 == c)
        in_population = sum(v for (_, p2), v in pairs.items() if p2 == pop)
        row = got[(c, pop)]
        assert row["n"] == n
        assert row["cluster_share"] == pytest.approx(n / in_cluster)
        assert row["population_share"] == pytest.approx(n / in_population)


def _seven_entries(spark, folder):
    calls, rejects = table(spark, folder, "variant_calls"), table(spark, folder, "sample_rejects")
    return {r["id"]: r["features"] for r in C.cadd_impact_vectors(calls, rejects).collect()}


def _check_means(row, vectors):
    assert row["n_members"] == len(vectors)
    means = [sum(column) / len(vectors) for column in zip(*vectors)]
    got = [*row["mean_vector"], row["mean_high"], row["mean_moderate"], row["mean_low"], row["mean_modifier"]]
    assert got == pytest.approx(means, abs=1e-9)


def test_kmeans_impact_profile_follows_from_its_centers(spark, tiny):
    rows = J.kmeans_impact_profile(spark, tiny).collect()
    members = {r["cluster"]: [] for r in rows}
    for v in _seven_entries(spark, tiny).values():
        nearest = min(rows, key=lambda r: (sum((a - b) ** 2 for a, b in zip(v, r["center"])), r["cluster"]))
        members[nearest["cluster"]].append(v)
    for row in rows:
        _check_means(row, members[row["cluster"]])


def test_dbscan_cluster_profile_matches_python_counts(spark, tiny):
    rows = {r["cluster"]: r for r in J.dbscan_cluster_profile(spark, tiny).collect()}
    vectors = _seven_entries(spark, tiny)
    found = J.dbscan_cadd_clustering(spark, tiny).collect()
    names = {}
    for r in found:
        if r["flag"] == "core":
            names[r["cluster"]] = min(r["id"], names.get(r["cluster"], r["id"]))
    cluster_of = {r["id"]: names.get(r["cluster"], "noise") for r in found}
    terms = {r["patient"]: r["terms"] for r in G.latest_terms(table(spark, tiny, "phenotype_records")).collect()}
    carriers = Counter(t for p in cluster_of for t in terms.get(p, []))
    assert set(rows) == set(cluster_of.values())
    for name, row in rows.items():
        members = [p for p, c in cluster_of.items() if c == name]
        _check_means(row, [vectors[p] for p in members])
        carried = Counter(t for p in members for t in terms.get(p, []))
        top, n = min(carried.items(), key=lambda kv: (-kv[1], kv[0]), default=(None, 0))
        assert (row["top_term"], row["top_term_n"]) == (top, n)
        assert row["top_term_pct"] == (pytest.approx(100 * n / carriers[top]) if n else None)


def test_member_report_lists_every_member(spark):
    rows = [(f"p{i:02}", 0) for i in range(25)] + [("q", 1)]
    lines = [r["value"] for r in G.member_report(spark.createDataFrame(rows, "id STRING, cluster INT")).collect()]
    assert lines == ["Cluster 0: 25 patients", *(f"  p{i:02}" for i in range(25)), "Cluster 1: 1 patient", "  q"]
