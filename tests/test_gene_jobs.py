"""Gene and sample jobs on small rows: planted groups, medians, corrections that arrive later."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from cohortlens.operators.ancestry import infer_groups
from cohortlens.operators.burden import gene_burden, term_gene_links
from cohortlens.operators.matching import matching_patients
from cohortlens.operators.outliers import exact_medians
from cohortlens.sources.tables import VARIANT_CALLS
from cohortlens.streaming.catalogue import variant_catalogue


def test_medians_of_groups_are_exact(spark):
    rng = random.Random(3)
    rows = [(g, i, rng.choice([None, 1.0, 2.5, rng.random() * 9])) for g, n in (("a", 1), ("b", 40), ("c", 41), ("d", 2)) for i in range(n)]
    rows.append(("e", 0, None))
    got = {r["g"]: r["median"] for r in exact_medians(spark.createDataFrame(rows, "g string, i int, value double"), ["g"], "i").collect()}
    held: dict[str, list[float]] = {}
    for g, _, v in rows:
        if v is not None:
            held.setdefault(g, []).append(v)
    assert got == {g: statistics.median(v) for g, v in held.items()}


def test_burden_without_one_cohort(spark):
    carriers = spark.createDataFrame([("DDD1", "G"), ("DDD2", "G"), ("DDD1", "K")], "patient string, gene_symbol string")
    patients = spark.createDataFrame([("DDD1",), ("DDD2",)], "patient string")
    got = {r["gene_symbol"]: tuple(r)[1:] for r in gene_burden(carriers, patients).collect()}
    assert got == {"G": (2, 0, 100.0, None, None), "K": (1, 0, 50.0, None, None)}


def test_links_count_only_patients_with_gene_and_term(spark):
    carriers = spark.createDataFrame([("p", "G"), ("q", "G"), ("q", "K"), ("r", "G")], "patient string, gene_symbol string")
    terms = spark.createDataFrame([("p", ["x"]), ("q", ["x", "y"]), ("r", []), ("s", ["y"])], "patient string, terms array<string>")
    got = {(r["term"], r["gene_symbol"]): tuple(r)[2:] for r in term_gene_links(carriers, terms).collect()}
    assert got == {("x", "G"): (2, 2, 2, 1.0), ("x", "K"): (1, 2, 1, 1.0), ("y", "G"): (1, 1, 2, 1.0), ("y", "K"): (1, 1, 1, 2.0)}


def test_ancestry_finds_planted_groups(spark):
    rng = random.Random(5)
    common = {"east": range(0, 60), "west": range(60, 120)}
    rows, panel, truth = [], [], {}
    for i in range(80):
        group = "east" if i % 2 else "west"
        held = {v for v in common[group] if rng.random() < 0.5} | {v for v in range(120) if rng.random() < 0.1}
        rows += [(f"p{i}", v) for v in held]
        if i < 50:
            panel.append((f"p{i}", group))
        else:
            truth[f"p{i}"] = group
    carriers = spark.createDataFrame(rows, "patient string, v int")
    targets = carriers.join(spark.createDataFrame([(p,) for p in truth], "patient string"), "patient")
    known = spark.createDataFrame(panel, "patient string, super_population string")
    found = infer_groups(carriers, known, targets, ["v"]).collect()
    assert {r["id"]: r["super_population"] for r in found} == truth
    assert all(r["probability"] > 0.9 for r in found)
    assert infer_groups(carriers, known.limit(0), targets, ["v"]).count() == 0


def test_matches_are_the_same_in_small_blocks(spark):
    rng = random.Random(7)
    terms = spark.createDataFrame([(f"p{i:02}", sorted(rng.sample("abcdefgh", rng.randint(0, 4)))) for i in range(40)], "patient string, terms array<string>")
    genes = spark.createDataFrame([(f"p{i:02}", g) for i in range(40) for g in rng.sample("UVWXYZ", 2)], "patient string, gene_symbol string")
    one, many = (
        sorted((r["id"], r["rank"], r["match"], round(r["similarity"], 9), *r["genes"]) for r in matching_patients(terms, genes, 3, block).collect())
        for block in (512, 7)
    )
    assert one == many and len(one) > 60


def _call(call_id: int, patient: str, day: int, filters: str = "PASS", pos: int = 5) -> tuple:
    given = {
        "call_id": call_id, "patient": patient, "chr": "1", "pos": pos, "reference": "A", "alternative": "G",
        "filters": filters, "allele_num": 1, "loaded_at": dt.datetime(2025, 1, day),
    }
    return tuple(given.get(f.name) for f in VARIANT_CALLS)


def test_catalogue_takes_in_corrections_after_a_restart(spark, tmp_path):
    def deliver(*calls: tuple) -> dict:
        spark.createDataFrame(calls, VARIANT_CALLS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/variant_calls.parquet")
        rows = variant_catalogue(spark, str(tmp_path), f"{tmp_path}/out").collect()
        return {r["pos"]: (r["disease_carriers"], r["healthy_carriers"], r["last_change"].day) for r in rows}

    first = deliver(_call(1, "DDD1", 1), _call(2, "HX1", 2), _call(3, "DDD1", 1), _call(4, "HX2", 3, pos=9))
    assert first == {5: (1, 1, 2), 9: (0, 1, 3)}
    # The correction of call 1 leaves call 3 as support; that of call 4 takes the variant's last carrier away.
    assert deliver(_call(1, "DDD1", 6, "LowQual"), _call(4, "HX2", 7, "LowQual", pos=9)) == {5: (1, 1, 6)}
    # An older version that arrives late, and an exact repeat, change nothing.
    assert deliver(_call(4, "HX2", 4, pos=9), _call(2, "HX1", 2)) == {5: (1, 1, 6)}
