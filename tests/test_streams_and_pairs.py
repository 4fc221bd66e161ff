"""Streams keep one state per source and resume from it; pair joins use more tasks for more elements."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import pairs
from cohortlens.operators.features import patient_position_frame
from cohortlens.streaming.curate import compact, curate_variant_calls
from cohortlens.streaming.daily_load import daily_call_load


def test_streams_of_two_folders_share_an_output_folder(spark, tiny, sf001, tmp_path):
    out = str(tmp_path)
    first = sorted(map(tuple, daily_call_load(spark, tiny, out).collect()))
    other = sorted(map(tuple, daily_call_load(spark, sf001, out).collect()))
    assert sum(r[1] for r in first) < sum(r[1] for r in other)
    assert sorted(map(tuple, daily_call_load(spark, tiny, out).collect())) == first


def test_load_dates_are_utc_in_any_session(spark, tiny, tmp_path):
    wanted = sorted(map(tuple, daily_call_load(spark, tiny, str(tmp_path / "utc")).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = sorted(map(tuple, daily_call_load(spark, tiny, str(tmp_path / "tokyo")).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == wanted


def test_curation_resumes_without_changing_its_result(spark, tiny, tmp_path):
    first = curate_variant_calls(spark, tiny, str(tmp_path))
    again = curate_variant_calls(spark, tiny, str(tmp_path))
    assert first.count() == again.count() == first.intersect(again).count()


def test_pair_join_spreads_with_the_number_of_elements(spark):
    def tasks(n):
        found = pairs.all_pairs(spark.range(n))
        assert n > 400 or found.count() == n * (n - 1) // 2
        return found.rdd.getNumPartitions()

    assert tasks(40) < tasks(400) < tasks(9000)


def _plan(df, kind="executedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_curation_sorts_whole_rows_once(spark, tiny, tmp_path):
    curate_variant_calls(spark, tiny, str(tmp_path))
    (out,) = tmp_path.glob("curated_calls-*")
    assert len(re.findall(r"\bSort \[", _plan(compact(spark, str(out))))) == 1


def test_position_frame_joins_nothing_after_its_tiles(spark):
    rows = [("a", 1, "C"), ("a", 1, "A"), ("a", 2, "T"), ("b", 2, None), ("c", None, "G"), ("c", 3, "G")]
    frame = patient_position_frame(spark.createDataFrame(rows, "patient string, pos int, alternative string"), tiles=2)
    first = next(line for line in _plan(frame, "optimizedPlan").splitlines() if "Join" in line)
    assert "_a#" in first
    called = {("a", 1): "A", ("a", 2): "T", ("c", 3): "G"}
    want = {(p, pos, called.get((p, pos))) for p in "abc" for pos in (1, 2, 3, None)}
    found = [tuple(r) for r in frame.collect()]
    assert len(found) == 12 and set(found) == want


def test_both_ends_of_a_scale_come_from_one_pass(spark):
    raw = spark.createDataFrame([(1, 2, -4.0), (1, 3, -1.0), (1, 1, 0.0)], "id1 int, id2 int, raw double")
    for scaled, want in ((pairs.scale_max_min(raw), [0.0, 0.75, 1.0]), (pairs.scale_tight(raw, margin=1.0), [0.0, 0.75, 1.0])):
        lines = re.sub(r"#\d+", "", _plan(scaled, "optimizedPlan")).splitlines()
        assert len({line.strip(" :+-") for line in lines if "Aggregate [" in line}) == 1
        assert [r["sim"] for r in scaled.orderBy("sim").collect()] == want


def test_pairs_in_the_order_of_a_value_take_little_room(spark, tmp_path):
    few = spark.createDataFrame([("a", 2.0), ("b", 1.0), ("c", 2.0)], "id string, n double")
    found = pairs.pairs_by_value(few, "n")
    n = {"a": 2.0, "b": 1.0, "c": 2.0}
    assert sorted((r["id1"], r["n1"], r["id2"], r["n2"]) for r in found.collect()) == [(a, n[a], b, n[b]) for a in "abc" for b in "abc"]
    many = spark.range(3000).select(F.format_string("p%05d", "id").alias("id"), (F.xxhash64("id") % 200).cast("double").alias("n"))
    pairs.pairs_by_value(many, "n").select("id1", "id2", F.abs(F.col("n1") - F.col("n2")).alias("far")).write.parquet(f"{tmp_path}/pairs")
    assert sum(p.stat().st_size for p in tmp_path.glob("pairs/*.parquet")) < 0.5 * 3000 * 3000


def test_similarities_are_written_as_they_are_made(spark, tmp_path):
    points = [[0.1 * i * i, 3.0 - i] for i in range(11)]
    vectors = spark.createDataFrame(list(enumerate(points)), "id LONG, features ARRAY<DOUBLE>")
    found = pairs.pairs_by_row(vectors, rows=2, width=4)
    assert sorted((r["id1"], r["id2"]) for r in found.collect()) == [(a, b) for a in range(11) for b in range(11)]
    assert found.rdd.getNumPartitions() == 6 * 3
    far = {(a, b): math.dist(points[a], points[b]) for a in range(11) for b in range(11)}
    matrix = pairs.similarity_of_vectors(vectors, dims=2)
    assert {(r["id1"], r["id2"]): r["sim"] for r in matrix.collect()} == pytest.approx({k: 1 - d / max(far.values()) for k, d in far.items()})
    # Nothing that grows with the pairs is shuffled: the join is the last step.
    plan = matrix._jdf.queryExecution().executedPlan().toString()
    assert plan.index("ShuffledHashJoin") < plan.index("Exchange")
