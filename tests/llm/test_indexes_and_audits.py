"""Vector search, source vocabularies and filter audits against brute force, on small rows that include odd ones."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortlens.llm import filter_audit, multi_index, queries, source_divergence


# ---------------------------------------------------------------------------
# Nearest vectors

VECTORS = "vec_id long, embedding array<float>, score double, cell long, shard string"


def vector_rows(n: int = 900, dims: int = 12) -> list:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, dims))
    rows = [(i, (centres[i % 30] + 0.3 * rng.normal(size=dims)).astype(np.float32).tolist(), 0.0, 1, "s") for i in range(n)]
    common = rows[5][1]
    rows += [(i, common, 0.0, 1, "s") for i in range(n, n + 120)]  # one vector many times: ties go to smaller ids
    odd = [None, [], [0.0] * dims, [math.nan] * dims, [math.inf] + [1.0] * (dims - 1), [None] + [1.0] * (dims - 1), [1.0]]
    rows += [(2000 + 20 * i, v, 0.0, 1, "s") for i, v in enumerate(odd)]
    return rows + [(None, common, 0.0, 1, "s"), rows[0], rows[0]]


def brute_nearest(rows: list, dims: int, k: int) -> dict:
    good = {r[0]: np.asarray(r[1], dtype=float) for r in rows if r[0] is not None and r[1] and len(r[1]) == dims and None not in r[1]}
    good = {i: v for i, v in good.items() if np.isfinite(v).all() and v.any()}
    scores = {q: sorted((-float((good[q] * v).sum()), i) for i, v in good.items() if i != q) for q in good if q % 20 == 0}
    return {q: s[:k] for q, s in scores.items()}


def test_nearest_vectors_meet_brute_force(spark):
    rows = vector_rows()
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    found = defaultdict(list)
    for r in multi_index.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=20).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    want = brute_nearest(rows, 12, 20)
    assert set(found) == set(want)
    hits = 0
    for q, got in found.items():
        assert [r for r, _, _ in sorted(got)] == list(range(1, 21))
        order = [(-s, i) for _, i, s in sorted(got)]
        assert all(a[0] < b[0] + 1e-12 for a, b in zip(order, order[1:])) and q not in {i for _, i in order}
        hits += len({i for _, i in order} & {i for _, i in want[q]})
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_of_equal_vectors_the_smallest_ids_are_found(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0], 0.0, 1, "s") for i in range(60)], VECTORS)
    got = multi_index.nearest_vectors(table, table.where("vec_id = 40"), k=5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 5.0) for i in range(5)]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 0.0, 1, "s"), (1, [3.0, 0.5], 0.0, 1, "s")], VECTORS)
    got = multi_index.nearest_vectors(table, table.where("vec_id = 0"), k=20).collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 1, 4.0)]
    assert multi_index.nearest_vectors(table.limit(0), table, k=20).count() == 0
    assert multi_index.nearest_vectors(table, table.limit(0), k=20).count() == 0


def test_a_large_cell_is_spread_over_shards():
    index = multi_index.MultiIndex((np.zeros((2, 1)), np.zeros((2, 1))), np.array([5, 100, 0, 7]), 10)
    first, parts = index.layout()
    assert parts.tolist() == [1, 10, 1, 1] and first.tolist() == [0, 0, 10, 10]


# ---------------------------------------------------------------------------
# Source vocabularies

DOCS = "doc_id long, text string, lang string, source string, term string, total long, rank long"


def doc_rows() -> list:
    rng = random.Random(4)
    words = ["alpha", "Beta", "gamma", "École", "ÉCOLE", "don't", "x1y", "ß", "zeta", "eta"]
    rows = []
    for i in range(60):
        source = rng.choice(["a", "b", "c", None, ""])
        text = " ".join(rng.choices(words, weights=range(1, 11), k=rng.randint(0, 40)))
        rows.append((i, text, rng.choice(["en", "en", None]), source, "t", 1, 2))
    rows += [(100, None, "xx", "a", "t", 1, 2), (101, "12 34", "xx", "b", "t", 1, 2), (102, "only", "yy", "a", "t", 1, 2)]
    return rows + [(103, "word " * 3000, "en", "d", "t", 1, 2), rows[0], rows[0]]


def brute_divergences(rows: list, top: int) -> set:
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for _, text, lang, source, *_ in rows]
    out = set()
    for lang in {t[0] for t in texts}:
        own = [t for t in texts if t[0] == lang]
        df = Counter(w for _, _, words in own for w in set(words))
        kept = {w for w, n in df.items() if n >= 3}
        counts = {s: Counter(w for _, x, words in own if x == s for w in words if w in kept) for s in {t[1] for t in own}}
        everything = sum(counts.values(), Counter())

        def share(c: Counter, w: str) -> int:
            return 1 + 10**9 * (c[w] + 1) // (c.total() + len(kept))

        for s, c in counts.items():
            pairs = [(-sum((share(c, w) - share(d, w)) ** 2 // share(d, w) for w in kept), t.encode()) for t, d in counts.items() if t != s]
            terms = [(-((share(c, w) - share(everything, w)) ** 2 // share(everything, w)), w.encode()) for w in kept if c[w] and share(c, w) > share(everything, w)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, r) for r, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize(("top", "block"), [(200, 100_000), (2, 3)])
def test_divergences_meet_brute_force(spark, top, block):
    rows = doc_rows()
    got = source_divergence.source_divergences(spark.createDataFrame(rows, DOCS).repartition(4), top=top, block=block)
    found = [(r.lang, r.source, r.part, r["item"], r["value"], r["rank"]) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == brute_divergences(rows, top)


def test_full_tables_of_stripes_spill(spark):
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 4), pa.array(["a", "b", "a", "b"]), pa.array([b"x y", b"y z", b"y", b"Y"])], names=["lang", "source", "text"])
    rows = [r for b in source_divergence._fold(iter([batch]), cells=1) for r in b.to_pylist()]
    assert len(rows) > 3
    total = Counter()
    for r in rows:
        total.update({(r["term"], c["source"]): c["n"] for c in r["counts"]})
    assert total[b"y", None] == 4 and total[b"y", "a"] == 2 and total[b"y", "b"] == 2


def test_shares_are_exact_for_large_counts():
    counts, totals = np.array([1, 8_999_999_999_999_999, 12345678912345]), np.array([3, 9_000_000_000_000_000, 98765432109876])
    assert source_divergence.shares(counts, totals).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(counts, totals)]


def test_no_documents_no_divergences(spark):
    assert source_divergence.source_divergences(spark.createDataFrame([], DOCS)).count() == 0


# ---------------------------------------------------------------------------
# Filter audits


def test_weights_are_those_of_shapley():
    for n in (2, 3, 5):
        got = filter_audit.shapley_weights(n)
        for i, s in itertools.product(range(n), range(1 << n)):
            size = s.bit_count()
            inside = math.factorial(size - 1) * math.factorial(n - size) if s >> i & 1 else 0
            outside = 0 if s >> i & 1 or not s else -math.factorial(size) * math.factorial(n - size - 1)
            assert got[i][s] == inside + outside


def audited_rows() -> tuple[list, list]:
    rng = random.Random(9)
    good = " ".join(f"w{i}" for i in range(70))
    texts = [good, good, good + " x", "few words", "", None, "same " * 80, "LOUD " * 60, good + " 50%", "A | B", " \t\x0b\n", "é" * 30 + "\x1c" + good]
    rows = [(i, rng.choice(texts), rng.choice(["en", None]), rng.choice(["s1", "s2", None, ""])) for i in range(150)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(999, 1, 1)]
    return rows, labels


def brute_audit(rows: list, labels: list) -> set:
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    docs = []
    for i, text, _, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i,
        }
        docs.append((source or "", {k for k, v in failed.items() if v}, *marks.get(i, (False, False))))
    out = []
    for part in {d[0] for d in docs}:
        own, total = [d for d in docs if d[0] == part], Counter()
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                total[f] += len(gone)
                failing = sum(f in d[1] for d in own)
                out.append([part, "".join(order), step, len(left), len(gone), failing - len(gone), sum(d[1] == {f} for d in own), sum(d[2] for d in gone), sum(d[3] for d in gone), f])
        for row in out:
            if row[0] == part:
                row[-1] = total[row[-1]]
    return {tuple(r) for r in out}


def test_filter_audit_meets_brute_force(spark, tmp_path):
    rows, labels = audited_rows()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = queries.filter_interactions(spark, str(tmp_path))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == brute_audit(rows, labels)


def test_repeats_count_rows_beyond_the_smallest_id(spark):
    rows = [(1, "a", "p"), (1, "a", "p"), (1, "a", "q"), (2, "a", "p"), (None, "a", "p"), (3, "b", "q"), (4, None, "q"), (5, None, "q")]
    got = filter_audit.repeats(spark.createDataFrame(rows, "id long, key string, part string"), "key", "id")
    assert {tuple(r) for r in got.select("part", "again", "n").collect()} == {("p", False, 3), ("p", True, 1), ("q", False, 3), ("q", True, 1)}


def test_nothing_to_audit(spark):
    none = spark.createDataFrame([], "part string, fails int")
    assert filter_audit.audit_filters(none, "AB", "part", "fails").count() == 0
    one = filter_audit.audit_filters(spark.createDataFrame([(None, None)], "part string, fails int"), "AB", "part", "fails").collect()
    assert len(one) == 4 and all(r.part == "" and r.kept == 1 and r.removed == 0 for r in one)
