"""How the vocabulary of each source departs from that of the other sources of its language.

Every partition folds whole documents into stripes: for each term of a language, the number
of documents that hold it and its occurrences in every source.  Full tables of
stripes spill, and Spark merges the stripes of equal terms.  Blocks of merged stripes, with
the sources' totals beside them, directly give the divergences of all pairs of sources
and the terms that set each source apart from its language.

With additive smoothing a term's share p is 1 + floor(scale * (count + 1) / (total + terms)), and
the divergence of two shares is floor((p - q)^2 / q).  All of it is whole-number arithmetic.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

#: Letters: a to z and every byte of a character beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Shares are counted in billionths, reached by three steps of long division in base 1000.
_STEPS = 3
_STRIPES = "lang string, term binary, counts array<struct<source: string, n: long>>"
_PARTS = "lang string, source string, part string, item string, value long"


def _fold(batches: Iterator[pa.RecordBatch], cells: int = 1_000_000, term_bytes: int = 64 << 20) -> Iterator[pa.RecordBatch]:
    """Stripes of a partition's documents; the source null counts documents.  A full table spills."""
    stripes: defaultdict[tuple, dict] = defaultdict(dict)
    size = width = 0
    for batch in batches:
        for row in range(batch.num_rows):
            lang, source, text = (batch.column(c)[row].as_py() for c in range(3))
            for term, n in Counter(map(itemgetter(0), TERM.finditer(text.lower()))).items():
                stripe = stripes[lang, term]
                if not stripe:
                    width += len(term)
                    stripe[None] = 0
                stripe[None] += 1
                if source in stripe:
                    stripe[source] += n
                else:
                    stripe[source] = n
                    size += 1
            if size > cells or width > term_bytes:
                yield from _spilled(stripes)
                size = width = 0
    yield from _spilled(stripes)


def _spilled(stripes: dict) -> Iterator[pa.RecordBatch]:
    keys = list(stripes)
    for at in range(0, len(keys), 20_000):
        some = keys[at : at + 20_000]
        held = [stripes.pop(key) for key in some]
        borders = np.concatenate([[0], np.cumsum([len(s) for s in held])])
        entries = pa.StructArray.from_arrays(
            [pa.array([s for stripe in held for s in stripe], pa.string()), pa.array([n for stripe in held for n in stripe.values()], pa.int64())],
            names=["source", "n"],
        )
        counts = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), entries)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in some], pa.string()), pa.array([k[1] for k in some], pa.binary()), counts], names=["lang", "term", "counts"]
        )


def merged_stripes(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, counts): one stripe for each term in at least ``min_docs`` documents of its language."""
    partial = docs.mapInArrow(_fold, _STRIPES).repartition("lang", "term")
    sums = partial.select("lang", "term", F.inline("counts")).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    whole = sums.groupBy("lang", "term").agg(
        F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("n_docs"),
        F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "n"))).alias("counts"),
    )
    return whole.where(F.col("n_docs") >= min_docs).drop("n_docs")


def shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * counts / totals), exact for counts up to 9 * 10^15."""
    out, rest = np.zeros_like(counts), counts
    for _ in range(_STEPS):
        rest = rest * 1000
        out, rest = out * 1000 + rest // totals, rest % totals
    return out + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _pair_sums(p: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    """Divergence of row source from column source, summed over the terms of ``p`` (terms x sources).

    ``unseen`` is each source's share of a term that it lacks.  All terms are taken as lacking in the row source
    first, which depends on few distinct values, and then the ones it has are put right.
    """
    out = np.zeros((p.shape[1],) * 2, dtype=np.int64)
    for j in range(p.shape[1]):
        values, times = np.unique(p[:, j], return_counts=True)
        for at in range(0, len(values), 4096):
            q = values[at : at + 4096]
            out[:, j] += (_divergence(unseen[:, None], q) * times[at : at + 4096]).sum(axis=1)
    for i in range(p.shape[1]):
        has = np.flatnonzero(p[:, i] != unseen[i])
        for at in range(0, len(has), 4096):
            q = p[has[at : at + 4096]]
            out[i] += (_divergence(q[:, i : i + 1], q) - _divergence(unseen[i], q)).sum(axis=0)
    return out


def _emit(top: int):
    """Divergences of one block of a language's terms: pairs of sources, and each source's ``top`` terms."""

    def emit(stripes: pa.Table, totals: pa.Table) -> pa.Table:
        lang, terms = totals.column("lang")[0].as_py(), totals.column("n_terms")[0].as_py()
        sources, sizes = totals.column("source").to_pylist(), totals.column("total").to_numpy()
        n, known = len(sources), {s: i for i, s in enumerate(sources)}
        pairs = np.zeros((n, n), dtype=np.int64)
        best: list[list[tuple[int, bytes]]] = [[] for _ in sources]
        unseen = shares(np.ones(n, dtype=np.int64), sizes + terms) if terms else None
        step = max(1, 4_000_000 // n)
        for at in range(0, stripes.num_rows, step):
            part = stripes.slice(at, step).combine_chunks()
            names, counts = part.column("term").to_pylist(), part.column("counts").combine_chunks()
            entries = counts.flatten()
            table = np.zeros((len(names), n), dtype=np.int64)
            names_of = entries.field("source").dictionary_encode()
            column = np.asarray([known[s] for s in names_of.dictionary.to_pylist()], dtype=np.int64)[names_of.indices.to_numpy()]
            table[np.repeat(np.arange(len(names)), counts.value_lengths().to_numpy()), column] = entries.field("n").to_numpy()
            p, whole = shares(table + 1, sizes + terms), shares(table.sum(axis=1) + 1, int(sizes.sum()) + terms)
            pairs += _pair_sums(p, unseen)
            for i in range(n):
                rows = np.flatnonzero((table[:, i] > 0) & (p[:, i] > whole))
                value = _divergence(p[rows, i], whole[rows])
                if len(rows) > top:  # all that reach the last place's value, so that ties are settled by name
                    reach = value >= np.partition(value, -top)[-top]
                    rows, value = rows[reach], value[reach]
                best[i] = sorted(best[i] + [(-v, names[r]) for v, r in zip(value.tolist(), rows.tolist())])[:top]
        found = [(s, "pair", t, int(pairs[i, j])) for i, s in enumerate(sources) for j, t in enumerate(sources) if i != j]
        found += [(s, "term", term.decode(), -v) for s, kept in zip(sources, best) for v, term in kept]
        source, part, item, value = zip(*found) if found else ((),) * 4
        kinds = [pa.string()] * 4 + [pa.int64()]
        return pa.table([pa.array(c, k) for c, k in zip(([lang] * len(found), source, part, item, value), kinds)], names=["lang", "source", "part", "item", "value"])

    return emit


def source_divergences(docs: DataFrame, min_docs: int = 3, top: int = 200, block: int = 100_000) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source stands from the others of its language.

    Part ``pair`` has every other source of the language, and part ``term`` the ``top`` terms that the source uses more than its
    language does; rank 1 diverges most, ties go to the smaller item.  Only terms in ``min_docs`` or more of a
    language's documents count.  Null ``text``, ``lang`` and ``source`` are empty ones.  A source without any term is still
    paired, with 0 where its language keeps no term.  Repeated rows are documents of their own, an empty table gives no
    rows, and other columns are ignored.  A task holds the totals of one language's sources and ``block`` of its terms.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    stripes = cut_lineage(merged_stripes(named.withColumn("text", F.col("text").cast("binary")), min_docs))
    sums = stripes.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    terms = stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    totals = (
        named.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(terms, "lang", "left")
        .select("lang", "source", F.coalesce("n", F.lit(0)).alias("total"), F.coalesce("n_terms", F.lit(0)).alias("n_terms"))
    )
    blocks = F.ceil(F.col("n_terms") / block).cast("int")
    dealt = stripes.join(terms, "lang").withColumn("block", F.pmod(F.xxhash64("term"), blocks).cast("int")).drop("n_terms")
    beside = totals.withColumn("block", F.explode(F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)) - 1)))
    found = dealt.groupBy("lang", "block").cogroup(beside.groupBy("lang", "block")).applyInArrow(_emit(top), _PARTS)
    whole = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = whole.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
