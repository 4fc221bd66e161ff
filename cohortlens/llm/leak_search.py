"""Find benchmark passages in a corpus, also reworded ones, by latent semantic retrieval.

1. Items are grouped by length, and each group has passages of its own length, so
   that a short item is not lost among the words around it.
2. One pass counts in how many passages each benchmark word occurs.
3. A second pass keeps the passages with enough words of some item of the group,
   in any order, as word numbers.
4. A randomised SVD of the TF-IDF matrix of a group's passages and items gives a
   latent space.  Each task multiplies its rows with a random matrix; only sums
   of the size of the benchmark's vocabulary leave the tasks.
5. Passages near an item by cosine are compared with it word by word: the longest
   common subsequence must cover most of the item and, where the item asks a
   question, enough of the answer or nearly all of the item.

What reaches the driver or every task depends on the benchmark, not the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textblocks import Powers, blocks, words_of
from cohortlens.session import cut_lineage


#: Words that occur in more than about a twentieth of all passages tell nothing about one.
COMMON = 3.0
#: Bytes of text handled at once: arrays of this size stay in a core's cache.
STEP = 1 << 18
#: Shorter answers, such as "yes" or a number, tell nothing: one changed word would hide the item.
ANSWER_WORDS = 3
#: Items with fewer different words, such as "yes" or "the end", stand in harmless texts too.
LEAST_WORDS = 8
#: From this share on an item is there, whatever happened to its answer.
WHOLE = 0.9


@dataclass
class Items:
    """Benchmark items of similar length as numbers of their words.

    ``answer`` is where an item's answer begins, None without one; ``span`` is the
    length of the longest item.
    """

    ids: list
    words: list[np.ndarray]
    answer: list[int | None]
    span: int


def _answer_start(text: str) -> int | None:
    """Words before the answer, which follows the last question mark; None if it has too few words to tell."""
    ends = [m.end() for m in re.finditer(r"\?\s+(?=\S)", text)]
    return len(text[: ends[-1]].split()) if ends and len(text[ends[-1] :].split()) >= ANSWER_WORDS else None


def short_items(benchmark: DataFrame, least: int = LEAST_WORDS, text_col: str = "text") -> DataFrame:
    """The rows of ``benchmark`` that no search looks for, as they have fewer than ``least`` different words."""
    words = F.array_distinct(F.filter(F.split(F.lower(F.coalesce(text_col, F.lit(""))), "[ \\t-\\r]+"), lambda w: w != ""))
    return benchmark.where(F.size(words) < least)


def read_items(benchmark: DataFrame, least: int = LEAST_WORDS, id_col: str = "item_id", text_col: str = "text") -> tuple[list[Items], np.ndarray]:
    """The benchmark on the driver, longest items first, and its vocabulary: it is the set of queries, not part of the corpus.

    The longest item of a group has less than twice the words of the shortest.
    Items with fewer than ``least`` different words are left out; repeated ones stay.
    """
    rows = [r for r in benchmark.select(id_col, F.lower(text_col)).collect() if r[1] and r[1].strip()]
    block = words_of(pa.array([r[1] for r in rows], pa.string()), Powers())
    vocabulary, numbers = np.unique(block.hashes, return_inverse=True)
    words = [numbers[a:b].astype(np.int32) for a, b in zip(block.first[:-1], block.first[1:])]
    groups: list[Items] = []
    for i in sorted((i for i, w in enumerate(words) if len(np.unique(w)) >= least), key=lambda i: -len(words[i])):
        if not groups or 2 * len(words[i]) <= groups[-1].span:
            groups.append(Items([], [], [], len(words[i])))
        groups[-1].ids.append(rows[i][0])
        groups[-1].words.append(words[i])
        groups[-1].answer.append(_answer_start(rows[i][1]))
    return groups, vocabulary


def _numbers(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's number in the vocabulary, -1 for others."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


class Lookup:
    """The same, with most other words told apart by a table of 2 ** 20 bits' worth of hashes."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(vocabulary >> np.uint64(44)).astype(np.int64)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), -1, dtype=np.int64)
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        out[at] = _numbers(hashes[at], self.vocabulary)
        return out


def _halves(counts: np.ndarray, span: int) -> np.ndarray:
    """Number of steps of ``span`` words per text; two neighbouring steps make a passage."""
    return np.maximum(-(-counts // span), 1)


def _passage_terms(numbers: np.ndarray, block, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (passage, word) pairs of benchmark words, and the passages before each text.

    A passage covers ``2 * span`` words and begins every ``span`` words, so any
    ``span`` words in a row lie within one.
    """
    steps = _halves(block.counts, span)
    before = np.concatenate([[0], np.cumsum(steps)])
    at = np.flatnonzero(numbers >= 0)
    text = np.searchsorted(block.first, at, side="right") - 1
    step = (at - block.first[text]) // span
    first = before[text] + step
    earlier = step > 0
    passage = np.concatenate([first, first[earlier] - 1])
    term = np.concatenate([numbers[at], numbers[at[earlier]]])
    pairs = np.unique(passage << 32 | term)
    return pairs >> 32, pairs & 0xFFFFFFFF, before


def count_terms(texts: DataFrame, groups: list[Items], vocabulary: np.ndarray) -> np.ndarray:
    """Inverse document frequency of every benchmark word over all passages of the corpus.

    The passages are those of the shortest items: in long ones most words would be common.
    """
    lookup, span, size = Lookup(vocabulary), groups[-1].span, len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, seen, passages = Powers(), np.zeros(size, dtype=np.int64), 0
        for part in blocks(batches, 0, STEP):
            block = words_of(part.column(0), powers)
            _, terms, before = _passage_terms(lookup.numbers(block.hashes), block, span)
            seen += np.bincount(terms, minlength=size)
            passages += int(before[-1])
        terms = np.concatenate([np.flatnonzero(seen), [-1]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.int64()), pa.array(np.append(seen[terms[:-1]], passages), pa.int64())], names=["term", "n"]
        )

    totals = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r["term"]: r["n"] for r in totals}
    seen = np.array([found.get(i, 0) for i in range(size)])
    idf = np.log((found.get(-1, 0) + 1) / (seen + 1)) + 0.1
    common = idf < COMMON
    for words in (w for items in groups for w in items.words):  # an item made of common words keeps them
        if (~common[np.unique(words)]).sum() < 4:
            common[words] = False
    return np.where(common, 0.0, idf)


class Holders:
    """Tells which passages have enough words of an item, in any order, to hold ``share`` of it."""

    def __init__(self, items: Items, size: int, share: float):
        owner = np.repeat(np.arange(len(items.words)), [len(w) for w in items.words])
        pairs, times = np.unique(np.concatenate(items.words).astype(np.int64) << 32 | owner, return_counts=True)
        self.first = np.searchsorted(pairs >> 32, np.arange(size + 1))
        self.item, self.times = pairs & 0xFFFFFFFF, times.astype(np.float64)
        self.least = share * np.array([len(w) for w in items.words]) - 1e-6

    def among(self, passage: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Numbers of such passages out of ``n``, from their distinct words sorted by passage."""
        out, step = [], max((1 << 20) // len(self.least), 1)
        borders = np.searchsorted(passage, np.arange(0, n + step, step))
        for k, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
            start, count = self.first[term[a:b]], self.first[term[a:b] + 1] - self.first[term[a:b]]
            upto = np.cumsum(count)
            at = np.arange(upto[-1] if b > a else 0) + np.repeat(start - upto + count, count)
            cell = np.repeat((passage[a:b] - k * step) * len(self.least), count) + self.item[at]
            held = np.bincount(cell, weights=self.times[at], minlength=step * len(self.least)).reshape(step, -1)
            out.append(np.flatnonzero((held >= self.least).any(1)) + k * step)
        return np.concatenate(out)


def likely_passages(texts: DataFrame, groups: list[Items], vocabulary: np.ndarray, share: float) -> DataFrame:
    """(keys, span, words): each group's passages with enough words for ``share`` of one of its items.

    ``span`` names the group; words that none of its items has are -1.
    """
    lookup = Lookup(vocabulary)
    holders = [Holders(items, len(vocabulary), share) for items in groups]
    member = np.zeros((len(groups), len(vocabulary) + 1), dtype=bool)  # the last column stands for other words
    for own, items in zip(member, groups):
        own[np.concatenate(items.words)] = True
    spans = [items.span for items in groups]
    keys = [c for c in texts.columns if c != "text"]
    texts = texts.select("text", *keys)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in blocks(batches, 0, STEP):
            block = words_of(part.column(0), powers)
            found = lookup.numbers(block.hashes)
            for span, own, held in zip(spans, member, holders):
                numbers = np.where(own[found], found, -1)
                passage, terms, before = _passage_terms(numbers, block, span)
                chosen = held.among(passage, terms, int(before[-1]))
                text = np.searchsorted(before, chosen, side="right") - 1
                start = block.first[text] + (chosen - before[text]) * span
                end = np.minimum(start + 2 * span, block.first[text + 1])
                numbers = numbers.astype(np.int32)
                words = [numbers[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())]
                columns = [part.column(i + 1).take(pa.array(text)) for i in range(len(keys))]
                group = pa.array(np.full(len(text), span), pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, group, pa.array(words, pa.binary())], names=[*keys, "span", "words"])

    kinds = dict(texts.dtypes)
    return texts.mapInArrow(keep, ", ".join([*(f"`{k}` {kinds[k]}" for k in keys), "span long, words binary"]))


def _tfidf(words: list[np.ndarray], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of unit length as (row, term, value), each term once, and the length each row had."""
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    term = np.concatenate(words) if words else np.zeros(0, dtype=np.int64)
    pairs, n = np.unique((row[term >= 0] << 32) | term[term >= 0].astype(np.int64), return_counts=True)
    n = n[idf[pairs & 0xFFFFFFFF] > 0]
    pairs = pairs[idf[pairs & 0xFFFFFFFF] > 0]
    row, term = pairs >> 32, pairs & 0xFFFFFFFF
    value = (1 + np.log(n)) * idf[term]
    norm = np.sqrt(np.bincount(row, weights=value**2, minlength=len(words)))
    return row, term, value / norm[row], norm


def _times(matrix: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], right: np.ndarray) -> np.ndarray:
    """A TF-IDF matrix times ``right``."""
    row, term, value, norm = matrix
    out = np.zeros((len(norm), right.shape[1]), dtype=np.float32)
    if len(row):
        first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        out[row[first]] = np.add.reduceat(right[term] * value[:, None].astype(np.float32), first)
    return out


def _gram_times(words: list[np.ndarray], idf: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A^T A right for the TF-IDF matrix A of ``words``."""
    row, term, value, _ = matrix = _tfidf(words, idf)
    product = _times(matrix, right)
    out = np.zeros_like(right)
    order = np.argsort(term, kind="stable")
    row, term, value = row[order], term[order], value[order].astype(np.float32)
    if len(row):
        first = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))
        out[term[first]] = np.add.reduceat(product[row] * value[:, None], first)
    return out


def latent_space(passages: DataFrame, items: Items, idf: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors of the passages' and items' TF-IDF matrix (vocabulary x rank).

    Items count as much as all passages together, or their rare words would be
    lost.  Single-pass randomised SVD: Y = A^T A R for a random R is summed over all
    tasks, and Nystrom's formula turns it into eigenvectors of A^T A.
    """
    size = len(idf)
    width = min(size, rank + 16)
    test = np.linalg.qr(np.random.default_rng(3).normal(size=(size, width)))[0].astype(np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(test)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                words = [np.frombuffer(w, dtype=np.int32) for w in batch.column(0).slice(at, 2000).to_pylist()]
                total += _gram_times(words, idf, test)
        used = np.flatnonzero(np.abs(total).sum(1))
        rows = pa.array([total[i].tobytes() for i in used], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), rows], names=["term", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for term, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[term] = sums.get(term, 0) + np.frombuffer(part, dtype=np.float32)
        rows = pa.array([s.tobytes() for s in sums.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), rows], names=["term", "part"])

    schema = "term long, part binary"
    parts = passages.select("words").mapInArrow(sketch, schema).repartition("term").mapInArrow(add, schema).collect()
    weight = max(passages.count(), 1) / len(items.words)
    y = _gram_times(items.words, idf, test).astype(np.float64) * weight
    for r in parts:
        y[r["term"]] += np.frombuffer(r["part"], dtype=np.float32)
    shift = 1e-6 * np.linalg.norm(y) + 1e-12
    y += shift * test
    values, vectors = np.linalg.eigh((test.T @ y + y.T @ test) / 2)
    half = vectors / np.sqrt(np.maximum(values, shift * 1e-3))
    return np.linalg.svd(y @ half, full_matrices=False)[0][:, :rank].astype(np.float32)


def common_subsequence(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """For each word of ``item``, whether it lies on a longest common subsequence with ``passage``.

    One big integer holds a row of the dynamic programme (Hyyro 2004).
    """
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for w in passage.tolist():
        hit = row & places.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return np.array([not row >> i & 1 for i in range(len(item))])


def _matches(
    passages: DataFrame, items: Items, idf: np.ndarray, basis: np.ndarray, near: float, cover: float, answer_cover: float, schema: str
) -> DataFrame:
    """Rows of ``schema``: the items of one group in each of its passages, which are (keys, words)."""
    keys = passages.columns[:-1]
    matrix = _tfidf(items.words, idf)
    queries, lengths = _times(matrix, basis), np.maximum(matrix[3], 1e-9)
    queries /= np.maximum((queries**2).sum(1, keepdims=True), 1e-9)  # an item is at 1 from itself
    item_type = pa.string() if "item_id string" in schema else pa.int64()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                words = [np.frombuffer(w, dtype=np.int32) for w in part.column(len(keys)).to_pylist()]
                matrix = _tfidf(words, idf)
                cosine = _times(matrix, basis) @ queries.T
                # Words around an item lengthen the passage's vector, which must not hide the item.
                close = cosine * np.maximum(matrix[3][:, None] / lengths, 1) >= near
                found = []
                for p, i in zip(*(x.tolist() for x in np.nonzero(close))):
                    on, start = common_subsequence(items.words[i], words[p]), items.answer[i]
                    covered, answer = float(on.mean()), None if start is None else float(on[start:].mean())
                    if covered >= cover and (answer is None or answer >= answer_cover or covered >= WHOLE):
                        found.append((p, items.ids[i], float(cosine[p, i]), covered, answer))
                p, *rest = [list(c) for c in zip(*found)] or [[] for _ in range(5)]
                columns = [part.column(i).take(pa.array(p, pa.int64())) for i in range(len(keys))]
                names = [*keys, "item_id", "cosine", "covered", "answer_covered"]
                types = [item_type, pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, t) for c, t in zip(rest, types))], names=names)

    return passages.mapInArrow(match, schema)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    keys: list[str],
    rank: int = 64,
    near: float = 0.45,
    cover: float = 0.7,
    answer_cover: float = 0.5,
    least: int = LEAST_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """(keys, item_id, cosine, covered, answer_covered): the items found in each text, at their best passage.

    ``keys`` names the columns that identify a text.  ``answer_covered`` is null
    for items without a question and an answer of several words.  Texts and items
    that are null or have no words match nothing, nor do items with fewer than ``least`` different words (``short_items``
    lists them); without any item, or any text,
    there are no rows.  Repeated texts, and repeated items, each give rows of
    their own.
    """
    # Words ignore the case of A-Z only; a passage in capitals can have other letters too.
    texts = docs.select(F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text"), *keys)
    kinds = dict(texts.dtypes)
    item_kind = dict(benchmark.dtypes)["item_id"]
    schema = ", ".join(
        [*(f"`{k}` {kinds[k]}" for k in keys), f"item_id {item_kind}", "cosine double, covered double, answer_covered double"]
    )
    groups, vocabulary = read_items(benchmark, least)
    if not groups:
        return docs.sparkSession.createDataFrame([], schema)
    idf = count_terms(texts, groups, vocabulary)
    passages = cut_lineage(likely_passages(texts, groups, vocabulary, cover))
    found = []
    for items in groups:
        own = passages.where(F.col("span") == items.span).select(*keys, "words")
        basis = latent_space(own, items, idf, rank)
        found.append(_matches(own, items, idf, basis, near, cover, answer_cover, schema))
    measures = ["cosine", "covered", "answer_covered"]
    return reduce(DataFrame.union, found).groupBy(*keys, "item_id").agg(*(F.max(m).alias(m) for m in measures))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item; null and empty texts stay."""
    address = F.md5(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    leaks = find_leaks(docs.withColumn("_text_md5", address), benchmark, ["_text_md5"], text_col=text_col, **limits)
    marked = docs.withColumn("_text_md5", address)
    return marked.join(leaks.select("_text_md5").distinct(), "_text_md5", "left_anti").drop("_text_md5")
