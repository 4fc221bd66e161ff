"""Judge documents by their passages, with attention learned from document labels.

A document is a bag of passages.  Each passage is encoded from its characters
and words, a gated attention layer weighs the passages, and the weighted sum is
classified (multiple-instance learning).  Labels exist for documents only; the
attention learns which passages decide.  The model is small: it is fitted on a
bounded sample of labelled documents and sent to every task, which scores whole
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textblocks import Block, Powers, blocks, words_of

#: Character classes: each of these signs alone, then digits, A-Z, a-z, beyond ASCII, line ends, other.
SIGNS = b".,!?#*$%&|<>\"'-:"
N_CLASSES = len(SIGNS) + 6
N_BUCKETS = 64
N_FEATURES = N_CLASSES + N_BUCKETS + 3


def _classes() -> np.ndarray:
    table = np.full(256, N_CLASSES - 1, dtype=np.int64)
    for i, ranges in enumerate((range(48, 58), range(65, 91), range(97, 123), range(128, 256), (10, 13))):
        table[list(ranges)] = len(SIGNS) + i
    table[list(SIGNS)] = np.arange(len(SIGNS))
    return table


def encode(block: Block, passage: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of ``passage`` words, and the number of passages before each text.

    Shares of character classes, hashed words, mean word length, share of
    distinct words and fullness.  A text without words is one passage of zeros.
    """
    counts = np.maximum(-(-block.counts // passage), 1)
    before = np.concatenate([[0], np.cumsum(counts)])
    n = int(before[-1])
    text = np.repeat(np.arange(len(counts)), block.counts)
    own = before[text] + (np.arange(len(text)) - block.first[text]) // passage
    out = np.zeros((n, N_FEATURES), dtype=np.float32)
    if len(own) == 0:
        return out, before
    words = np.bincount(own, minlength=n)
    full = np.maximum(words, 1)[:, None]
    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    # Characters from a passage's first word up to the next passage's belong to it.
    spans = np.diff(np.concatenate([block.starts[first], [len(block.data)]]))
    of_byte = np.repeat(own[first], spans)
    signs = np.bincount(of_byte * N_CLASSES + _classes()[block.data[block.starts[0] :]], minlength=n * N_CLASSES)
    signs = signs.reshape(n, N_CLASSES)
    out[:, :N_CLASSES] = signs / np.maximum(signs.sum(1, keepdims=True), 1)
    bucket = (block.hashes >> np.uint64(40)).astype(np.int64) % N_BUCKETS
    out[:, N_CLASSES:-3] = np.bincount(own * N_BUCKETS + bucket, minlength=n * N_BUCKETS).reshape(n, N_BUCKETS) / full
    out[:, -3] = np.bincount(own, weights=block.ends - block.starts, minlength=n) / full[:, 0] / 10
    order = np.lexsort((block.hashes, own))
    h, o = block.hashes[order], own[order]
    fresh = np.concatenate([[True], (h[1:] != h[:-1]) | (o[1:] != o[:-1])])
    out[:, -2] = np.bincount(o[fresh], minlength=n) / full[:, 0]
    out[:, -1] = words / passage
    return out, before


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Encoder W, gated attention (V, U, w) and classifier (c, b) over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def standardised(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8).astype(np.float32)

    def forward(self, x: np.ndarray, before: np.ndarray) -> dict[str, np.ndarray]:
        p, first = self.weights, before[:-1]
        h = np.tanh(x @ p["W"].astype(np.float32) + p["e"])
        t, g = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        s = (t * g) @ p["w"]
        bag = np.repeat(np.arange(len(first)), np.diff(before))
        a = np.exp(s - np.maximum.reduceat(s, first)[bag])
        a = a / np.add.reduceat(a, first)[bag]
        z = np.add.reduceat(a[:, None] * h, first)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "bag": bag, "score": _sigmoid(z @ p["c"] + p["b"])}

    def score(self, x: np.ndarray, before: np.ndarray) -> np.ndarray:
        return self.forward(self.standardised(x), before)["score"]


@dataclass
class Constant:
    """The same score for every text, where there is nothing to learn from."""

    value: float

    def score(self, x: np.ndarray, before: np.ndarray) -> np.ndarray:
        return np.full(len(before) - 1, self.value)


def fit(
    x: np.ndarray, before: np.ndarray, label: np.ndarray, weight: np.ndarray, hidden: int = 24, steps: int = 300, rate: float = 0.02
) -> Model:
    """Minimise the weighted log loss with Adam over all bags at once."""
    rng = np.random.default_rng(5)
    shapes = {"W": (x.shape[1], hidden), "e": (hidden,), "V": (hidden, 12), "U": (hidden, 12), "w": (12,), "c": (hidden,), "b": (1,)}
    p = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) * (k not in ("e", "b")) for k, s in shapes.items()}
    model = Model(x.mean(0), x.std(0) + 0.01, p)
    m, v = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    weight = weight / weight.sum()
    x = model.standardised(x)
    for step in range(1, steps + 1):
        f = model.forward(x, before)
        d = (f["score"] - label) * weight
        dz = d[:, None] * p["c"]
        dh = f["a"][:, None] * dz[f["bag"]]
        gain = (f["h"] * dz[f["bag"]]).sum(1)
        ds = f["a"] * (gain - np.add.reduceat(f["a"] * gain, before[:-1])[f["bag"]])
        dt = ds[:, None] * p["w"] * f["g"] * (1 - f["t"] ** 2)
        dg = ds[:, None] * p["w"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (dh + dt @ p["V"].T + dg @ p["U"].T) * (1 - f["h"] ** 2)
        grad = {
            "W": x.T @ dh.astype(np.float32), "e": dh.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ dg,
            "w": (f["t"] * f["g"]).T @ ds, "c": f["z"].T @ d, "b": np.array([d.sum()]),
        }
        for k in p:
            grad[k] = grad[k] + 1e-4 * p[k]
            m[k] = 0.9 * m[k] + 0.1 * grad[k]
            v[k] = 0.999 * v[k] + 0.001 * grad[k] ** 2
            p[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return model


def learn_quality(labelled: DataFrame, docs: DataFrame, sample: int = 3000, id_col: str = "doc_id", text_col: str = "text") -> Model | Constant:
    """Fit on at most ``sample`` documents of each label, 0 and 1, weighted to the labels' true shares.

    ``labelled`` has the columns ``doc_id`` and ``label``.  Null labels and ids,
    and ids with both labels, teach nothing.  Where documents of either label are missing there is
    nothing to tell apart, and every text scores the share of label 1, or 1 without any label.
    """
    clean = labelled.where("doc_id is not null and label is not null").groupBy("doc_id")
    clean = clean.agg(F.min("label").alias("label"), F.max("label").alias("most")).where("label = most").drop("most")
    shares = {r["label"]: r["count"] for r in clean.groupBy("label").count().collect()}
    share = shares.get(1, 0) / sum(shares.values()) if shares else 1.0
    if set(shares) != {0, 1}:
        return Constant(share)
    chosen = [clean.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    bags = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * sample rows
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).join(bags, "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in blocks(batches, 0):
            x, before = encode(words_of(part.column(0), powers))
            bag = [x[a:b].tobytes() for a, b in zip(before[:-1], before[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(bag, pa.binary()), part.column(1).cast(pa.int32())], names=["x", "label"])

    got = rows.select("text", "label").mapInArrow(features, "x binary, label int").collect()
    x = [np.frombuffer(r["x"], dtype=np.float32).reshape(-1, N_FEATURES) for r in got]
    label = np.array([r["label"] for r in got])
    if len(set(label.tolist())) < 2:
        return Constant(share)
    weight = np.where(label == 1, shares[1] / max((label == 1).sum(), 1), shares[0] / max((label == 0).sum(), 1))
    before = np.concatenate([[0], np.cumsum([len(b) for b in x])])
    return fit(np.concatenate(x), before, label, weight)


def score_quality(docs: DataFrame, model: Model | Constant, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, from 0 to 1, over whole texts; a column of that name gives way.

    Null and empty texts get the score of a passage without words.  Other
    columns, null ids and repeated rows pass through; an empty table stays empty.
    """
    rows = docs.drop(score_col).withColumn("_text", F.col(text_col).cast("string"))
    names = [c for c in rows.columns if c != "_text"]
    rows = rows.select(*names, "_text")

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in blocks(batches, len(names)):
            found = model.score(*encode(words_of(part.column(len(names)), powers)))
            columns = [part.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.float64())], names=[*names, score_col])

    from pyspark.sql.types import DoubleType, StructField, StructType

    fields = [f for f in rows.schema.fields if f.name != "_text"]
    return rows.mapInArrow(scores, StructType([*fields, StructField(score_col, DoubleType())]))
