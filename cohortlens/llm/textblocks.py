"""Words of whole batches of texts as arrays of hashes, without a Python loop over words.

Words are what stands between ASCII white space, with A-Z in lower case.  A
word's hash is a polynomial over random byte values, taken from running sums
over the block; equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def once_a_process(key: object, make: Callable[[], object]) -> object:
    """What ``make`` returned when a task of this Python process first asked for ``key``.

    Functions are sent to the workers by value, so their modules' own variables last for one task only.
    """
    kept = sys.modules.setdefault("_text_workers", ModuleType("_text_workers")).__dict__.setdefault("kept", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Powers:
    """Powers of the hash base and of its inverse, kept for the largest block so far."""

    def __init__(self) -> None:
        self.size = 0

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.size:
            self.up, self.down, self.size = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n), n
        return self.up, self.down


@dataclass
class Block:
    """Texts as bytes, with the places and hashes of their words.

    ``first`` has the number of words before each text and, last, of all.
    """

    data: np.ndarray
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the borders between its texts; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    borders = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[borders[0] : borders[-1]], borders - borders[0]


def words_of(texts: pa.Array, powers: Powers) -> Block:
    data, borders = text_bytes(texts)
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Block(data, borders, none, none, none.astype(np.uint64), np.zeros(len(borders), dtype=np.int64))
    blank = np.zeros(256, dtype=bool)
    blank[[9, 10, 11, 12, 13, 32]] = True
    inside = ~blank[data]
    opens, closes = np.ones(n + 1, dtype=bool), np.ones(n + 1, dtype=bool)
    opens[1:n] = ~inside[:-1]
    opens[borders] = True
    closes[: n - 1] = ~inside[1:]
    closes[borders[1:] - 1] = True
    starts = np.flatnonzero(inside & opens[:n])
    ends = np.flatnonzero(inside & closes[:n]) + 1
    up, down = powers.upto(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Block(data, borders, starts, ends, hashes, np.searchsorted(starts, borders))


def blocks(batches: Iterator[pa.RecordBatch], text: int, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in order, in parts of about ``size`` bytes of text; a longer text is a part of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(total, done + size, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word n-grams, sorted per text, and the number before each text.

    A text with fewer than ``width`` words has one n-gram, the whole of it; one
    without words has none.
    """
    n, counts = len(block.hashes), block.counts
    found, owner = [], []
    texts = np.repeat(np.arange(len(counts)), counts)
    for size in range(1, width + 1):
        if size < width:
            own = np.flatnonzero(counts == size)
            at = block.first[own]
        else:
            at = np.arange(max(n - width + 1, 0))
            at = at[texts[at] == texts[at + width - 1]]
            own = texts[at]
        h = np.full(len(at), size, dtype=np.uint64)
        for i in range(size):
            h = mix(h * np.uint64(_BASE) + block.hashes[at + i])
        found.append(h)
        owner.append(own)
    h, own = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(own, kind="stable")
    h, own = h[order], own[order]
    before = np.searchsorted(own, np.arange(len(counts) + 1))
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        h[a:b].sort()
    fresh = np.ones(len(h), dtype=bool)
    fresh[1:] = (h[1:] != h[:-1]) | (own[1:] != own[:-1])
    return h[fresh], np.concatenate([[0], np.cumsum(fresh)])[before]
