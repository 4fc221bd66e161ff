"""Pack tokenised documents into sequences without crossing document borders.

A document of n tokens is cut into as many full-width pieces as fit, and the
rest into pieces whose lengths are the powers of two in n's binary form.
Every piece is a sequence of its own, so no sequence needs padding and none
mixes documents.  Pieces of one length share a bucket, and each bucket is
stacked into batches of ``width`` tokens, ready to be read as a matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textblocks import Powers, blocks, once_a_process, words_of

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, batch_id long"
)

#: Texts with a special token's name, or with a control character that the look-up of words uses, are tokenised whole.
_WHOLE = "<\\||[\\x1c-\\x1f]"
_BORDER = "\x1f"


class WordIds:
    """Token ids of texts, with the ids of each distinct word looked up once in the life of a Python process.

    Holds for tokenizers that drop white space, never join two words and ignore case.  Words are told by their
    hashes over a block of texts, so that each is looked up once a block however often it stands there.  New
    words go to the tokenizer together, with a control character between them whose own id shows where each word's ids end.
    Once the words met lately take half of ``limit`` bytes, those that were not met since the last time are
    forgotten; words of over ``longest`` bytes are never kept.
    """

    def __init__(self, path: str, limit: int = 96 << 20, longest: int = 64):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.bare = Tokenizer.from_file(path)  # for words of a-z, which need no normalising or further splitting
        self.bare.normalizer = normalizers.Sequence([])
        self.bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.limit, self.longest = limit, longest
        self.powers = Powers()
        self.known: dict[int, bytes] = {}
        self.earlier: dict[int, bytes] = {}
        self.size = 0
        self.tails = {c: self.ids(c).tobytes() for c in ".,"}

    def ids(self, text: str, tokenizer=None) -> np.ndarray:
        encoded = (tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)
        return np.asarray(encoded[0].ids, dtype="<u4")

    def look_up(self, words: list[str], border: str, tokenizer) -> dict[str, bytes]:
        ids = self.ids(f" {border} ".join([*words, ""]), tokenizer)
        ends = np.flatnonzero(ids == self.ids(border)[0])
        data = ids.tobytes()
        return {word: data[4 * start : 4 * end] for word, start, end in zip(words, [0, *(ends[:-1] + 1).tolist()], ends.tolist())}

    def learn(self, words: list[str]) -> list[bytes]:
        """Token ids of each word; what differs only in ASCII case or a last full stop or comma is tokenised once."""
        plain = []
        for word in words:
            core, tail = word.lower() if word.isascii() else word, b""
            if core[-1] in self.tails and core[-2:-1].isalpha():
                core, tail = core[:-1], self.tails[core[-1]]
            plain.append((core, tail))
        new = {core for core, _ in plain}
        bare = [w for w in new if w.isascii() and w.isalpha()]
        found = self.look_up(bare, ".", self.bare)
        found |= self.look_up(list(new.difference(bare)), _BORDER, self.tokenizer)
        return [found[core] + tail for core, tail in plain]

    def keep(self, key: int, ids: bytes) -> None:
        self.known[key] = ids
        self.size += len(ids) + 160  # with what the dictionary itself takes

    def of(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit values; a null is an empty text."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _WHOLE)
        block = words_of(pc.if_else(whole, "", texts), self.powers)
        hashes, first, place = np.unique(block.hashes, return_index=True, return_inverse=True)
        if 2 * self.size > self.limit:
            self.known, self.earlier, self.size = {}, self.known, 0
        keys = hashes.tolist()
        ids = list(map(self.known.get, keys))
        new = []
        for i in [i for i, x in enumerate(ids) if x is None]:
            ids[i] = self.earlier.get(keys[i])
            if ids[i] is None:
                new.append(i)
            else:
                self.keep(keys[i], ids[i])
        if new:
            starts, ends = (x[first[new]].tolist() for x in (block.starts, block.ends))
            data = block.data.tobytes()
            learned = self.learn([data[a:b].decode(errors="replace") for a, b in zip(starts, ends)])
            for i, a, b, found in zip(new, starts, ends, learned):
                ids[i] = found
                if b - a <= self.longest:
                    self.keep(keys[i], found)
        flat = np.frombuffer(b"".join(ids), dtype="<u4")
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins = np.cumsum(lengths) - lengths
        counts = lengths[place]
        done = np.concatenate([[0], np.cumsum(counts)])
        out = flat[np.repeat(begins[place] - done[:-1], counts) + np.arange(done[-1])].tobytes()
        borders = (4 * done[block.first]).tolist()
        found = [out[a:b] for a, b in zip(borders[:-1], borders[1:])]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            found[i] = self.ids(texts[i].as_py()).tobytes()
        return found


def piece_lengths(n: int, width: int) -> list[int]:
    """``width`` as often as it fits into n, then the powers of two of the rest, largest first."""
    rest = n % width
    return [width] * (n // width) + [1 << b for b in range(width.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    width: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    known_bytes: int = 96 << 20,
) -> DataFrame:
    """One row per piece, with its token ids as little-endian unsigned 32-bit values.

    ``tokenizer_path`` must be readable on every executor and name a word-level
    tokenizer that drops white space; ``width`` must be a power of two.  A null
    text is an empty one: its only token is ``end_id``.  Repeated rows and rows
    with a null id are packed like any other, each on its own.  An empty table
    gives no rows, and other columns of ``docs`` are ignored.  Sequence and batch
    numbers are unique but not dense: they start anew in a range of their own for
    each partition, so a task that runs again numbers its pieces the same way.
    Each Python worker keeps up to ``known_bytes`` of words it has met; fewer cost time, not results.
    """
    if width & (width - 1):
        raise ValueError("width must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = once_a_process(("word ids", tokenizer_path, known_bytes), lambda: WordIds(tokenizer_path, known_bytes))
        end = np.asarray([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        batch = sequence
        open_batches: dict[int, tuple[int, int]] = {}  # length: (batch, tokens still free in it)
        for part in blocks(batches, 1, 4 << 20):
            columns: list[list] = [[] for _ in range(8)]
            for doc, ids in zip(part.column(0).to_pylist(), words.of(part.column(1))):
                ids += end
                total, start = len(ids) // 4, 0
                for length in piece_lengths(total, width):
                    number, free = open_batches.get(length, (0, 0))
                    if not free:
                        number, free, batch = batch, width, batch + 1
                    open_batches[length] = (number, free - length)
                    row = (doc, start, length, ids[4 * start : 4 * (start + length)], total, sequence, 0, number)
                    for column, value in zip(columns, row):
                        column.append(value)
                    start += length
                    sequence += 1
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4
            names = [f.split()[0] for f in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(pack, PIECES)
