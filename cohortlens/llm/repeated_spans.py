"""Remove every byte of a corpus that lies in a string of ``size`` bytes which also starts elsewhere.

A suffix array would sort every position of the corpus.  Here only positions
that can matter are compared, and the result is the same:

1. Each string of ``size`` bytes is represented by the smallest hash among its
   substrings of ``PROBE`` bytes, its anchor.  Equal strings have equal anchors at
   equal places, and neighbouring strings mostly share one, so a text has about
   one anchor for every 75 bytes.
2. Anchors are brought together by their hash.  Where the whole stretch around
   an anchor occurs twice, all of it is repeated.  Where only the anchor does, a
   repeated passage may begin or end within the stretch.
3. Only for those, the suffixes that start in the stretch are sorted by their
   first ``size`` bytes.  Polynomial prefix hashes compare two suffixes at once,
   whatever their common length, and neighbours with equal hashes are verified
   byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cohortlens.llm.groups import by_part, whole_groups, with_parts
from cohortlens.llm.textblocks import blocks, mix, text_bytes
from cohortlens.session import cut_lineage

PROBE = 48
CHUNK = 1 << 22
_BASE = 0x9E3779B97F4A7C15


class Hashes:
    """Hashes of any stretch of a byte array, from running polynomial sums."""

    values = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE, dtype=np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * powers[:-1], out=self.sums[1:])
        powers = np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        powers[0] = 1
        self.down = np.multiply.accumulate(powers, out=powers)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of x[i : i + width] for every i where that fits."""
    n = len(x) - width + 1
    rows = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    rows[: len(x)] = x
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, borders: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(text, first, count, place, probe, stretch) of every anchor.

    ``count`` strings from ``first`` on, counted within the text, share the anchor,
    which lies ``place`` bytes after ``first``; ``probe`` and ``stretch`` are the
    hashes of the anchor and of all bytes of these strings.
    """
    n = len(data) - size + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    hashes = Hashes(data)
    at = np.arange(len(data) - PROBE + 1)
    probes = hashes.of(at, at + PROBE)
    # 40 bits of hash, then the position: of equal hashes the first one is the smallest.
    packed = _sliding_minimum(probes >> np.uint64(24) << np.uint64(24) | at.astype(np.uint64), size - PROBE + 1)
    anchor = (packed & np.uint64((1 << 24) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))[:n]
    inside = np.arange(n) + size <= borders[text + 1]
    change = np.ones(n, dtype=bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(change & inside)
    stops = np.flatnonzero(inside & np.append(change[1:] | ~inside[1:], True))
    stretch = mix(hashes.of(starts, stops + size) + (anchor[starts] - starts).astype(np.uint64))
    return text[starts], starts - borders[text[starts]], stops - starts + 1, anchor[starts] - starts, probes[anchor[starts]], stretch


def _anchor_rows(texts: DataFrame, size: int) -> DataFrame:
    """(probe, stretch, tid, at): anchors of (text, tid); ``at`` packs first, count and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are looked at once
        for part in blocks(batches, 0):
            tids = part.column(1).to_pylist()
            fresh = [i for i, t in enumerate(tids) if t not in seen and not seen.add(t)]
            data, borders = text_bytes(part.column(0).take(pa.array(fresh, pa.int64())))
            ids = np.array([tids[i] for i in fresh], dtype=np.int64)
            if len(seen) > 1_000_000:
                seen.clear()
            step = CHUNK - size + 1  # a very long text is read in chunks that share size - 1 bytes
            for lo in range(0, max(len(data), 1), step) if len(fresh) == 1 else (0,):
                own, cut = (data[lo : lo + CHUNK], np.array([0, len(data[lo : lo + CHUNK])])) if len(fresh) == 1 else (data, borders)
                text, first, count, place, probe, stretch = anchors(own, cut, size)
                at = (first + lo) << 16 | count << 8 | place
                columns = [probe.view(np.int64), stretch.view(np.int64), ids[text], at]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["probe", "stretch", "tid", "at"])

    return texts.select("text", "tid").mapInArrow(run, "probe long, stretch long, tid long, at long")


def _unpacked(at: str = "at"):
    first, count, place = F.shiftright(at, 16), F.shiftright(at, 8).bitwiseAND(255), F.col(at).bitwiseAND(255)
    return first.alias("first"), count.alias("count"), place.alias("place")


def _sorted_suffixes(data: np.ndarray, start: np.ndarray, group: np.ndarray, size: int) -> np.ndarray:
    """Whether each suffix agrees with another of its group in its first ``size`` bytes."""
    found = Hashes(data).of(start, start + size)
    order = np.lexsort((found, group))
    same = (found[order[1:]] == found[order[:-1]]) & (group[order[1:]] == group[order[:-1]])
    pairs = np.flatnonzero(same)
    views = np.lib.stride_tricks.sliding_window_view(data, size)
    for lo in range(0, len(pairs), 20_000):
        some = pairs[lo : lo + 20_000]
        same[some] = (views[start[order[some]]] == views[start[order[some + 1]]]).all(1)
    repeated = np.zeros(len(start), dtype=bool)
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    return repeated


def repeated_spans(texts: DataFrame, size: int = 200, block: int = 4096) -> DataFrame:
    """(tid, start, end): bytes of (text, tid) covered by strings that also start elsewhere; spans may overlap.

    Rows with one ``tid`` must have one text; their copies do not count as elsewhere.
    """
    if not PROBE < size <= PROBE + 208:
        raise ValueError(f"size must lie between {PROBE + 1} and {PROBE + 208}")
    rows = _anchor_rows(texts, size).repartition("probe")
    stretch, probe = Window.partitionBy("probe", "stretch"), Window.partitionBy("probe")
    whole = (F.min("tid").over(stretch) != F.max("tid").over(stretch)) | (F.min("at").over(stretch) != F.max("at").over(stretch))
    marked = rows.withColumn("whole", whole)
    marked = marked.withColumn(
        "open", (F.min("stretch").over(probe) != F.max("stretch").over(probe)) & ~F.min("whole").over(probe)
    )
    first = F.row_number().over(stretch.orderBy("tid", "at")) == 1  # one of equal stretches is enough to compare with
    marked = marked.withColumn("open", F.col("open") & first)
    marked = cut_lineage(marked.where("whole or open").select("probe", "tid", "at", "whole", "open"))
    at_first, count, place = _unpacked()
    complete = marked.where("whole").select("tid", at_first.alias("start"), (at_first + count + size - 1).alias("end"))

    dealt = with_parts(marked.where("open").select("probe", "tid", "at", "whole"), "probe", "at", block)
    wanted = dealt.groupBy("tid").agg(F.collect_list(F.struct("_part", "at", "whole")).alias("wanted"))
    sources = texts.select("tid", "text").dropDuplicates(["tid"]).join(wanted, "tid")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, 1):
            data, borders = text_bytes(part.column(1))
            lists = part.column(2)
            counts = np.diff(lists.offsets.to_numpy())
            part_, at_, whole_ = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
            owner = np.repeat(np.arange(part.num_rows), counts)
            lo = borders[owner] + (at_ >> 16)
            hi = lo + (at_ >> 8 & 255) + size - 1
            pieces = [data[a:b].tobytes() for a, b in zip(lo.tolist(), hi.tolist())]
            tid = part.column(0).to_numpy()[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part_, pa.int64()), pa.array(tid, pa.int64()), pa.array(at_, pa.int64()), pa.array(whole_, pa.bool_()), pa.array(pieces, pa.binary())],
                names=["_part", "tid", "at", "whole", "bytes"],
            )

    pieces = sources.select("tid", "text", "wanted").mapInArrow(cut, "_part long, tid long, at long, whole boolean, bytes binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_groups(batches):
            for lo, hi in _portions(borders, 20_000):
                part = table.slice(lo, hi - lo).combine_chunks()
                at = part.column("at").to_numpy()
                count, place = at >> 8 & 255, at & 255
                data = np.frombuffer(b"".join(part.column("bytes").to_pylist()), dtype=np.uint8)
                begin = np.concatenate([[0], np.cumsum(count + size - 1)])[:-1]
                owner = np.repeat(np.arange(len(at)), count)
                step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                group = np.searchsorted(borders, lo + np.arange(len(at)), side="right")[owner]
                group = group << 8 | (place[owner] - step + 256 & 255)
                hit = _sorted_suffixes(data, begin[owner] + step, group, size) & ~part.column("whole").to_numpy()[owner]
                hit = np.flatnonzero(hit)
                new = np.ones(len(hit), dtype=bool)
                new[1:] = (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])
                starts, stops = hit[new], hit[np.append(new[1:], True)] if len(hit) else hit
                first = at[owner[starts]] >> 16
                columns = [part.column("tid").to_numpy()[owner[starts]], first + step[starts], first + step[stops] + size]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["tid", "start", "end"])

    partial = by_part(pieces).mapInArrow(compare, "tid long, start long, end long")
    return complete.unionByName(partial)


def _portions(borders: np.ndarray, rows: int) -> Iterator[tuple[int, int]]:
    """Runs of whole groups with about ``rows`` rows."""
    at = 0
    while at < len(borders) - 1:
        upto = max(at + 1, int(np.searchsorted(borders, borders[at] + rows, side="right")) - 1)
        yield int(borders[at]), int(borders[upto])
        at = upto


def remove_repeats(docs: DataFrame, size: int = 200, text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (binary, the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Strings never cross documents and are judged on the input, so every copy of a
    repeated passage goes, the first included; a document that occurs twice loses
    all its bytes if it has ``size`` or more.  Null and empty texts keep their no
    bytes.  Equal texts are told by a 64-bit hash.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.drop("kept", "n_bytes", "n_removed", "n_spans").withColumns({"_text": text, "_tid": F.xxhash64(text)})
    texts = rows.select(F.col("_text").alias("text"), F.col("_tid").alias("tid"))
    copies = texts.where(F.octet_length("text") >= size).groupBy("tid").count().where("count > 1")
    copies = copies.select("tid", F.lit(0).cast("long").alias("start"), F.lit(1 << 60).alias("end"))
    spans = repeated_spans(texts, size).unionByName(copies)
    spans = spans.groupBy(F.col("tid").alias("_tid")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    names = [c for c in rows.columns if c not in ("_text", "_tid")]
    joined = rows.join(spans, "_tid", "left").select(*names, "_text", "_spans")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, len(names)):
            kept, totals, removed, n_spans = [], [], [], []
            for raw, spans_ in zip(part.column(len(names)).cast(pa.binary()).to_pylist(), part.column(len(names) + 1)):
                pieces, upto, runs = [], 0, 0
                if spans_.is_valid:
                    start = spans_.values.field(0).to_numpy()
                    end = np.maximum.accumulate(spans_.values.field(1).to_numpy())
                    new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                    for a, b in zip(start[new].tolist(), end[np.append(new[1:] - 1, len(end) - 1)].tolist()):
                        pieces.append(raw[upto:a])
                        upto, runs = min(b, len(raw)), runs + 1
                pieces.append(raw[upto:])
                kept.append(b"".join(pieces))
                totals.append(len(raw))
                removed.append(len(raw) - len(kept[-1]))
                n_spans.append(runs)
            columns = [part.column(i) for i in range(len(names))]
            numbers = [pa.array(x, pa.int64()) for x in (totals, removed, n_spans)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(kept, pa.binary()), *numbers], names=[*names, "kept", "n_bytes", "n_removed", "n_spans"]
            )

    fields = [joined.schema[c] for c in names]
    numbers = [StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    return joined.mapInArrow(strip, StructType([*fields, StructField("kept", BinaryType()), *numbers]))
