"""Hand the groups of a large table to Python tasks without a task per group or a group beyond memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_parts(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """``rows`` with ``_part``: each pair of a group's members shares at least one part.

    A group of up to two blocks is one part.  A larger one is dealt into
    blocks by ``member``, and every pair of blocks is a part, so that no task
    holds much more than two blocks however large a group is.  Groups of one row
    are left out.
    """
    sizes = rows.groupBy(key).count().where("count > 1")
    blocks = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    dealt = rows.join(sizes, key).withColumn("_blocks", blocks).withColumn("_own", own)
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    dealt = dealt.where("if(_blocks <= 2, _other = 0, _own <> _other)")
    pair = F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    dealt = dealt.withColumn("_part", F.when(F.col("_blocks") <= 2, F.xxhash64(key)).otherwise(pair))
    return dealt.drop("count", "_blocks", "_own", "_other")


def by_part(rows: DataFrame) -> DataFrame:
    """``rows`` in the order that ``whole_groups`` reads: no part is spread over tasks."""
    return rows.repartition("_part").sortWithinPartitions("_part")


def in_block_pairs(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    return by_part(with_parts(rows, key, member, block))


def whole_groups(batches: Iterator[pa.RecordBatch], column: str = "_part") -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, and the borders between these, from batches sorted by ``column``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(column).to_numpy()
        if len(keys) == 0:
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if waiting and last == 0 and waiting[-1].column(column)[-1].as_py() == keys[0]:
            waiting.append(batch)
            continue
        if waiting or last:
            yield _bordered(pa.Table.from_batches([*waiting, batch.slice(0, last)]), column)
        waiting = [batch.slice(last)]
    if waiting:
        yield _bordered(pa.Table.from_batches(waiting), column)


def _bordered(table: pa.Table, column: str) -> tuple[pa.Table, np.ndarray]:
    keys = table.column(column).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
