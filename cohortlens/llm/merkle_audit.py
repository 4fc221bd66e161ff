"""Audit replicas of web archives with hash trees over ordered offset ranges.

Each record of an archive file is hashed, the hashes of an offset range are
hashed in order, and so are ranges of ranges up to one root per file.  Two
replicas whose roots agree are equal.  Where roots differ, only the branches
that differ are followed down to the records, so an audit of a sound archive
compares one row per file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

FAN_OUT = 16
LEAF_BYTES = 1 << 16


def warc_records(pages: DataFrame, per_file: int = 1000) -> DataFrame:
    """(file, offset, page_id, record): pages laid out as response records in files of ``per_file`` ids.

    A page without an id goes to one of the files below zero, by its content.
    Null addresses and bodies are empty.  Repeated pages are records of their own.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    address = F.coalesce(F.col("url").cast("string"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "),
        address,
        F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(head, body, F.lit("\r\n\r\n")).cast("binary")
    loose = -1 - F.pmod(F.xxhash64(address, body), F.lit(per_file))
    file = F.coalesce(F.floor(F.col("page_id") / per_file), loose)
    rows = pages.select(file.cast("long").alias("file"), F.col("page_id").cast("long").alias("page_id"), record.alias("record"))
    rows = rows.withColumn("digest", F.sha2("record", 256))
    before = Window.partitionBy("file").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0)).alias("offset")
    return rows.select("file", offset, "page_id", "record")


def _digest_of(parts: Column) -> Column:
    return F.sha2(F.array_join(F.transform(F.sort_array(parts), lambda p: F.concat_ws(":", p["at"], p["digest"])), ","), 256)


def hash_tree(records: DataFrame) -> DataFrame:
    """(file, level, at, digest): level 0 are records by offset, level 1 ranges of ``LEAF_BYTES``, then ``FAN_OUT`` each.

    A file's tree ends at the level where one range, number 0, holds all of it.
    """
    leaves = records.select("file", F.col("offset").alias("at"), F.sha2("record", 256).alias("digest"))
    leaves = cut_lineage(leaves)
    last = leaves.agg(F.max("at")).first()[0]
    levels = [leaves]
    width, top = LEAF_BYTES, (last or 0) // LEAF_BYTES
    while True:
        parts = levels[-1].groupBy("file", F.floor(F.col("at") / width).alias("at"))
        levels.append(parts.agg(_digest_of(F.collect_list(F.struct("at", "digest"))).alias("digest")))
        if top == 0:
            break
        width, top = FAN_OUT, top // FAN_OUT
    return reduce(DataFrame.unionByName, [x.withColumn("level", F.lit(i)) for i, x in enumerate(levels)])


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, status): records that are ``changed``, ``missing`` in the replica or ``extra`` there.

    Both sides have the columns file, offset and record.  Records that share an
    offset are compared together.  Equal or empty replicas give no rows.
    """
    trees = [cut_lineage(hash_tree(x)) for x in (primary, replica)]
    depth = max((x.agg(F.max("level")).first()[0] or 1) for x in trees)
    suspects = None
    for level in range(depth, -1, -1):
        sides = []
        for tree, name in zip(trees, ("one", "two")):
            nodes = tree.where(F.col("level") == level)
            if suspects is not None:
                width = LEAF_BYTES if level == 0 else FAN_OUT
                parent = [F.col("file") == F.col("f"), F.floor(F.col("at") / width) == F.col("p")]
                nodes = nodes.join(suspects.select(F.col("file").alias("f"), F.col("at").alias("p")), parent, "left_semi")
            sides.append(nodes.groupBy("file", "at").agg(F.sort_array(F.collect_list("digest")).alias(name)))
        both = sides[0].join(sides[1], ["file", "at"], "full")
        suspects = cut_lineage(both.where(~F.col("one").eqNullSafe(F.col("two"))))
    status = F.when(F.col("two").isNull(), "missing").when(F.col("one").isNull(), "extra").otherwise("changed")
    return suspects.select("file", F.col("at").alias("offset"), status.alias("status"))
