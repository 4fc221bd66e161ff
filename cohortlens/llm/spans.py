"""Find the positions of regular-expression matches with Spark's own string functions.

Spark returns the texts of matches but not where they stand.  Splitting a text
at the same expression gives what lies between them, and the running sum of
both lengths gives each match's start.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# What separates the words around a match; all of it counts as a space.
SEPARATORS = "\n(\"'=:"


def spaced(text: Column) -> Column:
    """``text`` with a space for every character that separates words."""
    return F.translate(text, SEPARATORS, " " * len(SEPARATORS))


def last_words(text: Column) -> Column:
    """The last two words of ``text`` whatever their length, with one space between them."""
    rest = F.rtrim(spaced(text))
    last = F.substring_index(rest, " ", -1)
    return F.ltrim(F.concat(F.substring_index(F.rtrim(F.left(rest, F.length(rest) - F.length(last))), " ", -1), F.lit(" "), last))


@dataclass(frozen=True)
class Pattern:
    """An expression, a cheap test that any text with a match passes, and the test a match must pass."""

    kind: str
    regex: str
    may_match: Callable[[Column], Column]
    accept: Callable[[Column], Column] = lambda match: F.lit(True)


def located(texts: DataFrame, key: str, patterns: list[Pattern], only: Column | None = None) -> DataFrame:
    """(key, kind, start, end, match, before): leftmost non-overlapping matches that are accepted.

    ``texts`` has one row per ``key`` and the column ``text``.  Positions count
    code points, ``end`` is exclusive, ``before`` holds the last two words
    between a match and the one before it.  ``only``, an array of kinds, restricts
    what is looked for in a row.  A match that fails ``accept`` is dropped and its
    characters are not searched again.
    """
    looked_for = []
    for p in patterns:
        wanted = p.may_match(F.col("text"))
        if only is not None:
            wanted = F.array_contains(only, p.kind) & wanted
        found = F.struct(
            F.lit(p.kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(p.regex), F.lit(0)).alias("matches"),
            F.split("text", p.regex, -1).alias("gaps"),
        )
        looked_for.append(F.when(wanted, found))
    by_kind = texts.select(key, F.explode(F.array(*looked_for)).alias("f")).where("size(f.matches) > 0")
    rows = by_kind.select(key, "f.kind", F.posexplode(F.arrays_zip("f.matches", "f.gaps")).alias("i", "m"))
    rows = rows.where("m.matches is not null").select(
        key, "kind", "i", F.col("m.matches").alias("match"), F.length("m.gaps").alias("gap"), last_words(F.col("m.gaps")).alias("before")
    )
    before = Window.partitionBy(key, "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("match").cast("long")
    end = F.sum(length + F.col("gap")).over(before)
    accepted = F.lit(False)
    for p in patterns:
        accepted = accepted | ((F.col("kind") == p.kind) & p.accept(F.col("match")))
    start = (F.col("end") - length).alias("start")
    return rows.withColumn("end", end).select(key, "kind", start, "end", "match", "before").where(accepted)


def as_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined, in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
