"""What each filter of a chain removes, in every order of the filters, and its fair share of all removals.

Documents are reduced to the set of filters that they fail, and counted once for each set of
filters (a coalition) that would remove them.  These few counts hold everything else: a filter removes, at any
step, what the coalition up to it removes less what the one before it did.

The fair shares are Shapley values.  They solve a least-squares problem over all coalitions: the sum of its members'
shares should meet a coalition's removals, weighted by the Shapley kernel, and all shares add up to all
removals.  Its normal equations are solved in rational numbers, once for each coalition's unit of removals, so that
any part's shares follow from its counts by whole-number sums.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _solve(matrix: list[list[Fraction]], sides: list[list[Fraction]]) -> list[list[Fraction]]:
    """x in ``matrix`` x = ``sides``, for several right-hand sides at once, by elimination."""
    rows = [a + b for a, b in zip(matrix, sides)]
    n = len(rows)
    for i in range(n):
        pivot = next(r for r in range(i, n) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n:] for row in rows]


def shapley_weights(n: int) -> list[list[int]]:
    """For each of n filters, what one removal of each coalition (bit i: filter i) adds to its share, times n!."""
    full = (1 << n) - 1
    kernel = [Fraction(0)] * (full + 1)
    for coalition in range(1, full):
        size = coalition.bit_count()
        kernel[coalition] = Fraction(n - 1, math.comb(n, size) * size * (n - size))
    inside = [[s >> i & 1 for s in range(full + 1)] for i in range(n)]
    normal = [[sum((w for w, a, b in zip(kernel, inside[i], inside[j]) if a and b), Fraction(0)) for j in range(n)] + [Fraction(1)] for i in range(n)]
    normal.append([Fraction(1)] * n + [Fraction(0)])
    sides = [[w * a for w, a in zip(kernel, inside[i])] for i in range(n)]
    sides.append([Fraction(int(s == full)) for s in range(full + 1)])
    return [[int(x * math.factorial(n)) for x in row] for row in _solve(normal, sides)[:n]]


def audit_filters(docs: DataFrame, filters: Sequence[str], part: str, fails: str, marks: Sequence[str] = (), count: str | None = None) -> DataFrame:
    """One row per part, order of the filters and step, with the documents that each step keeps and removes.

    ``fails`` is a number whose bit i is set where the document fails ``filters[i]``.  ``marks`` are columns of booleans:
    for each, the removed documents that bear it are counted as ``<mark>_lost``.  A row stands for ``count`` documents, or one.
    Returns part, filter_order, step, kept, removed, redundant (failed the filter, but removed earlier), unique_fails
    (failed this filter only), the lost marks and shapley (the filter's removals summed over all orders).  Null parts and
    marks are empty texts and false; rows without ``fails`` fail nothing.  An empty table gives no rows.
    """
    n = len(filters)
    full = (1 << n) - 1
    times = F.lit(1) if count is None else F.col(count)
    removed_by = [F.coalesce(F.col(fails), F.lit(0)).bitwiseAND(s) != 0 for s in range(full + 1)]

    def coalitions(of: Column, name: str) -> list[Column]:
        return [F.sum(F.when(of & hit, times).otherwise(0)).alias(f"{name}{s}") for s, hit in enumerate(removed_by)]

    measures = {"all": F.lit(True), **{m: F.coalesce(F.col(m), F.lit(False)) for m in marks}}
    by_part = F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")
    counted = docs.groupBy(by_part).agg(F.sum(times).alias("total"), *(c for i, m in enumerate(measures.values()) for c in coalitions(m, f"m{i}_")))
    shapley = [sum((F.lit(w) * F.col(f"m0_{s}") for s, w in enumerate(row) if w), F.lit(0)) for row in shapley_weights(n)]
    tables = counted.select(
        "part", "total", F.array(*shapley).alias("shapley"),
        *(F.array(*(F.col(f"m{i}_{s}") for s in range(full + 1))).alias(f"m{i}") for i in range(len(measures))),
    )
    steps = [
        ("".join(filters[i] for i in order), step + 1, order[step], sum(1 << i for i in order[:step]))
        for order in itertools.permutations(range(n))
        for step in range(n)
    ]
    # The plan of all orders and steps is four constant arrays, read by one running number.
    order, step, own, before = (F.lit(list(column)) for column in zip(*steps))
    at = tables.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1))))
    at = at.select("*", *(column[F.col("_i")].alias(name) for column, name in ((order, "filter_order"), (step, "step"), (own, "_own"), (before, "_before"))))
    bit = F.element_at(F.lit([1 << i for i in range(n)]), F.col("_own") + 1)
    after = F.col("_before") + bit

    def gained(table: str) -> Column:
        return F.col(table)[after] - F.col(table)[F.col("_before")]

    return at.select(
        "part", "filter_order", "step",
        (F.col("total") - F.col("m0")[after]).alias("kept"),
        gained("m0").alias("removed"),
        (F.col("m0")[bit] - gained("m0")).alias("redundant"),
        (F.col("m0")[full] - F.col("m0")[F.lit(full) - bit]).alias("unique_fails"),
        *(gained(f"m{i + 1}").alias(f"{m}_lost") for i, m in enumerate(marks)),
        F.col("shapley")[F.col("_own")].alias("shapley"),
    )


def text_failures(text: Column) -> Column:
    """Bits for four checks of a text; an empty one fails the first alone.

    1: under 50 words.  2: under 65 percent of the words are distinct.  4: over 5 percent of the characters are A to Z.
    8: it holds one of # $ % & * |.  Words are what stands between ASCII white space.
    """
    words = F.filter(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    failed = [n_words < 50, 100 * n_distinct < 65 * n_words, 100 * capitals > 5 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def repeats(rows: DataFrame, key: str, id_col: str) -> DataFrame:
    """Rows counted by all their columns but ``id_col`` and ``key``: (…, again, n).

    ``again`` holds where a row with the same ``key`` has a smaller id; rows that share the smallest one, and rows without an id, are
    no repeats.  Only counts are merged, so no task holds the copies of one text.
    """
    others = [c for c in rows.columns if c not in (key, id_col)]
    everything = rows.groupBy(*others).agg(F.count(F.lit(1)).alias("n"))
    with_id = rows.where(F.col(id_col).isNotNull()).groupBy(key, id_col, *others).agg(F.count(F.lit(1)).alias("n"))
    by_id = with_id.groupBy(key, id_col).agg(F.collect_list(F.struct(*others, "n")).alias("rows"))
    first = by_id.groupBy(key).agg(F.min_by("rows", id_col).alias("rows")).select(F.inline("rows"))
    kept = first.unionByName(rows.where(F.col(id_col).isNull()).groupBy(*others).agg(F.count(F.lit(1)).alias("n")))
    signed = everything.withColumn("again", F.lit(True)).unionByName(kept.withColumn("again", F.lit(False)))
    # A first row moves from the repeats to the others.
    signed = signed.unionByName(kept.withColumn("n", -F.col("n")).withColumn("again", F.lit(True)))
    return signed.groupBy(*others, "again").agg(F.sum("n").alias("n")).where("n > 0")
