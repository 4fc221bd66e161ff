"""Filter documents by rules that vote, weighted by how often each rule is right.

Each rule votes good, bad or abstains.  No labels are needed: expectation
maximisation finds the rules' accuracies and the share of good documents that
explain the observed votes best, and a document is kept when its posterior
probability of being good reaches a threshold.  Fitting needs only the number
of documents for each combination of votes, of which there are at most
3 ** rules, whatever the size of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

WORD_BREAK = "[ \\t-\\r]+"


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures that the rules vote on; a null text has no words.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in three-word windows found at least twice), n_unique, n_marked
    (words with a symbol or a double exclamation mark), n_upper (upper-case
    letters), n_stops (sentence ends).
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_BREAK))
    base = docs.withColumns({"_text": text, "_words": words})
    n = F.size("_words")
    hashes = F.transform("_words", lambda w: F.xxhash64(w))
    base = base.withColumn("_hashes", hashes)
    windows = F.when(
        n >= 3,
        F.transform(
            F.slice("_hashes", 1, n - 2),
            lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    base = base.withColumn("_windows", windows)
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    base = base.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    lines = F.filter(F.split("_text", "\n", -1), lambda x: x.rlike("[^ \\t-\\r]"))
    base = base.withColumn("_lines", lines)
    return base.withColumns(
        {
            "n_words": n.cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(_covered(F.col("_placed")), F.lit(0)).cast("long"),
            "n_unique": F.size(F.array_distinct("_hashes")).cast("long"),
            "n_marked": F.regexp_count("_text", F.lit("[#*$%&|<>]{2,}|!!")).cast("long"),
            "n_upper": F.regexp_count("_text", F.lit("[A-Z]{2,}")).cast("long"),
            "n_stops": F.regexp_count("_text", F.lit("[.?!](?=[ \\n]|$)")).cast("long"),
        }
    ).drop("_text", "_words", "_hashes", "_windows", "_placed", "_lines")


def _covered(placed: Column) -> Column:
    """Words under windows that occur more than once; sorting has put equal windows side by side."""

    def same(x: Column, other: Column) -> Column:
        return F.coalesce(F.get(placed, other)["h"] == x["h"], F.lit(False))

    repeated = F.filter(placed, lambda x, k: same(x, k + 1) | ((k > 0) & same(x, k - 1)))
    return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))


def _share(measure: str, of: str = "n_words") -> Column:
    return F.col(measure) / F.greatest(F.col(of), F.lit(1))


def _never() -> Column:
    return F.lit(False)


#: Rule name: (votes bad where, votes good where); it abstains elsewhere.  Most rules know
#: one fault only, so a text without it is no evidence of quality.
RULES = {
    "symbols": (lambda: _share("n_symbols") > 0.2, _never),
    "marked": (lambda: _share("n_marked") > 0.2, _never),
    "shouting": (lambda: _share("n_upper") > 0.3, _never),
    "repeats": (lambda: _share("n_repeat_words") > 0.2, _never),
    "lines": (lambda: F.col("n_dup_lines") > 2, _never),
    "variety": (lambda: F.col("n_unique") * F.sqrt("n_words") < 3 * F.col("n_words"), _never),
    "word_size": (lambda: ~_share("word_chars").between(2.5, 12), _never),
    "prose": (
        lambda: _share("n_words", "n_stops") > 100,
        lambda: _share("n_words", "n_stops").between(3, 40) & (_share("n_symbols") < 0.02),
    ),
}


def votes() -> dict[str, Column]:
    """1 good, -1 bad, 0 abstains, per rule, over the measures of ``measured``."""
    return {name: F.when(bad(), -1).when(good(), 1).otherwise(0) for name, (bad, good) in RULES.items()}


def fit_accuracies(counts: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Expectation maximisation over (votes, number of documents).

    Returns the log odds of a good document before any vote, and for each rule
    what each of its votes adds to them.  The start doubts every document with a
    vote for bad, which also fixes which of the two groups is the good one.
    Without any document the odds are even and votes add nothing.
    """
    size = len(counts[0][0]) if counts else 0
    belief = [0.1 if min(v) < 0 else 0.9 for v, _ in counts]
    prior, weights = 0.0, [{-1: 0.0, 0: 0.0, 1: 0.0} for _ in range(size)]
    for _ in range(rounds):
        good = sum(n * b for (_, n), b in zip(counts, belief)) + 1
        bad = sum(n * (1 - b) for (_, n), b in zip(counts, belief)) + 1
        prior = math.log(good / bad)
        for rule in range(size):
            for vote in (-1, 0, 1):
                g = sum(n * b for (v, n), b in zip(counts, belief) if v[rule] == vote) + 1
                w = sum(n * (1 - b) for (v, n), b in zip(counts, belief) if v[rule] == vote) + 1
                weights[rule][vote] = math.log(g / (good + 2)) - math.log(w / (bad + 2))
        last, belief = belief, [1 / (1 + math.exp(-_bounded(prior + sum(w[x] for w, x in zip(weights, v))))) for v, _ in counts]
        if max((abs(a - b) for a, b in zip(last, belief)), default=0) < 1e-6:
            break
    return prior, weights


def _bounded(x: float) -> float:
    return max(-500.0, min(500.0, x))


def judge_quality(docs: DataFrame, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs``, less its text, with the measures, ``posterior`` and ``kept``.

    Null and empty texts have no words: their rules vote on zeros like any
    other's.  Repeated rows are judged each on its own, to the same result, and
    an empty table gives no rows.  Measures are checkpointed once, so texts are
    read once.
    """
    names = ["posterior", "kept", *RULES]
    rows = measured(docs.drop(*names), text_col).drop(text_col)
    rows = cut_lineage(rows.withColumns({f"_{k}": v for k, v in votes().items()}))
    ballots = [f"_{k}" for k in RULES]
    counts = [(tuple(r[:-1]), r[-1]) for r in rows.groupBy(*ballots).count().collect()]  # at most 3 ** rules rows
    prior, weights = fit_accuracies(counts)
    odds = F.lit(prior)
    for ballot, weight in zip(ballots, weights):
        odds = odds + F.when(F.col(ballot) == 1, weight[1]).when(F.col(ballot) == -1, weight[-1]).otherwise(weight[0])
    rows = rows.withColumn("posterior", 1 / (1 + F.exp(-odds)))
    return rows.withColumn("kept", F.col("posterior") >= threshold).drop(*ballots)
