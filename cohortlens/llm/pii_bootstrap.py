"""Find personal data by rules, then learn from the words around it where more stands.

The rules' matches are seeds.  The two words before a seed form a lexical
pattern, such as "reach me".  So does the last of them alone, such as "passport", if in most places of
the corpus a word with a digit or an @ follows it, so that common words teach nothing.  Patterns and what follows them, seeds and other
identifier-like words, make a bipartite graph, which is scored in rounds: a pattern is as
good as the mean of its instances, an instance as good as its best pattern, and
seeds stay certain.  Patterns that end above a threshold and were seen with
enough different seeds mark the unseen identifiers that follow them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.spans import Pattern, located, spaced
from cohortlens.session import cut_lineage


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check sum of payment-card numbers: from the right, every second digit counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(
        F.filter(values, lambda d: d.isNotNull()),
        lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(16, 19) & passes_luhn(digits)


def _address(match: Column) -> Column:
    """No part above 255, leading zeros aside."""
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))


# A match can only begin where a run of its first characters begins or where the
# last match ended, so long runs are read once; possessive quantifiers do not backtrack.
KINDS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: F.instr(text, "@") > 0,
    ),
    Pattern(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.rlike(r"[0-9]\.[0-9]"),
        _address,
    ),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", lambda text: text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), _card),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: F.instr(text, "+") > 0,
        lambda match: F.length(_digits(match)).between(8, 15),
    ),
)

#: An identifier-like word: letters at most at its front, then a digit and at least four more characters.
INSTANCE = Pattern(
    "instance",
    r"""(?<![^\x20\n("'=:])\p{L}*+[0-9][\p{L}0-9._:/+-]{4,}+""",
    lambda text: text.rlike("[0-9]"),
)


def find_personal_data(
    docs: DataFrame, min_score: float = 0.8, min_seeds: int = 5, rounds: int = 3, text_col: str = "text", min_share: float = 0.5
) -> DataFrame:
    """Every row of ``docs`` with ``base`` and ``learned``: arrays of (rank, start, end, kind).

    ``base`` holds the rules' matches by kind and start, ``learned`` what stands
    after patterns of at least ``min_score`` and ``min_seeds`` different seeds and
    overlaps no match of a rule.  A single word is a pattern if at least ``min_share`` of its places come before a digit or an @.  Both are empty where nothing is found, as for
    null and empty texts.  Repeated rows stay, equal texts are searched once, and
    an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    address = F.sha2(text, 256)
    digits = docs.where(F.col(text_col).rlike("[0-9@]"))  # no kind does without both
    blobs = digits.select(address.alias("blob"), text).dropDuplicates(["blob"])
    hits = cut_lineage(located(blobs, "blob", [*KINDS, INSTANCE]))
    base = hits.where("kind <> 'instance'")
    contexts = cut_lineage(_with_context(hits))
    words = _telling_words(docs.select(F.col(text_col).cast("string").alias("text")), contexts, min_seeds, min_share)
    single = contexts.withColumn("pattern", _last_word()).join(words, "pattern", "left_semi")
    candidates = cut_lineage(contexts.where("pattern LIKE '% %'").unionByName(single))
    known = candidates.groupBy("pattern", F.col("match").alias("instance")).agg(F.max("seed").alias("seed"))
    good = score_patterns(known, rounds).where((F.col("score") >= min_score) & (F.col("n_seeds") >= min_seeds))
    learned = candidates.where("not seed").join(good.select("pattern"), "pattern", "left_semi").select("blob", "start", "end").distinct()
    rank = F.create_map(*[x for i, p in enumerate(KINDS) for x in (F.lit(p.kind), F.lit(i))])
    spans = base.select("blob", rank[F.col("kind")].alias("rank"), "start", "end", "kind").unionByName(
        learned.select("blob", F.lit(len(KINDS)).alias("rank"), "start", "end", F.lit("learned").alias("kind"))
    )
    found = spans.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("rank", "start", "end", "kind"))).alias("_spans"))
    rows = docs.drop("base", "learned").withColumn("_blob", address).join(found.withColumnRenamed("blob", "_blob"), "_blob", "left")
    none = F.from_json(F.lit("[]"), "array<struct<rank:int,start:long,end:long,kind:string>>")
    rows = rows.withColumn("_spans", F.coalesce("_spans", none))
    return rows.withColumns(
        {
            "base": F.filter("_spans", lambda s: s["rank"] < len(KINDS)),
            "learned": F.filter("_spans", lambda s: s["rank"] == len(KINDS)),
        }
    ).drop("_spans", "_blob")


def _with_context(hits: DataFrame) -> DataFrame:
    """Rules' matches and identifier-like words with the two words before them.

    ``seed``: it is a rule's match, or a word that runs into one.  What begins within
    a match is a part of it and has no context of its own.
    """
    order = Window.partitionBy("blob").orderBy("start", "end", "kind")
    ruled = F.col("kind") != "instance"
    earlier = F.max(F.when(ruled, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(ruled, F.col("start"))).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    within = F.coalesce(earlier > F.col("start"), F.lit(False)) | (~ruled & F.coalesce(later == F.col("start"), F.lit(False)))
    seed = ruled | F.coalesce(later < F.col("end"), F.lit(False))
    rows = hits.withColumns({"within": within, "seed": seed, "pattern": F.lower("before")}).where("not within and pattern <> ''")
    return rows.select("blob", "pattern", "match", "start", "end", "seed")


def _last_word() -> Column:
    return F.substring_index("pattern", " ", -1)


def _telling_words(texts: DataFrame, contexts: DataFrame, min_seeds: int, min_share: float) -> DataFrame:
    """(pattern): words before at least ``min_seeds`` different seeds that mostly stand before a digit or an @, in all texts."""
    often = contexts.where("seed").groupBy(_last_word().alias("pattern")).agg(F.count_distinct("match").alias("n")).where(F.col("n") >= min_seeds)
    words = F.split(F.trim(spaced(F.lower("text"))), " +")
    places = texts.select(F.explode(F.arrays_zip(words.alias("pattern"), F.slice(words, 2, F.size(words)).alias("next"))).alias("w")).select("w.*")
    telling = F.avg(F.coalesce(F.col("next").rlike("[0-9@]"), F.lit(False)).cast("double"))
    shares = places.groupBy("pattern").agg(telling.alias("share"))  # before the join, so that words are counted where they are read
    return shares.where(F.col("share") >= min_share).join(often, "pattern", "left_semi").select("pattern")


def score_patterns(edges: DataFrame, rounds: int = 3) -> DataFrame:
    """(pattern, score, n_seeds) from (pattern, instance, seed) with one row per distinct pair.

    ``seed`` tells whether the rules know the instance.  Each round joins the
    graph with the last scores; only pairs are kept, never lists of them.
    """
    scored = edges.withColumn("value", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("value").alias("score"))
        best = scored.join(patterns, "pattern").groupBy("instance").agg(F.max("score").alias("best"))
        scored = scored.drop("value").join(best, "instance")
        scored = scored.withColumn("value", F.when(F.col("seed"), 1.0).otherwise(F.col("best"))).drop("best")
    return scored.groupBy("pattern").agg(F.avg("value").alias("score"), F.sum(F.col("seed").cast("long")).alias("n_seeds"))
