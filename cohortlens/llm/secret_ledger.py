"""Scan a history of texts for secrets, each distinct content once per rule version.

A content is addressed by its SHA-256, so copies and unchanged versions under
other paths cost nothing.  The ledger remembers which rule versions have seen
which content; a later run scans only the pairs that are missing from it, and
findings are joined back to every path that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.spans import Pattern, located

_SPANS = "array<struct<start:long,rank:int,kind:string,end:long,version:int>>"
LEDGER = f"blob string, scanned array<string>, spans {_SPANS}"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; raise the version whenever the pattern changes."""

    pattern: Pattern
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.pattern.kind}@{self.version}"


_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    Rule(
        Pattern(
            "assign",
            _ASSIGN,
            lambda text: text.rlike("(?i:passw|secret|token|api_?key)"),
            lambda match: F.length(F.regexp_extract(match, _ASSIGN, 1)) >= 6,
        )
    ),
    Rule(Pattern("access", "AKIA[A-Z0-9]{16,}+", lambda text: F.instr(text, "AKIA") > 0)),
    Rule(Pattern("hex", "[0-9a-f]{24,}+", lambda text: text.rlike("[0-9a-f]{24}"))),
)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """New ledger rows: each content with the rule versions that had not seen it, and their findings.

    Append the result to the ledger.  Contents that all rules have seen give no
    row; contents without a finding give a row with no spans.  An empty table
    gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text).dropDuplicates(["blob"])
    todo = F.array(*[F.lit(r.name) for r in rules])
    if ledger is None:
        blobs = blobs.withColumn("todo", todo)
    else:
        seen = ledger.select("blob", F.explode("scanned").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "todo", F.array_except(todo, F.coalesce("seen", F.array().cast("array<string>")))
        )
        blobs = blobs.where(F.size("todo") > 0).drop("seen")
    kinds = F.transform("todo", lambda r: F.substring_index(r, "@", 1))
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.pattern.kind), F.lit(i))])
    version = F.create_map(*[x for r in rules for x in (F.lit(r.pattern.kind), F.lit(r.version))])
    found = (
        located(blobs, "blob", [r.pattern for r in rules], only=kinds)
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("start", rank[F.col("kind")].alias("rank"), "kind", "end", version[F.col("kind")].alias("version")))).alias("spans"))
    )
    none = F.from_json(F.lit("[]"), _SPANS)
    return blobs.select("blob", F.col("todo").alias("scanned")).join(found, "blob", "left").select(
        "blob", "scanned", F.coalesce("spans", none).alias("spans")
    )


def findings_by_path(docs: DataFrame, ledger: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Every row of ``docs`` with ``spans_col``: the findings (start, rank, kind, end) of its content, by start and then rule.

    Of each rule only the newest version that has seen a content counts there.  Rows stay as they are, repeated ones and ones
    with null ids included; only a column that is named like ``spans_col`` gives way.
    """
    known = ledger.groupBy("blob").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("_spans"), F.flatten(F.collect_list("scanned")).alias("_scanned")
    )

    def outdated(span):
        version = F.substring_index
        return F.exists("_scanned", lambda r: (version(r, "@", 1) == span["kind"]) & (version(r, "@", -1).cast("int") > span["version"]))

    current = F.filter("_spans", lambda s: ~outdated(s))
    found = F.transform(current, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "rank", "kind", "end"))))
    blob = F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)
    rows = docs.drop(spans_col).withColumn("_blob", blob)
    return rows.join(known.select(F.col("blob").alias("_blob"), found.alias(spans_col)), "_blob", "left").drop("_blob")


def redact(docs: DataFrame, ledger: DataFrame, mark: str = "[secret]", text_col: str = "text") -> DataFrame:
    """``docs`` with every finding in the text replaced by ``mark``; overlapping findings become one mark."""
    text = F.col(text_col)

    def step(done, span):
        piece = F.when(span["start"] < done["upto"], F.lit("")).otherwise(
            F.concat(F.substring(text, done["upto"].cast("int") + 1, (span["start"] - done["upto"]).cast("int")), F.lit(mark))
        )
        return F.struct(F.greatest(done["upto"], span["end"]).alias("upto"), F.concat(done["parts"], F.array(piece)).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("upto"), F.array().cast("array<string>").alias("parts"))

    def finish(done):
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["upto"].cast("int") + 1, 2_000_000_000))

    clean = F.when(F.size("_found") > 0, F.aggregate("_found", start, step, finish)).otherwise(text)
    rows = findings_by_path(docs, ledger, text_col, "_found")
    return rows.withColumn(text_col, clean).select(*docs.columns)
