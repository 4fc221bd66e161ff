"""Queries over the text tables of a data folder, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    filter_audit,
    leak_search,
    license_align,
    multi_index,
    ngram_join,
    packing,
    pii_bootstrap,
    quality_mil,
    quality_votes,
    repeated_spans,
    secret_ledger,
    source_divergence,
)
from cohortlens.llm.spans import as_text, count_of
from cohortlens.session import cut_lineage


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-of-two pieces of every document, with a check sum of their token ids."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "batch_id"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, found once per distinct text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_ledger.findings_by_path(docs, secret_ledger.scan_unseen(docs))
    counts = [count_of(F.col("spans"), r.pattern.kind).alias(f"n_{r.pattern.kind}") for r in secret_ledger.RULES]
    spans = as_text(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: the rules' matches and what learned patterns add."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = pii_bootstrap.find_personal_data(docs)
    counts = [count_of(F.col("base"), p.kind).alias(f"n_{p.kind}") for p in pii_bootstrap.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(as_text(F.col("base")), 256).alias("base_sha256"),
        as_text(F.concat("base", "learned")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept; very short and very repetitive ones never are."""
    judged = quality_votes.judge_quality(read(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *columns, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "posterior")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score of every document; a quarter of the ids is held out from learning."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality_mil.learn_quality(labels, docs)
    scored = quality_mil.score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document holds, verbatim or reworded."""
    return leak_search.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), ["doc_id"])


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts in every document, with the share of the template that is there."""
    return license_align.find_licenses(read(spark, data_dir, "documents"), ["doc_id"])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents whose four-word shingles overlap by 85 percent."""
    return ngram_join.similar_groups(read(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without 200-byte strings that occur more than once."""
    kept = repeated_spans.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every one whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return multi_index.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabularies of a language's sources stand apart, and the terms that mark each source."""
    return source_divergence.source_divergences(read(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per source, in each of their 120 orders.

    A: under 50 words.  B: under 65 percent distinct words.  C: over 5 percent capitals.  D: a symbol.  E: the
    text of a smaller id.  The labels tell how many good and how many toxic documents each step loses.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id", F.col("source").alias("part"), filter_audit.text_failures(text).alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(
        *(F.coalesce(F.bool_or(F.col(c) == 1), F.lit(False)).alias(mark) for c, mark in (("quality", "good"), ("toxic", "toxic")))
    )
    marked = docs.join(labels, "doc_id", "left").na.fill(False, ["good", "toxic"])
    counted = filter_audit.repeats(cut_lineage(marked), "digest", "doc_id")
    failed = counted.withColumn("fails", F.col("fails") + F.when(F.col("again"), 16).otherwise(0))
    return filter_audit.audit_filters(failed, "ABCDE", "part", "fails", ["good", "toxic"], "n")
