"""Prepare a corpus for training: five stages, each over all that the one before it kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the
last return the columns of ``docs``; the last returns packed token sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import leak_search, ngram_join, packing, quality_mil, secret_ledger
from cohortlens.llm.queries import read, tokenizer_file
from cohortlens.session import cut_lineage, ensure_checkpoint_dir


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the folder's labels, scores 0.7 or more."""
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_mil.learn_quality(labels, docs)
    return quality_mil.score_quality(docs, model, score_col="_quality").where("_quality >= 0.7").drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group whose five-word shingles overlap by 80 percent or more."""
    return ngram_join.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any item of the folder's benchmark."""
    return leak_search.drop_leaks(docs, read(spark, data_dir, "benchmark")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    masked = secret_ledger.redact(docs, cut_lineage(secret_ledger.scan_unseen(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none of which crosses documents.

    Workers of the earlier stages still hold memory, so those that pack keep fewer known words than they would alone.
    """
    return packing.pack_documents(docs, tokenizer_file(), known_bytes=32 << 20)


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again by the next."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
