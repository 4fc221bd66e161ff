"""Variants that may explain a patient's disease: rare, harmful and hardly seen in the healthy cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..functions.encoding import is_disease

# What makes two calls the same variant.
VARIANT = ["chr", "pos", "reference", "alternative"]


def candidate_variants(calls: DataFrame, gene_lists: DataFrame, min_cadd: float = 17.0, max_healthy_share: float = 0.01) -> DataFrame:
    """One row per disease patient, variant and gene, with the curated lists that name the gene and a priority by CADD score.

    ``calls`` holds one current version per call.  ``healthy_share`` is the share of all healthy patients with a passing
    call of the variant.  Priorities are ranks with gaps; they come from counts per distinct score, so that a
    patient with very many candidates does not fill one task.
    """
    healthy = ~is_disease("patient")
    passing = calls.where(P.passing())
    n_healthy = calls.where(healthy).agg(F.count_distinct("patient")).scalar()
    seen = passing.where(healthy).select("patient", *VARIANT).distinct().groupBy(*VARIANT).agg(F.count(F.lit(1)).alias("n_seen"))
    suspects = (
        passing.where(is_disease("patient") & P.rare_scored() & F.col("gene_symbol").isNotNull() & (F.col("cadd_phred") > min_cadd))
        .groupBy("patient", *VARIANT, "gene_symbol").agg(F.max("cadd_phred").alias("cadd_phred"))
    )
    share = F.coalesce(F.try_divide(F.col("n_seen").cast("double"), n_healthy.cast("double")), F.lit(0.0))
    found = suspects.join(seen, VARIANT, "left").withColumn("healthy_share", share).where(F.col("healthy_share") < max_healthy_share)

    higher = Window.partitionBy("patient").orderBy(F.desc("cadd_phred")).rowsBetween(Window.unboundedPreceding, -1)
    scores = found.groupBy("patient", "cadd_phred").agg(F.count(F.lit(1)).alias("n"))
    priority = scores.select("patient", "cadd_phred", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("priority"))
    lists = gene_lists.groupBy("gene_symbol").agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    return found.join(priority, ["patient", "cadd_phred"]).join(lists, "gene_symbol", "left").select(
        "patient", *VARIANT, "gene_symbol", "cadd_phred", "healthy_share",
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), "priority",
    )
