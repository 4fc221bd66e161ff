"""Cohort selection: projections, predicates, semi and anti joins, top-n cohorts.

Membership lists (children, rejects, gene lists) are joined, never inlined as
literal IN-lists: the planner broadcasts them when their measured size is
small and falls back to a sort-merge join when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..sources.tables import CLUSTERING_COLUMNS

CALL_COLUMNS = ["call_id", "patient", "pos", "alternative"]


def scan_variants(calls: DataFrame, columns: Sequence[str] = CLUSTERING_COLUMNS) -> DataFrame:
    """Project the call table to the columns the clustering work uses."""
    return calls.select(*columns)


def filter_quality(calls: DataFrame, chromosome: str = "22") -> DataFrame:
    return calls.where(P.quality(chromosome)).select("patient", "pos", "alternative")


def filter_rare(calls: DataFrame) -> DataFrame:
    return calls.where(P.rare_scored()).select("patient", "cadd_phred", "snpeff_impact")


def filter_region(calls: DataFrame, chromosome: str = "1", start: int = 43830980, end: int = 50310485) -> DataFrame:
    return calls.where(P.in_region(chromosome, start, end)).select(*CALL_COLUMNS)


def family_children(pedigree: DataFrame) -> DataFrame:
    """(child, father, mother) of individuals whose father is known; exact repeats collapse."""
    return (
        pedigree.where(F.col("father_id") != F.lit("0"))
        .select(
            F.col("individual_id").alias("child"),
            F.col("father_id").alias("father"),
            F.col("mother_id").alias("mother"),
        )
        .distinct()
    )


def child_ids(pedigree: DataFrame) -> DataFrame:
    return pedigree.where(F.col("father_id") != F.lit("0")).select(F.col("individual_id").alias("child")).distinct()


def first_n(df: DataFrame, column: str, n: int) -> DataFrame:
    """The n smallest distinct values of a column (a top-n: the limit is the feature)."""
    return df.select(column).distinct().orderBy(column).limit(n)


def keep_patients(calls: DataFrame, ids: DataFrame, id_column: str = "patient") -> DataFrame:
    """Semi join: rows whose patient is in ``ids``; never multiplied by repeats in ``ids``."""
    return calls.join(ids.select(F.col(id_column).alias("patient")), on="patient", how="left_semi")


def drop_patients(calls: DataFrame, ids: DataFrame, id_column: str = "patient") -> DataFrame:
    """Anti join: rows whose patient is not in ``ids``."""
    return calls.join(ids.select(F.col(id_column).alias("patient")), on="patient", how="left_anti")


def semi_join_cohort(calls: DataFrame, pedigree: DataFrame) -> DataFrame:
    return keep_patients(calls, child_ids(pedigree), "child").select(*CALL_COLUMNS)


def anti_join_rejects(calls: DataFrame, rejects: DataFrame) -> DataFrame:
    return drop_patients(calls, rejects).select(*CALL_COLUMNS)


def gene_set(gene_lists: DataFrame) -> DataFrame:
    """Distinct symbols over all lists, compared exactly (no trimming or case folding)."""
    return gene_lists.select("gene_symbol").where(F.col("gene_symbol").isNotNull()).distinct()


def restrict_to_genes(calls: DataFrame, genes: DataFrame) -> DataFrame:
    """Semi join on the gene symbol; null never matches, overlapping lists never multiply."""
    return calls.join(genes.select("gene_symbol"), on="gene_symbol", how="left_semi")


def join_gene_list(calls: DataFrame, gene_lists: DataFrame) -> DataFrame:
    return restrict_to_genes(calls, gene_set(gene_lists)).select("call_id", "patient", "gene_symbol")


def filter_population(panel: DataFrame, populations: Sequence[str] = ("KAV", "LUM", "TOR")) -> DataFrame:
    return (
        panel.where(F.col("population").isin(list(populations)))
        .select("individual_id", "population")
        .distinct()
    )


def union_two_patients(calls: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Calls of two patients, the first then the second; default the smallest and largest id."""
    a = F.lit(first) if first is not None else calls.agg(F.min("patient")).scalar()
    b = F.lit(second) if second is not None else calls.agg(F.max("patient")).scalar()
    cols = ["patient", "chr", "pos", "alternative"]
    return calls.where(F.col("patient") == a).select(*cols).unionByName(
        calls.where(F.col("patient") == b).select(*cols)
    )


def gene_panel_variants(calls: DataFrame, gene_lists: DataFrame) -> DataFrame:
    """Distinct rare, scored, quality variants of every patient on curated genes (any chromosome)."""
    kept = calls.where(P.quality_any_chromosome() & P.rare_scored())
    return (
        restrict_to_genes(kept, gene_set(gene_lists))
        .select("patient", "chr", "pos", "alternative", "gene_symbol")
        .distinct()
    )
