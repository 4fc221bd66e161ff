"""Row predicates of cohort selection; literals are typed so Parquet pushdown applies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value of the filters column for a call that passed every quality filter.
PASS = "PASS"
# Upper bound of consensus_maf for a rare variant (strict).
RARE_MAF = 0.01


def passing(max_alleles: int = 2) -> Column:
    """PASS filter and at most ``max_alleles`` alleles, whatever the gene and chromosome."""
    return (F.col("filters") == F.lit(PASS)) & (F.col("allele_num") <= F.lit(max_alleles))


def quality(chromosome: str = "22", max_alleles: int = 2) -> Column:
    """PASS filter, at most ``max_alleles`` alleles, a gene, on one chromosome (text compare)."""
    return (
        (F.col("filters") == F.lit(PASS))
        & (F.col("allele_num") <= F.lit(max_alleles))
        & F.col("gene_symbol").isNotNull()
        & (F.col("chr") == F.lit(str(chromosome)))
    )


def quality_any_chromosome(max_alleles: int = 2) -> Column:
    return (
        (F.col("filters") == F.lit(PASS))
        & (F.col("allele_num") <= F.lit(max_alleles))
        & F.col("gene_symbol").isNotNull()
    )


def rare_scored(max_maf: float = RARE_MAF) -> Column:
    """Rare (consensus_maf below the bound, null excluded) and carrying a CADD score."""
    return (F.col("consensus_maf") < F.lit(max_maf)) & F.col("cadd_phred").isNotNull()


def in_region(chromosome: str, start: int, end: int) -> Column:
    """Open interval start < pos < end on one chromosome."""
    return (
        (F.col("chr") == F.lit(str(chromosome)))
        & (F.col("pos") > F.lit(int(start)))
        & (F.col("pos") < F.lit(int(end)))
    )
