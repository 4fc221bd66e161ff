"""Genes hit by rare variants: who carries them, in which cohort more often, and with which phenotype terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..functions.encoding import is_disease
from ..session import cut_lineage


def gene_carriers(calls: DataFrame, extra: Column | None = None) -> DataFrame:
    """(patient, gene_symbol), each once: a quality call of the patient in that gene is rare and scored, and meets ``extra``."""
    kept = P.quality_any_chromosome() & P.rare_scored()
    return calls.where(kept if extra is None else kept & extra).select("patient", "gene_symbol").distinct()


def gene_burden(carriers: DataFrame, patients: DataFrame) -> DataFrame:
    """Carriers of every gene in the disease and the healthy cohort, as counts, percentages and an odds ratio.

    ``patients`` lists the members of both cohorts, carriers or not, each once.  A percentage is null for a cohort without
    patients, the odds ratio where a division by zero would be needed.
    """
    disease = is_disease("patient")
    sizes = patients.agg(F.struct(F.count_if(disease).alias("disease"), F.count_if(~disease).alias("healthy"))).scalar()
    counts = carriers.groupBy("gene_symbol").agg(
        F.count_if(disease).alias("disease_carriers"), F.count_if(~disease).alias("healthy_carriers"), F.first(sizes).alias("sizes")
    )

    def percent(cohort: str) -> Column:
        return F.try_divide(F.lit(100.0) * F.col(f"{cohort}_carriers"), F.col(f"sizes.{cohort}").cast("double"))

    def odds(cohort: str) -> Column:
        carrying = F.col(f"{cohort}_carriers")
        return F.try_divide(carrying.cast("double"), (F.col(f"sizes.{cohort}") - carrying).cast("double"))

    return counts.select(
        "gene_symbol", "disease_carriers", "healthy_carriers",
        percent("disease").alias("disease_pct"), percent("healthy").alias("healthy_pct"),
        F.try_divide(odds("disease"), odds("healthy")).alias("odds_ratio"),
    )


def term_gene_links(carriers: DataFrame, patient_terms: DataFrame) -> DataFrame:
    """(term, gene_symbol, n_both, n_term, n_gene, lift) of every phenotype term and gene that a patient has together.

    Only patients with a gene and a term count.  ``lift`` is how many times more patients have both than if terms
    and genes were independent.
    """
    terms = patient_terms.where(F.size("terms") > 0).select("patient", "terms")
    both = cut_lineage(carriers.join(terms, "patient"))
    members = both.groupBy("patient").agg(F.first("terms").alias("terms"))
    n = members.agg(F.count(F.lit(1))).scalar()
    count = F.count(F.lit(1))
    by_term = members.select(F.explode("terms").alias("term")).groupBy("term").agg(count.alias("n_term"))
    by_gene = both.groupBy("gene_symbol").agg(count.alias("n_gene"))
    pairs = both.select("gene_symbol", F.explode("terms").alias("term")).groupBy("term", "gene_symbol").agg(count.alias("n_both"))
    lift = F.col("n_both") * n.cast("double") / (F.col("n_term") * F.col("n_gene"))
    return pairs.join(by_term, "term").join(by_gene, "gene_symbol").select("term", "gene_symbol", "n_both", "n_term", "n_gene", lift.alias("lift"))
