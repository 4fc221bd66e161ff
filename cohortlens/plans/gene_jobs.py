"""Jobs that look for the cause of a disease: gene burden, candidate variants, matching patients, ancestry, odd samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..functions.encoding import is_disease
from ..operators import burden as U
from ..operators import select as B
from ..operators.ancestry import infer_groups
from ..operators.candidates import VARIANT
from ..operators.candidates import candidate_variants as find_candidates
from ..operators.matching import matching_patients as match_patients
from ..operators.outliers import sample_outliers as find_outliers
from ..operators.profile import latest_terms
from ..streaming.keyed_log import pick_per_key
from .inputs import table

# Chromosomes that both sexes carry in pairs; ancestry is read from these.
AUTOSOMES = [str(i) for i in range(1, 23)]


def _kept_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """All calls of patients that are not rejected."""
    return B.drop_patients(table(spark, data_dir, "variant_calls"), table(spark, data_dir, "sample_rejects"))


def _current_calls(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The latest version of every call, with ``columns``."""
    calls = table(spark, data_dir, "variant_calls").select("call_id", "loaded_at", *columns)
    return pick_per_key(calls, "call_id", ["loaded_at"], latest=True)


def gene_burden_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene, how many disease and healthy patients carry a rare scored variant in it."""
    calls = _kept_calls(spark, data_dir)
    return U.gene_burden(U.gene_carriers(calls), calls.select("patient").distinct())


def phenotype_gene_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which genes' rare scored variants occur together with which phenotype terms, and how much more than by chance."""
    return U.term_gene_links(U.gene_carriers(_kept_calls(spark, data_dir)), latest_terms(table(spark, data_dir, "phenotype_records")))


def candidate_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each disease patient's variants that may explain the disease, by the current versions of all calls."""
    columns = ["patient", *VARIANT, "gene_symbol", "filters", "allele_num", "consensus_maf", "cadd_phred"]
    calls = B.drop_patients(_current_calls(spark, data_dir, columns), table(spark, data_dir, "sample_rejects"))
    return find_candidates(calls, table(spark, data_dir, "gene_lists"))


def matching_patients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every disease patient, the most similar phenotypes among those with a gene damaged in both."""
    harmful = (F.col("cadd_phred") > 17.0) & F.col("snpeff_impact").isin("HIGH", "MODERATE") & is_disease("patient")
    terms = latest_terms(table(spark, data_dir, "phenotype_records")).where(is_disease("patient"))
    return match_patients(
        B.drop_patients(terms, table(spark, data_dir, "sample_rejects")), U.gene_carriers(table(spark, data_dir, "variant_calls"), harmful), k
    )


def disease_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each disease patient's most likely super-population by the allele frequencies of the reference panel."""
    carriers = _kept_calls(spark, data_dir).where(P.passing() & F.col("chr").isin(AUTOSOMES)).select("patient", *VARIANT).distinct()
    members = table(spark, data_dir, "population_panel").select(F.col("individual_id").alias("patient"), "population").distinct()
    groups = table(spark, data_dir, "population_groups").where(F.col("super_population").isNotNull())
    panel = members.join(groups, "population").groupBy("patient").agg(F.min("super_population").alias("super_population"))
    return infer_groups(carriers, panel, carriers.where(is_disease("patient")), VARIANT)


def sample_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose number, quality, depth or kind of calls is unlike their cohort's."""
    calls = _current_calls(spark, data_dir, ["patient", "filters", "read_depth", "reference", "alternative"])
    return find_outliers(calls, table(spark, data_dir, "sample_rejects"))
