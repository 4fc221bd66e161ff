"""Named queries: each takes (spark, data_dir) and returns a lazy DataFrame.

``data_dir`` is a folder holding the cohort tables as ``<name>.parquet``.
The queries compose the operators; parameters that a user would change are
keyword arguments with the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..functions.encoding import SYMPTOMS, clean_terms, decision_label, is_disease, prefix_label, yes_no_flag
from ..functions.vectors import euclidean, manhattan, pearson_minus_one, weighted_manhattan
from ..operators import features as C
from ..operators import graph as G
from ..operators import kmeans as K
from ..operators import pairs as PR
from ..operators import pca as PCA
from ..operators import select as B
from ..operators.ids import dense_ids
from ..session import cut_lineage, write_and_read
from .inputs import cadd_points, clinical_rows, clinical_vectors, quality_calls, raw_cadd_points, table

# Weights of the clinical distance: temperature, then the five symptoms in order.
CLINICAL_WEIGHTS = [3.0, 1.0, 1.0, 1.0, 0.0, 0.0]


def _calls(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "variant_calls")


# ---------------------------------------------------------------------------
# Sources and selection


def scan_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.scan_variants(_calls(spark, data_dir))


def filter_quality(spark: SparkSession, data_dir: str, chromosome: str = "22") -> DataFrame:
    return B.filter_quality(_calls(spark, data_dir), chromosome)


def filter_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.filter_rare(_calls(spark, data_dir))


def filter_region(spark: SparkSession, data_dir: str, chromosome: str = "1", start: int = 43830980, end: int = 50310485) -> DataFrame:
    return B.filter_region(_calls(spark, data_dir), chromosome, start, end)


def semi_join_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.semi_join_cohort(_calls(spark, data_dir), table(spark, data_dir, "pedigree"))


def anti_join_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.anti_join_rejects(_calls(spark, data_dir), table(spark, data_dir, "sample_rejects"))


def join_gene_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.join_gene_list(_calls(spark, data_dir), table(spark, data_dir, "gene_lists"))


def filter_population(spark: SparkSession, data_dir: str, populations=("KAV", "LUM", "TOR")) -> DataFrame:
    return B.filter_population(table(spark, data_dir, "population_panel"), populations)


def union_two_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.union_two_patients(_calls(spark, data_dir))


def read_pedigree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct family records; sex and affected as integers (unreadable text gives null)."""
    p = table(spark, data_dir, "pedigree").distinct()
    return p.select(
        "family_id", "individual_id", "father_id", "mother_id",
        F.col("sex").try_cast("int").alias("sex"), F.col("affected").try_cast("int").alias("affected"),
    )


def parse_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    r = table(spark, data_dir, "phenotype_records")
    terms = clean_terms("hpo_terms")
    return r.select("record_id", "patient", terms.alias("terms")).withColumn(
        "n_terms", F.coalesce(F.size("terms"), F.lit(0)).cast("int")
    ).select("record_id", "patient", "terms", F.when(F.col("terms").isNull(), F.lit(0)).otherwise(F.col("n_terms")).cast("int").alias("n_terms"))


def read_clinical(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical_rows(spark, data_dir)


def encode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    v = table(spark, data_dir, "clinical_visits")
    return v.select("visit_id", *[yes_no_flag(s).alias(s) for s in SYMPTOMS])


def decision_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    v = table(spark, data_dir, "clinical_visits")
    return v.select("visit_id", decision_label("inflammation", "nephritis").alias("label"))


def gene_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.gene_set(table(spark, data_dir, "gene_lists"))


def cohort_patients(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return B.first_n(quality_calls(spark, data_dir), "patient", n)


def family_children(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.family_children(table(spark, data_dir, "pedigree"))


def children_topn(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    return B.first_n(B.child_ids(table(spark, data_dir, "pedigree")), "child", n)


def gene_panel_cohort_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.gene_panel_variants(_calls(spark, data_dir), table(spark, data_dir, "gene_lists"))


# ---------------------------------------------------------------------------
# Grouping and features


def variants_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.variants_by_patient(quality_calls(spark, data_dir))


def variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.variant_counts(quality_calls(spark, data_dir))


def position_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.position_universe(quality_calls(spark, data_dir))


def patient_position_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.patient_position_frame(quality_calls(spark, data_dir))


def onehot_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.onehot_alleles(quality_calls(spark, data_dir))


def first_allele(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.first_allele(quality_calls(spark, data_dir))


def cadd_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cadd_statistics(C.score_pairs(_calls(spark, data_dir)))


def impact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.impact_counts(C.score_pairs(_calls(spark, data_dir)))


def cadd_features_both(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cadd_features_both(_calls(spark, data_dir))


def patient_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense_ids(_calls(spark, data_dir), "patient", id_column="id", name_column="name")


def cohort_union(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return C.cohort_union(quality_calls(spark, data_dir), n)


def prefix_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calls(spark, data_dir).select("patient").distinct().select("patient", prefix_label("patient").alias("label"))


def superpopulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population to super-population and code 1..5; unmapped codes keep their own name and -1."""
    panel = table(spark, data_dir, "population_panel").select("individual_id", "population").distinct()
    groups = table(spark, data_dir, "population_groups").select("population", "super_population", "super_order")
    j = panel.join(groups, "population", "left")
    mapped = F.col("super_population").isNotNull()
    return j.select(
        "individual_id", "population",
        F.when(mapped, F.col("super_population")).otherwise(F.col("population")).alias("super_population"),
        F.when(mapped, F.col("super_order")).otherwise(F.lit(-1)).cast("int").alias("code"),
    )


def family_trios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children with both parents known, and which of the three have variant calls."""
    ped = table(spark, data_dir, "pedigree")
    trios = (
        ped.where((F.col("father_id") != F.lit("0")) & (F.col("mother_id") != F.lit("0")))
        .select(F.col("individual_id").alias("child"), F.col("father_id").alias("father"), F.col("mother_id").alias("mother"))
        .distinct()
    )
    called = _calls(spark, data_dir).select("patient").distinct()
    out = trios
    for role in ["child", "father", "mother"]:
        flag = called.select(F.col("patient").alias(role), F.lit(True).alias(f"{role}_called"))
        out = out.join(flag, role, "left")
    return out.select(
        "child", "father", "mother",
        *[F.coalesce(F.col(f"{r}_called"), F.lit(False)).alias(f"{r}_called") for r in ["child", "father", "mother"]],
    )


def approx_variant_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (chr, pos, alternative) per patient.

    One partial-aggregated pass over the whole call table; relative standard
    deviation ``rsd`` (1 % keeps 95 % of patients within 2 %).
    """
    calls = _calls(spark, data_dir)
    key = F.concat_ws("\u0001", F.col("chr"), F.col("pos").cast("string"), F.col("alternative"))
    return calls.groupBy("patient").agg(F.approx_count_distinct(key, rsd).alias("n_variants"))


def patient_variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct variants per patient overall, passing, rare scored and by impact."""
    calls = _calls(spark, data_dir)
    rows = calls.select(
        "patient", "chr", "pos", "alternative",
        (F.col("filters") == F.lit(P.PASS)).alias("is_pass"),
        F.coalesce(P.rare_scored(), F.lit(False)).alias("is_rare"),
        "snpeff_impact",
    )
    # One row per (patient, variant) with the flags it ever carried, then counts per patient.
    per_variant = rows.groupBy("patient", "chr", "pos", "alternative").agg(
        F.max(F.col("is_pass").cast("int")).alias("p"),
        F.max(F.col("is_rare").cast("int")).alias("r"),
        *[F.max((F.col("snpeff_impact") == F.lit(i)).cast("int")).alias(i.lower()) for i in ["HIGH", "MODERATE", "LOW", "MODIFIER"]],
    )
    return per_variant.groupBy("patient").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.count_if(F.col("p") == 1).alias("n_pass"),
        F.count_if(F.col("r") == 1).alias("n_rare"),
        *[F.count_if(F.col(i) == 1).alias(f"n_{i}") for i in ["high", "moderate", "low", "modifier"]],
    )


# ---------------------------------------------------------------------------
# Pairs


def all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = _calls(spark, data_dir).select("patient").where(is_disease("patient")).distinct()
    p = PR.all_pairs(ids, key="patient")
    return p.select(F.col("patient1").alias("id1"), F.col("patient2").alias("id2"))


def pair_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.pair_distances(raw_cadd_points(spark, data_dir), distance=euclidean)


def pair_manhattan(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.pair_distances(raw_cadd_points(spark, data_dir), distance=manhattan)


def _first_clinical(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """Unstandardised clinical vectors of the n smallest visit ids with a temperature."""
    v = clinical_vectors(spark, data_dir, standardise=False)
    return v.orderBy("visit_id").limit(n).select(F.col("visit_id").alias("id"), "features")


def pair_pearson(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    return PR.pair_distances(_first_clinical(spark, data_dir, n), distance=pearson_minus_one, value_name="value")


def pair_weighted(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    return PR.pair_distances(_first_clinical(spark, data_dir, n), distance=weighted_manhattan(CLINICAL_WEIGHTS))


def _alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.alleles_per_position(quality_calls(spark, data_dir))


def pair_variant_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.variant_mismatch_share(_alleles(spark, data_dir))


def pair_variant_euclid(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.variant_mismatch_euclid(_alleles(spark, data_dir))


def least_similar_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.least_similar_pair(PR.dense_variant_distance(_alleles(spark, data_dir)))


# ---------------------------------------------------------------------------
# Density clustering and graphs

EPS = 0.5
MIN_POINTS = 5


def shared_allele_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of patients linked by a shared quality (pos, alternative).

    Each variant contributes a star to its smallest carrier, never all pairs.
    """
    q = C.distinct_variants(quality_calls(spark, data_dir))
    edges = G.star_edges(q, ["pos", "alternative"], "patient")
    nodes = q.select(F.col("patient").alias("id")).distinct()
    return G.connected_components(nodes, edges, node="id")


# ---------------------------------------------------------------------------
# K-Means and PCA

K_DEFAULT = 5


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = K_DEFAULT, max_iter: int = 20, seed: int = 1) -> DataFrame:
    return K.fit_centres(cadd_points(spark, data_dir), k, max_iter, seed)


def kmeans_lloyd(spark: SparkSession, data_dir: str, k: int = K_DEFAULT, rounds: int = 3) -> DataFrame:
    pts = cadd_points(spark, data_dir)
    init = K.initial_centres_from_smallest(pts, k)
    assigned, _ = K.lloyd(pts, init, 3, rounds)
    return assigned.select("id", "cluster")


def kmeans_pruned(spark: SparkSession, data_dir: str, k: int = K_DEFAULT, limit: int = 1, max_iter: int = 20, seed: int = 1) -> DataFrame:
    assignment, _ = K.pruned(cadd_points(spark, data_dir), k, limit, max_iter, seed)
    return assignment


def kmeans_best_of(spark: SparkSession, data_dir: str, k: int = 4, runs: int = 5, max_iter: int = 20, seed: int = 1) -> DataFrame:
    v = clinical_vectors(spark, data_dir)
    return K.best_of(v, k, runs, max_iter, seed, key="visit_id")


def covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    return PCA.covariance(clinical_vectors(spark, data_dir), 6)


def pca_fit(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    model = PCA.fit(clinical_vectors(spark, data_dir), k, 6)
    return PCA.loadings(model, spark)


def pca_project(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    v = clinical_vectors(spark, data_dir)
    model = PCA.fit(v, k, 6)
    return PCA.project(model, v, ["visit_id", "label"])
