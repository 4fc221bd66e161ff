"""Each query with reference SQL returns the same bag of rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cohortlens.plans import gene_jobs as H
from cohortlens.plans import jobs as J
from cohortlens.plans import queries as Q
from cohortlens.plans.oracles import reference_sql
from cohortlens.streaming import catalogue, curate, daily_load
from .conftest import duck

QUERIES = {
    "scan_variants": Q.scan_variants,
    "filter_quality": Q.filter_quality,
    "filter_rare": Q.filter_rare,
    "filter_region": Q.filter_region,
    "semi_join_cohort": Q.semi_join_cohort,
    "anti_join_rejects": Q.anti_join_rejects,
    "join_gene_list": Q.join_gene_list,
    "filter_population": Q.filter_population,
    "union_two_patients": Q.union_two_patients,
    "read_pedigree": Q.read_pedigree,
    "parse_terms": Q.parse_terms,
    "read_clinical": Q.read_clinical,
    "encode_flags": Q.encode_flags,
    "decision_label": Q.decision_labels,
    "gene_list": Q.gene_list,
    "cohort_patients": Q.cohort_patients,
    "family_children": Q.family_children,
    "children_topn": Q.children_topn,
    "gene_panel_cohort_variants": Q.gene_panel_cohort_variants,
    "variants_by_patient": Q.variants_by_patient,
    "variant_counts": Q.variant_counts,
    "position_universe": Q.position_universe,
    "patient_position_frame": Q.patient_position_frame,
    "onehot_alleles": Q.onehot_alleles,
    "first_allele": Q.first_allele,
    "cadd_features": Q.cadd_features,
    "impact_counts": Q.impact_counts,
    "cadd_features_both": Q.cadd_features_both,
    "dense_ids": Q.patient_dense_ids,
    "cohort_union": Q.cohort_union,
    "prefix_label": Q.prefix_labels,
    "superpopulation": Q.superpopulation,
    "family_trios": Q.family_trios,
    "patient_variant_summary": Q.patient_variant_summary,
    "all_pairs": Q.all_pairs,
    "pair_euclidean": Q.pair_euclidean,
    "pair_manhattan": Q.pair_manhattan,
    "pair_pearson": Q.pair_pearson,
    "pair_weighted": Q.pair_weighted,
    "pair_variant_distance": Q.pair_variant_distance,
    "pair_variant_euclid": Q.pair_variant_euclid,
    "least_similar_pair": Q.least_similar_pair,
    "connected_components": Q.shared_allele_components,
    "covariance": Q.covariance,
    "cadd_feature_vectors": J.cadd_feature_vectors,
    "cadd_impact_feature_vectors": J.cadd_impact_feature_vectors,
    "align_variants": J.align_variants,
    "align_variants_two_cohorts": J.align_variants_two_cohorts,
    "variant_similarity_matrix": J.variant_similarity_matrix,
    "metadata_similarity_matrix": J.metadata_similarity_matrix,
    "gene_burden_by_cohort": H.gene_burden_by_cohort,
    "phenotype_gene_links": H.phenotype_gene_links,
    "candidate_variants": H.candidate_variants,
    "matching_patients": H.matching_patients,
    "disease_ancestry": H.disease_ancestry,
    "sample_outliers": H.sample_outliers,
    "variant_catalogue": catalogue.variant_catalogue,
    "daily_call_load": daily_load.daily_call_load,
    "curate_variant_calls": curate.curate_variant_calls,
}

# Exact counts satisfy the approximate query's error bound; compared separately.
APPROXIMATE = {"approx_variant_counts"}

SQL = reference_sql()


ODD = ["filter_quality", "semi_join_cohort", "anti_join_rejects", "join_gene_list", "read_pedigree", "parse_terms",
       "read_clinical", "gene_list", "cadd_features", "impact_counts", "variant_counts", "first_allele",
       "superpopulation", "family_trios", "patient_variant_summary", "pair_variant_distance",
       "gene_panel_cohort_variants", "cohort_union", "connected_components",
       "gene_burden_by_cohort", "phenotype_gene_links", "candidate_variants", "matching_patients", "disease_ancestry",
       "sample_outliers", "variant_catalogue"]


def test_approximate_counts_within_bound(spark, sf001):
    got = {r["patient"]: r["n_variants"] for r in Q.approx_variant_counts(spark, sf001).collect()}
    exact = dict(duck(sf001).sql(SQL["approx_variant_counts"]).fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[p] - exact[p]) / exact[p] for p in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
