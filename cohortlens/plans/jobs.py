"""End-to-end jobs: preprocess, cluster, score, write.

Every job reads a data folder, writes its tables under ``output_dir`` (by
default a sub-folder of the session's work folder, see ``session.output_root``)
in a new folder of its run, which replaces the earlier version (see
``sources.outputs``), and returns the written result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.encoding import IMPACTS, cohort_of, is_disease, prefix_label
from ..functions.vectors import mean_vector
from ..operators import cast as CAST
from ..operators import dbscan as D
from ..operators import evaluate as E
from ..operators import features as C
from ..operators import kmeans as K
from ..operators import pairs as PR
from ..operators import profile as G
from ..operators import select as B
from ..operators.allele_similarity import AlleleSimilarity
from ..operators.ids import dense_ids
from ..operators.nearest_vectors import nearest_by_distance
from ..operators.vector_similarity import VectorSimilarity
from ..session import cut_lineage
from ..sources import sinks
from ..sources.outputs import replace_output
from ..sources.tables import PHENOTYPE_RECORDS, read_tsv
from .inputs import cadd_points, clinical_vectors, quality_calls, table

COHORT_SIZE = 50


def _non_rejected_quality_patients(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    q = quality_calls(spark, data_dir)
    rejects = table(spark, data_dir, "sample_rejects").select("patient")
    kept = B.drop_patients(q, rejects)
    return kept, kept.select("patient").distinct()


def _report(assignment: DataFrame, key: str, path: str, noun: str = "patient") -> str:
    lines = G.report_lines(G.sizes_with_small_members(assignment, key=key), noun=noun)
    return sinks.write_text_lines(lines, path)


# ---------------------------------------------------------------------------
# Preprocessing


def align_variants(spark: SparkSession, data_dir: str, n: int = COHORT_SIZE, output_dir: str | None = None) -> DataFrame:
    """Aligned one-hot allele vectors of the first n non-rejected quality patients."""
    q, patients = _non_rejected_quality_patients(spark, data_dir)
    cohort = B.first_n(patients, "patient", n)
    vectors = C.aligned_vectors(q, cohort)
    path = replace_output(spark, "aligned_variants", lambda p: sinks.write_features(vectors, p), output_dir)
    return sinks.read_features(spark, path)


def align_variants_two_cohorts(spark: SparkSession, data_dir: str, n: int = COHORT_SIZE, output_dir: str | None = None) -> DataFrame:
    """Aligned vectors of n disease and n healthy patients over one shared universe."""
    q, patients = _non_rejected_quality_patients(spark, data_dir)
    disease = B.first_n(patients.where(is_disease("patient")), "patient", n)
    healthy = B.first_n(patients.where(~is_disease("patient")), "patient", n)
    vectors = C.aligned_vectors(q, disease.unionByName(healthy))
    out = vectors.select("id", cohort_of("id").alias("cohort"), "features")
    path = replace_output(spark, "aligned_variants_two_cohorts", lambda p: sinks.write_features(out, p), output_dir)
    return sinks.read_features(spark, path, "id STRING, cohort STRING, features ARRAY<DOUBLE>")


def cadd_feature_vectors(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    vectors = cadd_points(spark, data_dir, without_rejects=True)
    path = replace_output(spark, "cadd_features", lambda p: sinks.write_features(vectors, p), output_dir)
    return sinks.read_features(spark, path)


def cadd_impact_feature_vectors(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    calls = table(spark, data_dir, "variant_calls")
    vectors = C.cadd_impact_vectors(calls, table(spark, data_dir, "sample_rejects"))
    path = replace_output(spark, "cadd_impact_features", lambda p: sinks.write_features(vectors, p), output_dir)
    return sinks.read_features(spark, path)


def load_phenotype_file(spark: SparkSession, path: str, output_dir: str | None = None) -> DataFrame:
    """Phenotype records of a tab-separated file, with malformed lines in ``bad_line`` and in a table of their own."""
    schema = T.StructType([PHENOTYPE_RECORDS[c] for c in ("record_id", "patient", "recorded_at", "hpo_terms")])
    records = read_tsv(spark, path, schema)
    bad = records.where(F.col("bad_line").isNotNull()).select("bad_line")
    replace_output(spark, "phenotype_bad_lines", lambda p: sinks.write_table(bad, p), output_dir)
    return records


def _write_matrix(spark: SparkSession, elements: DataFrame, matrix_by_name: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Map names to element ids, write (elements, matrix), read the matrix back."""
    e1 = elements.select(F.col("name").alias("id1"), F.col("id").alias("e1"))
    e2 = elements.select(F.col("name").alias("id2"), F.col("id").alias("e2"))
    matrix = matrix_by_name.join(e1, "id1").join(e2, "id2").select(
        F.col("e1").alias("id1"), F.col("e2").alias("id2"), "sim"
    )
    path = replace_output(spark, name, lambda p: sinks.write_matrix(elements, matrix, p), output_dir)
    _, back = sinks.read_matrix(spark, path)
    return back


def variant_similarity_matrix(spark: SparkSession, data_dir: str, n: int = COHORT_SIZE, output_dir: str | None = None) -> DataFrame:
    """Scaled variant similarity of the first n non-rejected quality patients, all ordered pairs."""
    q, patients = _non_rejected_quality_patients(spark, data_dir)
    cohort = cut_lineage(B.first_n(patients, "patient", n))
    alleles = PR.alleles_per_position(q.join(cohort, "patient", "left_semi"))
    dist = PR.dense_variant_distance(alleles, cohort)
    sim = PR.similarity_from_distance(dist, cohort, key="patient")
    elements = dense_ids(cohort, "patient", id_column="id", name_column="name")
    return _write_matrix(spark, elements, sim, "variant_similarity", output_dir)


def metadata_similarity_matrix(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scaled similarity by Euclidean distance of standardised CADD statistics."""
    pts = cut_lineage(cadd_points(spark, data_dir, without_rejects=True))
    elements = cut_lineage(dense_ids(pts, "id", id_column="id", name_column="name"))
    vectors = cut_lineage(pts.withColumnRenamed("id", "name").join(elements, "name").select("id", "features"))
    matrix = PR.similarity_of_vectors(vectors, dims=3)
    path = replace_output(spark, "metadata_similarity", lambda p: sinks.write_matrix(elements, matrix, p, clustered=True), output_dir)
    _, back = sinks.read_matrix(spark, path)
    return back


def nearest_patients_by_scores(spark: SparkSession, data_dir: str, k: int = 10, metric: str = "euclidean") -> DataFrame:
    """(id, rank, neighbour, distance): for every patient the ``k`` others with the nearest standardised CADD statistics."""
    return nearest_by_distance(cadd_points(spark, data_dir, without_rejects=True), k, metric)


# ---------------------------------------------------------------------------
# Clustering jobs


def kmeans_cohort_clustering(
    spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 20, limit: int = 0, seed: int = 1, output_dir: str | None = None
) -> DataFrame:
    """K-Means with outlier pruning on standardised CADD statistics; writes assignments and a report."""
    pts = cadd_points(spark, data_dir, without_rejects=True)
    assignment, _ = K.pruned(pts, k, limit, max_iter, seed)
    path = replace_output(spark, "kmeans_assignments", lambda p: sinks.write_table(assignment, p), output_dir)
    back = spark.read.parquet(path)
    replace_output(spark, "kmeans_report", lambda p: G.member_report(back).write.text(p), output_dir)
    return back


def kmeans_phenotype_profile(spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 20, limit: int = 0, seed: int = 1) -> DataFrame:
    """Phenotype profile of the K-Means clusters of the cohort's CADD statistics.

    The clustering is the one of ``kmeans_cohort_clustering`` (non-rejected
    patients, outlier pruning).  Per cluster: members, the mean number of
    terms on their latest phenotype record (0 without one) and the term
    carried by most members, ties to the smallest term.  Members are counted,
    not listed, so a cluster of any size is one row.
    Returns (cluster, n_members, avg_terms, top_term, top_term_count).
    """
    pts = cadd_points(spark, data_dir, without_rejects=True)
    assignment, _ = K.pruned(pts, k, limit, max_iter, seed)
    members = assignment.select(F.col("id").alias("patient"), "cluster")
    terms = G.latest_terms(table(spark, data_dir, "phenotype_records"))
    spread = G.avg_terms(terms, members)
    top = G.top_term(G.term_counts(terms, members))
    return spread.join(top, "cluster", "left").select(
        "cluster",
        F.col("n_patients").alias("n_members"),
        "avg_terms",
        "top_term",
        F.col("top_term_count").cast("bigint").alias("top_term_count"),
    )


def kmeans_population_profile(spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 20, limit: int = 0, seed: int = 1) -> DataFrame:
    """Population make-up of the K-Means clusters of the cohort's CADD statistics.

    Same clustering as ``kmeans_phenotype_profile``.  Per (cluster,
    population) of members with a population panel row: the member count,
    its share of the cluster's panel members and of the population's members.
    Returns (cluster, population, n, cluster_share, population_share).
    """
    pts = cadd_points(spark, data_dir, without_rejects=True)
    assignment, _ = K.pruned(pts, k, limit, max_iter, seed)
    panel = table(spark, data_dir, "population_panel").select(F.col("individual_id").alias("id"), "population").distinct()
    counts = assignment.join(panel, "id").groupBy("cluster", "population").agg(F.count(F.lit(1)).alias("n"))
    # Both windows see at most one row per (cluster, population): no member rows.
    by_cluster = F.sum("n").over(Window.partitionBy("cluster"))
    by_population = F.sum("n").over(Window.partitionBy("population"))
    return counts.select(
        "cluster", "population", "n",
        (F.col("n") / by_cluster).alias("cluster_share"),
        (F.col("n") / by_population).alias("population_share"),
    )


def kmeans_dbi(spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 20, limit: int = 0, seed: int = 1) -> DataFrame:
    """Davies-Bouldin style index (Manhattan) of the K-Means clusters of the cohort.

    Same clustering as ``kmeans_phenotype_profile``, scored on the same
    standardised [cadd_mean, cadd_var, n_high] vectors it was fitted on.
    Returns one row (k, dbi, dbi_mean); a lower index means tighter, better
    separated clusters, which is what picking k compares.
    """
    pts = cadd_points(spark, data_dir, without_rejects=True)
    assignment, _ = K.pruned(pts, k, limit, max_iter, seed)
    vectors = assignment.join(pts, "id").select("id", "cluster", "features")
    return E.dbi(vectors, dims=3).select(F.lit(k).alias("k"), "dbi", "dbi_mean")


def _impact_means(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """(cluster, n_members, mean_vector, mean_high .. mean_modifier) of members with seven-entry vectors."""
    means = [F.avg(F.col("features")[3 + i]).alias(f"mean_{level.lower()}") for i, level in enumerate(IMPACTS)]
    return (
        members.join(vectors, "id").groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n_members"), mean_vector("features", 3).alias("mean_vector"), *means)
    )


def kmeans_impact_profile(spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 20, seed: int = 1) -> DataFrame:
    """K-Means on the three CADD statistics, each cluster with its members' mean variant impact counts.

    Clusters without members have no row.
    """
    vectors = cut_lineage(C.cadd_impact_vectors(table(spark, data_dir, "variant_calls"), table(spark, data_dir, "sample_rejects")))
    points = vectors.select("id", F.slice("features", 1, 3).alias("features"))
    model = K.fit(points, k, max_iter, seed)
    profile = _impact_means(K.predict(model, points).select("id", "cluster"), vectors)
    return K.model_centres(model, spark).join(profile, "cluster").select("cluster", "center", *profile.columns[1:])


def dbscan_cluster_profile(
    spark: SparkSession, data_dir: str, eps: float = 0.5, min_points: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Size, mean CADD vector, mean impact counts and leading phenotype term of each density cluster.

    A cluster is named by its smallest core id; all noise is one row, 'noise'.
    The carriers of every term per cluster, with their share of all carriers, are
    written as a table of their own.
    """
    vectors = cut_lineage(C.cadd_impact_vectors(table(spark, data_dir, "variant_calls"), table(spark, data_dir, "sample_rejects")))
    found = cut_lineage(D.dbscan(vectors.select("id", F.slice("features", 1, 3).alias("features")), eps, min_points, dims=3))
    names = found.where(F.col("flag") == F.lit(D.CORE)).groupBy("cluster").agg(F.min("id").alias("name"))
    members = found.join(names, "cluster", "left").select("id", F.coalesce("name", F.lit("noise")).alias("cluster"))
    terms = G.latest_terms(table(spark, data_dir, "phenotype_records"))
    shares = G.term_shares(G.term_counts(terms, members.withColumnRenamed("id", "patient")))
    carriers = spark.read.parquet(replace_output(spark, "dbscan_terms", lambda p: sinks.write_table(shares, p), output_dir))
    top = carriers.groupBy("cluster").agg(F.min(F.struct(-F.col("n"), "term", "n", "share_pct")).alias("t"))
    return _impact_means(members, vectors).join(top, "cluster", "left").select(
        "cluster", "n_members", "mean_vector", *(f"mean_{level.lower()}" for level in IMPACTS),
        F.col("t.term").alias("top_term"),
        F.coalesce("t.n", F.lit(0)).cast("bigint").alias("top_term_n"),
        F.col("t.share_pct").alias("top_term_pct"),
    )


def cast_clusters(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """CAST at one threshold over the scaled variant similarity of all quality patients."""
    q = quality_calls(spark, data_dir)
    patients = q.select("patient").distinct()
    similar = AlleleSimilarity(PR.alleles_per_position(q), patients)
    return CAST.number_clusters(CAST.cast_by(similar, [threshold])).select("id", "cluster")


def cast_metadata_clusters(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """CAST at one threshold over all patients, similar by their standardised CADD statistics: (id, cluster)."""
    similar = VectorSimilarity(cadd_points(spark, data_dir, without_rejects=True), dims=3)
    return CAST.number_clusters(CAST.cast_by(similar, [threshold])).select("id", "cluster")


def cast_threshold_sweep(
    spark: SparkSession, data_dir: str, lo: float = 0.05, hi: float = 0.92, m: int = 20, stop: float = 0.01, output_dir: str | None = None
) -> DataFrame:
    """Smart-CAST over the reference cohort, scored by the Rand index against populations.

    Elements: non-rejected patients with quality calls and a population row.
    Returns (id, cluster, population, threshold, rand_index) at the best threshold.
    """
    q, patients = _non_rejected_quality_patients(spark, data_dir)
    panel = table(spark, data_dir, "population_panel").select(F.col("individual_id").alias("patient"), "population").distinct()
    labelled = patients.join(panel, "patient")
    elements = labelled.select("patient").distinct()
    alleles = PR.alleles_per_position(q.join(elements, "patient", "left_semi"))
    similar = AlleleSimilarity(alleles, elements)
    labels = labelled.select(F.col("patient").alias("id"), F.col("population").alias("label"))
    best_t, best_s, clustering, _ = CAST.sweep_by(similar, labels, lo, hi, m, stop)
    out = clustering.join(labels, "id").select(
        "id", "cluster", F.col("label").alias("population"), F.lit(best_t).alias("threshold"), F.lit(best_s).alias("rand_index")
    )
    path = replace_output(spark, "cast_sweep", lambda p: sinks.write_table(out, p), output_dir)
    return spark.read.parquet(path)


def cast_clinical_diagnosis(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """CAST over clinical visits by their symptoms, at the threshold that agrees best with the diagnoses.

    The similarity of two visits is 1 - distance / largest distance.  Returns (visit_id, label, cluster, threshold,
    rand_index) and writes every threshold tried with its Rand index and number of clusters.
    """
    visits = cut_lineage(clinical_vectors(spark, data_dir))
    labels = visits.select(F.col("visit_id").alias("id"), "label")
    similar = VectorSimilarity(visits.withColumnRenamed("visit_id", "id"), dims=6)
    threshold, score, clusters, tried = CAST.sweep_by(similar, labels)
    log = spark.createDataFrame(tried, "round int, threshold double, rand_index double, n_clusters long")
    replace_output(spark, "cast_clinical_thresholds", lambda p: sinks.write_table(log.coalesce(1), p), output_dir)
    return clusters.join(labels, "id").select(
        F.col("id").alias("visit_id"), "label", "cluster", F.lit(threshold).alias("threshold"), F.lit(score).alias("rand_index")
    )


def dbscan_cadd_clustering(spark: SparkSession, data_dir: str, eps: float = 0.5, min_points: int = 5, output_dir: str | None = None) -> DataFrame:
    pts = cadd_points(spark, data_dir, without_rejects=True)
    res = D.dbscan(pts, eps, min_points, dims=3)
    path = replace_output(spark, "dbscan_assignments", lambda p: sinks.write_table(res, p), output_dir)
    back = spark.read.parquet(path)
    replace_output(spark, "dbscan_report", lambda p: _report(back, "id", p), output_dir)
    return back


def clinical_kmeans_evaluation(spark: SparkSession, data_dir: str, k: int = 4, runs: int = 5, max_iter: int = 20, seed: int = 1) -> DataFrame:
    """K-Means (best of ``runs``) on the clinical table, scored against the diagnosis label.

    Returns the zero-filled label x cluster counts with the Rand index of the fit.
    """
    v = clinical_vectors(spark, data_dir)
    assignment = K.best_of(v, k, runs, max_iter, seed, key="visit_id")
    labelled = assignment.join(v.select("visit_id", "label"), "visit_id")
    matrix = E.label_cluster_matrix(labelled)
    score = E.rand_index(labelled).select("rand_index")
    return matrix.withColumn("rand_index", score.scalar())


def clinical_dbscan(spark: SparkSession, data_dir: str, eps: float = 0.5, min_points: int = 4, output_dir: str | None = None) -> DataFrame:
    v = clinical_vectors(spark, data_dir).select(F.col("visit_id").alias("id"), "features")
    res = D.dbscan(v, eps, min_points, dims=6)
    path = replace_output(spark, "clinical_dbscan", lambda p: sinks.write_table(res, p), output_dir)
    back = spark.read.parquet(path)
    replace_output(spark, "clinical_dbscan_predictions", lambda p: sinks.write_predictions_csv(back, p), output_dir)
    return back.select(F.col("id").alias("visit_id"), "cluster", "flag")


def cohort_kmeans_against_label(spark: SparkSession, data_dir: str, k: int = 2, max_iter: int = 20, seed: int = 1) -> DataFrame:
    """K-Means on both cohorts' standardised CADD features vs the disease/healthy label.

    Returns (id, cluster, label, rand_index) per patient.
    """
    pts = cadd_points(spark, data_dir, without_rejects=True)
    model = K.fit(pts, k, max_iter, seed)
    assignment = K.predict(model, pts).withColumn("label", prefix_label("id"))
    score = E.rand_index(assignment).select("rand_index").scalar()
    return assignment.withColumn("rand_index", score)
