"""Jobs on aligned variant alleles: K-Means against known groups, principal components, nearest patients.

A patient has one allele per position, the smallest where several were called, and a feature for
every position and each of the alleles A, C, T and G.  The vectors are sparse: an allele's place in them is hashed, so
their length is a parameter and does not grow with the positions.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoding import is_disease, prefix_label
from ..operators import evaluate as E
from ..operators import pairs as PR
from ..operators import profile as G
from ..operators import select as B
from ..operators.components import principal_coordinates
from ..operators.features import ALLELE_SLOTS
from ..operators.nearest import nearest_by_alleles
from ..session import cut_lineage
from ..sources.outputs import replace_output
from .inputs import quality_calls, table


def patient_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(patient, pos, allele) of all patients with quality calls that are not rejected."""
    return PR.alleles_per_position(B.drop_patients(quality_calls(spark, data_dir), table(spark, data_dir, "sample_rejects")))


def sparse_allele_vectors(alleles: DataFrame, length: int = 1 << 18) -> DataFrame:
    """(id, features): a 1 at the hashed place of every allele that is one of A, C, T and G."""
    token = F.when(F.col("allele").isin(ALLELE_SLOTS), F.concat_ws(":", "pos", "allele"))
    tokens = alleles.groupBy(F.col("patient").alias("id")).agg(F.collect_set(token).alias("tokens"))
    return HashingTF(numFeatures=length, binary=True, inputCol="tokens", outputCol="features").transform(tokens).select("id", "features")


def cluster_vectors(vectors: DataFrame, k: int, max_iter: int = 20, runs: int = 3, seed: int = 1) -> DataFrame:
    """(id, cluster): the K-Means fit of lowest cost, of ``runs`` with different seeds."""
    vectors = cut_lineage(vectors)
    fits = [KMeans(k=k, maxIter=max_iter, seed=seed + i, tol=0.0, predictionCol="cluster").fit(vectors) for i in range(runs)]
    best = min(fits, key=lambda model: model.summary.trainingCost)
    return cut_lineage(best.transform(vectors).select("id", "cluster"))


def _panel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, population, super_population) of the reference panel's members, each once."""
    panel = table(spark, data_dir, "population_panel").groupBy(F.col("individual_id").alias("id")).agg(F.min("population").alias("population"))
    groups = table(spark, data_dir, "population_groups").groupBy("population").agg(F.min("super_population").alias("super_population"))
    return panel.join(groups, "population", "left").select("id", "population", "super_population")


def _rand(assignment: DataFrame, label: str) -> float:
    """The Rand index of the clusters against ``label``; without a label is a group of its own."""
    labelled = assignment.select("cluster", F.coalesce(F.col(label).cast("string"), F.lit("")).alias("label"))
    row = E.rand_index(labelled).first()
    return row["rand_index"] if row and row["rand_index"] is not None else 1.0


def _write_report(spark: SparkSession, assignment: DataFrame, name: str, scores: dict[str, float], output_dir: str | None) -> None:
    """The Rand indexes first, then every cluster with its members."""
    heads = spark.range(1).select(F.explode(F.array(*(F.lit(f"Rand index by {k}: {v:.6f}") for k, v in scores.items()))).alias("value"))
    replace_output(spark, f"{name}_scores", lambda p: heads.coalesce(1).write.text(p), output_dir)
    replace_output(spark, f"{name}_members", lambda p: G.member_report(assignment).write.text(p), output_dir)


def variant_kmeans_cohorts(spark: SparkSession, data_dir: str, k: int = 2, output_dir: str | None = None) -> DataFrame:
    """K-Means on both cohorts' alleles, scored against disease or healthy: (id, label, cluster, rand_index)."""
    found = cluster_vectors(sparse_allele_vectors(patient_alleles(spark, data_dir)), k).withColumn("label", prefix_label("id"))
    score = _rand(found, "label")
    _write_report(spark, found, "variant_kmeans_cohorts", {"cohort": score}, output_dir)
    return found.select("id", "label", "cluster", F.lit(score).alias("rand_index"))


def variant_kmeans_superpopulations(spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None) -> DataFrame:
    """K-Means on the reference panel's alleles, scored against super-populations: (id, super_population, cluster, rand_index).

    A population outside every super-population stands for itself in the result; in the score all such form one group.
    The members of each super-population per cluster, and their share of it, are written.
    """
    panel = cut_lineage(_panel_groups(spark, data_dir))
    alleles = patient_alleles(spark, data_dir).join(panel.select(F.col("id").alias("patient")), "patient", "left_semi")
    found = cluster_vectors(sparse_allele_vectors(alleles), k).join(panel, "id")
    score = _rand(found, "super_population")
    named = found.select("id", F.coalesce("super_population", "population").alias("super_population"), "cluster", F.lit(score).alias("rand_index"))
    counts = named.groupBy("cluster", "super_population").agg(F.count(F.lit(1)).alias("n"))
    totals = named.groupBy("super_population").agg(F.count(F.lit(1)).alias("total"))
    shares = counts.join(totals, "super_population").withColumn("percent", 100.0 * F.col("n") / F.col("total"))
    replace_output(spark, "variant_kmeans_superpopulation_shares", lambda p: shares.write.parquet(p), output_dir)
    replace_output(spark, "variant_kmeans_superpopulation_members", lambda p: named.write.partitionBy("cluster").parquet(p), output_dir)
    return named


def kmeans_aligned_variants(spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None) -> DataFrame:
    """K-Means on both cohorts' alleles, scored against the disease and against ancestry.

    Returns (id, cluster, disease, super_population, rand_disease, rand_population); the latter score covers only members of the panel.
    """
    panel = cut_lineage(_panel_groups(spark, data_dir).withColumn("listed", F.lit(True)))
    found = cluster_vectors(sparse_allele_vectors(patient_alleles(spark, data_dir)), k).join(panel, "id", "left").withColumn("disease", is_disease("id"))
    scores = {"disease": _rand(found, "disease"), "super-population": _rand(found.where("listed"), "super_population")}
    _write_report(spark, found, "kmeans_aligned_variants", scores, output_dir)
    by_disease, by_population = (F.lit(s) for s in scores.values())
    return found.select("id", "cluster", "disease", "super_population", by_disease.alias("rand_disease"), by_population.alias("rand_population"))


def variant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, pc1, pc2): all patients on the two principal components of their aligned alleles, no position left out."""
    alleles = cut_lineage(patient_alleles(spark, data_dir))
    entries = alleles.where(F.col("allele").isin(ALLELE_SLOTS)).select(F.col("patient").alias("row"), F.struct("pos", "allele").alias("column"))
    rows = alleles.select(F.col("patient").alias("row")).distinct()
    return principal_coordinates(entries, rows).withColumnRenamed("row", "id")


def nearest_patients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(id, rank, neighbour, distance, shared): for every patient the ``k`` others with the most similar alleles."""
    return nearest_by_alleles(patient_alleles(spark, data_dir), k)
