"""Cluster profiles: sizes, member lists, phenotype terms, impact mixes, report rows.

All profiles take an assignment (id, cluster) and per-patient attributes and
are grouped aggregates; the report joins them with ``left`` joins so that a
cluster whose members have no terms still appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.encoding import IMPACTS, clean_terms
from ..functions.vectors import format_entries, mean_vector


def cluster_sizes(assignment: DataFrame, cluster: str = "cluster") -> DataFrame:
    return assignment.groupBy(cluster).agg(F.count(F.lit(1)).alias("n"))


def cluster_members(assignment: DataFrame, key: str = "id", cluster: str = "cluster", item: str | None = None) -> DataFrame:
    """(cluster, members): member ids (or ``item`` texts) sorted by id, joined by ', '."""
    value = F.col(item) if item else F.col(key)
    return assignment.groupBy(cluster).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), value.alias("v")))), lambda s: s["v"]),
            ", ",
        ).alias("members")
    )


def members_with_label(assignment: DataFrame, labels: DataFrame, key: str = "id", label: str = "population") -> DataFrame:
    """(cluster, members) with 'id (label)' items; repeated label rows give one item."""
    lab = labels.select(F.col(key), F.col(label)).distinct()
    j = assignment.join(lab, key).withColumn("_item", F.concat(F.col(key), F.lit(" ("), F.col(label), F.lit(")")))
    return cluster_members(j.select(key, "cluster", "_item").distinct(), key=key, item="_item")


def member_vectors(vectors: DataFrame, key: str = "id", features: str = "features", integers: bool = True) -> DataFrame:
    """(id, cluster, line): 'id: e1, e2, ...' per member."""
    return vectors.select(
        key, "cluster", F.concat(F.col(key), F.lit(": "), format_entries(features, decimals=not integers)).alias("line")
    )


def latest_terms(records: DataFrame) -> DataFrame:
    """(patient, terms, n_terms): cleaned distinct sorted terms of each patient's latest record.

    Latest = largest recorded_at, then largest record_id; null or empty text gives [].
    """
    latest = records.groupBy("patient").agg(
        F.max_by("hpo_terms", F.struct("recorded_at", "record_id")).alias("hpo_terms")
    )
    terms = F.coalesce(clean_terms("hpo_terms"), F.array().cast("array<string>"))
    return latest.select("patient", terms.alias("terms")).withColumn("n_terms", F.size("terms").cast("int"))


def term_counts(patient_terms: DataFrame, assignment: DataFrame, key: str = "patient") -> DataFrame:
    """(cluster, term, n): carriers of each term in each cluster."""
    j = patient_terms.join(assignment, key)
    return j.select("cluster", F.explode("terms").alias("term")).groupBy("cluster", "term").agg(
        F.count(F.lit(1)).alias("n")
    )


def term_shares(counts: DataFrame) -> DataFrame:
    """(cluster, term, n, total, share_pct): share of a term's carriers in each cluster."""
    total = F.sum("n").over(Window.partitionBy("term"))
    return counts.select("cluster", "term", "n", total.alias("total")).withColumn(
        "share_pct", F.col("n") * F.lit(100.0) / F.col("total")
    )


def ranked_terms(counts: DataFrame, min_count: int = 2) -> DataFrame:
    """(cluster, rank, term, n): terms by carrier count inside each cluster, at least ``min_count``."""
    w = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("term"))
    return counts.where(F.col("n") >= F.lit(min_count)).select(
        "cluster", F.row_number().over(w).cast("int").alias("rank"), "term", "n"
    )


def top_term(counts: DataFrame) -> DataFrame:
    """(cluster, top_term, top_term_count): most carried term, ties to the smallest term."""
    best = counts.groupBy("cluster").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("term"))).alias("b"))
    return best.select("cluster", F.col("b.term").alias("top_term"), (-F.col("b.neg")).alias("top_term_count"))


def avg_terms(patient_terms: DataFrame, assignment: DataFrame, key: str = "patient") -> DataFrame:
    """(cluster, n_patients, avg_terms); members without terms count 0."""
    j = assignment.join(patient_terms.select(key, "n_terms"), key, "left")
    return j.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_patients"), F.avg(F.coalesce(F.col("n_terms"), F.lit(0))).alias("avg_terms")
    )


def impact_means(impacts: DataFrame, assignment: DataFrame, key: str = "patient") -> DataFrame:
    j = impacts.join(assignment, key)
    return j.groupBy("cluster").agg(*[F.avg(f"n_{i.lower()}").alias(i.lower()) for i in IMPACTS])


def impact_percent(impacts: DataFrame, assignment: DataFrame, key: str = "patient") -> DataFrame:
    j = impacts.join(assignment, key)
    sums = j.groupBy("cluster").agg(*[F.sum(f"n_{i.lower()}").alias(i.lower()) for i in IMPACTS])
    total = sum((F.col(i.lower()) for i in IMPACTS), F.lit(0))
    return sums.select(
        "cluster",
        *[F.try_divide(F.col(i.lower()) * F.lit(100.0), total).alias(f"{i.lower()}_pct") for i in IMPACTS],
    )


def cluster_report(assignment: DataFrame, vectors: DataFrame, impacts: DataFrame, patient_terms: DataFrame, dims: int = 3, key: str = "patient") -> DataFrame:
    """(cluster, n, members, mean_vector, mean_high, avg_terms): one row per non-empty cluster."""
    size = cluster_sizes(assignment)
    members = cluster_members(assignment, key=key)
    mv = vectors.join(assignment, key).groupBy("cluster").agg(mean_vector("features", dims).alias("mean_vector"))
    mh = impacts.join(assignment, key).groupBy("cluster").agg(F.avg("n_high").alias("mean_high"))
    at = avg_terms(patient_terms, assignment, key).select("cluster", "avg_terms")
    return (
        size.join(members, "cluster", "left")
        .join(mv, "cluster", "left")
        .join(mh, "cluster", "left")
        .join(at, "cluster", "left")
        .select("cluster", "n", "members", "mean_vector", "mean_high", "avg_terms")
    )


def sizes_with_small_members(assignment: DataFrame, key: str = "id", list_below: int = 20) -> DataFrame:
    """(cluster, n, members): members listed only for clusters of fewer than ``list_below``.

    The report prints members of small clusters only, so only those are
    collected; a cluster of any size otherwise stays a count.
    """
    sizes = cluster_sizes(assignment)
    small = assignment.join(sizes.where(F.col("n") < F.lit(list_below)).select("cluster"), "cluster", "left_semi")
    return sizes.join(cluster_members(small, key=key), "cluster", "left")


def report_lines(sizes_members: DataFrame, noun: str = "patient", list_below: int = 20) -> DataFrame:
    """(line_no, line): 'Cluster <c>: <n> patient(s)' and ' : members' for small clusters.

    ``sizes_members`` is (cluster, n, members).  Line numbers follow the
    cluster order (a sort of one row per cluster).
    """
    plural = F.when(F.col("n") != F.lit(1), F.lit("s")).otherwise(F.lit(""))
    head = F.format_string("Cluster %d: %d %s", F.col("cluster"), F.col("n"), F.lit(noun))
    line = F.concat(
        head, plural, F.when(F.col("n") < F.lit(list_below), F.concat(F.lit(" : "), F.col("members"))).otherwise(F.lit(""))
    )
    w = Window.orderBy("cluster")
    return sizes_members.select(F.row_number().over(w).cast("int").alias("line_no"), line.alias("line"))


def member_report(assignment: DataFrame, key: str = "id", noun: str = "patient") -> DataFrame:
    """(value) in order: a line with each cluster's size, then one line for each member.

    The order is a range sort, so a report of any length is written in parallel.
    """
    size = F.concat(F.format_string(f"Cluster %d: %d {noun}", "cluster", "n"), F.when(F.col("n") != 1, "s").otherwise(""))
    heads = cluster_sizes(assignment).select("cluster", F.lit(0).alias("part"), size.alias("value"))
    members = assignment.select("cluster", F.lit(1).alias("part"), F.concat(F.lit("  "), F.col(key)).alias("value"))
    return heads.unionByName(members).orderBy("cluster", "part", "value").select("value")


def phenotype_report(assignment: DataFrame, patient_terms: DataFrame, key: str = "patient") -> DataFrame:
    """(cluster, n_members, members, avg_terms, top_term, top_term_count)."""
    members = cluster_members(assignment, key=key)
    at = avg_terms(patient_terms, assignment, key)
    top = top_term(term_counts(patient_terms, assignment, key))
    return (
        at.join(members, "cluster")
        .join(top, "cluster", "left")
        .select(
            "cluster", F.col("n_patients").alias("n_members"), "members", "avg_terms", "top_term",
            F.col("top_term_count").cast("bigint").alias("top_term_count"),
        )
    )


def population_report(assignment: DataFrame, populations: DataFrame, key: str = "patient") -> DataFrame:
    """(cluster, population, n, share_pct, members) for members with a population row."""
    pops = populations.select(F.col("individual_id").alias(key), "population").distinct()
    j = assignment.join(pops, key)
    counts = j.groupBy("cluster", "population").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.withColumn(
        "share_pct", F.col("n") * F.lit(100.0) / F.sum("n").over(Window.partitionBy("population"))
    )
    labelled = members_with_label(assignment.select(F.col(key).alias("id"), "cluster"), pops.withColumnRenamed(key, "id"), key="id")
    return shares.join(labelled, "cluster").select("cluster", "population", "n", "share_pct", "members")
