"""Patients with a damaged gene in common, ranked by how alike their phenotypes are.

Common genes link most patients with each other, so pairs are never listed.  Patients are cut into
blocks, a task compares two blocks by matrix products, and only each patient's best matches leave it.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .ids import dense_ids

DIGITS = 9  # similarities that agree to so many digits are equal


def _incidence(one: pd.Series, two: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """0/1 matrices of both sides over the numbers that occur in their lists, and these numbers."""
    values, column = np.unique(np.concatenate([*one, *two]), return_inverse=True)
    row = np.repeat(np.arange(len(one) + len(two)), [len(x) for x in (*one, *two)])
    matrix = np.zeros((len(one) + len(two), len(values)))
    matrix[row, column] = 1
    return matrix[: len(one)], matrix[len(one):], values


def _matches(k: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        one, two = (rows[rows["side"] == side].sort_values("pid") for side in (0, 1))
        if one.empty or two.empty:
            return pd.DataFrame({"pid": [], "other": [], "similarity": []})
        left, right, _ = _incidence(one["genes"], two["genes"])
        linked = (left @ right.T > 0) & (one["pid"].to_numpy()[:, None] != two["pid"].to_numpy()[None, :])
        weight_of = dict(zip(np.concatenate([*one["terms"], *two["terms"]]), np.concatenate([*one["weights"], *two["weights"]])))
        left, right, terms = _incidence(one["terms"], two["terms"])
        weights = np.array([weight_of[t] for t in terms])
        common = (left * weights) @ right.T
        either = (left @ weights)[:, None] + (right @ weights)[None, :] - common
        similarity = np.divide(common, either, out=np.zeros_like(common), where=either > 1e-12)
        order = np.argsort(np.where(linked, -similarity.round(DIGITS), np.inf), axis=1, kind="stable")[:, :k]
        row, column = np.repeat(np.arange(len(one)), order.shape[1]), order.ravel()
        row, column = (x[linked[row, column]] for x in (row, column))
        return pd.DataFrame({"pid": one["pid"].to_numpy()[row], "other": two["pid"].to_numpy()[column], "similarity": similarity[row, column]})

    return compare


def matching_patients(patient_terms: DataFrame, damaged: DataFrame, k: int = 10, block: int = 512) -> DataFrame:
    """(id, rank, match, similarity, genes): for each patient the ``k`` most similar others with a damaged gene in common.

    ``patient_terms`` has (patient, terms) once per patient, ``damaged`` has each (patient, gene_symbol) once.  The similarity is
    the weight of the terms that both have over that of the terms that either has; a term's weight is
    ln(patients / patients with it).  Ties go to the smaller id.  Patients without terms take no part.
    """
    terms = cut_lineage(patient_terms.where(F.size("terms") > 0).select("patient", "terms"))
    n = terms.count()
    carried = terms.select("patient", F.explode("terms").alias("term"))
    weight = carried.groupBy("term").agg(F.log(n / F.count(F.lit(1))).alias("weight"))
    weighted = carried.join(weight, "term").groupBy("patient").agg(F.collect_list(F.struct(F.xxhash64("term").alias("term"), "weight")).alias("t"))
    genes = damaged.groupBy("patient").agg(F.array_sort(F.collect_set("gene_symbol")).alias("genes"))
    members = cut_lineage(weighted.join(genes, "patient"))
    ids = dense_ids(members, "patient", "pid")
    numbered = cut_lineage(members.join(ids, "patient"))

    last = max(0, math.ceil(numbered.count() / block) - 1)
    own = F.floor(F.col("pid") / block).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(last)))
    lists = [
        "pid", F.transform("genes", lambda g: F.xxhash64(g)).alias("genes"),
        F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"),
    ]
    asking = numbered.select(own.alias("one"), every.alias("two"), F.lit(0).alias("side"), *lists)
    asked = numbered.select(every.alias("one"), own.alias("two"), F.lit(1).alias("side"), *lists)
    found = asking.unionByName(asked).groupBy("one", "two").applyInPandas(_matches(k), "pid long, other long, similarity double")

    order = Window.partitionBy("pid").orderBy(F.round("similarity", DIGITS).desc(), "other")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    mine = numbered.select("pid", F.col("patient").alias("id"), F.col("genes").alias("own_genes"))
    theirs = numbered.select(F.col("pid").alias("other"), F.col("patient").alias("match"), "genes")
    return best.join(mine, "pid").join(theirs, "other").select(
        "id", "rank", "match", "similarity", F.array_sort(F.array_intersect("own_genes", "genes")).alias("genes")
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
