"""Samples whose calls look unlike their cohort's, by robust statistics.

A measure is unusual if it lies more than three scaled median absolute deviations from the
median of the cohort.  Medians are exact and come from positions in one distributed sort, so no task
holds a cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.encoding import cohort_of
from ..functions.predicates import PASS
from ..session import cut_lineage
from .ids import dense_ids

MEASURES = ["mean_depth", "n_calls", "pass_share", "ts_tv"]
# Makes the median absolute deviation of normally distributed values equal to their standard deviation.
MAD_SCALE = 1.4826


def exact_medians(values: DataFrame, groups: list[str], key: str, value: str = "value") -> DataFrame:
    """(groups, median): the middle value of each group, or the mean of the two middle ones; nulls are skipped.

    ``key`` tells the rows of a group apart.
    """
    rows = values.where(F.col(value).isNotNull()).select(F.struct(*groups, value, key).alias("row"))
    ordered = dense_ids(rows, "row", "place").select("place", "row.*")
    middle = ordered.groupBy(*groups).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    low = F.col("first") + F.floor((F.col("n") - 1) / 2)
    high = F.col("first") + F.floor(F.col("n") / 2)
    return ordered.join(middle, groups).where(F.col("place").isin(low, high)).groupBy(*groups).agg(F.avg(value).alias("median"))


def call_measures(calls: DataFrame) -> DataFrame:
    """(patient, n_calls, pass_share, mean_depth, ts_tv) from one current version per call.

    ``ts_tv`` is the ratio of A-G and C-T changes to other changes of one base, null without any of the latter.
    """
    letters = ["A", "C", "G", "T"]
    swap = F.col("reference").isin(letters) & F.col("alternative").isin(letters) & (F.col("reference") != F.col("alternative"))
    transition = F.concat("reference", "alternative").isin("AG", "GA", "CT", "TC")
    return calls.groupBy("patient").agg(
        F.count(F.lit(1)).alias("n_calls"),
        (F.count_if(F.col("filters") == PASS) / F.count(F.lit(1))).alias("pass_share"),
        F.avg("read_depth").alias("mean_depth"),
        F.try_divide(F.count_if(swap & transition).cast("double"), F.count_if(swap & ~transition).cast("double")).alias("ts_tv"),
    )


def sample_outliers(calls: DataFrame, rejects: DataFrame, limit: float = 3.0) -> DataFrame:
    """Each patient's measures, those in which it is unusual in its cohort, and whether it is rejected already."""
    samples = cut_lineage(call_measures(calls))
    pairs = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES))
    long = samples.select("patient", cohort_of("patient").alias("cohort"), F.inline(pairs))
    groups = ["cohort", "measure"]
    apart = cut_lineage(long.join(exact_medians(long, groups, "patient"), groups).withColumn("value", F.abs(F.col("value") - F.col("median"))).drop("median"))
    spread = exact_medians(apart, groups, "patient")
    unusual = apart.join(spread, groups).where(F.col("value") > limit * MAD_SCALE * F.col("median"))
    named = unusual.groupBy("patient").agg(F.array_sort(F.collect_set("measure")).alias("outlier_in"))
    rejected = rejects.select("patient").distinct().withColumn("listed", F.lit(True))
    return samples.join(named, "patient", "left").join(rejected, "patient", "left").select(
        "patient", "n_calls", "pass_share", "mean_depth", "ts_tv",
        F.coalesce("outlier_in", F.array().cast("array<string>")).alias("outlier_in"), F.coalesce("listed", F.lit(False)).alias("rejected"),
    )
