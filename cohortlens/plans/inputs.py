"""Derived inputs shared by the queries: quality calls, CADD points, clinical vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoding import SYMPTOMS, decimal_number, decision_label, yes_no_flag
from ..operators import features as C
from ..sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def quality_calls(spark: SparkSession, data_dir: str, chromosome: str = "22") -> DataFrame:
    return C.quality_calls(table(spark, data_dir, "variant_calls"), chromosome)


def cadd_stats(spark: SparkSession, data_dir: str, without_rejects: bool = False) -> DataFrame:
    calls = table(spark, data_dir, "variant_calls")
    if without_rejects:
        calls = calls.join(table(spark, data_dir, "sample_rejects").select("patient"), "patient", "left_anti")
    return C.cadd_statistics(C.score_pairs(calls))


def raw_cadd_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, features): unstandardised [cadd_mean, cadd_var, n_high]."""
    return C.cadd_vectors(cadd_stats(spark, data_dir))


def cadd_points(spark: SparkSession, data_dir: str, without_rejects: bool = False) -> DataFrame:
    """(id, features): standardised [cadd_mean, cadd_var, n_high] across patients."""
    calls = table(spark, data_dir, "variant_calls")
    rejects = table(spark, data_dir, "sample_rejects") if without_rejects else None
    return C.standardised_cadd_vectors(calls, rejects)


def clinical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(visit_id, temperature, five flags, label) of every visit."""
    v = table(spark, data_dir, "clinical_visits")
    return v.select(
        "visit_id",
        decimal_number("temperature").alias("temperature"),
        *[yes_no_flag(s).alias(s) for s in SYMPTOMS],
        decision_label("inflammation", "nephritis").alias("label"),
    )


def clinical_vectors(spark: SparkSession, data_dir: str, standardise: bool = True) -> DataFrame:
    """(visit_id, label, features): 6 entries per visit with a readable temperature."""
    rows = clinical_rows(spark, data_dir).where(F.col("temperature").isNotNull())
    cols = ["temperature", *SYMPTOMS]
    if standardise:
        rows = C.standardise_columns(rows, cols)
    return rows.select("visit_id", "label", F.array(*cols).alias("features"))
