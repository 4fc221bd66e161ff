"""Curate variant calls from a stream: validate, quarantine, keep the latest version per call.

Validation: call_id, patient and pos present, chr one of 1..22, X, Y, MT,
impact one of the four levels, consensus_maf in [0, 1] when present.  Invalid
rows go to the quarantine log; valid rows are appended to the change log as they
are.  The curated table is the latest version per call over the whole log, so
late and out-of-order deliveries are merged whatever order they arrive in, and
whole rows are shuffled and sorted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoding import IMPACTS
from ..session import state_path, unique_name
from ..sources.tables import VARIANT_CALLS, table_path
from . import keyed_log as L

# Chromosome names accepted by validation.
CHROMOSOMES = [str(i) for i in range(1, 23)] + ["X", "Y", "MT"]


def valid_call() -> Column:
    maf = F.col("consensus_maf")
    return F.coalesce(
        F.col("call_id").isNotNull()
        & F.col("patient").isNotNull()
        & F.col("pos").isNotNull()
        & F.col("chr").isin(CHROMOSOMES)
        & F.col("snpeff_impact").isin(IMPACTS)
        & (maf.isNull() | ((maf >= F.lit(0.0)) & (maf <= F.lit(1.0)))),
        F.lit(False),
    )


def curate_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Run the curation stream over everything available at ``source``."""
    changes, quarantine = f"{out_dir}/changes", f"{out_dir}/quarantine"
    columns = [f.name for f in VARIANT_CALLS.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_ok", valid_call())
        L.write_batch(flagged.where(~F.col("_ok")).drop("_ok"), quarantine, batch_id)
        L.write_batch(flagged.where(F.col("_ok")).select(*columns), changes, batch_id)

    stream = L.file_stream(spark, source, VARIANT_CALLS, max_files_per_trigger)
    L.run(stream, handle, f"{out_dir}/_checkpoint")


def compact(spark: SparkSession, out_dir: str) -> DataFrame:
    columns = [f.name for f in VARIANT_CALLS.fields]
    log = L.read_log(spark, f"{out_dir}/changes", VARIANT_CALLS).select(*columns)
    # Dealt by call first, the rows need no sort of their own before the shuffle.
    return L.pick_per_key(log.repartition("call_id"), "call_id", ["loaded_at"], latest=True).select(*columns)


def curate_variant_calls(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the call table, write quarantine and the curated table; return the curated table."""
    out_dir = state_path(spark, "curated_calls", output_dir, table_path(data_dir, "variant_calls"))
    curate_stream(spark, table_path(data_dir, "variant_calls"), out_dir)
    curated = compact(spark, out_dir)
    path = f"{out_dir}/curated/{unique_name('run')}"
    curated.write.mode("errorifexists").parquet(path)
    return spark.read.schema(VARIANT_CALLS).parquet(path)


def quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    out_dir = state_path(spark, "curated_calls", output_dir, table_path(data_dir, "variant_calls"))
    return L.read_log(spark, f"{out_dir}/quarantine", VARIANT_CALLS)
