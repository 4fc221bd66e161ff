"""A catalogue of all variants with their carriers in each cohort, kept up to date from a stream of calls.

Every batch logs the latest version of each of its calls, with the few columns that the
catalogue needs.  The catalogue is built from the latest version of each call in the whole log.  So
a correction takes a carrier away again, whatever order rows arrive in and however the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.encoding import is_disease
from ..functions.predicates import passing
from ..operators.candidates import VARIANT
from ..session import state_path
from ..sources.outputs import replace_output
from ..sources.tables import VARIANT_CALLS, table_path
from . import keyed_log as L

VERSIONS = T.StructType(
    [VARIANT_CALLS["call_id"], VARIANT_CALLS["loaded_at"], VARIANT_CALLS["patient"], *(VARIANT_CALLS[c] for c in VARIANT), T.StructField("passes", T.BooleanType())]
)


def log_versions(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Log everything that is new at ``source`` since the last run; a stopped run goes on where it stopped."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("passes", F.coalesce(passing(), F.lit(False))).select(*VERSIONS.names)
        L.write_batch(L.pick_per_key(rows, "call_id", ["loaded_at"], latest=True), f"{out_dir}/versions", batch_id)

    L.run(L.file_stream(spark, source, VARIANT_CALLS, max_files_per_trigger), handle, f"{out_dir}/_checkpoint")


def catalogue(versions: DataFrame) -> DataFrame:
    """(variant, disease_carriers, healthy_carriers, last_change) of every variant that somebody carries.

    ``last_change`` is the latest arrival among the current versions of the variant's calls, passing or not.
    """
    current = L.pick_per_key(versions.select(*VERSIONS.names), "call_id", ["loaded_at"], latest=True)
    held = current.groupBy(*VARIANT, "patient").agg(F.max("passes").alias("carries"), F.max("loaded_at").alias("loaded_at"))
    disease = is_disease("patient")
    return held.groupBy(*VARIANT).agg(
        F.count_if(F.col("carries") & disease).alias("disease_carriers"),
        F.count_if(F.col("carries") & ~disease).alias("healthy_carriers"),
        F.max("loaded_at").alias("last_change"),
    ).where(F.col("disease_carriers") + F.col("healthy_carriers") > 0)


def variant_catalogue(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Take in the calls that are new in ``data_dir``, write the catalogue in place of the last one, and return it."""
    source = table_path(data_dir, "variant_calls")
    out_dir = state_path(spark, "variant_catalogue", output_dir, source)
    log_versions(spark, source, out_dir)
    table = catalogue(L.read_log(spark, f"{out_dir}/versions", VERSIONS))
    path = replace_output(spark, "catalogue", lambda p: table.write.parquet(p), out_dir)
    return spark.read.schema(table.schema).parquet(path)
