"""Daily arrival counts of variant calls from a stream.

A call is one call_id, counted on the UTC day of its earliest ``loaded_at``;
it is late when that earliest arrival is more than ``late_days`` after the
row's ``called_at``.  Every batch logs the earliest arrival per call inside
the batch; the daily table takes the earliest per call over the whole log, so
re-deliveries and restarts never add calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import state_path, unique_name
from ..sources.tables import VARIANT_CALLS, table_path
from . import keyed_log as L

ARRIVALS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("called_at", T.TimestampType()),
])


def arrivals_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    log = f"{out_dir}/arrivals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("call_id").isNotNull() & F.col("loaded_at").isNotNull()).select("call_id", "loaded_at", "called_at")
        L.write_batch(L.pick_per_key(rows, "call_id", ["loaded_at", "called_at"], latest=False), log, batch_id)

    stream = L.file_stream(spark, source, VARIANT_CALLS, max_files_per_trigger)
    L.run(stream, handle, f"{out_dir}/_checkpoint")


def daily_table(arrivals: DataFrame, late_days: int = 7) -> DataFrame:
    first = L.pick_per_key(arrivals.select("call_id", "loaded_at", "called_at"), "call_id", ["loaded_at", "called_at"], latest=False)
    late = F.col("loaded_at") > F.col("called_at") + F.make_interval(days=F.lit(late_days))
    return first.groupBy(F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone())).alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(F.coalesce(late, F.lit(False))).alias("n_late")
    )


def daily_call_load(spark: SparkSession, data_dir: str, output_dir: str | None = None, late_days: int = 7) -> DataFrame:
    out_dir = state_path(spark, "daily_call_load", output_dir, table_path(data_dir, "variant_calls"))
    arrivals_stream(spark, table_path(data_dir, "variant_calls"), out_dir)
    table = daily_table(L.read_log(spark, f"{out_dir}/arrivals", ARRIVALS), late_days)
    path = f"{out_dir}/daily/{unique_name('run')}"
    table.write.mode("errorifexists").parquet(path)
    return spark.read.schema("load_date DATE, n_calls BIGINT, n_late BIGINT").parquet(path)
