"""A per-batch keyed log: stream rows into idempotent batch folders, compact by key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BatchWriter = Callable[[DataFrame, int], None]


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or one file (its folder, filtered by name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def write_batch(df: DataFrame, log_path: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder under the stream's log.

    Only a replay of the same batch id (after a failure) meets an existing
    folder, and that folder is this stream's own earlier attempt at the batch.
    """
    df.write.mode("overwrite").parquet(f"{log_path.rstrip('/')}/batch={batch_id}")


def run(stream: DataFrame, handle: BatchWriter, checkpoint: str, once: bool = True, timeout_s: int | None = None):
    """Run ``handle`` on every micro-batch; with ``once`` process what is available, then stop."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination(timeout_s)
    return query


def read_log(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    """All batches of a log; an empty log reads as no rows of ``schema``."""
    try:
        return spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])).parquet(log_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("bigint"))


def pick_per_key(df: DataFrame, key: str, order: list[str], latest: bool) -> DataFrame:
    """One row per key: the one with the largest (``latest``) or smallest ``order`` tuple."""
    cols = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in cols])
    order_s = F.struct(*[F.col(c) for c in order])
    pick = F.max_by(row, order_s) if latest else F.min_by(row, order_s)
    return df.groupBy(key).agg(pick.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])
