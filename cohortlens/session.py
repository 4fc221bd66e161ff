"""Spark session helpers: a tuned builder and the shared work folder.

The work folder is the cluster's ``spark.checkpoint.dir``.  Iterative operators
cut lineage by checkpointing there, and jobs that write outputs default to a
sub-folder of it.  A session without one only gets a private folder when it
runs in local mode; on a cluster the setting must be given.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "cohortlens.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "cohortlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with AQE, skew-join handling and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, taking a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative operators need a shared folder"
        )
    folder = tempfile.mkdtemp(prefix="cohortlens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables unless given a path."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    # The configured folder stays the same in every session; Spark's own folder below it does not.
    base = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)).rstrip("/")
    return f"{base}/cohortlens-output"


def output_path(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """A new folder for one run's output ``name``: nothing already there is replaced."""
    return f"{state_path(spark, name, output_dir)}/{unique_name('run')}"


def state_path(spark: SparkSession, name: str, output_dir: str | None = None, source: str | None = None) -> str:
    """The stable folder of a stream's checkpoint and log, kept across runs; each source has its own."""
    root = (output_dir or output_root(spark)).rstrip("/")
    return f"{root}/{name}" + (f"-{hashlib.md5(source.encode()).hexdigest()[:12]}" if source else "")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the reliable checkpoint folder.

    Loops call this every round so that plans stay short and a lost executor
    only recomputes from the last checkpoint, never from the scan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the checkpoint folder.

    Other than a checkpoint, the table brings no constraints of its old plan along
    (in a loop of joins they multiply), and its size is known, so joins with a small one are
    broadcast under the session's limit.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{unique_name('table')}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
