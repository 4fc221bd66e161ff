"""Sinks: feature and matrix tables (Parquet), text reports and CSV predictions.

Every write fails rather than overwrite anything already at the path;
``outputs.replace_output`` gives each run a new one.  Single-file outputs
(a report, a CSV export) are ``repartition(1)`` after a sort: the upstream
plan stays parallel and only the final write is one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES_SCHEMA = "id STRING, features ARRAY<DOUBLE>"
MATRIX_SCHEMA = "id1 BIGINT, id2 BIGINT, sim DOUBLE"
ELEMENTS_SCHEMA = "id BIGINT, name STRING"
PREDICTIONS_HEADER = ["Patient ID", "Cluster ID"]


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write Parquet to a new ``path``."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def write_features(features: DataFrame, path: str) -> str:
    """Write (id, features[, ...]) vectors to a new folder ``path`` (see ``write_table``)."""
    return write_table(features, path)


def read_features(spark: SparkSession, path: str, schema: str = FEATURES_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_matrix(elements: DataFrame, matrix: DataFrame, path: str, clustered: bool = False) -> tuple[str, str]:
    """Write the element table (id, name) and the matrix (id1, id2, sim) side by side.

    The matrix is clustered by ``id1`` so that a reader fetching whole rows
    touches few files; a matrix that is ``clustered`` already is written as it is made.
    """
    e_path, m_path = f"{path.rstrip('/')}/elements", f"{path.rstrip('/')}/matrix"
    write_table(elements, e_path)
    write_table(matrix if clustered else matrix.repartition("id1").sortWithinPartitions("id1", "id2"), m_path)
    return e_path, m_path


def read_matrix(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    base = path.rstrip("/")
    return (
        spark.read.schema(ELEMENTS_SCHEMA).parquet(f"{base}/elements"),
        spark.read.schema(MATRIX_SCHEMA).parquet(f"{base}/matrix"),
    )


def write_text_lines(lines: DataFrame, path: str, order: str = "line_no", text: str = "line") -> str:
    """One text file holding ``text`` in ``order``."""
    lines.repartition(1).sortWithinPartitions(order).select(F.col(text).alias("value")).write.mode("errorifexists").text(path)
    return path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def write_predictions_csv(predictions: DataFrame, path: str, key: str = "id", cluster: str = "cluster") -> str:
    """One CSV file with the header 'Patient ID,Cluster ID' and one line per element."""
    out = predictions.select(
        F.col(key).cast("string").alias(PREDICTIONS_HEADER[0]),
        F.col(cluster).cast("int").alias(PREDICTIONS_HEADER[1]),
    )
    out.repartition(1).sortWithinPartitions(PREDICTIONS_HEADER[0]).write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.option("header", True).schema("patient_id STRING, cluster_id INT").csv(path)
    return raw
