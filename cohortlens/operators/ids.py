"""Dense 0-based ids in sort order, without a single-partition window.

The distinct values are range-partitioned and sorted, each partition's size is
counted, and a row's id is its partition's offset plus its position inside the
partition (the DataFrame form of ``zipWithIndex``).  Only one row per
partition reaches the small offset table, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def dense_ids(df: DataFrame, column: str, id_column: str = "id", name_column: str | None = None) -> DataFrame:
    """(id, value): distinct values of ``column`` numbered 0..n-1 in ascending order."""
    out_name = name_column or column
    values = df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    ordered = (
        values.repartitionByRange("_v")
        .sortWithinPartitions("_v")
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_r", F.monotonically_increasing_id())
    )
    ordered = cut_lineage(ordered)
    sizes = ordered.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_r").alias("_r0"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return ordered.join(F.broadcast(offsets), "_p").select(
        (F.col("_off") + F.col("_r") - F.col("_r0")).cast("bigint").alias(id_column),
        F.col("_v").alias(out_name),
    )
