"""Named outputs that a later run replaces as a whole.

Each run writes to a folder of its own and is then recorded as the current version of
its output.  Readers ask for the current version: they see the earlier one until
the new one is complete, and never a mixture or two copies.  Nothing is deleted, so a folder that
something else wrote is safe even if it bears the output's name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..session import output_path, state_path


def _versions(spark: SparkSession, name: str, output_dir: str | None) -> str:
    return f"{state_path(spark, name, output_dir)}/versions"


def replace_output(spark: SparkSession, name: str, write: Callable[[str], object], output_dir: str | None = None) -> str:
    """Let ``write`` fill a new folder, make that the current version of ``name``, and return its path."""
    path = output_path(spark, name, output_dir)
    write(path)
    version = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("written_at"))
    version.write.mode("append").parquet(_versions(spark, name, output_dir))
    return path


def current_output(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """Path of the version of ``name`` that was completed last."""
    return spark.read.parquet(_versions(spark, name, output_dir)).agg(F.max_by("path", "written_at")).first()[0]
