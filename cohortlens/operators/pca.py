"""Covariance and principal components of fixed-length vectors.

The covariance matrix is one grouped aggregate (d^2 ``covar_samp`` terms); the
components come from ``pyspark.ml.feature.PCA``, whose d x d eigen problem is
solved on the driver; ``components`` serves rows that are too wide for that.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def covariance(vectors: DataFrame, dims: int, features: str = "features") -> DataFrame:
    """(i, j, value): sample covariance of entries i and j."""
    x = F.col(features)
    cells = [
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.covar_samp(x[i], x[j]).alias("value"))
        for i in range(dims)
        for j in range(dims)
    ]
    return vectors.agg(F.array(*cells).alias("c")).select(F.explode("c").alias("c")).select("c.i", "c.j", "c.value")


def fit(vectors: DataFrame, k: int, dims: int, features: str = "features"):
    """Principal components; the driver solves the dims x dims covariance matrix, so dims sets its memory."""
    data = vectors.select(array_to_vector(F.col(features)).alias("_v"))
    return PCA(k=k, inputCol="_v", outputCol="_p").fit(data)


def loadings(model, spark) -> DataFrame:
    """(component, dim, loading) of a fitted PCA model (k x d values)."""
    pc = model.pc.toArray()
    rows = [(c, d, float(pc[d, c])) for c in range(pc.shape[1]) for d in range(pc.shape[0])]
    return spark.createDataFrame(rows, "component INT, dim INT, loading DOUBLE")


def project(model, vectors: DataFrame, keep: list[str], features: str = "features") -> DataFrame:
    """Projection on the components without centring; columns x, y for the first two."""
    data = vectors.select(*keep, array_to_vector(F.col(features)).alias("_v"))
    out = model.setInputCol("_v").setOutputCol("_p").transform(data).select(*keep, vector_to_array("_p").alias("_p"))
    return out.select(*keep, F.col("_p")[0].alias("x"), F.col("_p")[1].alias("y"))
