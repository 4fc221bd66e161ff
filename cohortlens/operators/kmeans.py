"""K-Means: assignment to given centres, Lloyd rounds, pyspark.ml fits, pruning.

Centres are at most k rows.  They enter the per-point expression as one
scalar-subquery array, and each point's nearest centre is an ``array_min``
over (squared distance, cluster) structs, so ties go to the lower cluster and
no join with the centre table is needed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vectors import mean_vector, squared_euclidean
from ..session import cut_lineage


def nearest_centre(points: DataFrame, centres: DataFrame, key: str = "id", features: str = "features") -> DataFrame:
    """(id, cluster, dist, features): nearest centre by Euclidean distance, ties to the lower cluster."""
    cs = centres.agg(F.array_sort(F.collect_list(F.struct("cluster", "center"))).alias("c")).scalar()
    # The centre array is projected first: a subquery may not sit inside a lambda.
    staged = points.select(key, features, cs.alias("_cs"))
    scored = F.transform(
        F.col("_cs"),
        lambda c: F.struct(squared_euclidean(F.col(features), c["center"]).alias("d2"), c["cluster"].alias("cluster")),
    )
    best = F.array_min(scored)
    return staged.select(
        key,
        best["cluster"].cast("int").alias("cluster"),
        F.sqrt(best["d2"]).alias("dist"),
        features,
    )


def initial_centres_from_smallest(points: DataFrame, k: int, key: str = "id", features: str = "features") -> DataFrame:
    """The vectors of the k smallest ids as centres 0..k-1 in id order (a top-k)."""
    first = points.select(key, features).orderBy(key).limit(k)
    ranked = first.select(
        F.row_number().over(Window.orderBy(key)).alias("r"),
        F.col(features).alias("center"),
    )
    return ranked.select((F.col("r") - F.lit(1)).cast("int").alias("cluster"), "center")


def move_centres(assigned: DataFrame, centres: DataFrame, dims: int, features: str = "features") -> DataFrame:
    """Each centre moves to the mean of its points; a centre with none stays."""
    moved = assigned.groupBy("cluster").agg(mean_vector(features, dims).alias("center"))
    kept = centres.join(moved.select("cluster"), "cluster", "left_anti")
    return moved.unionByName(kept)


def lloyd(points: DataFrame, centres: DataFrame, dims: int, rounds: int = 3, key: str = "id", features: str = "features") -> tuple[DataFrame, DataFrame]:
    """Deterministic Lloyd rounds; returns (last assignment, centres after the last move)."""
    assigned = None
    for _ in range(rounds):
        assigned = nearest_centre(points, centres, key, features)
        centres = cut_lineage(move_centres(assigned, centres, dims, features))
    return assigned, centres


def wssse(points: DataFrame, centres: DataFrame, key: str = "id", features: str = "features") -> DataFrame:
    a = nearest_centre(points, centres, key, features)
    return a.agg(F.sum(F.col("dist") * F.col("dist")).alias("wssse"), F.count(F.lit(1)).alias("n"))


def centres_long(centres: DataFrame) -> DataFrame:
    """(cluster, dim, value) from (cluster, center)."""
    return centres.select("cluster", F.posexplode("center").alias("dim", "value")).select(
        "cluster", F.col("dim").cast("int"), "value"
    )


def fit(points: DataFrame, k: int, max_iter: int = 20, seed: int = 1, features: str = "features"):
    """pyspark.ml K-Means on an ARRAY<DOUBLE> column; tol 0 so a converged fit has exact means."""
    data = points.select("*", array_to_vector(F.col(features)).alias("_v"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=0.0, featuresCol="_v", predictionCol="cluster").fit(data)
    return model


def model_centres(model, spark) -> DataFrame:
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster INT, center ARRAY<DOUBLE>")


def predict(model, points: DataFrame, key: str = "id", features: str = "features") -> DataFrame:
    data = points.select(key, array_to_vector(F.col(features)).alias("_v"))
    out = model.setFeaturesCol("_v").setPredictionCol("cluster").transform(data)
    return out.select(key, F.col("cluster").cast("int").alias("cluster"))


def fit_centres(points: DataFrame, k: int, max_iter: int = 20, seed: int = 1, features: str = "features") -> DataFrame:
    model = fit(points, k, max_iter, seed, features)
    return model_centres(model, points.sparkSession)


def best_of(points: DataFrame, k: int, runs: int = 5, max_iter: int = 20, seed: int = 1, key: str = "id", features: str = "features", parallel: int = 5) -> DataFrame:
    """Fit once per seed and keep the assignment of the lowest training cost (ties: first seed).

    The input is materialised once and the seeded fits are submitted as
    concurrent Spark jobs, so a small input does not pay for the fits one after
    another and a large one is derived from its source only once.
    """
    data = cut_lineage(points.select(key, features))
    seeds = [seed + r for r in range(runs)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, runs))) as pool:
        models = list(pool.map(lambda s: fit(data, k, max_iter, s, features), seeds))
    costs = [m.summary.trainingCost for m in models]
    best = min(range(runs), key=lambda r: (costs[r], r))
    return predict(models[best], data, key, features)


def small_cluster_members(assignment: DataFrame, limit: int, key: str = "id") -> DataFrame:
    """(id, cluster, size) of members of clusters with at most ``limit`` members."""
    sizes = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return assignment.join(sizes.where(F.col("size") <= F.lit(limit)), "cluster").select(key, "cluster", "size")


def pruned(points: DataFrame, k: int, limit: int = 0, max_iter: int = 20, seed: int = 1, key: str = "id", features: str = "features") -> tuple[DataFrame, int]:
    """Fit, drop members of clusters of size <= limit, refit while some were dropped and n > k.

    Returns the final assignment (of the kept points only) and the number of
    fits.  Every round but the last drops at least one point, so the loop ends.
    """
    current = cut_lineage(points.select(key, features))
    n = current.count()
    rounds = 0
    while True:
        rounds += 1
        model = fit(current, k, max_iter, seed, features)
        assignment = cut_lineage(predict(model, current, key, features))
        outliers = small_cluster_members(assignment, limit, key)
        dropped = outliers.count()
        if dropped == 0:
            return assignment, rounds
        current = cut_lineage(current.join(outliers.select(key), key, "left_anti"))
        n -= dropped
        if n <= k:
            # Too few points left to refit: keep the last fit's labels of the kept points.
            return assignment.join(current.select(key), key, "left_semi"), rounds
