"""Cohort analytics on Spark.

Select cohorts of patients from variant calls, build aligned and summary
features, compute pairwise similarities, cluster (K-Means, density-based,
affinity-threshold), score and profile the clusters.  Every operator takes and
returns DataFrames; nothing is collected to the driver beyond bounded scalars.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
