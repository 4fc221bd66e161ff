"""DataFrame-in, DataFrame-out operators of the cohort workload."""
