"""Ancestry of patients from allele frequencies: a naive Bayes classifier trained on a reference panel.

Every variant is a feature that a patient carries or not.  The score of a group is
the sum of ln f over carried and ln(1 - f) over other variants.  That sum is split: the
part that is the same for everybody, as if nothing were carried, is one number per group, and each carried variant
adds ln f - ln(1 - f).  So the work grows with the calls, not with patients times variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def infer_groups(carriers: DataFrame, panel: DataFrame, targets: DataFrame, variant: list[str], prior: float = 10.0, tie: float = 1e-6) -> DataFrame:
    """(id, super_population, probability, n_variants) of every target that carries a variant of the panel.

    ``carriers`` has each (patient, variant columns) once; ``panel`` gives (patient, super_population) once per member.
    A group's frequency is drawn to the whole panel's by ``prior`` imaginary members.  Scores
    within ``tie`` of the best count as equal, and the smallest name wins.  Without a panel the result is empty.
    """
    known = cut_lineage(carriers.join(panel, "patient").select("patient", "super_population", *variant))
    sizes = known.groupBy("super_population").agg(F.count_distinct("patient").alias("m")).orderBy("super_population").collect()
    members = sum(row["m"] for row in sizes)
    p = (F.col("carriers") + 1.0) / F.lit(members + 2.0)
    counts = known.groupBy(*variant).agg(
        F.count(F.lit(1)).alias("carriers"),
        *(F.count_if(F.col("super_population") == row["super_population"]).alias(f"c{i}") for i, row in enumerate(sizes)),
    )
    frequency = [(F.col(f"c{i}") + prior * p) / (row["m"] + prior) for i, row in enumerate(sizes)]
    weights = cut_lineage(counts.select(
        *variant,
        *(F.log1p(-f).alias(f"absent{i}") for i, f in enumerate(frequency)),
        *((F.log(f) - F.log1p(-f)).alias(f"gain{i}") for i, f in enumerate(frequency)),
    ))
    base = weights.agg(*(F.sum(f"absent{i}") for i in range(len(sizes))), F.count(F.lit(1))).first()
    sums = targets.join(weights, variant).groupBy(F.col("patient").alias("id")).agg(
        F.count(F.lit(1)).alias("n_variants"), *(F.sum(f"gain{i}").alias(f"gain{i}") for i in range(len(sizes)))
    )
    scores = F.array(*(
        F.struct(F.lit(row["super_population"]).alias("name"), (F.col(f"gain{i}") + F.lit(base[i]).cast("double")).alias("score"))
        for i, row in enumerate(sizes)
    )).cast("array<struct<name:string,score:double>>")
    top = F.array_max(F.transform("scores", lambda s: s["score"]))
    best = F.array_min(F.filter("scores", lambda s: s["score"] >= F.col("top") - tie))
    total = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s["score"] - F.col("top")))
    return (
        sums.withColumn("scores", scores).withColumn("top", top).withColumn("best", best)
        .select("id", F.col("best.name").alias("super_population"), (F.exp(F.col("best.score") - F.col("top")) / total).alias("probability"), "n_variants")
    )
