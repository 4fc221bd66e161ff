"""Grouping, alignment and feature construction.

Per-patient statistics are grouped aggregates (partial aggregation before the
shuffle, so a proband holding a tenth of all calls costs one row per map task).
Cohort-wide statistics used for standardisation enter as scalar subqueries,
which Spark evaluates once and inlines; no join with a one-row table and no
driver round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..functions.encoding import IMPACTS, cohort_of
from ..session import cut_lineage
from .ids import dense_ids

# Allele slots of the one-hot encoding, in feature order.
ALLELE_SLOTS = ["A", "C", "T", "G"]
# CADD phred score above which a variant counts as high-scoring (strict).
HIGH_CADD = 17.0


def quality_calls(calls: DataFrame, chromosome: str = "22") -> DataFrame:
    return calls.where(P.quality(chromosome)).select("patient", "pos", "alternative")


def distinct_variants(qcalls: DataFrame) -> DataFrame:
    return qcalls.select("patient", "pos", "alternative").distinct()


def variants_by_patient(qcalls: DataFrame) -> DataFrame:
    """(patient, variants): distinct (pos, alternative) structs sorted by pos then allele."""
    return distinct_variants(qcalls).groupBy("patient").agg(
        F.array_sort(F.collect_list(F.struct("pos", "alternative"))).alias("variants")
    )


def variant_counts(qcalls: DataFrame) -> DataFrame:
    return distinct_variants(qcalls).groupBy("patient").agg(F.count(F.lit(1)).alias("n"))


def position_universe(qcalls: DataFrame) -> DataFrame:
    return qcalls.select("pos").distinct()


def first_allele(qcalls: DataFrame) -> DataFrame:
    """(patient, pos, allele, n_alleles): the smallest allele where several were called."""
    return qcalls.groupBy("patient", "pos").agg(
        F.min("alternative").alias("allele"),
        F.count_distinct("alternative").alias("n_alleles"),
    )


def onehot_columns(allele: str | Column = "alternative") -> list[Column]:
    a = F.col(allele) if isinstance(allele, str) else allele
    return [
        F.when(a == F.lit(s), F.lit(1.0)).otherwise(F.lit(0.0)).alias(s.lower()) for s in ALLELE_SLOTS
    ]


def onehot_alleles(qcalls: DataFrame) -> DataFrame:
    return distinct_variants(qcalls).select("patient", "pos", "alternative", *onehot_columns("alternative"))


def aligned_vectors(qcalls: DataFrame, patients: DataFrame | None = None) -> DataFrame:
    """(id, features): 4 entries per universe position (slots A, C, T, G), in position order.

    The universe is the distinct positions of ``qcalls`` (restricted to
    ``patients`` when given).  Each patient's sparse (slot index, 1.0)
    entries are gathered per patient and densified with one ``transform``
    over the index range, so no patient x position frame is materialised.
    """
    if patients is not None:
        qcalls = qcalls.join(patients.select("patient"), "patient", "left_semi")
    alleles = qcalls.groupBy("patient", "pos").agg(F.min("alternative").alias("allele"))
    universe = dense_ids(alleles, "pos", id_column="idx")
    width = universe.agg(F.count(F.lit(1))).scalar()
    slot = F.array_position(F.array(*[F.lit(s) for s in ALLELE_SLOTS]), F.col("allele"))
    entries = (
        alleles.join(universe, "pos")
        .where(slot > 0)
        .select("patient", (F.col("idx") * F.lit(4) + slot - F.lit(1)).alias("k"))
    )
    sparse = entries.groupBy("patient").agg(F.collect_list("k").alias("ks"))
    members = alleles.select("patient").distinct()
    ks = F.coalesce(F.col("ks"), F.array().cast("array<bigint>"))
    # The width is staged as a column first: a subquery may not sit inside a
    # higher-order function.
    staged = members.join(sparse, "patient", "left").select("patient", ks.alias("ks"), (width * F.lit(4)).alias("_w"))
    ks = F.col("ks")
    # Dense vector in O(width log width): the missing slots as zeros, the set
    # slots as ones, sorted by slot index.
    missing = F.array_except(F.sequence(F.lit(0).cast("bigint"), F.col("_w") - F.lit(1)), ks)
    entries_arr = F.concat(
        F.transform(missing, lambda i: F.struct(i.alias("k"), F.lit(0.0).alias("v"))),
        F.transform(ks, lambda i: F.struct(i.alias("k"), F.lit(1.0).alias("v"))),
    )
    dense = staged.select(
        F.col("patient").alias("id"),
        F.transform(F.array_sort(entries_arr), lambda e: e["v"]).alias("features"),
    )
    return dense


def patient_position_frame(qcalls: DataFrame, tiles: int | None = None) -> DataFrame:
    """(patient, pos, allele) over patients x universe; allele null where the patient has none.

    A patient's alleles travel with the patient to each tile of positions, so the frame itself is never shuffled.
    """
    from .pairs import join_on_tiles, tile_count

    patients, positions = qcalls.select("patient").distinct(), qcalls.select("pos").distinct()
    rows, columns = tile_count(patients, tiles), tile_count(positions, tiles)
    row = F.pmod(F.xxhash64("patient"), F.lit(rows)).cast("int").alias("_a")
    column = F.pmod(F.xxhash64("pos"), F.lit(columns)).cast("int").alias("_b")
    alleles = qcalls.where(F.col("pos").isNotNull()).groupBy("patient", "pos").agg(F.min("alternative").alias("allele"))
    held = alleles.groupBy("patient", column).agg(F.map_from_entries(F.collect_list(F.struct("pos", "allele"))).alias("held"))
    left = patients.select("patient", row, F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("_b")).join(held, ["patient", "_b"], "left")
    right = positions.select("pos", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("_a"), column)
    return join_on_tiles(left, right, rows * columns).select("patient", "pos", F.try_element_at("held", F.col("pos")).alias("allele"))


# ---------------------------------------------------------------------------
# CADD statistics over distinct (score, impact) pairs


def score_pairs(calls: DataFrame, predicate: Column | None = None, distinct: bool = True) -> DataFrame:
    """(patient, cadd_phred, snpeff_impact) of rows under ``predicate`` (rare and scored by default)."""
    pred = P.rare_scored() if predicate is None else predicate & F.col("cadd_phred").isNotNull()
    rows = calls.where(pred).select("patient", "cadd_phred", "snpeff_impact")
    return rows.distinct() if distinct else rows


def cadd_statistics(pairs: DataFrame) -> DataFrame:
    """(patient, cadd_mean, cadd_var, n_high); variance of a single pair is 0.0."""
    return pairs.groupBy("patient").agg(
        F.avg("cadd_phred").alias("cadd_mean"),
        F.coalesce(F.var_samp("cadd_phred"), F.lit(0.0)).alias("cadd_var"),
        F.count_if(F.col("cadd_phred") > F.lit(HIGH_CADD)).alias("n_high"),
    )


def impact_counts(pairs: DataFrame) -> DataFrame:
    """(patient, n_high, n_moderate, n_low, n_modifier): pairs per impact level, exact match."""
    return pairs.groupBy("patient").agg(
        *[F.count_if(F.col("snpeff_impact") == F.lit(i)).alias(f"n_{i.lower()}") for i in IMPACTS]
    )


def cadd_vectors(stats: DataFrame) -> DataFrame:
    return stats.select(
        F.col("patient").alias("id"),
        F.array(F.col("cadd_mean"), F.col("cadd_var"), F.col("n_high").cast("double")).alias("features"),
    )


def standardise_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - mean) / sample std per column across rows; 0.0 when the std is 0 or undefined.

    All means and deviations come from one aggregate, a single scalar subquery
    that Spark evaluates once however many columns refer to it.
    """
    cols = [c for c in df.columns if c in columns]
    moments = df.agg(
        F.struct(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)])
    ).scalar()
    index = {c: i for i, c in enumerate(cols)}
    out = []
    for c in df.columns:
        if c in index:
            mean, std = moments.getField(f"m{index[c]}"), moments.getField(f"s{index[c]}")
            z = F.when(F.coalesce(std, F.lit(0.0)) > F.lit(0.0), (F.col(c) - mean) / std).otherwise(F.lit(0.0))
            out.append(z.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def standardise_vectors(df: DataFrame, dims: int, features: str = "features", first: int = 0, count: int | None = None) -> DataFrame:
    """Standardise entries ``first .. first+count-1`` of a fixed-length vector; others unchanged."""
    count = dims - first if count is None else count
    names = [f"_x{i}" for i in range(dims)]
    wide = df.select(*[c for c in df.columns if c != features], *[F.col(features)[i].alias(n) for i, n in enumerate(names)])
    scaled = standardise_columns(wide, names[first : first + count])
    keep = [c for c in df.columns if c != features]
    return scaled.select(*keep, F.array(*[F.col(n) for n in names]).alias(features)).select(*df.columns)


def slice_vectors(df: DataFrame, features: str = "features", head: int = 3, tail: int = 4) -> DataFrame:
    return df.select(
        "id",
        F.slice(F.col(features), 1, head).alias("head"),
        F.slice(F.col(features), -tail, tail).alias("tail"),
    )


def append_extras(scaled: DataFrame, extras: DataFrame, key: str = "id") -> DataFrame:
    """features = scaled features followed by unscaled extras (inner join on the id)."""
    return scaled.join(extras.select(key, F.col("features").alias("_e")), key).select(
        key, F.concat(F.col("features"), F.col("_e")).alias("features")
    )


def cadd_features_both(calls: DataFrame, chromosome: str = "22") -> DataFrame:
    """CADD statistics under the quality filter only, null scores skipped, with the cohort."""
    pairs = score_pairs(calls, P.quality(chromosome))
    stats = cadd_statistics(pairs)
    return stats.select("patient", cohort_of("patient").alias("cohort"), "cadd_mean", "cadd_var", "n_high")


def standardised_cadd_vectors(calls: DataFrame, rejects: DataFrame | None = None) -> DataFrame:
    """(id, features): standardised [cadd_mean, cadd_var, n_high] of rare scored pairs."""
    rows = calls if rejects is None else calls.join(rejects.select("patient"), "patient", "left_anti")
    # One row per patient: materialised so that the moments and the scaling
    # read it instead of aggregating the calls twice.
    stats = cut_lineage(cadd_statistics(score_pairs(rows)).withColumn("n_high", F.col("n_high").cast("double")))
    z = standardise_columns(stats, ["cadd_mean", "cadd_var", "n_high"])
    return cadd_vectors(z)


def cadd_impact_vectors(calls: DataFrame, rejects: DataFrame | None = None) -> DataFrame:
    """(id, features): standardised CADD statistics then four unscaled impact counts (7 entries)."""
    rows = calls if rejects is None else calls.join(rejects.select("patient"), "patient", "left_anti")
    pairs = score_pairs(rows)
    stats = cut_lineage(cadd_statistics(pairs).withColumn("n_high", F.col("n_high").cast("double")))
    z = standardise_columns(stats, ["cadd_mean", "cadd_var", "n_high"])
    impacts = impact_counts(pairs)
    joined = z.join(impacts.withColumnRenamed("n_high", "i_high"), "patient")
    return joined.select(
        F.col("patient").alias("id"),
        F.array(
            "cadd_mean", "cadd_var", "n_high",
            *[F.col(n).cast("double") for n in ["i_high", "n_moderate", "n_low", "n_modifier"]],
        ).alias("features"),
    )


def cohort_union(qcalls: DataFrame, n: int = 50) -> DataFrame:
    """First n disease and first n healthy patients with their distinct variant counts."""
    from ..functions.encoding import is_disease

    patients = qcalls.select("patient").distinct()
    disease = patients.where(is_disease("patient")).orderBy("patient").limit(n)
    healthy = patients.where(~is_disease("patient")).orderBy("patient").limit(n)
    chosen = disease.unionByName(healthy)
    counts = variant_counts(qcalls.join(chosen, "patient", "left_semi"))
    return counts.select("patient", cohort_of("patient").alias("cohort"), F.col("n").alias("n_variants"))
