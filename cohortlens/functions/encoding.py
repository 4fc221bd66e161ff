"""Encodings of typed-in text: yes/no flags, labels, ids, terms, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of patient ids of the disease cohort; all other ids form the healthy cohort.
DISEASE_PREFIX = "DDD"
DISEASE_COHORT = "DDD"
HEALTHY_COHORT = "HX"

# Symptom columns of the clinical table, in feature order.
SYMPTOMS = ["nausea", "lumbar_pain", "urine_pushing", "micturition_pains", "urethra_burning"]

# Impact levels of the variant annotation, in feature order.
IMPACTS = ["HIGH", "MODERATE", "LOW", "MODIFIER"]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def yes_no_flag(col: str | Column) -> Column:
    """0.0 when the text is exactly 'no', else 1.0 (null and other spellings included)."""
    return F.when(_c(col) == F.lit("no"), F.lit(0.0)).otherwise(F.lit(1.0))


def is_yes(col: str | Column) -> Column:
    return F.coalesce(_c(col) == F.lit("yes"), F.lit(False))


def decision_label(first: str | Column = "inflammation", second: str | Column = "nephritis") -> Column:
    """Four-way class: no/no 0, yes/no 1, no/yes 2, yes/yes 3 ('yes' exact)."""
    return (is_yes(first).cast("int") + F.lit(2) * is_yes(second).cast("int")).cast("int")


def decimal_number(col: str | Column) -> Column:
    """Number typed with a decimal point or a decimal comma; unreadable text gives null."""
    return F.regexp_replace(_c(col), ",", ".").try_cast("double")


def id_digits(col: str | Column) -> Column:
    """Integer value of the digits of an id ('DDD000000007' gives 7); null without digits."""
    return F.regexp_replace(_c(col), "[^0-9]", "").try_cast("bigint")


def is_disease(col: str | Column = "patient") -> Column:
    return F.coalesce(_c(col).startswith(DISEASE_PREFIX), F.lit(False))


def cohort_of(col: str | Column = "patient") -> Column:
    return F.when(is_disease(col), F.lit(DISEASE_COHORT)).otherwise(F.lit(HEALTHY_COHORT))


def prefix_label(col: str | Column = "patient") -> Column:
    return is_disease(col).cast("int")


def clean_terms(col: str | Column) -> Column:
    """Split ';'-joined terms, trim white space, upper-case, drop empties, distinct, sorted.

    A null text stays null; callers that want an empty list coalesce.
    """
    items = F.transform(
        F.split(_c(col), ";"),
        lambda x: F.upper(F.regexp_replace(x, r"^\s+|\s+$", "")),
    )
    return F.array_sort(F.array_distinct(F.filter(items, lambda x: x != F.lit(""))))
