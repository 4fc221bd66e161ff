"""Declared schemas of the cohort tables and readers for them.

Every table is read with its declared ``StructType`` so that a file with a
drifted schema fails at the scan instead of deep inside a job, and so that
Parquet predicate pushdown and column pruning apply to every query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


VARIANT_CALLS = _schema(
    ("call_id", _L), ("platform", _S), ("outsourcing", _S), ("project_id", _I),
    ("run_label", _S), ("patient", _S), ("pathology", _S), ("sample_type", _S),
    ("chr", _S), ("pos", _I), ("reference", _S), ("alternative", _S),
    ("change_type", _S), ("hgvs_dna", _S), ("hgvs_protein", _S), ("gene_symbol", _S),
    ("biotype", _S), ("dbsnp_id", _S), ("dbsnp_maf", _D), ("consensus_maf", _D),
    ("cadd_phred", _D), ("snpeff_impact", _S), ("filters", _S), ("allele_num", _I),
    ("read_depth", _I), ("called_at", _TS), ("loaded_at", _TS),
)

PEDIGREE = _schema(
    ("family_id", _S), ("individual_id", _S), ("father_id", _S), ("mother_id", _S),
    ("sex", _S), ("affected", _S),
)

PHENOTYPE_RECORDS = _schema(
    ("record_id", _L), ("patient", _S), ("hpo_terms", _S), ("recorded_at", _TS),
)

POPULATION_PANEL = _schema(
    ("family_id", _S), ("individual_id", _S), ("paternal_id", _S), ("maternal_id", _S),
    ("gender", _S), ("phenotype", _S), ("population", _S), ("relationship", _S),
    ("siblings", _S), ("second_order", _S), ("third_order", _S), ("comments", _S),
)

POPULATION_GROUPS = _schema(
    ("population", _S), ("super_population", _S), ("super_order", _I), ("description", _S),
)

GENE_LISTS = _schema(("list_name", _S), ("gene_symbol", _S))

CLINICAL_VISITS = _schema(
    ("visit_id", _L), ("temperature", _S), ("nausea", _S), ("lumbar_pain", _S),
    ("urine_pushing", _S), ("micturition_pains", _S), ("urethra_burning", _S),
    ("inflammation", _S), ("nephritis", _S), ("visited_at", _TS),
)

SAMPLE_REJECTS = _schema(
    ("reject_id", _L), ("patient", _S), ("reason", _S), ("rejected_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "variant_calls": VARIANT_CALLS,
    "pedigree": PEDIGREE,
    "phenotype_records": PHENOTYPE_RECORDS,
    "population_panel": POPULATION_PANEL,
    "population_groups": POPULATION_GROUPS,
    "gene_lists": GENE_LISTS,
    "clinical_visits": CLINICAL_VISITS,
    "sample_rejects": SAMPLE_REJECTS,
}

# Columns of the variant table that the clustering work uses.
CLUSTERING_COLUMNS = [
    "patient", "chr", "pos", "alternative", "filters", "allele_num", "gene_symbol",
    "consensus_maf", "cadd_phred", "snpeff_impact", "pathology",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _tsv_text(field: Column) -> Column:
    """The text of a field: \\N is null, and \\\\, \\t, \\n and \\r stand for a backslash, tab, line feed and carriage return."""
    parts = F.split(field, r"\\\\", -1)

    def plain(part: Column) -> Column:
        for mark, char in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")):
            part = F.replace(part, F.lit(mark), F.lit(char))
        return part

    return F.when(field != "\\N", F.array_join(F.transform(parts, plain), "\\"))


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Tab-separated text in typed columns, and ``bad_line`` with the whole line where it does not fit them.

    A line fits if it has as many fields as ``schema`` and every long and timestamp (in microseconds since 1970)
    is a whole number.  The other columns are null on a bad line, so that each line gives one row.
    """
    line, fields = F.col("value"), F.split("value", "\t", -1)
    fits = F.size(fields) == len(schema)
    columns = []
    for i, field in enumerate(schema):
        text = F.get(fields, F.lit(i))
        if isinstance(field.dataType, (T.LongType, T.TimestampType)):
            number = F.when(text.rlike("^-?[0-9]+$"), text).try_cast("long")
            fits = fits & number.isNotNull()
            columns.append(F.timestamp_micros(number) if isinstance(field.dataType, T.TimestampType) else number)
        elif isinstance(field.dataType, T.StringType):
            columns.append(_tsv_text(text))
        else:
            raise ValueError(f"column {field.name} has a type that text files do not hold here: {field.dataType}")
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(*(F.when(fits, c).alias(f.name) for c, f in zip(columns, schema)), F.when(~fits, line).alias("bad_line"))


def read_gene_list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Union one-symbol-per-line files into one distinct list of symbols."""
    return spark.read.text(paths).select(F.col("value").alias("gene_symbol")).distinct()
