"""Reading raw tables with their declared schemas.

A folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.  Reading
with the declared schema (rather than inferring it) keeps types stable across files
and lets Parquet column pruning and filter pushdown work from the first scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyspark.functions.numbers import LENIENT_NUMBER
from tallyspark.functions.text import strip_whitespace
from tallyspark.session import job_folder
from tallyspark.sources.schemas import SCHEMAS, VIEWING_TABLES
from tallyspark.sources.sinks import mark_committed, write_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a header CSV export as all-text columns (no type inference).

    Free-text columns with embedded line breaks need ``multiLine``; it is only
    switched on for the review export because it stops Spark splitting files.
    """
    reader = (spark.read.schema(SCHEMAS[name]).option("header", True)
              .option("escape", '"').option("enforceSchema", False))
    if name == "title_reviews":
        reader = reader.option("multiLine", True)
    return reader.csv(path)


# Texts that stand for a missing value in exported files (exact, case-sensitive).
CSV_MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
BOOLEANS = ("True", "TRUE", "true", "False", "FALSE", "false")


def write_csv(df: DataFrame, path: str, rows_per_file: int = 100_000) -> str:
    """Write header CSV files whose text comes back unchanged: every value is quoted, quotes
    are doubled, and white space at the ends is kept.  One task reads a file, so none is long."""
    (df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV files as text, with NULL for missing values.

    Line breaks inside quotes are kept, so a file is read by one task; exports consist of
    many files.  Columns go by the names in the header: a file whose header differs from the
    others' raises an error instead of filling the wrong columns.
    """
    options = {"header": True, "escape": '"', "multiLine": True, "lineSep": "\n", "enforceSchema": False,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1}
    names = spark.read.options(**options).csv(path).columns
    text = spark.read.schema(StructType([StructField(n, StringType()) for n in names])).options(**options).csv(path)
    return text.select(*[F.when(~F.col(f"`{n}`").isin(*CSV_MISSING), F.col(f"`{n}`")).alias(n) for n in names])


def column_kinds(text: DataFrame) -> tuple[int, dict[str, tuple[str, int]]]:
    """Number of rows, and for each text column what it holds and how many values are
    missing: ``whole`` numbers, other ``number``s, ``boolean``s or ``text``.

    Numbers may have a sign, a point, an exponent and white space around them.  A column
    Numbers may have a sign, a point, an exponent and white space around them.  A column
    without values is ``number``; one with truth values is ``boolean`` only if none is
    missing.  One pass over the rows, which merges like any count; values are judged as rows of
    their own, as one expression for each column makes code that Java does not compile.
    """
    values = text.select(F.posexplode(F.array(*[F.col(f"`{n}`") for n in text.columns])).alias("k", "value"))
    value, number = F.col("value"), F.col("number")
    found = {r.k: r for r in values.withColumn("number", strip_whitespace(value)).groupBy("k").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("missing"),
        F.count_if(~number.rlike(LENIENT_NUMBER)).alias("no_number"),
        F.count_if(value.isNotNull() & (~number.rlike(r"\A[+-]?[0-9]+\z") | number.try_cast("bigint").isNull())).alias("not_whole"),
        F.count_if(~value.isin(*BOOLEANS)).alias("no_boolean")).collect()}
    if not found:
        return 0, {name: ("number", 0) for name in text.columns}

    def kind(column) -> str:
        if not column.no_number:
            return "number" if column.not_whole or column.missing == column.rows else "whole"
        return "text" if column.no_boolean or column.missing else "boolean"

    return found[0].rows, {name: (kind(found[k]), found[k].missing) for k, name in enumerate(text.columns)}


def with_kinds(text: DataFrame, kinds: dict[str, tuple[str, int]]) -> DataFrame:
    """Text columns converted to what they hold: bigint, double, boolean or string."""
    types = {"whole": "bigint", "number": "double", "boolean": "boolean"}
    return text.select(*[(strip_whitespace(F.col(f"`{n}`")).cast(types[kinds[n][0]]) if kinds[n][0] in types
                          else F.col(f"`{n}`")).alias(n) for n in text.columns])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV files with the column types that all their values allow."""
    text = read_csv_text(spark, path)
    return with_kinds(text, column_kinds(text)[1])


def typed_csv_load_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Export the four viewing tables as CSV files, load them with inferred types, and keep
    the typed tables.  Returns what each column holds."""
    run, rows = job_folder(spark, "typed_csv_load", out_root), []
    for table in VIEWING_TABLES:
        text = read_csv_text(spark, write_csv(read_table(spark, data_dir, table), f"{run}/csv/{table}"))
        loaded, kinds = column_kinds(text)
        write_table(with_kinds(text, kinds), f"{run}/{table}.parquet")
        rows += [(table, name, "number" if kind == "whole" else kind, missing, loaded) for name, (kind, missing) in kinds.items()]
    mark_committed(spark, run)
    return spark.createDataFrame(rows, "table_name string, column_name string, inferred_type string, "
                                       "missing_values bigint, loaded_rows bigint")
