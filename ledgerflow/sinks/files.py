"""File sinks and their read-back counterparts.

Every writer replaces its target (``mode("overwrite")``). CSV is written with
a header, double-quote escaping and no whitespace trimming, so text with
commas, quotes or leading blanks survives a round trip; JSON keeps null
fields explicitly.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.joins import join_lookup, materialize

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with one header line each, replacing whatever is at ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV written by ``write_csv`` read back under ``schema`` (no inference pass)."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


# A field that is quoted from end to end or holds no quote, and a line of such fields.
CSV_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
CSV_RECORD_LINE = rf"^(?![\x00-\x20]+\z)(?:{CSV_FIELD},)*+{CSV_FIELD}\r?\z"


def _lines_are_records(spark: SparkSession, path: str) -> bool:
    """Whether every line of the CSV files at ``path`` is one record, below the same header line in each file.

    False in doubt: for stray quotes, lines of blanks, mixed line ends, header lines that come again or below an empty line.
    """
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"),
                                                       F.col("_metadata.file_block_start").alias("begin"),
                                                       F.monotonically_increasing_id().alias("at"))
    first = lines.where("begin = 0").first()
    if first is None or not first["value"]:
        return False
    is_header = F.col("value") == first["value"]
    files = lines.groupBy("file").agg(
        F.bool_and(F.col("value").rlike(CSV_RECORD_LINE)).alias("records"),
        F.count_if(is_header).alias("headers"), F.min(F.when(is_header, F.col("at"))).alias("header_at"),
        F.min(F.when(F.col("begin") == 0, F.col("at"))).alias("first_at"),
        F.count_if(F.col("value").endswith("\r")).alias("returns"), F.count(F.lit(1)).alias("lines"))
    fits = F.expr("records AND headers = 1 AND header_at = first_at AND returns IN (0, lines)")
    return files.agg(F.bool_and(F.coalesce(fits, F.lit(False)))).first()[0]


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header each, their columns named by it and typed by all of their content.

    Quoted fields may hold commas, quotes and line breaks. An empty field is null, quoted or not. A
    file whose header differs from the others' fails the read. Files are read in splits, however large
    they are, if each line is a record. A quoted line break looks like the end of a record to a split
    that begins behind the quote, so with any of them each file is read as a whole.
    """
    whole = not _lines_are_records(spark, path)
    table = spark.read.options(**CSV_OPTIONS, multiLine=whole, inferSchema="true", enforceSchema="false").csv(path)
    return table.select(*[F.nullif(f"`{f.name}`", F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                          else F.col(f"`{f.name}`") for f in table.schema.fields])


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per row, null fields written as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows from JSON files holding either one object per line or one array of objects.

    Files of lines are read in splits, however large they are. An array has no place to cut it, so
    each file that opens with one is read as a whole.
    """
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"),
                                                       F.col("_metadata.file_block_start").alias("begin"))
    lines = lines.where(F.trim("value") != "")
    heads = lines.where("begin = 0").select("file", F.ltrim("value").startswith("[").alias("is_array"),
                                            F.monotonically_increasing_id().alias("at"))
    arrays = [r["file"] for r in heads.groupBy("file").agg(F.min_by("is_array", "at").alias("is_array"))
              .where("is_array").collect()]
    rows = lines.where(~F.col("file").isin(arrays)).select(F.from_json("value", schema).alias("r"))
    if arrays:
        whole = spark.read.text(path, wholetext=True).where(F.col("_metadata.file_path").isin(arrays))
        rows = rows.unionByName(whole.select(F.explode(F.from_json("value", T.ArrayType(schema))).alias("r")))
    return rows.select("r.*")


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_single_parquet(report: DataFrame, path: str, *order: Column) -> None:
    """Write a small report as exactly one Parquet file, its rows sorted by ``order`` if given.

    Only the finished rows meet in one task, so this is for reports whose size
    is bounded (one row per region, per category, ...); the work behind them
    keeps its own parallelism.
    """
    single = report.repartition(1)
    (single.sortWithinPartitions(*order) if order else single).write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Parquet with one folder per value of ``column`` (null in the default null folder).

    Rows are clustered by the column inside each task before writing, so a
    task writes one file per value it holds rather than switching files.
    """
    df.sortWithinPartitions(column).write.mode("overwrite").partitionBy(column).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, column: str) -> DataFrame:
    """Read a partitioned folder with the partition column typed by ``schema`` (no inference)."""
    ordered = [f for f in schema.fields if f.name != column] + [schema[column]]
    df = spark.read.schema(T.StructType(ordered)).parquet(path)
    return df.select(*schema.names)


RUN_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def validate_run_date(run_date: str) -> str:
    """Return ``run_date`` if it is a real calendar date written YYYY-MM-DD, else raise ``ValueError``."""
    if not isinstance(run_date, str) or not RUN_DATE.match(run_date):
        raise ValueError(f"run_date must be YYYY-MM-DD, got {run_date!r}")
    dt.date.fromisoformat(run_date)
    return run_date


def dated_path(base: str, run_date: str) -> str:
    return f"{base.rstrip('/')}/{validate_run_date(run_date)}"


def write_for_run_date(report: DataFrame, base: str, run_date: str, single_file: bool = True) -> str:
    """Write under ``<base>/<run_date>``; a rerun for the date replaces only that folder."""
    target = dated_path(base, run_date)
    (write_single_parquet if single_file else write_parquet)(report, target)
    return target


def write_many(report: DataFrame, csv_path: str, parquet_path: str,
               check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Compute ``report`` once (checkpointed) and write it as CSV and as Parquet.

    Because the report is materialised and given to ``check`` before either write
    starts, a failure in either leaves both targets untouched.
    """
    fixed = materialize(report)
    if check is not None:
        check(fixed)
    write_csv(fixed, csv_path)
    write_parquet(fixed, parquet_path)
    return fixed


# Orders per JSON document before a region is split over several documents.
ENVELOPE_MAX_ROWS = 100_000


def write_json_envelopes(df: DataFrame, path: str, key: str, status: str = "success",
                         max_rows: int = ENVELOPE_MAX_ROWS) -> None:
    """One JSON document per ``key`` value: the key, a status and the array of its rows.

    A key with more than ``max_rows`` rows is spread over several documents by
    a hash of the row, so no document (and no task building one) grows with
    the data.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    counts = counts.withColumn("__parts", F.greatest(F.lit(1), F.ceil(F.col("__rows") / F.lit(max_rows))))
    with_parts = join_lookup(df, counts.select(key, "__parts"), [key], how="inner")
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    with_parts = with_parts.withColumn("__part", F.pmod(row_hash, F.col("__parts")))
    docs = with_parts.groupBy(key, "__part").agg(
        F.collect_list(F.struct(*[F.col(c) for c in df.columns])).alias("data"))
    docs = docs.select(key, F.lit(status).alias("status"), "data")
    docs.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_envelopes(spark: SparkSession, path: str, key: str, schema: T.StructType) -> DataFrame:
    """Flatten envelope documents back to rows, copying the envelope status onto each."""
    doc_schema = T.StructType([
        T.StructField(key, schema[key].dataType), T.StructField("status", T.StringType()),
        T.StructField("data", T.ArrayType(schema))])
    docs = spark.read.schema(doc_schema).json(path)
    rows = docs.select(F.col("status"), F.explode("data").alias("r"))
    return rows.select(*[F.col(f"r.{c}") for c in schema.names], "status")
