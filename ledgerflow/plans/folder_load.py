"""Load a folder of uploads of any known format into one sales table, with a quarantine for the rest.

Every distinct content is loaded once. Each record of each file ends up in exactly one of two places: the
sales table, or the quarantine with the reason. Files that cannot be read at all are in the quarantine as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import output_dir
from ledgerflow.sources import uploads as U
from ledgerflow.sources import workbook as W

SALES = ("path string, record_no bigint, order_id string, city string, region string, category string, sales bigint, "
         "units bigint, discount double, profit double, order_date date, active boolean")
# All records as they are written: those of the sales table and, with a reason, those of the quarantine.
RECORDS = f"{SALES}, reason string, record string"
NOT_WHOLE = "sales is not a whole number"


def one_of_each_content(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The files to load, and a list of all others with the path that is loaded in their place.

    Of equal contents the one changed first is loaded, then the one with the smallest path. Only digests are
    grouped; contents move only for files that are listed several times.
    """
    marked = files.withColumn("digest", F.sha2("content", 256))
    listed = marked.groupBy("digest", "modification_time", "path").agg(F.count(F.lit(1)).alias("times"))
    first = listed.groupBy("digest").agg(F.min(F.struct("modification_time", "path")).alias("first"))
    compared = listed.join(first, "digest").withColumn("is_first", F.struct("modification_time", "path") == F.col("first"))
    again = compared.where(~F.col("is_first") | (F.col("times") > 1)).select("path", F.col("first.path").alias("loaded_path"))
    key = ["digest", "modification_time", "path"]
    chosen = marked.join(compared.where("is_first").select(*key, "times"), key)
    once = chosen.where("times = 1").unionByName(chosen.where("times > 1").dropDuplicates(key))
    return once.drop("digest", "times"), again


def _record(reason: Column, raw: Column, **fields: Column) -> list[Column]:
    """The columns of ``RECORDS``; a record with a reason has its raw text instead of fields."""
    kinds = [f.strip().split() for f in RECORDS.split(",")]
    found = {"path": F.col("path"), "record_no": F.col("record_no"), "reason": reason, "record": F.when(reason.isNotNull(), raw)}
    kept = {name: F.when(reason.isNull(), column) for name, column in fields.items()}
    return [(found | kept).get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds]


def csv_records(files: DataFrame) -> DataFrame:
    """Records of CSV files below the first line that is the sales header."""
    utf8 = U.valid_utf8(F.col("content"))
    text = F.when(utf8, F.decode("content", "UTF-8")).otherwise(F.decode("content", "ISO-8859-1"))
    lines = files.select("path", F.length("content").alias("size"), text.alias("text")) \
        .select("path", "size", F.contains("text", F.lit("\0")).alias("zeros"), F.split("text", "\n", -1).alias("lines"))
    start = F.array_position("lines", U.SALES_CSV_HEADER)
    problem = F.when(F.col("size") == 0, "empty file").when(F.col("zeros"), "zero byte in text").when(start == 0, "no sales header")
    data = F.filter(F.slice("lines", start + 1, F.size("lines")), lambda line: line != "")
    rows = lines.select("path", problem.alias("problem"), F.when(problem.isNull(), data).alias("data"))
    rows = rows.select("path", "problem", F.posexplode_outer("data").alias("at", "line")) \
        .where("problem is not null or line is not null") \
        .select("path", "problem", (F.col("at") + 1).alias("record_no"), "line",
                F.from_csv("line", ", ".join(f"`{c}` string" for c in [*U.SALES_CSV_COLUMNS, "more"]), {"escape": '"'}).alias("cells"))
    fields = {c: U.typed_cell(F.col("cells")[c], kind) for c, kind in U.SALES_CSV_TYPES.items()}
    unquoted = F.regexp_replace("line", '"[^"]*"', "")
    reason = F.coalesce("problem", F.when(F.size(F.split(unquoted, ",", -1)) != len(fields), f"not {len(fields)} fields")
                        .when(fields["sales"].isNull(), NOT_WHOLE))
    return rows.select(*_record(reason, F.col("line"), **fields))


def json_records(files: DataFrame) -> DataFrame:
    """Elements of JSON documents that are an array or hold one under ``data``."""
    text = F.when(U.valid_utf8(F.col("content")), F.decode("content", "UTF-8"))
    parsed = files.select("path", F.length("content").alias("size"), text.alias("text")) \
        .select("path", "size", "text", F.try_parse_json("text").isNotNull().alias("valid"))
    array = F.when(F.ltrim("text").startswith("["), F.from_json("text", "array<string>")) \
        .otherwise(F.from_json("text", "struct<data: array<string>>")["data"])
    problem = F.when(F.col("size") == 0, "empty file").when(~F.col("valid"), "not valid JSON").when(F.col("data").isNull(), "no array of records")
    rows = parsed.withColumn("data", F.when(F.col("valid"), array)).withColumn("problem", problem)
    rows = rows.select("path", "problem", F.size("data").alias("n"), F.posexplode_outer("data").alias("at", "element")) \
        .where("problem is not null or n > 0") \
        .select("path", "problem", (F.col("at") + 1).alias("record_no"), "element",
                F.from_json("element", "struct<city: string, sales: bigint, region: string, active: boolean>").alias("r"))
    reason = F.coalesce("problem", F.when(F.col("r.sales").isNull(), NOT_WHOLE))
    return rows.select(*_record(reason, F.col("element"), **{c: F.col(f"r.{c}") for c in ("city", "sales", "region", "active")}))


def workbook_records(files: DataFrame, sheet: str = "Sales") -> DataFrame:
    """Rows below the header of one sheet of every workbook."""
    full = F.length("content") > 0
    rows = W.sheet_or_problem(files.where(full), sheet).where("problem is not null or row_idx > 0")
    rows = rows.withColumn("record_no", F.when(F.col("problem").isNull(), F.col("row_idx")))
    reason = F.coalesce("problem", F.when(W.whole_number(1).isNull(), NOT_WHOLE))
    empty = files.where(~full).withColumn("record_no", F.lit(None))
    return rows.select(*_record(reason, F.to_json("cells"), city=W.cell(0), sales=W.whole_number(1), region=W.cell(2),
                                active=W.boolean_cell(3))) \
        .unionByName(empty.select(*_record(F.lit("empty file"), F.lit(None))))


def load_folder(spark: SparkSession, files: DataFrame, base: str) -> DataFrame:
    """Load all ``files`` (path, modification_time, content) and return the sales table.

    Below ``base``, ``records`` holds the sales table and the quarantine, and ``repeated`` the uploads left out because
    their content is loaded under another path. Files are decoded once, by all tasks together.
    """
    chosen, again = one_of_each_content(files)
    again.write.mode("overwrite").parquet(f"{base}/repeated")
    named = lambda *endings: F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).isin(*endings)
    other = chosen.where(~named("csv", "json", "xlsx")).withColumn("record_no", F.lit(None))
    records = csv_records(chosen.where(named("csv"))).unionByName(json_records(chosen.where(named("json")))) \
        .unionByName(workbook_records(chosen.where(named("xlsx")))) \
        .unionByName(other.select(*_record(F.lit("unknown format"), F.lit(None))))
    records.withColumn("loaded", F.col("reason").isNull()).write.mode("overwrite").partitionBy("loaded").parquet(f"{base}/records")
    return loaded_sales(spark, base)


def _written(spark: SparkSession, base: str, loaded: bool) -> DataFrame:
    return spark.read.schema(f"{RECORDS}, loaded boolean").parquet(f"{base}/records").where(F.col("loaded") == loaded)


def loaded_sales(spark: SparkSession, base: str) -> DataFrame:
    """The sales table of the last load."""
    return _written(spark, base, True).drop("reason", "record", "loaded")


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """What the last load could not take: path, place in the file (null for whole files), reason and raw record."""
    return _written(spark, base, False).select("path", "record_no", "reason", "record")


def upload_folder_load_job(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    return load_folder(spark, U.upload_files(spark, data_dir), base or output_dir(spark, "folder-load"))
