"""Feed files that were dropped again under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_lookup, materialize
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.order_feed import FEED_CSV_OPTIONS, FEED_SCHEMA

# A file's digest adds up those of its lines in four parts of 60 bits, so its lines may lie anywhere in any order.
_PARTS = range(1, 61, 15)


def feed_resend_audit(lines: DataFrame) -> DataFrame:
    """One row for each file, with the file that brought the same lines first, if another did.

    A line listed twice under one number counts once.
    """
    each = lines.groupBy("file_name", "line_no").agg(F.min("arrived_at").alias("arrived_at"), F.min("line").alias("line"))
    digest = F.sha2(F.concat_ws(":", F.col("line_no").cast("string"), "line"), 256)
    kept = ~F.col("line").rlike(r"^[\x00-\x20]*$") & (F.from_csv("line", FEED_SCHEMA, FEED_CSV_OPTIONS)["sales"] > 0)
    files = materialize(each.withColumn("digest", digest).groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("line_count"), F.count_if(kept).alias("kept_records"),
        F.concat_ws("-", F.count(F.lit(1)).cast("string"), *[
            F.sum(F.conv(F.substring("digest", k, 15), 16, 10).cast("decimal(20,0)")).cast("string") for k in _PARTS]).alias("content")))
    first = files.groupBy("content").agg(F.min(F.struct("arrived_at", "file_name"))["file_name"].alias("first"))
    known = join_lookup(files, first, ["content"], how="inner")
    copy_of = F.when(F.col("first") != F.col("file_name"), F.col("first"))
    return known.select("file_name", "arrived_at", "line_count", "kept_records", copy_of.alias("copy_of"),
                        F.when(copy_of.isNull(), F.col("kept_records")).otherwise(0).alias("new_records"))


def feed_resend_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_resend_audit(read_table(spark, data_dir, "feed_lines"))
