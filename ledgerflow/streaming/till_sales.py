"""Hourly sales per region from till records, each of which carries its own time of sale.

Tills deliver records late and sometimes again. A record is on time if it arrives within ``ALLOWED`` of
its sale; all others are set aside. Every receipt counts once, by its first record on time, wherever a
micro-batch ends and whenever the stream is restarted.

What the stream remembers is the receipts of the last days, spread over buckets by their number, with a
timer in each bucket that releases those that can no longer be repeated on time. Time is the time of
arrival, so a till whose clock is wrong makes no other record late. Hourly sums are published as what each
micro-batch adds, in a folder of its own that a repeated batch replaces, so open and closed hours are
always complete up to the last batch and need no memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerflow.streaming.order_feed import DEFAULT_RUN_SECONDS, drain, few_listing_tasks

TILL_SCHEMA = ("record_no bigint, receipt_no bigint, arrived_at timestamp_ntz, sold_at timestamp_ntz, customer string, "
               "region string, sales decimal(18,2)")
ALLOWED_HOURS = 48
# How far records of one batch may lie behind earlier batches by their time of arrival.
DISORDER = "1 hour"
BUCKETS = 64


def on_time() -> Column:
    """Whether a record arrives after its sale, but not more than ``ALLOWED_HOURS`` after it."""
    allowed = F.make_dt_interval(hours=F.lit(ALLOWED_HOURS))
    return F.coalesce(F.col("sold_at").between(F.col("arrived_at") - allowed, F.col("arrived_at")), F.lit(False))


def first_records(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Records of receipts that the bucket does not know yet, the first of each to arrive."""
    known, until = (np.frombuffer(part, np.int64) for part in (state.get if state.exists else (b"", b"")))
    if not state.hasTimedOut:
        records = pd.concat(list(batches)).sort_values(["arrived_at", "record_no"]).drop_duplicates("receipt_no")
        new = records[~records["receipt_no"].isin(known)]
        known = np.append(known, new["receipt_no"].to_numpy(np.int64))
        until = np.append(until, new["release_ms"].to_numpy(np.int64))
        yield new[["hour_start", "region", "sales"]]
    kept = until > state.getCurrentWatermarkMs()
    if kept.any():
        state.update((known[kept].tobytes(), until[kept].tobytes()))
        state.setTimeoutTimestamp(int(until[kept].min()))
    elif state.exists:
        state.remove()


def counted_records(records: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Streaming: hour, region and sales of every receipt's first record on time.

    A bucket's receipts of the last days are read with each batch that adds to it; choose ``buckets`` so that they
    fit a task's memory many times over.
    """
    since_epoch = F.expr("timestampdiff(microsecond, timestamp_ntz'1970-01-01 00:00:00', arrived_at)")
    timed = records.where(on_time()).select(
        F.pmod(F.xxhash64("receipt_no"), F.lit(buckets)).alias("bucket"), "receipt_no", "arrived_at", "record_no",
        F.date_trunc("hour", "sold_at").cast("timestamp_ntz").alias("hour_start"), "region", "sales",
        F.timestamp_micros(since_epoch).alias("arrival"),
        (F.floor(since_epoch / 1000) + ALLOWED_HOURS * 3_600_000).alias("release_ms"))
    return timed.withWatermark("arrival", DISORDER).groupBy("bucket").applyInPandasWithState(
        first_records, "hour_start timestamp_ntz, region string, sales decimal(18,2)", "receipts binary, until binary",
        "append", GroupStateTimeout.EventTimeTimeout)


def hourly_sums(counted: DataFrame) -> DataFrame:
    return counted.groupBy("hour_start", "region").agg(F.count(F.lit(1)).alias("receipts"), F.sum("sales").alias("total_sales"))


def run_till_sales(spark: SparkSession, drop_dir: str, base: str, seconds: float = DEFAULT_RUN_SECONDS,
                   buckets: int = BUCKETS) -> None:
    """Take in every new file of till records below ``drop_dir``.

    Hourly sums go to ``base``/hours and records that are late or wrongly dated, whole, to ``base``/late; the
    checkpoints that a later run goes on from are kept beside them. Files may be taken up in any batches, as long as those
    that arrived later are not dropped first.
    """
    with few_listing_tasks(spark):
        records = spark.readStream.schema(TILL_SCHEMA).option("recursiveFileLookup", "true").parquet(drop_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        hourly_sums(batch).write.mode("overwrite").parquet(f"{base}/hours/batch_id={batch_id}")

    counted = counted_records(records, buckets)
    drain(lambda: counted.writeStream.foreachBatch(publish).option("checkpointLocation", f"{base}/checkpoints/hours")
          .trigger(availableNow=True).start(), seconds)
    drain(lambda: records.where(~on_time()).writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{base}/checkpoints/late").trigger(availableNow=True).start(f"{base}/late"), seconds)


def read_hourly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Receipts and sales per hour and region over all batches so far, hours still open included."""
    added = spark.read.schema("hour_start timestamp_ntz, region string, receipts bigint, total_sales decimal(28,2)") \
        .parquet(f"{base}/hours")
    return added.groupBy("hour_start", "region").agg(
        F.sum("receipts").alias("receipts"), F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"))


def read_late_records(spark: SparkSession, base: str) -> DataFrame:
    """All records set aside so far."""
    return spark.read.schema(TILL_SCHEMA).parquet(f"{base}/late")
