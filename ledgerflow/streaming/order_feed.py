"""The order feed: headerless CSV files dropped into a folder, read as a file stream.

Records have the declared fields ``Order_Id int, Customer string, region
string, sales double`` (no inference, no header). A field that does not parse
as its type, or is missing, is null; extra fields are ignored; blank lines
give no record. Records with ``sales > 0`` are kept (NaN counts as larger
than every number, a null sales is dropped, so a stray header line is
dropped) and ``sales_doubled`` is added.

The same parsing and filter serve the stream (``start_feed``), its backfill
replay over raw lines (``replay_lines``) and the running regional totals
(``start_region_totals``). Streams run with ``availableNow`` triggers: each
run takes every file not yet in its checkpoint, so a restart resumes where
the last run stopped and never repeats a file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

FEED_SCHEMA = "Order_Id int, Customer string, region string, sales double"
OUTPUT_SCHEMA = "Order_Id int, Customer string, region string, sales double, sales_doubled double"
# CSV options shared by the feed reader, its backfill parser and the output sink.
FEED_CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"',
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
SINK_CSV_OPTIONS = {**FEED_CSV_OPTIONS, "header": "true"}
DEFAULT_RUN_SECONDS = 300
FILES_A_BATCH = 5_000
LISTING_TASKS = 64


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let at most ``LISTING_TASKS`` tasks list the files of a stream that is defined or runs here.

    Spark would otherwise run a task for every folder and every file of a batch, and the driver
    would get a result from each.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), LISTING_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def keep_positive(records: DataFrame) -> DataFrame:
    """Records with ``sales > 0`` plus ``sales_doubled``; shared by stream and batch."""
    kept = records.where(F.col("sales") > 0)
    return kept.withColumn("sales_doubled", F.col("sales") * 2)


def read_feed_stream(spark: SparkSession, drop_dir: str, max_files_per_trigger: int = FILES_A_BATCH) -> DataFrame:
    """Streaming records of every file in ``drop_dir`` (sub-folders included), oldest first."""
    reader = (spark.readStream.schema(FEED_SCHEMA).options(**FEED_CSV_OPTIONS)
              .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", max_files_per_trigger))
    with few_listing_tasks(spark):
        return reader.csv(drop_dir)


def drain(start: Callable[[], StreamingQuery], seconds: float) -> None:
    """Run an ``availableNow`` stream until no file is waiting, in runs of about ``seconds``.

    A run that reaches its limit is stopped and started again from its checkpoint. One that
    committed no batch in that time gets twice as long the next time, so the backlog always ends.
    """
    while True:
        with few_listing_tasks(SparkSession.active()):
            query = start()
            try:
                finished = query.awaitTermination(seconds)
                progressed = query.lastProgress is not None
            finally:
                if query.isActive:
                    query.stop()
        if finished:
            return
        if not progressed:
            seconds *= 2


def start_feed(spark: SparkSession, drop_dir: str, out_dir: str, checkpoint: str,
               seconds: float = DEFAULT_RUN_SECONDS) -> None:
    """Process every new file in ``drop_dir`` and append the kept records to CSV in ``out_dir``."""
    kept = keep_positive(read_feed_stream(spark, drop_dir))
    drain(lambda: kept.writeStream.format("csv").options(**SINK_CSV_OPTIONS)
           .option("checkpointLocation", checkpoint).outputMode("append")
           .trigger(availableNow=True).start(out_dir), seconds)


def read_feed_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the feed stream has committed to ``out_dir`` (the sink's log lists the files)."""
    return spark.read.schema(OUTPUT_SCHEMA).options(**SINK_CSV_OPTIONS).csv(out_dir)


def parse_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse raw feed lines exactly as the file reader does; blank lines give no record."""
    blank = F.col(column).rlike(r"^[\x00-\x20]*$")
    parsed = lines.where(~blank).select(F.from_csv(F.col(column), FEED_SCHEMA, FEED_CSV_OPTIONS).alias("r"))
    return parsed.select("r.*")


def replay_lines(lines: DataFrame) -> DataFrame:
    """Backfill: the stream's parsing, filter and derived column over all raw lines at once."""
    return keep_positive(parse_lines(lines))


def order_feed_batch_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole feed (every line of every dropped file) as one batch."""
    lines = spark.read.parquet(f"{data_dir.rstrip('/')}/feed_lines.parquet")
    return replay_lines(lines.select("line"))


def region_totals(records: DataFrame) -> DataFrame:
    """Count and sales total per region over kept records (NaN sales make the total NaN)."""
    return records.groupBy("region").agg(F.count(F.lit(1)).alias("order_count"),
                                         F.sum("sales").alias("total_sales"))


def start_region_totals(spark: SparkSession, drop_dir: str, out_dir: str, checkpoint: str,
                        seconds: float = DEFAULT_RUN_SECONDS) -> None:
    """Running regional totals kept in the stream's state store.

    Each micro-batch writes the regions it updated to ``<out_dir>/batch_id=<n>``
    (replacing that folder, so a replayed batch is idempotent);
    ``read_region_totals`` keeps the latest row of each region.
    """
    totals = region_totals(keep_positive(read_feed_stream(spark, drop_dir)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    drain(lambda: totals.writeStream.outputMode("update").foreachBatch(publish)
           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(), seconds)


def read_region_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running totals of every region published by ``start_region_totals``."""
    updates = spark.read.schema("region string, order_count bigint, total_sales double, batch_id bigint").parquet(
        out_dir)
    latest = updates.groupBy("region").agg(
        F.max_by(F.struct("order_count", "total_sales"), F.col("batch_id")).alias("t"))
    return latest.select("region", "t.order_count", "t.total_sales")
