"""Daily regional totals kept current by loading only orders that are new since the last run.

Below the published folder, ``totals/up_to=<n>`` holds the totals of all orders numbered up to n, and
``runs/up_to=<n>`` a single row written once those totals are complete. The latest such row is the high-water mark
and names the totals that count. A run that breaks off before it leaves the old totals in force,
and its repetition writes the same folder again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.quality import require_non_null_key
from ledgerflow.session import output_dir
from ledgerflow.sources.tables import shop_orders

TOTALS = "order_date date, region string, order_count bigint, total_sales decimal(28,2)"


def highest_loaded(spark: SparkSession, base: str) -> int | None:
    """The highest order number that the published totals cover."""
    try:
        return spark.read.schema("highest bigint").parquet(f"{base}/runs").agg(F.max("highest")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def published_totals(spark: SparkSession, base: str) -> DataFrame:
    """Orders and sales per date and region as of the last finished run."""
    highest = highest_loaded(spark, base)
    if highest is None:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(f"{base}/totals/up_to={highest}")


def load_new_orders(spark: SparkSession, orders: DataFrame, base: str) -> int | None:
    """Add the orders above the high-water mark to the published totals and return the new mark.

    A null ``order_id`` raises ``NullKeyError`` with the count before anything is written. Orders that
    arrive during the run are left for the next one.
    """
    require_non_null_key(orders, "order_id")
    before = highest_loaded(spark, base)
    new = orders if before is None else orders.where(F.col("order_id") > before)
    highest = new.agg(F.max("order_id")).first()[0]
    if highest is None:
        return before
    added = new.where(F.col("order_id") <= highest).groupBy("order_date", "region").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("sales").alias("total_sales"))
    totals = published_totals(spark, base).unionByName(added).groupBy("order_date", "region").agg(
        F.sum("order_count").alias("order_count"), F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"))
    totals.write.mode("overwrite").parquet(f"{base}/totals/up_to={highest}")
    spark.range(1).select(F.lit(highest).cast("long").alias("highest")).coalesce(1) \
        .write.mode("overwrite").parquet(f"{base}/runs/up_to={highest}")
    return highest


def catch_up(spark: SparkSession, orders: DataFrame, base: str, loads: int = 3) -> DataFrame:
    """Bring the published totals up to date in about ``loads`` bounded runs of rising order numbers."""
    cuts = orders.agg(F.percentile_approx("order_id", [k / loads for k in range(1, loads)])).first()[0] or []
    for cut in cuts:
        load_new_orders(spark, orders.where((F.col("order_id") <= cut) | F.col("order_id").isNull()), base)
    load_new_orders(spark, orders, base)
    return published_totals(spark, base)


def orders_incremental_load_job(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    return catch_up(spark, shop_orders(spark, data_dir), base or output_dir(spark, "daily-totals"))


ORDERS_INCREMENTAL_LOAD_SQL = """
SELECT order_date, region, count(*) AS order_count, CAST(sum(sales) AS DECIMAL(28, 2)) AS total_sales
FROM shop_orders GROUP BY 1, 2
"""
