"""Orders entered late: dated well before orders that already had lower numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.sequence import highest_before
from ledgerflow.sources.tables import shop_orders

# Order numbers run on within a series, which the digits before the last nine name.
SERIES_SIZE = 1_000_000_000


def late_orders(orders: DataFrame, max_days: int = 7) -> DataFrame:
    """Orders dated more than ``max_days`` before the latest order of their series with a smaller number.

    Orders without number or date take no part.
    """
    dated = orders.select("order_id", "customer", "region", "sales", "order_date") \
        .where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    series = F.expr(f"order_id div {SERIES_SIZE}")
    compared = highest_before(dated, series, "order_id", "order_date", "latest_before")
    return compared.withColumn("days_late", F.datediff("latest_before", "order_date")).where(F.col("days_late") > max_days)


def late_order_report_job(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    return late_orders(shop_orders(spark, data_dir), max_days)


LATE_ORDER_REPORT_SQL = """
SELECT *, date_diff('day', order_date, latest_before)::INTEGER AS days_late
FROM (SELECT order_id, customer, region, sales, order_date,
             max(order_date) OVER (PARTITION BY order_id // 1000000000 ORDER BY order_id
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM shop_orders WHERE order_id IS NOT NULL AND order_date IS NOT NULL)
WHERE date_diff('day', order_date, latest_before) > 7
"""
