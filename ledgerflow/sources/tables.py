"""Named Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_COLUMNS = [
    "order_id", "customer", "city", "region", "category",
    "sales", "units", "discount", "profit", "order_date",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table the reporting jobs extract."""
    return read_table(spark, data_dir, "shop_orders")


def region_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales target per region (a small lookup)."""
    return read_table(spark, data_dir, "region_targets")
