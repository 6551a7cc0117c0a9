"""Profiling and validation jobs over the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import quality
from ledgerflow.operators.cleaning import filled_column
from ledgerflow.sources.tables import shop_orders


def column_null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every order column, in one aggregate pass."""
    return quality.null_counts(shop_orders(spark, data_dir))


COLUMN_NULL_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id, count(*) FILTER (WHERE customer IS NULL) AS customer,
       count(*) FILTER (WHERE city IS NULL) AS city, count(*) FILTER (WHERE region IS NULL) AS region,
       count(*) FILTER (WHERE category IS NULL) AS category, count(*) FILTER (WHERE sales IS NULL) AS sales,
       count(*) FILTER (WHERE units IS NULL) AS units, count(*) FILTER (WHERE discount IS NULL) AS discount,
       count(*) FILTER (WHERE profit IS NULL) AS profit, count(*) FILTER (WHERE order_date IS NULL) AS order_date
FROM shop_orders
"""


def total_missing_cells(orders: DataFrame, fill_value=0) -> DataFrame:
    """Missing cells (null or NaN) before and after filling, counted in one scan."""
    fields = orders.schema.fields
    filled = [filled_column(f, fill_value).alias(f"__f{i}") for i, f in enumerate(fields)]
    both = orders.select(*[F.col(f.name) for f in fields], *filled)
    after_fields = [T.StructField(f"__f{i}", f.dataType) for i, f in enumerate(fields)]
    totals = both.agg(quality.missing_cells_of(fields).alias("before"),
                      quality.missing_cells_of(after_fields).alias("after"))
    stages = F.array(
        F.struct(F.lit("before").alias("stage"), F.col("before").alias("missing")),
        F.struct(F.lit("after").alias("stage"), F.col("after").alias("missing")))
    return totals.select(F.inline(stages))


def total_missing_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_missing_cells(shop_orders(spark, data_dir))


TOTAL_MISSING_CELLS_SQL = """
SELECT 'before' AS stage,
       count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE customer IS NULL)
     + count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE region IS NULL)
     + count(*) FILTER (WHERE category IS NULL) + count(*) FILTER (WHERE sales IS NULL)
     + count(*) FILTER (WHERE units IS NULL) + count(*) FILTER (WHERE discount IS NULL OR isnan(discount))
     + count(*) FILTER (WHERE profit IS NULL) + count(*) FILTER (WHERE order_date IS NULL) AS missing
FROM shop_orders
UNION ALL
SELECT 'after', count(*) FILTER (WHERE order_date IS NULL) FROM shop_orders
"""


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, positions and types of the order table with its row count."""
    return quality.table_profile(shop_orders(spark, data_dir))


def key_null_gate_job(spark: SparkSession, data_dir: str, key: str = "order_id") -> DataFrame:
    """Report null keys; raise (writing nothing) when there are any."""
    orders = shop_orders(spark, data_dir)
    report = quality.key_null_report(orders, key)
    quality.require_non_null_key(orders, key)
    return report


KEY_NULL_GATE_SQL = """
SELECT 'order_id' AS key_column, count(*) FILTER (WHERE order_id IS NULL) AS null_keys FROM shop_orders
"""
