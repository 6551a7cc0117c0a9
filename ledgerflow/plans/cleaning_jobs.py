"""Cleaning jobs over the order table: rename, strict drop, fill, clean, mask."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import clean_table, drop_strict, fill_missing, mask_where, rename_columns
from ledgerflow.sources.tables import shop_orders

DEFAULT_RENAMES = {"city": "town", "sales": "amount", "nosuch": "other"}


def rename_columns_map_job(spark: SparkSession, data_dir: str,
                           mapping: Mapping[str, str] = DEFAULT_RENAMES) -> DataFrame:
    """Orders with columns renamed by ``mapping``; unknown names are ignored."""
    return rename_columns(shop_orders(spark, data_dir), mapping)


RENAME_COLUMNS_MAP_SQL = """
SELECT order_id, customer, city AS town, region, category, sales AS amount, units, discount, profit, order_date
FROM shop_orders
"""


def drop_columns_strict_job(spark: SparkSession, data_dir: str,
                            columns: Sequence[str] = ("units", "discount")) -> DataFrame:
    """Orders without ``columns``; an unknown name fails before anything runs."""
    return drop_strict(shop_orders(spark, data_dir), list(columns))


DROP_COLUMNS_STRICT_SQL = """
SELECT order_id, customer, city, region, category, sales, profit, order_date FROM shop_orders
"""


def fill_missing_values_job(spark: SparkSession, data_dir: str, fill_value=0) -> DataFrame:
    """Orders with missing numbers and texts replaced by ``fill_value``."""
    return fill_missing(shop_orders(spark, data_dir), fill_value)


FILL_MISSING_VALUES_SQL = """
SELECT coalesce(order_id, 0) AS order_id, coalesce(customer, '0') AS customer, coalesce(city, '0') AS city,
       coalesce(region, '0') AS region, coalesce(category, '0') AS category,
       coalesce(sales, CAST(0 AS DECIMAL(18,2))) AS sales, coalesce(units, 0) AS units,
       CASE WHEN discount IS NULL OR isnan(discount) THEN 0.0 ELSE discount END AS discount,
       coalesce(profit, CAST(0 AS DECIMAL(18,2))) AS profit, order_date
FROM shop_orders
"""


def clean_fill_drop_job(spark: SparkSession, data_dir: str, fill_value=0,
                        drop_col: str = "discount") -> DataFrame:
    """Fill missing values, then drop ``drop_col`` (an unknown name fails the clean)."""
    return clean_table(shop_orders(spark, data_dir), fill_value, drop_col)


CLEAN_FILL_DROP_SQL = """
SELECT coalesce(order_id, 0) AS order_id, coalesce(customer, '0') AS customer, coalesce(city, '0') AS city,
       coalesce(region, '0') AS region, coalesce(category, '0') AS category,
       coalesce(sales, CAST(0 AS DECIMAL(18,2))) AS sales, coalesce(units, 0) AS units,
       coalesce(profit, CAST(0 AS DECIMAL(18,2))) AS profit, order_date
FROM shop_orders
"""


def non_positive_sales() -> Column:
    """Default mask condition: sales is zero or negative (a null sales is not)."""
    return F.col("sales") <= 0


def mask_values_job(spark: SparkSession, data_dir: str, condition: Column | None = None,
                    target: str = "profit", value=None) -> DataFrame:
    """Orders with ``target`` set to ``value`` where ``condition`` holds."""
    cond = non_positive_sales() if condition is None else condition
    return mask_where(shop_orders(spark, data_dir), cond, target, value)


MASK_VALUES_SQL = """
SELECT order_id, customer, city, region, category, sales, units, discount,
       CASE WHEN sales <= 0 THEN NULL ELSE profit END AS profit, order_date
FROM shop_orders
"""
