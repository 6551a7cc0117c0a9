"""Jobs over the wide quarterly sheet: one row per branch, a struct of months per quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.reshape import flatten_struct_headers, split_label, unpivot_long
from ledgerflow.sources.tables import read_table

ID_COLUMNS = ["branch", "city"]


def city_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_quarters")


def flatten(quarters: DataFrame) -> DataFrame:
    """branch, city and Q1_Jan ... Q4_Dec."""
    return flatten_struct_headers(quarters)


def to_long(quarters: DataFrame) -> DataFrame:
    """One row per branch and month column, null cells kept."""
    flat = flatten(quarters)
    months = [c for c in flat.columns if c not in ID_COLUMNS]
    return unpivot_long(flat, ID_COLUMNS, months, "quarter_month", "sales")


def to_long_split(quarters: DataFrame) -> DataFrame:
    """Long rows with the label split into quarter and month."""
    return split_label(to_long(quarters), "quarter_month", ["quarter", "month"])


def city_quarter_totals(quarters: DataFrame) -> DataFrame:
    """Sum and number of non-null monthly cells per city and quarter."""
    long = to_long_split(quarters)
    return long.groupBy("city", "quarter").agg(F.sum("sales").alias("total"), F.count("sales").alias("cells"))


def quarterly_flatten_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(city_quarters(spark, data_dir))


def quarterly_unpivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_long(city_quarters(spark, data_dir))


def quarter_month_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_long_split(city_quarters(spark, data_dir))


def city_quarter_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_quarter_totals(city_quarters(spark, data_dir))


_MONTHS = {"Q1": ["Jan", "Feb", "Mar"], "Q2": ["Apr", "May", "Jun"],
           "Q3": ["Jul", "Aug", "Sep"], "Q4": ["Oct", "Nov", "Dec"]}

QUARTERLY_FLATTEN_HEADERS_SQL = "SELECT branch, city, " + ", ".join(
    f'{q}."{m}" AS {q}_{m}' for q, ms in _MONTHS.items() for m in ms) + " FROM city_quarters"

QUARTERLY_UNPIVOT_SQL = " UNION ALL ".join(
    f"SELECT branch, city, '{q}_{m}' AS quarter_month, {q}.\"{m}\" AS sales FROM city_quarters"
    for q, ms in _MONTHS.items() for m in ms)

QUARTER_MONTH_SPLIT_SQL = " UNION ALL ".join(
    f"SELECT branch, city, {q}.\"{m}\" AS sales, '{q}' AS quarter, '{m}' AS month FROM city_quarters"
    for q, ms in _MONTHS.items() for m in ms)

CITY_QUARTER_TOTALS_SQL = (
    "SELECT city, quarter, CAST(sum(sales) AS BIGINT) AS total, count(sales) AS cells FROM ("
    + QUARTER_MONTH_SPLIT_SQL + ") GROUP BY city, quarter")
