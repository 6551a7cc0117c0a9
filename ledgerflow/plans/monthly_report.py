"""Monthly sales per region over a calendar without holes, with running and previous totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import percent, percent_sql
from ledgerflow.sources.tables import shop_orders


def monthly_region_report(orders: DataFrame) -> DataFrame:
    """One row for each region and month of the table's period, and one for a region's orders without a date.

    Windows run over monthly sums, of which a region has one for each month.
    """
    month = F.trunc("order_date", "month")
    sums = orders.groupBy("region", month.alias("month")).agg(F.count(F.lit(1)).alias("order_count"), F.sum("sales").alias("total_sales"))
    start, end = orders.agg(F.min(month), F.max(month)).first()
    calendar = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 month"))
    empty = orders.select("region").distinct().select("region", F.explode(calendar).alias("month"),
                                                      F.lit(0).cast("long").alias("order_count"), F.lit(0).alias("total_sales"))
    full = sums.unionByName(empty).groupBy("region", "month").agg(
        F.sum("order_count").alias("order_count"),
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("decimal(28,2)").alias("total_sales"))
    by_month = Window.partitionBy("region").orderBy("month")
    in_year = Window.partitionBy("region", F.year("month")).orderBy("month")
    dated = F.col("month").isNotNull()
    added = full.withColumn("year_to_date", F.when(dated, F.sum("total_sales").over(in_year)).cast("decimal(28,2)")) \
        .withColumn("prev_month_sales", F.when(dated & (F.col("month") > F.lit(start).cast("date")), F.lag("total_sales").over(by_month)))
    before = F.col("prev_month_sales")
    return added.withColumn("growth_pct", F.when(before > 0, percent(F.col("total_sales") - before, before, cents=True)))


def monthly_region_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_region_report(shop_orders(spark, data_dir))


MONTHLY_REGION_REPORT_SQL = f"""
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH))::DATE AS month
  FROM shop_orders
), slots AS (
  SELECT region, month FROM (SELECT DISTINCT region FROM shop_orders) CROSS JOIN months
  UNION ALL SELECT DISTINCT region, NULL::DATE FROM shop_orders WHERE order_date IS NULL
), sums AS (
  SELECT s.region, s.month, count(o.n) AS order_count, CAST(coalesce(sum(o.sales), 0) AS DECIMAL(28, 2)) AS total_sales
  FROM slots s LEFT JOIN (SELECT *, 1 AS n FROM shop_orders) o
    ON o.region IS NOT DISTINCT FROM s.region AND date_trunc('month', o.order_date)::DATE IS NOT DISTINCT FROM s.month
  GROUP BY 1, 2
), running AS (
  SELECT *, CASE WHEN month IS NOT NULL THEN
              CAST(sum(total_sales) OVER (PARTITION BY region, year(month) ORDER BY month) AS DECIMAL(28, 2)) END AS year_to_date,
            CASE WHEN month IS NOT NULL THEN lag(total_sales) OVER (PARTITION BY region, month IS NULL ORDER BY month) END AS prev_month_sales
  FROM sums
)
SELECT *, CASE WHEN prev_month_sales > 0 THEN {percent_sql('total_sales - prev_month_sales', 'prev_month_sales')} END AS growth_pct
FROM running
"""
