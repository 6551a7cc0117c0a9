"""Reports over the order table: totals, shares, margins, rankings and sequences.

Grouping keys are compared exactly (no trimming or case folding) and a null
key is a group of its own, as in SQL ``GROUP BY``. Sums of money stay in
decimals; ratios use ``ledgerflow.functions.money.percent``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import exact_mean, margin_pct, percent, percent_sql
from ledgerflow.operators import ranking
from ledgerflow.operators.aggregates import named_aggregate
from ledgerflow.operators.joins import join_lookup
from ledgerflow.operators.ordering import number_in_order
from ledgerflow.operators.sequence import sequence_neighbours
from ledgerflow.sources.tables import ORDER_COLUMNS, region_targets, shop_orders

# ---------------------------------------------------------------- group totals


def region_sales_sum(orders: DataFrame) -> DataFrame:
    """Total sales per region; null when a region has no sales values."""
    return orders.groupBy("region").agg(F.sum("sales").alias("total_sales"))


def region_sales_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_sales_sum(shop_orders(spark, data_dir))


REGION_SALES_SUM_SQL = """
SELECT region, CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales
FROM shop_orders GROUP BY region
"""


def region_mean_profit(orders: DataFrame) -> DataFrame:
    """Mean of non-null profit per region, from the exact decimal sum."""
    return orders.groupBy("region").agg(
        exact_mean(F.sum("profit"), F.count("profit")).alias("mean_profit"))


def region_mean_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_mean_profit(shop_orders(spark, data_dir))


REGION_MEAN_PROFIT_SQL = """
SELECT region, CAST(avg(profit) AS DOUBLE) AS mean_profit FROM shop_orders GROUP BY region
"""


def category_count_sales(orders: DataFrame) -> DataFrame:
    """Number of orders with a sales value, per category."""
    return orders.groupBy("category").agg(F.count("sales").alias("count_sales"))


def category_count_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_count_sales(shop_orders(spark, data_dir))


CATEGORY_COUNT_SALES_SQL = """
SELECT category, count(sales) AS count_sales FROM shop_orders GROUP BY category
"""


def customer_region_totals(orders: DataFrame) -> DataFrame:
    """Total sales per (customer, region) pair."""
    return orders.groupBy("customer", "region").agg(F.sum("sales").alias("total_sales"))


def customer_region_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_region_totals(shop_orders(spark, data_dir))


CUSTOMER_REGION_TOTALS_SQL = """
SELECT customer, region, CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales
FROM shop_orders GROUP BY customer, region
"""


def group_aggregate_named_job(spark: SparkSession, data_dir: str, group_col: str = "region",
                              value_col: str = "profit", agg_func: str = "sum") -> DataFrame:
    """Aggregate chosen by name over the orders (default: profit summed per region)."""
    return named_aggregate(shop_orders(spark, data_dir), group_col, value_col, agg_func)


GROUP_AGGREGATE_NAMED_SQL = """
SELECT region, CAST(coalesce(sum(profit), 0) AS DECIMAL(28,2)) AS sum_profit
FROM shop_orders WHERE region IS NOT NULL GROUP BY region ORDER BY region
"""

# ------------------------------------------------------------------- margins


def category_margin(orders: DataFrame) -> DataFrame:
    """Profit as a percentage of sales per category (ratio of sums), largest first."""
    sums = orders.groupBy("category").agg(F.sum("profit").alias("p"), F.sum("sales").alias("s"))
    out = sums.select("category", percent(F.col("p"), F.col("s"), cents=True).alias("profit_margin"))
    return out.orderBy(F.col("profit_margin").desc_nulls_last(), F.col("category").asc_nulls_last())


def category_margin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_margin(shop_orders(spark, data_dir))


CATEGORY_MARGIN_SQL = f"""
SELECT category, {percent_sql('sum(profit)', 'sum(sales)')} AS profit_margin
FROM shop_orders GROUP BY category ORDER BY profit_margin DESC NULLS LAST
"""


def orders_with_category_margin(orders: DataFrame) -> DataFrame:
    """Every order with a category, carrying its category's margin."""
    margins = category_margin(orders).withColumnRenamed("profit_margin", "category_margin")
    base = orders.select("order_id", "category", "sales", "profit")
    return join_lookup(base, margins, ["category"], how="inner", null_safe=False)


def orders_with_category_margin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_with_category_margin(shop_orders(spark, data_dir))


ORDERS_WITH_CATEGORY_MARGIN_SQL = f"""
WITH m AS (
  SELECT category, {percent_sql('sum(profit)', 'sum(sales)')} AS category_margin
  FROM shop_orders GROUP BY category)
SELECT o.order_id, o.category, o.sales, o.profit, m.category_margin
FROM shop_orders o JOIN m ON o.category = m.category
"""

# ------------------------------------------------------------------- targets


def orders_with_targets(orders: DataFrame, targets: DataFrame) -> DataFrame:
    """Every order with its region's target; no exact region match leaves it null."""
    base = orders.select("order_id", "region", "sales")
    return join_lookup(base, targets.select("region", "target"), ["region"], how="left", null_safe=False)


def orders_with_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_with_targets(shop_orders(spark, data_dir), region_targets(spark, data_dir))


ORDERS_WITH_TARGETS_SQL = """
SELECT o.order_id, o.region, o.sales, t.target
FROM shop_orders o LEFT JOIN region_targets t ON o.region = t.region
"""


def region_target_attainment(orders: DataFrame, targets: DataFrame) -> DataFrame:
    """Total sales per region against its target, as a percentage."""
    totals = region_sales_sum(orders)
    joined = join_lookup(totals, targets.select("region", "target"), ["region"], how="left", null_safe=False)
    pct = percent(F.col("total_sales"), F.col("target").cast("decimal(28,6)"))
    return joined.select("region", "total_sales", "target", pct.alias("attainment_pct"))


def region_target_attainment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_target_attainment(shop_orders(spark, data_dir), region_targets(spark, data_dir))


REGION_TARGET_ATTAINMENT_SQL = f"""
WITH s AS (SELECT region, CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales FROM shop_orders GROUP BY region)
SELECT s.region, s.total_sales, t.target,
       {percent_sql('s.total_sales', 'CAST(t.target AS DECIMAL(28,6))')} AS attainment_pct
FROM s LEFT JOIN region_targets t ON s.region = t.region
"""

# ------------------------------------------------------------ distributions


def region_median_sales(orders: DataFrame) -> DataFrame:
    """Exact median of non-null sales per region."""
    return ranking.exact_median(orders, ["region"], "sales", "median_sales")


def region_median_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_median_sales(shop_orders(spark, data_dir))


REGION_MEDIAN_SALES_SQL = """
SELECT region, median(CAST(sales AS DOUBLE)) AS median_sales FROM shop_orders GROUP BY region
"""


def region_distinct_customers(orders: DataFrame) -> DataFrame:
    """Exact number of distinct non-null customers per region (a two-level aggregate)."""
    return orders.groupBy("region").agg(F.count_distinct("customer").alias("customers"))


def region_distinct_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_distinct_customers(shop_orders(spark, data_dir))


REGION_DISTINCT_CUSTOMERS_SQL = """
SELECT region, count(DISTINCT customer) AS customers FROM shop_orders GROUP BY region
"""


def region_sales_spread(orders: DataFrame) -> DataFrame:
    """Sample standard deviation and variance of sales per region."""
    s = F.col("sales").cast("double")
    return orders.groupBy("region").agg(F.stddev_samp(s).alias("std_sales"), F.var_samp(s).alias("var_sales"))


def region_sales_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_sales_spread(shop_orders(spark, data_dir))


REGION_SALES_SPREAD_SQL = """
SELECT region, stddev_samp(CAST(sales AS DOUBLE)) AS std_sales, var_samp(CAST(sales AS DOUBLE)) AS var_sales
FROM shop_orders GROUP BY region
"""

# HyperLogLog++ relative standard deviation: 1% keeps 95% of estimates within 2%.
DISTINCT_RSD = 0.01


def region_distinct_customers_approx(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per region from mergeable HyperLogLog sketches."""
    return orders.groupBy("region").agg(F.approx_count_distinct("customer", rsd).alias("customers"))


def region_distinct_customers_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_distinct_customers_approx(shop_orders(spark, data_dir))


# Quantile sketch accuracy: rank error at most n / 10000, far inside 1% of n.
QUANTILE_ACCURACY = 10_000


def region_sales_quantiles_approx(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of sales per region."""
    qs = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    out = orders.groupBy("region").agg(qs.alias("q"))
    return out.select("region", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def region_sales_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_sales_quantiles_approx(shop_orders(spark, data_dir))

# ---------------------------------------------------------------- rankings


def top_customer_per_region(orders: DataFrame) -> DataFrame:
    """Customers whose total sales are the largest of their region, ties kept."""
    pairs = orders.groupBy("customer", "region").agg(
        F.sum("sales").alias("customerwise_region_wise_total_sales"))
    return ranking.top_ties_per_group(pairs, ["region"], "customerwise_region_wise_total_sales")


def top_customer_per_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customer_per_region(shop_orders(spark, data_dir))


TOP_CUSTOMER_PER_REGION_SQL = """
WITH t AS (SELECT customer, region, CAST(sum(sales) AS DECIMAL(28,2)) AS total
           FROM shop_orders GROUP BY customer, region),
r AS (SELECT *, rank() OVER (PARTITION BY region ORDER BY total DESC NULLS LAST) AS rk FROM t)
SELECT customer, region, total AS customerwise_region_wise_total_sales FROM r WHERE rk = 1
"""


def top_order_per_region(orders: DataFrame) -> DataFrame:
    """The largest single orders of each region, ties kept, with region_rank 1."""
    best = ranking.top_ties_per_group(orders.select("region", "customer", "sales"), ["region"], "sales")
    return best.select("region", "customer", "sales", F.lit(1).cast("int").alias("region_rank"))


def top_order_per_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_order_per_region(shop_orders(spark, data_dir))


TOP_ORDER_PER_REGION_SQL = """
WITH r AS (SELECT region, customer, sales,
                  dense_rank() OVER (PARTITION BY region ORDER BY sales DESC NULLS LAST) AS region_rank
           FROM shop_orders)
SELECT region, customer, sales, CAST(region_rank AS INTEGER) AS region_rank FROM r WHERE region_rank = 1
"""


def customer_sales_rank(orders: DataFrame) -> DataFrame:
    """Every (customer, region) pair ranked by total sales within its region, with gaps."""
    pairs = customer_region_totals(orders)
    return ranking.rank_desc(pairs, ["region"], "total_sales", "sales_rank")


def customer_sales_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_sales_rank(shop_orders(spark, data_dir))


CUSTOMER_SALES_RANK_SQL = """
WITH t AS (SELECT customer, region, CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales
           FROM shop_orders GROUP BY customer, region)
SELECT customer, region, total_sales,
       CAST(rank() OVER (PARTITION BY region ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM t
"""


def best_order_in_best_category(orders: DataFrame) -> DataFrame:
    """Highest-margin orders inside the single highest-margin category.

    The best category is chosen from the per-category margins (largest first,
    ties to the alphabetically first name, null last); that one row is
    broadcast to pick its orders, and the orders whose rounded margin equals
    the category's best are kept.
    """
    best = category_margin(orders).where(F.col("profit_margin").isNotNull()).limit(1).select("category")
    scored = orders.withColumn("profit_margin", margin_pct(F.col("profit"), F.col("sales")))
    # ``limit(1)`` bounds the lookup to one row, so no size check is needed.
    in_best = join_lookup(scored, best, ["category"], how="inner", null_safe=False, checked=False)
    top = ranking.top_ties_per_group(in_best, ["category"], "profit_margin")
    return top.select(*ORDER_COLUMNS, "profit_margin", F.lit(1).cast("int").alias("profit_margin_rank"))


def best_order_in_best_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_order_in_best_category(shop_orders(spark, data_dir))


BEST_ORDER_IN_BEST_CATEGORY_SQL = f"""
WITH m AS (SELECT category, {percent_sql('sum(profit)', 'sum(sales)')} AS margin
           FROM shop_orders GROUP BY category),
best AS (SELECT category FROM m WHERE margin IS NOT NULL
         ORDER BY margin DESC, category ASC NULLS LAST LIMIT 1),
o AS (SELECT s.*, {percent_sql('s.profit', 's.sales')} AS profit_margin
      FROM shop_orders s JOIN best b ON s.category = b.category),
r AS (SELECT *, rank() OVER (ORDER BY profit_margin DESC NULLS LAST) AS rk FROM o)
SELECT order_id, customer, city, region, category, sales, units, discount, profit, order_date,
       profit_margin, CAST(1 AS INTEGER) AS profit_margin_rank
FROM r WHERE rk = 1
"""

# ----------------------------------------------------------- region averages


def orders_above_region_avg(orders: DataFrame) -> DataFrame:
    """Orders whose sales are strictly above their region's mean, and by how much.

    The comparison ``sales * n > sum`` is exact in decimals; the mean and the
    difference are reported as doubles.
    """
    stats = orders.groupBy("region").agg(F.sum("sales").alias("__sum"), F.count("sales").alias("__n"))
    base = orders.select("order_id", "customer", "region", "sales")
    joined = join_lookup(base, stats, ["region"], how="inner")
    n = F.col("__n").cast("decimal(20,0)")
    above = joined.where(F.col("sales") * n > F.col("__sum"))
    region_avg = exact_mean(F.col("__sum"), F.col("__n"))
    return above.select(
        "order_id", "customer", "region", "sales", region_avg.alias("region_avg"),
        (F.col("sales").cast("double") - region_avg).alias("above_by"))


def orders_above_region_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_above_region_avg(shop_orders(spark, data_dir))


ORDERS_ABOVE_REGION_AVG_SQL = """
WITH a AS (SELECT region, avg(sales) AS region_avg FROM shop_orders GROUP BY region)
SELECT o.order_id, o.customer, o.region, o.sales, CAST(a.region_avg AS DOUBLE) AS region_avg,
       CAST(o.sales - a.region_avg AS DOUBLE) AS above_by
FROM shop_orders o JOIN a ON o.region IS NOT DISTINCT FROM a.region
WHERE o.sales > a.region_avg
"""


def region_sales_share(orders: DataFrame) -> DataFrame:
    """Each region's percentage of all sales, largest first.

    The company total is summed from the regional totals (one small
    aggregate), not from a per-order window.
    """
    regions = orders.groupBy("region").agg(F.sum("sales").alias("total_sales_region_wise"))
    total = regions.agg(F.sum("total_sales_region_wise").cast("decimal(28,2)").alias("total_company_sales"))
    joined = regions.crossJoin(F.broadcast(total))
    out = joined.select("region", "total_sales_region_wise", "total_company_sales",
                        percent(F.col("total_sales_region_wise"), F.col("total_company_sales"), cents=True).alias("sales_pct"))
    return out.orderBy(F.col("sales_pct").desc_nulls_last(), F.col("region").asc_nulls_last())


def region_sales_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_sales_share(shop_orders(spark, data_dir))


REGION_SALES_SHARE_SQL = f"""
WITH r AS (SELECT region, CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales_region_wise
           FROM shop_orders GROUP BY region),
t AS (SELECT CAST(sum(sales) AS DECIMAL(28,2)) AS total_company_sales FROM shop_orders)
SELECT r.region, r.total_sales_region_wise, t.total_company_sales,
       {percent_sql('r.total_sales_region_wise', 't.total_company_sales')} AS sales_pct
FROM r CROSS JOIN t ORDER BY sales_pct DESC
"""


def order_share_of_total(orders: DataFrame) -> DataFrame:
    """Every order with the company's total sales beside it (a one-row broadcast)."""
    total = orders.agg(F.sum("sales").alias("total_company_sales"))
    return orders.select("order_id", "sales").crossJoin(F.broadcast(total))


def order_share_of_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_share_of_total(shop_orders(spark, data_dir))


ORDER_SHARE_OF_TOTAL_SQL = """
SELECT order_id, sales, (SELECT CAST(sum(sales) AS DECIMAL(28,2)) FROM shop_orders) AS total_company_sales
FROM shop_orders
"""

# ---------------------------------------------------------------- sequences

SEQUENCE_ORDER_SQL = "PARTITION BY customer ORDER BY order_date ASC NULLS FIRST, order_id ASC"


def customer_prev_sales(orders: DataFrame) -> DataFrame:
    """Each order with the sales of the customer's previous order and the difference."""
    seq = sequence_neighbours(orders.select("order_id", "customer", "order_date", "sales"),
                              "customer", "order_date", "order_id", ["sales"], prev=True, nxt=False)
    return seq.select("order_id", "customer", "order_date", "sales", "prev_sales",
                      (F.col("sales") - F.col("prev_sales")).alias("diff"))


def customer_prev_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_prev_sales(shop_orders(spark, data_dir))


CUSTOMER_PREV_SALES_SQL = f"""
SELECT order_id, customer, order_date, sales, prev_sales,
       CAST(sales - prev_sales AS DECIMAL(19,2)) AS diff
FROM (SELECT *, lag(sales) OVER ({SEQUENCE_ORDER_SQL}) AS prev_sales FROM shop_orders)
"""


def customer_next_order(orders: DataFrame) -> DataFrame:
    """Each order with the date and sales of the customer's next order."""
    seq = sequence_neighbours(orders.select("order_id", "customer", "order_date", "sales"),
                              "customer", "order_date", "order_id", ["order_date", "sales"],
                              prev=False, nxt=True)
    return seq.select("order_id", "customer", "order_date", "sales",
                      F.col("next_order_date"), F.col("next_sales"))


def customer_next_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_next_order(shop_orders(spark, data_dir))


CUSTOMER_NEXT_ORDER_SQL = f"""
SELECT order_id, customer, order_date, sales,
       lead(order_date) OVER ({SEQUENCE_ORDER_SQL}) AS next_order_date,
       lead(sales) OVER ({SEQUENCE_ORDER_SQL}) AS next_sales
FROM shop_orders
"""


def customer_order_sequence(orders: DataFrame) -> DataFrame:
    """Each order's 1-based position in its customer's date-ordered sequence."""
    seq = sequence_neighbours(orders.select("order_id", "customer", "order_date"),
                              "customer", "order_date", "order_id", [], prev=False, nxt=False,
                              number="order_seq")
    return seq.select("order_id", "customer", "order_date", "order_seq")


def customer_order_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_sequence(shop_orders(spark, data_dir))


CUSTOMER_ORDER_SEQUENCE_SQL = f"""
SELECT order_id, customer, order_date, CAST(row_number() OVER ({SEQUENCE_ORDER_SQL}) AS INTEGER) AS order_seq
FROM shop_orders
"""


def customer_sales_trend(orders: DataFrame) -> DataFrame:
    """Orders labelled UP, DOWN or FLAT against the customer's previous order's sales."""
    seq = sequence_neighbours(orders.select("order_id", "customer", "region", "order_date", "sales"),
                              "customer", "order_date", "order_id", ["sales"], prev=True, nxt=False)
    seq = seq.where(F.col("prev_sales").isNotNull())
    change = F.col("sales") - F.col("prev_sales")
    trend = F.when(change > 0, "UP").when(change < 0, "DOWN").otherwise("FLAT")
    return seq.select("order_id", "customer", "region", "sales", "prev_sales", trend.alias("trend"))


def customer_sales_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_sales_trend(shop_orders(spark, data_dir))


CUSTOMER_SALES_TREND_SQL = f"""
WITH p AS (SELECT *, lag(sales) OVER ({SEQUENCE_ORDER_SQL}) AS prev_sales FROM shop_orders)
SELECT order_id, customer, region, sales, prev_sales,
       CASE WHEN sales - prev_sales > 0 THEN 'UP' WHEN sales - prev_sales < 0 THEN 'DOWN' ELSE 'FLAT' END AS trend
FROM p WHERE prev_sales IS NOT NULL
"""

# ------------------------------------------------------------------ ordering

def sales_order() -> list:
    """Sales descending with nulls last, ties by order_id ascending."""
    return [F.col("sales").desc_nulls_last(), F.col("order_id").asc_nulls_last()]


def orders_sorted(orders: DataFrame) -> DataFrame:
    """All orders by sales descending (nulls last, ties by order_id) with their position."""
    return number_in_order(orders.select("order_id", "customer", "region", "sales"), sales_order())


def orders_sorted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_sorted(shop_orders(spark, data_dir))


ORDERS_SORTED_SQL = """
SELECT order_id, customer, region, sales,
       row_number() OVER (ORDER BY sales DESC NULLS LAST, order_id ASC) AS position
FROM shop_orders
"""


def top_orders_overall(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k orders with the largest sales (a per-task top-k merged once)."""
    return orders.select(*ORDER_COLUMNS).orderBy(*sales_order()).limit(k)


def top_orders_overall_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_orders_overall(shop_orders(spark, data_dir), k)


TOP_ORDERS_OVERALL_SQL = """
SELECT order_id, customer, city, region, category, sales, units, discount, profit, order_date
FROM shop_orders ORDER BY sales DESC NULLS LAST, order_id ASC LIMIT 10
"""

# ---------------------------------------------------------------- row filters


def positive_sales_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with sales above zero."""
    return shop_orders(spark, data_dir).where(F.col("sales") > 0)


POSITIVE_SALES_ORDERS_SQL = "SELECT * FROM shop_orders WHERE sales > 0"


def missing_profit_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose profit is missing."""
    return shop_orders(spark, data_dir).where(F.col("profit").isNull())


MISSING_PROFIT_ORDERS_SQL = "SELECT * FROM shop_orders WHERE profit IS NULL"


def distinct_order_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer, region, category) combinations; combined map-side before the shuffle."""
    return shop_orders(spark, data_dir).select("customer", "region", "category").distinct()


DISTINCT_ORDER_ROWS_SQL = "SELECT DISTINCT customer, region, category FROM shop_orders"


CATEGORY_COLUMNS = {"Appliances": "appliances", "Office Supplies": "office_supplies", "Apparel": "apparel",
                    "Home Decor": "home_decor", "Toys": "toys", "Groceries": "groceries",
                    "Sporting Goods": "sporting_goods", "Books": "books"}


def region_category_pivot(orders: DataFrame) -> DataFrame:
    """Sales per region with one column per category; ``other`` takes null and unknown categories."""
    listed = F.coalesce(F.col("category").isin(list(CATEGORY_COLUMNS)), F.lit(False))
    cells = [F.sum(F.when(F.col("category") == c, F.col("sales"))).alias(name) for c, name in CATEGORY_COLUMNS.items()]
    return orders.groupBy("region").agg(*cells, F.sum(F.when(~listed, F.col("sales"))).alias("other"))


def region_category_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_category_pivot(shop_orders(spark, data_dir))


REGION_CATEGORY_PIVOT_SQL = "SELECT region, " + ", ".join(
    f"sum(sales) FILTER (WHERE category = '{c}') AS {name}" for c, name in CATEGORY_COLUMNS.items()) + """,
    sum(sales) FILTER (WHERE category IS NULL OR category NOT IN (""" + ", ".join(
    f"'{c}'" for c in CATEGORY_COLUMNS) + """)) AS other
FROM shop_orders GROUP BY region
"""


def customer_region_share(orders: DataFrame) -> DataFrame:
    """Each customer's share of its region's sales in per cent, rounded once from the exact quotient."""
    pairs = orders.groupBy("customer", "region").agg(F.sum("sales").alias("total_sales"))
    regions = orders.groupBy("region").agg(F.sum("sales").alias("region_sales"))
    joined = join_lookup(pairs, regions, ["region"])
    return joined.select("customer", "region", "total_sales", "region_sales",
                         percent(F.col("total_sales"), F.col("region_sales"), cents=True).alias("share_pct"))


def customer_region_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_region_share(shop_orders(spark, data_dir))


CUSTOMER_REGION_SHARE_SQL = f"""
WITH pairs AS (SELECT customer, region, sum(sales) AS total_sales FROM shop_orders GROUP BY customer, region),
     regions AS (SELECT region, sum(sales) AS region_sales FROM shop_orders GROUP BY region)
SELECT p.customer, p.region, p.total_sales, r.region_sales,
       {percent_sql("p.total_sales", "r.region_sales")} AS share_pct
FROM pairs p JOIN regions r ON p.region IS NOT DISTINCT FROM r.region
"""
