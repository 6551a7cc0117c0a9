"""Reports about customers: scores against all others, and accounts merged from their spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import materialize
from ledgerflow.operators.ordering import number_in_order
from ledgerflow.session import output_dir
from ledgerflow.sources.tables import shop_orders

SCORES = 5


def share_score(table: DataFrame, value: Column, scores: int = SCORES) -> Column:
    """A column scoring ``value`` by the share of the table's rows that have a strictly lower one.

    ``1 + floor(scores * lower / all)``, null for a null value. A row reaches a score if its value is above
    that of the row at the score's place in ascending order, so a few places of a distributed sort are all it takes.
    """
    values = table.select(value.alias("v")).where("v is not null")
    n = values.count()
    places = [-(-k * n // scores) for k in range(1, scores)]
    found = {r["place"]: r["v"] for r in number_in_order(values, [F.col("v").asc()], "place").where(F.col("place").isin(places)).collect()}
    score = F.lit(1)
    for place in places if n else []:
        score = score + (value > F.lit(found[place]).cast(values.schema["v"].dataType)).cast("int")
    return F.when(value.isNotNull(), score).cast("int")


def customer_rfm_scores(orders: DataFrame) -> DataFrame:
    """How recently, how often and for how much every customer ordered, each scored from 1 to 5."""
    latest = orders.agg(F.max("order_date")).first()[0]
    customers = materialize(orders.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.datediff(F.lit(latest).cast("date"), F.max("order_date")).alias("recency_days"), F.count(F.lit(1)).alias("frequency"),
        F.sum("sales").cast("decimal(28,2)").alias("monetary")))
    return customers.select("*", share_score(customers, -F.col("recency_days")).alias("recency_score"),
                            share_score(customers, F.col("frequency")).alias("frequency_score"),
                            share_score(customers, F.col("monetary")).alias("monetary_score"))


def customer_rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_rfm_scores(shop_orders(spark, data_dir))


CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (
  SELECT customer, date_diff('day', max(order_date), (SELECT max(order_date) FROM shop_orders))::INTEGER AS recency_days,
         count(*) AS frequency, CAST(sum(sales) AS DECIMAL(28, 2)) AS monetary
  FROM shop_orders WHERE customer IS NOT NULL GROUP BY customer
)
SELECT *,
  CASE WHEN recency_days IS NOT NULL THEN
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC NULLS LAST) - 1) // count(recency_days) OVER ())::INTEGER END AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
  CASE WHEN monetary IS NOT NULL THEN
    (1 + 5 * (rank() OVER (ORDER BY monetary NULLS LAST) - 1) // count(monetary) OVER ())::INTEGER END AS monetary_score
FROM c
"""


def account_name(customer: Column) -> Column:
    """A customer text without blanks at its ends, with single blanks inside and in lower case."""
    return F.lower(F.regexp_replace(F.trim(customer), " +", " "))


def merge_accounts(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Totals of every account, and the mapping from each spelling to its account.

    Orders are first summed by spelling, so a busy account is no more work than a quiet one. Orders without a
    customer form one account without a name.
    """
    spelled = orders.groupBy("customer").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales").alias("sales"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    spelled = materialize(spelled.withColumn("account", account_name(F.col("customer"))))
    accounts = spelled.groupBy("account").agg(
        F.min_by("customer", F.struct(-F.col("n"), "customer")).alias("customer"), F.count("customer").alias("spellings"),
        F.sum("n").alias("order_count"), F.sum("sales").cast("decimal(28,2)").alias("total_sales"),
        F.min("first").alias("first_order"), F.max("last").alias("last_order"))
    return accounts, spelled.where(F.col("customer").isNotNull()).select("customer", "account")


def customer_account_merge_job(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Write the mapping of spellings below ``base`` and return the accounts."""
    accounts, mapping = merge_accounts(shop_orders(spark, data_dir))
    mapping.write.mode("overwrite").parquet(f"{base or output_dir(spark, 'customer-accounts')}/spellings")
    return accounts


CUSTOMER_ACCOUNT_MERGE_SQL = """
WITH s AS (
  SELECT lower(regexp_replace(trim(customer, ' '), ' +', ' ', 'g')) AS account, customer, count(*) AS n, sum(sales) AS sales,
         min(order_date) AS first_order, max(order_date) AS last_order
  FROM shop_orders GROUP BY customer
)
SELECT account, first(customer ORDER BY n DESC, customer) AS customer, count(customer) AS spellings,
       CAST(sum(n) AS BIGINT) AS order_count, CAST(sum(sales) AS DECIMAL(28, 2)) AS total_sales,
       min(first_order) AS first_order, max(last_order) AS last_order
FROM s GROUP BY account
"""
