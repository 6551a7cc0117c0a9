"""Declared data tests over a table: what must not be null, repeated or unknown elsewhere.

Tests are data: a kind, a column and, for relationships, the table and column that must know the value.
All row tests share one pass. Rows that fail are set aside with the test that they fail, and the
report is counted from them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_lookup
from ledgerflow.session import output_dir
from ledgerflow.sources.tables import ORDER_COLUMNS, region_targets, shop_orders

KINDS = ("not_null", "unique", "relationships")


@dataclass(frozen=True)
class DataTest:
    """One declared test; ``to`` is (table, column) for relationships."""

    test: str
    column: str
    to: tuple[str, str] | None = None


ORDER_TESTS = (*[DataTest("not_null", c) for c in ORDER_COLUMNS], DataTest("unique", "order_id"),
               DataTest("relationships", "region", ("region_targets", "region")))


def check_declared(table: DataFrame, tests: Sequence[DataTest], others: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` naming every test that cannot be run; reads no data."""
    wrong = []
    for t in tests:
        if t.test not in KINDS:
            wrong.append(f"no test is called {t.test!r}")
        if t.column not in table.columns:
            wrong.append(f"{t.test}: no column {t.column!r}")
        if t.test == "relationships" and (t.to is None or t.to[0] not in others or t.to[1] not in others[t.to[0]].columns):
            wrong.append(f"relationships on {t.column!r}: nothing to compare with at {t.to}")
    if wrong:
        raise ValueError("; ".join(wrong))


def failing_rows(table: DataFrame, tests: Sequence[DataTest], others: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of ``table`` with ``test`` and ``column_name``, once for every test that they fail."""
    checked, failed = table, []
    for k, t in enumerate(dict.fromkeys(tests)):
        value, mark = F.col(f"`{t.column}`"), f"__found{k}"
        if t.test == "not_null":
            fails = value.isNull()
        else:
            if t.test == "unique":
                found = table.where(value.isNotNull()).groupBy(value.alias(t.column)).count().where("count > 1")
            else:
                found = others[t.to[0]].select(F.col(f"`{t.to[1]}`").alias(t.column)).dropna().distinct()
            checked = join_lookup(checked, found.select(t.column, F.lit(True).alias(mark)), [t.column], null_safe=False)
            fails = F.col(mark).isNotNull() if t.test == "unique" else value.isNotNull() & F.col(mark).isNull()
        failed.append(F.when(fails, F.struct(F.lit(t.test).alias("test"), F.lit(t.column).alias("column_name"))))
    rows = checked.select(F.explode(F.array_compact(F.array(*failed))).alias("__failed"), *[f"`{c}`" for c in table.columns])
    return rows.select("__failed.*", F.struct(*[f"`{c}`" for c in table.columns]).alias("row"))


def run_tests(spark: SparkSession, table: DataFrame, tests: Sequence[DataTest], others: Mapping[str, DataFrame],
              base: str) -> DataFrame:
    """Run all tests, writing ``failing_rows`` and ``report`` below ``base``; returns the report.

    ``failures`` counts rows, but for ``unique`` the values that repeat.
    """
    check_declared(table, tests, others)
    declared = spark.createDataFrame([(t.test, t.column) for t in dict.fromkeys(tests)], "test string, column_name string")
    failing_rows(table, tests, others).write.mode("overwrite").parquet(f"{base}/failing_rows")
    failed = spark.read.parquet(f"{base}/failing_rows")
    counted = failed.where("test <> 'unique'").groupBy("test", "column_name").agg(F.count(F.lit(1)).alias("failures"))
    for column in dict.fromkeys(t.column for t in tests if t.test == "unique"):
        repeated = failed.where((F.col("test") == "unique") & (F.col("column_name") == column))
        counted = counted.unionByName(repeated.groupBy("test", "column_name").agg(
            F.count_distinct(F.col("row")[column]).alias("failures")))
    report = declared.join(F.broadcast(counted), ["test", "column_name"], "left").fillna(0, ["failures"]) \
        .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    report.write.mode("overwrite").parquet(f"{base}/report")
    return spark.read.parquet(f"{base}/report")


def order_test_suite_job(spark: SparkSession, data_dir: str, tests: Sequence[DataTest] = ORDER_TESTS,
                         base: str | None = None) -> DataFrame:
    others = {"region_targets": region_targets(spark, data_dir)}
    return run_tests(spark, shop_orders(spark, data_dir), tests, others, base or output_dir(spark, "order-tests"))


ORDER_TEST_SUITE_SQL = "SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (%s)" % " UNION ALL ".join([
    *[f"SELECT 'not_null' AS test, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM shop_orders"
      for c in ORDER_COLUMNS],
    "SELECT 'unique', 'order_id', count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL "
    "GROUP BY order_id HAVING count(*) > 1)",
    "SELECT 'relationships', 'region', count(*) FROM shop_orders WHERE region IS NOT NULL "
    "AND region NOT IN (SELECT region FROM region_targets WHERE region IS NOT NULL)"])
