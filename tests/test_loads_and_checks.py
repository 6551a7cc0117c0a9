"""Incremental loads, declared data tests and reports over CSV folders."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from ledgerflow.plans import incremental_load, order_tests
from ledgerflow.sinks.files import read_csv_folder
from tests.compare import assert_same_rows, data_dir

ORDER = "order_id bigint, region string, sales decimal(18,2), order_date date"


def test_incremental_load_matches_sql(spark, scratch):
    folder = data_dir()
    assert_same_rows(incremental_load.orders_incremental_load_job(spark, folder, scratch),
                     incremental_load.ORDERS_INCREMENTAL_LOAD_SQL, folder)


def test_order_tests_match_sql_and_keep_failing_rows(spark, scratch):
    folder = data_dir("odd")
    report = order_tests.order_test_suite_job(spark, folder, base=scratch)
    assert_same_rows(report, order_tests.ORDER_TEST_SUITE_SQL, folder)
    failing = spark.read.parquet(f"{scratch}/failing_rows")
    assert failing.where("test = 'not_null' and column_name = 'profit' and row.profit is not null").count() == 0
    counts = {(r["test"], r["column_name"]): r["failures"] for r in report.collect()}
    assert failing.where("column_name = 'profit'").count() == counts["not_null", "profit"] > 0


def test_repeated_values_and_unknown_tests(spark, scratch):
    table = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "x"), (None, None)], "id int, `odd name` string")
    known = spark.createDataFrame([("a",), (None,)], "k string")
    tests = [order_tests.DataTest("unique", "id"), order_tests.DataTest("unique", "odd name"),
             order_tests.DataTest("relationships", "odd name", ("known", "k"))]
    got = order_tests.run_tests(spark, table, tests, {"known": known}, scratch).collect()
    assert sorted(map(tuple, got)) == [("relationships", "odd name", 2, "fail"), ("unique", "id", 1, "fail"),
                                       ("unique", "odd name", 1, "fail")]
    wrong = [order_tests.DataTest("positive", "id"), order_tests.DataTest("unique", "nosuch"),
             order_tests.DataTest("relationships", "id", ("known", "nosuch"))]
    with pytest.raises(ValueError, match="positive.*nosuch.*relationships"):
        order_tests.run_tests(spark, table, wrong, {"known": known}, scratch)


def csv_config(folder, **changes):
    return {"filepath": f"{folder}/in", "group_col": "colour", "value_col": "weight", "agg_func": "mean",
            "output_dir": f"{folder}/out", **changes}


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_csv_file_is_read_in_splits(spark, scratch, small_splits, end):
    with open(f"{scratch}/a.csv", "w", newline="") as file:
        file.write(f"colour,weight{end}" + "".join(f'"red, ""{k}""",{k}{end}' for k in range(2_000)))
    table = read_csv_folder(spark, scratch)
    assert table.rdd.getNumPartitions() > 5
    assert sorted(map(tuple, table.collect()), key=lambda r: r[1]) == [(f'red, "{k}"', k) for k in range(2_000)]


@pytest.mark.parametrize("last, row", [('"light\nblue",7\n', ("light\nblue", "7")), ("colour,weight\n", ("colour", "weight")),
                                       ("  \n", ("  ", None)), ('5" x,"1\n2"\n', ('5" x', "1\n2")), ("a\rb,7\n", ("a\rb", "7"))])
def test_csv_lines_that_are_no_records_keep_their_file_whole(spark, scratch, small_splits, last, row):
    with open(f"{scratch}/a.csv", "w", newline="") as file:
        file.write("colour,weight\n" + "red,1\n" * 2_000 + last)
    rows = read_csv_folder(spark, scratch).selectExpr("colour", "string(weight)").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([("red", "1")] * 2_000 + [row], key=repr)
