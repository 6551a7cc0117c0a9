"""Operators on small tables built here, checked against brute-force results.

The rows below are made up for the tests: they include null keys, null
values, ties, NaN and a hot key.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import mean_rounded, percent
from ledgerflow.operators import sequence
from ledgerflow.operators.cleaning import UnknownColumnError, drop_strict, fill_missing, rename_columns
from ledgerflow.operators.ordering import number_in_order
from ledgerflow.operators.sequence import highest_before, sequence_neighbours

SCHEMA = "id bigint, g string, v decimal(18,2), d date"


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    groups = ["hot"] * 6 + ["a", "b", None, " a", "A"]
    rows = []
    for i in range(n):
        v = None if rnd.random() < 0.1 else Decimal(rnd.choice([100, 250, 999, 1000, 1001, -5, 0])
                                                    + rnd.randint(0, 3)) / Decimal(1)
        d = None if rnd.random() < 0.05 else dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 20))
        rows.append((i if i % 50 else None, rnd.choice(groups), v, d))
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(params=["true", "false"])
def coalesced(spark, request):
    """Small tables in one partition, or series spread over several."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_highest_before_matches_brute_force(spark, table, coalesced):
    rows = [(k // 3, g, d) for k, (_, g, _, d) in enumerate(_rows())]
    df = spark.createDataFrame(rows, "id long, g string, d date").repartition(3)
    got = highest_before(df, F.col("g"), "id", "d", "top").collect()
    want = [(k, g, d, max((e for j, h, e in rows if h == g and j < k and e), default=None)) for k, g, d in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_sequence_matches_window(spark, table, coalesced):
    got = sequence_neighbours(table, "g", "d", "id", ["v", "d"], number="n")
    w = Window.partitionBy("g").orderBy(F.col("d").asc_nulls_first(), F.col("id").asc_nulls_first())
    want = (table.withColumn("prev_v", F.lag("v").over(w)).withColumn("prev_d", F.lag("d").over(w))
            .withColumn("next_v", F.lead("v").over(w)).withColumn("next_d", F.lead("d").over(w))
            .withColumn("n", F.row_number().over(w).cast("int")))
    cols = ["id", "g", "prev_v", "prev_d", "next_v", "next_d", "n"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(cols).collect()), key=repr)


def test_global_numbering(spark, table):
    order = [F.col("v").desc_nulls_last(), F.col("id").asc_nulls_last(), F.col("g").asc_nulls_first()]
    got = [tuple(r) for r in number_in_order(table.repartition(5), order, "pos").select("pos").collect()]
    assert [p for (p,) in got] == list(range(1, table.count() + 1))


def test_sequences_take_more_partitions_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(sequence, "_ROWS_A_PART", 50)
    df = spark.range(2_000).select("id", F.lit("one customer").alias("g"), F.lit(None).cast("date").alias("d"))
    numbered = sequence_neighbours(df, "g", "d", "id", [], prev=False, nxt=False, number="n")
    assert numbered.rdd.getNumPartitions() == 40
    assert all(r["n"] == r["id"] + 1 for r in numbered.collect())


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")),
                                (Decimal("1.00"), Decimal("0.00")), (None, Decimal("3.00")),
                                (Decimal("2.00"), Decimal("3.00"))], "p decimal(18,2), s decimal(18,2)")
    got = [r[0] for r in df.select(percent(F.col("p"), F.col("s"))).collect()]
    assert got == [12.5, -12.5, None, None, 66.67]
    fast = [r[0] for r in df.select(percent(F.col("p"), F.col("s"), cents=True)).collect()]
    assert fast == got
    big = spark.createDataFrame([(Decimal("2000000000000.00"), Decimal("3000000000000.00"))],
                                "p decimal(28,2), s decimal(28,2)")
    assert big.select(percent(F.col("p"), F.col("s"), cents=True)).first()[0] == 66.67
    means = spark.createDataFrame([(Decimal("0.05"),), (Decimal("0.10"),)], "m decimal(20,2)")
    assert means.agg(mean_rounded(F.sum("m"), F.count("m"))).first()[0] == 0.08


def test_fill_and_strict_drop(spark):
    df = spark.createDataFrame([(None, None, float("nan"), None, None)],
                               "a bigint, b string, c double, d date, e decimal(18,2)")
    filled = fill_missing(df, 0).first()
    assert tuple(filled) == (0, "0", 0.0, None, Decimal("0.00"))
    assert [f.dataType for f in fill_missing(df, 0).schema] == [f.dataType for f in df.schema]
    with pytest.raises(UnknownColumnError, match="nosuch"):
        drop_strict(df, ["a", "nosuch"])
    assert rename_columns(df, {"a": "x", "zz": "y"}).columns == ["x", "b", "c", "d", "e"]
