"""Writers and batch jobs: round trips, layouts, reruns, gates and stage errors."""

import glob
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from ledgerflow.sinks import files as S


def test_large_json_files_are_read_in_splits(spark, scratch):
    rows = [(k, None if k % 3 else f"Größe {k}") for k in range(20_000)]
    df = spark.createDataFrame(rows, "order_id long, customer string")
    S.write_json_records(df.coalesce(1), f"{scratch}/a b")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        back = S.read_json_records(spark, f"{scratch}/a b", df.schema)
        most = back.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert most < 5_000 and sorted(map(tuple, back.collect())) == rows
        with open(f"{scratch}/a b/array.json", "w") as out:  # an array beside the lines, made up for the test
            out.write('\n [\n  {"order_id": -1,\n   "customer": "x"}]\n')
        assert sorted(map(tuple, S.read_json_records(spark, f"{scratch}/a b", df.schema).collect())) == [(-1, "x"), *rows]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
