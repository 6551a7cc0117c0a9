"""Global sort with a 1-based position, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves the whole table into one
task. Here the table is range-partitioned and sorted, checkpointed so its
partitions stay fixed, and each row's position is the number of rows in
earlier partitions (a table with one row per partition) plus its place inside
its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import materialize


def number_in_order(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Return ``df`` sorted by ``order`` with ``position_col`` (bigint, from 1) added.

    The result keeps the sorted layout: partitions are in order and rows are
    sorted inside them, so reading the partitions in turn gives the order.
    """
    sorted_df = (df.orderBy(*order)
                 .withColumn("__pid", F.spark_partition_id())
                 .withColumn("__mid", F.monotonically_increasing_id()))
    sorted_df = materialize(sorted_df)
    sizes = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__rows"),
                                           F.min("__mid").alias("__first"))
    earlier = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", "__first",
                           F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__offset"))
    # One row per partition: bounded by the shuffle width, so broadcasting is safe.
    numbered = sorted_df.join(F.broadcast(offsets), "__pid")
    numbered = numbered.withColumn(
        position_col, (F.col("__offset") + F.col("__mid") - F.col("__first") + 1).cast("long"))
    return numbered.drop("__pid", "__mid", "__first", "__offset").sortWithinPartitions(position_col)
