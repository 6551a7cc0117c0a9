"""Previous, next and running values along ordered series, whatever the length of one series.

A window partitioned by customer puts the busiest customer into one task, and one by customer and day
still does so with a customer whose dates are missing. Here the whole table is sorted over range
partitions, so a long series lies in several of them. Windows run inside each partition; what a series needs from
the partitions before and after comes from a table of edges with two rows for each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import materialize

_EARLIER = (Window.unboundedPreceding, -1)
_ROWS_A_PART = 500_000


def _laid_out(df: DataFrame, series: Column, order: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """``df`` sorted by series and order, with its partition and place fixed by a checkpoint.

    The second table has the same rows dealt out for windows over the series of each partition. Both have
    more partitions the more rows there are, so that what one task sorts stays the same.
    """
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // _ROWS_A_PART)
    keyed = df.withColumn("__series", F.struct(series.alias("s")))
    laid = keyed.repartitionByRange(parts, "__series", *order).sortWithinPartitions("__series", *order)
    laid = materialize(laid.withColumn("__part", F.spark_partition_id()).withColumn("__at", F.monotonically_increasing_id()))
    return laid, laid.repartition(parts, "__part", "__series")


def _edges(laid: DataFrame, value: Column, highest: Column | None = None, amount: Column | None = None) -> DataFrame:
    """What the first and the last series of each partition get from other partitions.

    One row for each partition: ``__head`` is its first series, with the number of earlier rows of it (or the sum of
    their ``amount``), their last value and their highest; ``__tail`` its last series, with the first value that follows.
    """
    row = F.struct("__series", value.alias("value"))
    ends = laid.groupBy("__part").agg(F.min_by(row, "__at").alias("first"), F.max_by(row, "__at").alias("last"))
    last = laid.join(F.broadcast(ends.select("__part", F.col("last.__series").alias("__tail"))), "__part") \
        .where(F.col("__series") == F.col("__tail")).groupBy("__part").agg(
            F.sum(F.lit(1) if amount is None else amount).alias("rows"), F.max(F.lit(None) if highest is None else highest).alias("highest"))
    heads = ends.select("__part", F.lit(False).alias("is_tail"), "first.*", F.lit(None).cast("long").alias("rows"))
    tails = ends.join(last, "__part").select("__part", F.lit(True).alias("is_tail"), "last.*", "rows", "highest")
    along = Window.partitionBy("__series").orderBy("__part", "is_tail")
    before, after = along.rowsBetween(*_EARLIER), along.rowsBetween(1, Window.unboundedFollowing)
    found = heads.unionByName(tails, allowMissingColumns=True).select(
        "__part", "is_tail", "__series", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows"),
        F.max("highest").over(before).alias("highest"),
        F.last(F.when(F.col("is_tail"), F.struct("value")), True).over(before).alias("previous"),
        F.first(F.when(~F.col("is_tail"), F.struct("value")), True).over(after).alias("next"))
    side = lambda tail, *names: F.first(F.when(F.col("is_tail") == tail, F.struct("__series", *names)), True)
    return materialize(found.groupBy("__part").agg(side(False, "rows", "highest", "previous").alias("__head"),
                                                   side(True, "next").alias("__tail")))


def sequence_neighbours(df: DataFrame, entity: str, day: str, tiebreak: str,
                        carry: Sequence[str], prev: bool = True, nxt: bool = True,
                        number: str | None = None) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for each ``c`` in ``carry`` and an optional 1-based ``number``.

    Rows of an entity follow each other by day, then tie-break, nulls first. Rows without an entity are one entity.
    """
    laid, dealt = _laid_out(df, F.col(entity), [F.col(day).asc_nulls_first(), F.col(tiebreak).asc_nulls_first()])
    values = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(0))
    # One row for each partition: there are few, as each holds many rows.
    rows = dealt.join(F.broadcast(_edges(laid, values)), "__part")
    here = Window.partitionBy("__part", "__series").orderBy("__at")
    from_before = F.col("__series") == F.col("__head.__series")
    added = []
    if prev:
        rows = rows.withColumn("__previous", F.coalesce(
            F.lag(F.struct(values.alias("value"))).over(here), F.when(from_before, F.col("__head.previous"))))
        added += [F.col(f"__previous.value.{c}").alias(f"prev_{c}") for c in carry]
    if nxt:
        rows = rows.withColumn("__next", F.coalesce(
            F.lead(F.struct(values.alias("value"))).over(here),
            F.when(F.col("__series") == F.col("__tail.__series"), F.col("__tail.next"))))
        added += [F.col(f"__next.value.{c}").alias(f"next_{c}") for c in carry]
    if number:
        earlier = F.when(from_before, F.col("__head.rows")).otherwise(0)
        rows = rows.withColumn("__number", (F.row_number().over(here) + earlier).cast("int"))
        added.append(F.col("__number").alias(number))
    return rows.select(*[F.col(f"`{c}`") for c in df.columns], *added)


def highest_before(df: DataFrame, series: Column, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the highest ``value`` among rows of the same series with a smaller ``order``.

    ``order`` is a whole number without nulls; rows that share it do not count for each other.
    """
    laid, dealt = _laid_out(df, series, [F.col(order)])
    rows = dealt.join(F.broadcast(_edges(laid, F.lit(0), F.col(value))), "__part")
    here = Window.partitionBy("__part", "__series").orderBy(order).rangeBetween(*_EARLIER)
    earlier = F.when(F.col("__series") == F.col("__head.__series"), F.col("__head.highest"))
    return rows.select(*[F.col(f"`{c}`") for c in df.columns], F.greatest(F.max(value).over(here), earlier).alias(out))


def total_before(df: DataFrame, series: Column, order: Sequence[Column], amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of the whole number ``amount`` over all rows of the same series that come earlier."""
    laid, dealt = _laid_out(df, series, order)
    rows = dealt.join(F.broadcast(_edges(laid, F.lit(0), amount=F.col(amount))), "__part")
    here = Window.partitionBy("__part", "__series").orderBy("__at").rowsBetween(*_EARLIER)
    earlier = F.when(F.col("__series") == F.col("__head.__series"), F.col("__head.rows")).otherwise(0)
    return rows.select(*[F.col(f"`{c}`") for c in df.columns], (F.coalesce(F.sum(amount).over(here), F.lit(0)) + earlier).alias(out))
