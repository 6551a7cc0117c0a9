"""The till stream against a plain count, for several ways to cut it into batches."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from ledgerflow.streaming import till_sales

START = dt.datetime(2025, 6, 1)


def made_up_records(n=400):
    """Records in order of arrival; some late, some with a wrong clock, some delivered twice."""
    chance, records = random.Random(3), []
    for k in range(n):
        arrived = START + dt.timedelta(minutes=20 * k)
        if k % 9 == 8:
            earlier = chance.choice(records)
            records.append((k, earlier[1], arrived, earlier[3], "c", None, earlier[6]))
            continue
        delay = chance.choice([1, 5, 30, 47, 48, 49, 200, -5000]) * 60
        sold = None if k % 50 == 7 else arrived - dt.timedelta(minutes=delay)
        records.append((k, 1000 + k, arrived, sold, "c", chance.choice(["West", "west", None]),
                        None if k % 11 == 0 else Decimal(k) / 4))
    return records


def expected(records):
    seen, hours, late = set(), {}, []
    for record in records:
        _, receipt, arrived, sold, _, region, sales = record
        if sold is None or not arrived - dt.timedelta(hours=48) <= sold <= arrived:
            late.append(record)
        elif receipt not in seen:
            seen.add(receipt)
            count, total = hours.get((sold.replace(minute=0), region), (0, None))
            total = total if sales is None else (total or 0) + sales
            hours[sold.replace(minute=0), region] = count + 1, total
    return hours, late


@pytest.mark.parametrize("cuts", [[], [150, 151, 300]])
def test_batches_do_not_change_the_result(spark, scratch, cuts):
    records = made_up_records()
    for k, (start, stop) in enumerate(zip([0, *cuts], [*cuts, len(records)])):
        spark.createDataFrame(records[start:stop], till_sales.TILL_SCHEMA).repartition(2).write.parquet(f"{scratch}/in/{k}")
        till_sales.run_till_sales(spark, f"{scratch}/in", scratch, buckets=5)
    till_sales.run_till_sales(spark, f"{scratch}/in", scratch, buckets=5)
    hours, late = expected(records)
    got = {(r["hour_start"], r["region"]): (r["receipts"], r["total_sales"])
           for r in till_sales.read_hourly_sales(spark, scratch).collect()}
    assert got == hours
    assert sorted(r["record_no"] for r in till_sales.read_late_records(spark, scratch).collect()) == [r[0] for r in late]


class BucketState:
    """The state that Spark hands to a bucket, held in plain fields."""

    def __init__(self):
        self.get, self.hasTimedOut, self.watermark, self.timer = None, False, 0, None

    exists = property(lambda self: self.get is not None)

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.get = value

    def setTimeoutTimestamp(self, at):
        self.timer = at

    def remove(self):
        self.get = self.timer = None


def test_receipts_are_released_after_their_time():
    state = BucketState()
    rows = pd.DataFrame({"receipt_no": [1, 2, 1], "arrived_at": [3, 2, 1], "record_no": [9, 8, 7], "hour_start": [0, 0, 0],
                         "region": ["late copy", "b", "first"], "sales": [1, 1, 1], "release_ms": [300, 200, 100]})
    found, = till_sales.first_records((0,), iter([rows]), state)
    assert list(found["region"]) == ["first", "b"]
    assert state.timer == 100
    state.hasTimedOut, state.watermark = True, 150
    assert list(till_sales.first_records((0,), iter([]), state)) == []
    assert np.frombuffer(state.get[0], np.int64).tolist() == [2] and state.timer == 200
    state.watermark = 200
    assert list(till_sales.first_records((0,), iter([]), state)) == [] and not state.exists
