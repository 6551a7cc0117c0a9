"""Uploads with their own columns, and feed files dropped again, on small made-up files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import customer_reports, feed_audit

DAY = dt.datetime(2025, 6, 1)


def test_resent_files_are_found_whatever_their_names(spark):
    lines = ["1,a,West,5", "", "2,b,East,-1", "3,c,West,7.5"]
    files = {"z.csv": (2, lines), "a_resend.csv": (3, lines), "b.csv": (1, lines[:3]), "order.csv": (1, lines[::-1]), "same.csv": (2, lines)}
    rows = [(name, DAY + dt.timedelta(hours=at), k, line) for name, (at, text) in files.items() for k, line in enumerate(text, 1)]
    df = spark.createDataFrame(rows[::-1], "file_name string, arrived_at timestamp_ntz, line_no int, line string").repartition(4)
    got = {r["file_name"]: tuple(r)[2:] for r in feed_audit.feed_resend_audit(df).collect()}
    assert got == {"same.csv": (4, 2, None, 2), "z.csv": (4, 2, "same.csv", 0), "a_resend.csv": (4, 2, "same.csv", 0),
                   "b.csv": (3, 1, None, 1), "order.csv": (4, 2, None, 2)}
    assert feed_audit.feed_resend_audit(df.limit(0)).count() == 0


@pytest.mark.parametrize("values", [[], [None], [3], [1, 1, 1], [5, 4, None, 3, 2, 1, 1, 9, 9, 9, 9]])
def test_scores_by_share_of_lower_values(spark, values):
    table = spark.createDataFrame([(v,) for v in values], "v long")
    known = [v for v in values if v is not None]
    want = [None if v is None else 1 + 5 * sum(w < v for w in known) // len(known) for v in values]
    got = table.select("v", customer_reports.share_score(table, F.col("v"))).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(zip(values, want), key=repr)
