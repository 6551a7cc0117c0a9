"""Compare a Spark result with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["shop_orders", "region_targets", "city_quarters", "feed_lines", "upload_files"]


def data_dir(scale: str = "sf0.01") -> str:
    """The scale folder below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("num", float(f"{float(v):.12g}")) if v == v else ("nan",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(f"{float(v):.12g}")) if abs(v) > 2**53 else ("num", float(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("date", v.isoformat())
    return ("str", str(v))


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False) -> None:
    got_rows = [tuple(r) for r in spark_df.collect()]
    cols, want_rows = duck_rows(sql, folder)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        got = [tuple(_norm(x) for x in r) for r in got_rows]
        want = [tuple(_norm(x) for x in r) for r in want_rows]
    else:
        got, want = normalise(got_rows), normalise(want_rows)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:5]
