"""The folder load against a plain reading of the same bytes: every record is loaded once or has a reason."""

import csv
import datetime as dt
import json

import pytest

from ledgerflow.plans import folder_load
from ledgerflow.sources import uploads
from tests.brute_uploads import HEADER

WHOLE = lambda v: isinstance(v, int) and not isinstance(v, bool)


def test_odd_files(spark, scratch):
    day = dt.datetime(2025, 1, 1)
    line = 'A1,"Bad, Town",,x,5,,,,'
    contents = {"a.csv": f"note\n{HEADER}\n{line}\n\n{line},\nB,c,r,k,many,1,,,".encode(), "b.csv": b"", "c.csv": f"{HEADER}\n\0".encode(),
                "d.json": b'[{"sales": 3, "city": "\\u00e9"}, {"sales": "3"}, 7, null]', "e.json": b'{"data": 5}', "f.json": b"[]",
                "g.xlsx": b"PK damaged", "h.txt": b"hello", "i.csv": f"{HEADER}\nx,Köln,,,1,,,,".encode("latin-1")}
    rows = [(path, day, bytearray(c)) for path, c in contents.items()] + [("0.csv", day + dt.timedelta(1), bytearray(contents["a.csv"]))]
    rows.append(rows[3])
    files = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, content binary")
    got = {(r["path"], r["record_no"]): (r["city"], r["sales"]) for r in folder_load.load_folder(spark, files, scratch).collect()}
    assert got == {("a.csv", 1): ("Bad, Town", 5), ("d.json", 1): ("é", 3), ("i.csv", 1): ("Köln", 1)}
    reasons = {(r["path"], r["record_no"]): r["reason"] for r in folder_load.quarantine(spark, scratch).collect()}
    assert reasons.pop(("g.xlsx", None)).startswith("unreadable workbook")
    whole = folder_load.NOT_WHOLE
    assert reasons == {("a.csv", 2): "not 9 fields", ("a.csv", 3): whole, ("b.csv", None): "empty file",
                       ("c.csv", None): "zero byte in text", ("d.json", 2): whole, ("d.json", 3): whole, ("d.json", 4): whole,
                       ("e.json", None): "no array of records", ("h.txt", None): "unknown format"}
    again = {tuple(r) for r in spark.read.parquet(f"{scratch}/repeated").collect()}
    assert again == {("0.csv", "a.csv"), ("d.json", "d.json")}
    assert uploads.SALES_CSV_HEADER == HEADER
