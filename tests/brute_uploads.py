"""Plain-Python readings of the upload table, used to check the Spark readers row by row."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile
import zlib
from xml.etree import ElementTree

import duckdb

HEADER = "order_id,city,region,category,sales,units,discount,profit,order_date"
TYPES = ["string", "string", "string", "string", "bigint", "bigint", "double", "double", "date"]
_INT = re.compile(r"^\s*[+-]?\d+\s*$")
_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def uploads(path: str) -> list[tuple[str, bytes]]:
    return duckdb.connect().execute(f"SELECT path, content FROM read_parquet('{path}')").fetchall()


def typed(raw: str | None, dtype: str):
    if raw is None or raw == "":
        return None
    if dtype == "string":
        return raw
    if dtype == "bigint":
        return int(raw) if _INT.match(raw) else None
    if dtype == "double":
        try:
            return float(raw.strip()) if "_" not in raw else None
        except ValueError:
            return None
    if dtype == "date":
        if not _DATE.match(raw):
            return None
        try:
            return dt.date.fromisoformat(raw)
        except ValueError:
            return None
    raise ValueError(dtype)


def csv_rows(files, encoding="utf-8", skip=0, markers=()):
    out = []
    for path, content in files:
        if not path.endswith(".csv"):
            continue
        try:
            text = content.decode(encoding)
        except UnicodeDecodeError:
            continue
        lines = text.split("\n")
        if len(lines) <= skip or lines[skip] != HEADER:
            continue
        for no, line in enumerate(lines, start=1):
            if no <= skip + 1 or line == "":
                continue
            fields = next(csv.reader([line]))
            fields = (fields + [None] * 9)[:9]
            cells = [None if (f is not None and f in markers) else f for f in fields]
            out.append((path, no, *[typed(c, t) for c, t in zip(cells, TYPES)]))
    return out


_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def sheets(content: bytes) -> dict[str, dict[int, dict[int, object]]] | None:
    """``{sheet: {row number: {column: value}}}`` of a workbook, or None if it is damaged."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as book:
            part = lambda name: ElementTree.fromstring(book.read(name))
            shared = ["".join(t.text or "" for t in item.iter(f"{_NS}t")) for item in part("xl/sharedStrings.xml")] \
                if "xl/sharedStrings.xml" in book.namelist() else []
            targets = {r.get("Id"): r.get("Target") for r in part("xl/_rels/workbook.xml.rels")}
            found = {}
            for sheet in part("xl/workbook.xml").iter(f"{_NS}sheet"):
                target = targets[sheet.get(_REL)].lstrip("/")
                rows = part(target if target.startswith("xl/") else f"xl/{target}").iter(f"{_NS}row")
                found[sheet.get("name")] = {int(row.get("r")): {
                    _column(cell.get("r")): _value(cell, shared) for cell in row} for row in rows}
            return found
    except (zipfile.BadZipFile, ElementTree.ParseError, KeyError, zlib.error, EOFError):
        return None


def _column(reference: str) -> int:
    number = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        number = number * 26 + ord(letter) - 64
    return number - 1


def _value(cell, shared):
    kind, value = cell.get("t", "n"), cell.find(f"{_NS}v")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_NS}t"))
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return value.text == "1"
    return float(value.text) if kind == "n" else value.text
