"""Readers for files landed in the upload folder, held as raw bytes (one row per file).

Files keep their bytes in a binary column (as ``spark.read.format("binaryFile")``
gives them). Decoding, line splitting, CSV field parsing and JSON parsing all
run as built-in expressions on each file row, so a folder of many files is
read in parallel with no Python in the hot path and no shuffle. A single file
is handled by one task, which bounds a file to what one task can hold.

Cell typing for the sales CSV layout: ``order_id``, ``city``, ``region``,
``category`` stay text exactly as written; ``sales`` and ``units`` are 64-bit
integers; ``discount`` and ``profit`` doubles; ``order_date`` an ISO date. An
empty cell, or one that does not parse as its type, is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table

# The header line of a sales CSV upload, and its column types.
SALES_CSV_HEADER = "order_id,city,region,category,sales,units,discount,profit,order_date"
SALES_CSV_TYPES = {
    "order_id": "string", "city": "string", "region": "string", "category": "string",
    "sales": "bigint", "units": "bigint", "discount": "double", "profit": "double",
    "order_date": "date",
}
SALES_CSV_COLUMNS = list(SALES_CSV_TYPES)
# Tokens the upload desk writes for a missing cell, besides the empty cell.
DEFAULT_NULL_MARKERS = ("NA", "N/A", "missing", "-")

# Accepted spellings of the two encodings the uploads use.
ENCODING_ALIASES = {
    "utf-8": "UTF-8", "utf8": "UTF-8",
    "latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1",
    "iso8859-1": "ISO-8859-1", "l1": "ISO-8859-1",
}


def charset(encoding: str) -> str:
    """The Java charset name for an encoding alias; unknown names raise ``ValueError``."""
    try:
        return ENCODING_ALIASES[encoding.strip().lower()]
    except KeyError:
        raise ValueError(f"unsupported encoding {encoding!r}") from None


def upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upload table: path, modification_time, length, content."""
    return read_table(spark, data_dir, "upload_files")


def valid_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def with_extension(files: DataFrame, ext: str) -> DataFrame:
    return files.where(F.col("path").endswith(ext))


def decoded_text(files: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Files with their bytes decoded to ``text``; UTF-8 reading keeps only valid UTF-8 files."""
    cs = charset(encoding)
    if cs != "UTF-8":
        return files.withColumn("text", F.decode(F.col("content"), cs))
    # The decode sits under the validity test so that no filter reordering can
    # make it run on bytes that are not UTF-8.
    ok = valid_utf8(F.col("content"))
    return files.withColumn("text", F.when(ok, F.decode(F.col("content"), cs))).where(ok)


def numbered_lines(text: Column) -> Column:
    """Array of ``struct(line_no, line)`` for every physical line, numbered from 1."""
    lines = F.split(text, "\n", -1)
    return F.transform(lines, lambda x, i: F.struct((i + 1).alias("line_no"), x.alias("line")))


def csv_data_lines(files: DataFrame, encoding: str = "UTF-8", skip: int = 0,
                   header: str = SALES_CSV_HEADER) -> DataFrame:
    """``path, line_no, line`` for every non-empty line after the header.

    The first ``skip`` physical lines are ignored and the next one must equal
    ``header`` exactly; other files give no rows. Lines are numbered per file,
    in file order.
    """
    text = decoded_text(with_extension(files, ".csv"), encoding)
    numbered = text.select("path", numbered_lines(F.col("text")).alias("lines"))
    header_ok = F.try_element_at(F.col("lines"), F.lit(skip + 1)).getField("line") == F.lit(header)
    data = F.filter(F.col("lines"), lambda e: (e["line_no"] > skip + 1) & (e["line"] != ""))
    return numbered.where(header_ok).select("path", F.inline(data))


def _raw_fields(line: Column, columns: Sequence[str]) -> Column:
    schema = ", ".join(f"`{c}` string" for c in columns)
    return F.from_csv(line, schema, {"escape": '"'})


def typed_cell(raw: Column, dtype: str) -> Column:
    """Type one text cell; anything that does not parse becomes null."""
    if dtype == "string":
        return raw
    if dtype == "date":
        return F.try_to_date(raw, "yyyy-MM-dd")
    return raw.try_cast(dtype)


def parse_sales_lines(lines: DataFrame, columns: Sequence[str] | None = None,
                      markers: Sequence[str] = ()) -> DataFrame:
    """Parse ``line`` into the typed sales columns (optionally only ``columns``, in header order).

    Double quotes enclose a field holding a comma. A cell equal to one of
    ``markers`` (exact, case-sensitive) is null.
    """
    wanted = SALES_CSV_COLUMNS if columns is None else list(columns)
    unknown = [c for c in wanted if c not in SALES_CSV_TYPES]
    if unknown:
        raise KeyError(f"not in the header: {', '.join(unknown)}")
    ordered = [c for c in SALES_CSV_COLUMNS if c in wanted]
    parsed = lines.withColumn("__f", _raw_fields(F.col("line"), SALES_CSV_COLUMNS))
    cells = []
    for c in ordered:
        raw = F.col(f"__f.{c}")
        if markers:
            raw = F.when(raw.isin(list(markers)), F.lit(None).cast("string")).otherwise(raw)
        cells.append(typed_cell(raw, SALES_CSV_TYPES[c]).alias(c))
    return parsed.select("path", F.col("line_no").cast("int").alias("line_no"), *cells)


def read_sales_csv(files: DataFrame, encoding: str = "UTF-8", skip: int = 0,
                   columns: Sequence[str] | None = None, markers: Sequence[str] = ()) -> DataFrame:
    """Typed rows of the sales CSV uploads: ``path, line_no`` and the sales columns."""
    return parse_sales_lines(csv_data_lines(files, encoding, skip), columns, markers)


def first_rows_per_file(files: DataFrame, n: int = 5, encoding: str = "UTF-8") -> DataFrame:
    """The first ``n`` data rows of each sales CSV upload, chosen inside each file's row."""
    text = decoded_text(with_extension(files, ".csv"), encoding)
    numbered = text.select("path", numbered_lines(F.col("text")).alias("lines"))
    header_ok = F.element_at(F.col("lines"), 1).getField("line") == F.lit(SALES_CSV_HEADER)
    data = F.filter(F.col("lines"), lambda e: (e["line_no"] > 1) & (e["line"] != ""))
    lines = numbered.where(header_ok).select("path", F.inline(F.slice(data, 1, n)))
    return parse_sales_lines(lines)


def null_cell_count(columns: Sequence[str]) -> Column:
    """Number of null cells among ``columns`` in a row."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total.cast("int")


# ------------------------------------------------------------------ JSON

JSON_RECORD_SCHEMA = "array<struct<city: string, sales: bigint, region: string, active: boolean>>"
JSON_ENVELOPE_SCHEMA = "struct<status: string, data: array<struct<city: string, sales: bigint>>>"


def _json_texts(files: DataFrame) -> DataFrame:
    return decoded_text(with_extension(files, ".json")).withColumn("__t", F.ltrim(F.col("text")))


def read_json_records(files: DataFrame) -> DataFrame:
    """Rows of the JSON uploads whose whole content is an array of records, with ``pos``."""
    texts = _json_texts(files).where(F.col("__t").startswith("["))
    parsed = texts.select("path", F.from_json(F.col("text"), JSON_RECORD_SCHEMA).alias("records"))
    rows = parsed.select("path", F.posexplode("records").alias("pos", "r"))
    return rows.select("path", F.col("pos").cast("int"), "r.city", "r.sales", "r.region", "r.active")


def read_json_envelopes(files: DataFrame) -> DataFrame:
    """Elements of ``data`` in JSON envelope uploads, with the envelope ``status`` copied on."""
    texts = _json_texts(files).where(F.col("__t").startswith("{"))
    parsed = texts.select("path", F.from_json(F.col("text"), JSON_ENVELOPE_SCHEMA).alias("doc"))
    parsed = parsed.where(F.col("doc.status").isNotNull() & F.col("doc.data").isNotNull())
    rows = parsed.select("path", F.col("doc.status").alias("status"), F.posexplode("doc.data").alias("pos", "r"))
    return rows.select("path", F.col("pos").cast("int"), "r.city", "r.sales", "status")
