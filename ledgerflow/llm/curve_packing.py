"""Pack documents into training sequences in the order of a space-filling curve.

A document's token counts are hashed into a short vector, projected to three dimensions and
numbered along a Hilbert curve. Documents are range-sorted by that number, so that a sequence
holds neighbours in content, and then laid end to end and cut every ``length`` tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import in_slices, settled
from ledgerflow.llm.tokens import shared_definition, text_slices, tokenizer

DIMENSIONS, BITS, HASHED = 3, 10, 256
_PROJECTION = np.random.default_rng(11).standard_normal((HASHED, DIMENSIONS))


def hilbert_numbers(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of whole coordinates below 2**bits."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] = np.where(high, x[0] ^ p, x[0] ^ swap)
            x[i] ^= swap if i else 0
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    t = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        t = np.where(x[n - 1] & q, t ^ (q - 1), t)
        q >>= 1
    x ^= t
    number = np.zeros_like(t)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            number = (number << 1) | ((x[i] >> b) & 1)
    return number


def curve_number(ids: list[np.ndarray]) -> np.ndarray:
    """Where documents with these token ids lie on the curve."""
    vectors = np.array([np.bincount((i.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24),
                                    minlength=HASHED) / max(len(i), 1) for i in ids]).reshape(-1, HASHED)
    spread = 1 / (1 + np.exp(-8 * (vectors @ _PROJECTION)))
    return hilbert_numbers(np.minimum((spread * (1 << BITS)).astype(np.int64), (1 << BITS) - 1))


def pack_along_curve(docs: DataFrame, length: int = 2048, end_id: int = 1, tokenizer_path: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise all documents and lay them out in sequences of ``length`` tokens.

    Returns one row for each piece of a document: the id column, ``start`` (the document's tokens
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (where the piece lies in its sequence). Every document ends with
    ``end_id``; a null or empty text is that token alone. All sequences are full; what remains at
    the very end goes into sequences whose lengths are powers of two, so nothing is padded. Rows
    with equal or null ids are packed like any others. Extra columns are left out; an empty table
    gives an empty result.
    """
    shared = shared_definition(docs.sparkSession, tokenizer_path)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer(shared.value)
        end = np.array([end_id], known.id_type).tobytes()
        for batch in batches:
            for part in text_slices(batch, 1):
                raw = [t + end for t in known.encode(part.column(1).to_pylist())]
                ids = [np.frombuffer(r, known.id_type) for r in raw]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(raw, pa.binary()), pa.array([len(i) for i in ids], pa.int64()),
                     pa.array(curve_number(ids), pa.int64())], names=[id_col, "raw", "doc_tokens", "place"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(id_col, text_col).mapInArrow(
        tokenise, f"`{id_col}` {id_type}, raw binary, doc_tokens long, place long")
    texts = settled(texts.withColumn("row", F.monotonically_increasing_id()))
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    line = settled(texts.select("row", "doc_tokens", "place").repartitionByRange(width, "place", "row")
                   .sortWithinPartitions("place", "row"))
    totals = {r["part"]: r["tokens"] for r in line.groupBy(F.spark_partition_id().alias("part"))
              .agg(F.sum("doc_tokens").alias("tokens")).collect()}
    before, total = {}, 0
    for part in sorted(totals):
        before[part], total = total, total + totals[part]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = before.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            ends = at + np.cumsum(batch.column(1).to_numpy())
            if len(ends):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ends - batch.column(1).to_numpy(), pa.int64())], names=["row", "begin"])
                at = int(ends[-1])

    tail = total % length
    edges = [total - tail]
    for bit in range(length.bit_length(), -1, -1):
        if tail >> bit & 1:
            edges.append(edges[-1] + (1 << bit))
    last = np.array(edges, np.int64)
    id_size = tokenizer(shared.value).id_type

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 500):
            rows: list[tuple] = []
            names = batch.column(0)
            for k, (raw, count, begin) in enumerate(zip(*[batch.column(c).to_pylist() for c in (1, 2, 3)])):
                ids = np.frombuffer(raw, id_size).astype("<u4")
                at = 0
                while at < count:
                    here = begin + at
                    if here < last[0]:
                        sequence, first = divmod(here, length)
                        stop = (sequence + 1) * length
                    else:
                        n = int(np.searchsorted(last, here, "right")) - 1
                        sequence, first, stop = int(last[0]) // length + n, here - int(last[n]), int(last[n + 1])
                    size = min(stop - here, count - at)
                    rows.append((k, at, size, ids[at:at + size].tobytes(), count, sequence, first))
                    at += size
            columns = list(zip(*rows)) or [[] for _ in range(7)]
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(columns[0], pa.int64())), *[pa.array(c, t) for c, t in zip(columns[1:], kinds)]],
                names=[id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    begins = line.select("row", "doc_tokens").mapInArrow(place, "row long, begin long")
    return texts.join(begins, "row").select(id_col, "raw", "doc_tokens", "begin").mapInArrow(
        cut, f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
