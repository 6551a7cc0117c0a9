"""Packed token rows for training: best-fit decreasing, with segment lengths and position resets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import shared_definition, text_slices, tokenizer


class FreeSpace:
    """Open rows by free space, in a segment tree that finds the tightest row that still fits."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, free: int, by: int) -> None:
        node = free + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._change(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least free space of at least ``need``, and that space."""
        node = need + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.size
        self._change(free, -1)
        return self.rows[free].pop(), free


def best_fit(lengths: list[int], length: int) -> list[list[int]]:
    """Which pieces share a row: longest first, each into the fullest row that can take it."""
    rows: list[list[int]] = []
    space = FreeSpace(length)
    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = space.take(lengths[piece])
        if found is None:
            rows.append([])
            found = len(rows) - 1, length
        rows[found[0]].append(piece)
        if found[1] > lengths[piece]:
            space.add(found[0], found[1] - lengths[piece])
    return rows


def pack_token_rows(docs: DataFrame, length: int = 2048, end_id: int = 1, pad_id: int = 0,
                    tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                    tokens_at_once: int = 4_000_000) -> DataFrame:
    """Tokenise documents and pack them into rows of exactly ``length`` ids, ready for a trainer.

    Returns one row for each packed sequence: ``row_id``, ``ids`` (``length`` little-endian ids, two
    bytes each for vocabularies up to 65,536 and four beyond), ``positions`` (two-byte positions that
    restart at every segment), ``segment_ends`` (cumulative lengths from 0; what follows the last is
    padding), and for each segment its document's id and the tokens before it (``doc_ids``,
    ``doc_starts``). Documents end with ``end_id`` and are split without loss where they are longer
    than a row. A null or empty text is the end token alone; repeated rows are packed like any others;
    extra columns are left out; an empty table gives no rows.

    Every task packs its own documents, ``tokens_at_once`` at a time, so nothing is shuffled.
    """
    shared = shared_definition(docs.sparkSession, tokenizer_path)

    def packed(pieces: list[tuple], kind: np.dtype) -> pa.RecordBatch:
        rows = best_fit([len(p[2]) for p in pieces], length)
        ids, positions, ends, names, starts = [], [], [], [], []
        for row in rows:
            chosen = [pieces[k] for k in row]
            cuts = np.cumsum([0, *[len(p[2]) for p in chosen]])
            line = np.full(length, pad_id, kind)
            line[:cuts[-1]] = np.concatenate([p[2] for p in chosen])
            restart = np.repeat(np.append(cuts[:-1], cuts[-1]), np.append(np.diff(cuts), length - cuts[-1]))
            ids.append(line.tobytes())
            positions.append((np.arange(length) - restart).astype("<u2").tobytes())
            ends.append(cuts.tolist())
            names.append([p[0] for p in chosen])
            starts.append([p[1] for p in chosen])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(positions, pa.binary()), pa.array(ends, pa.list_(pa.int32())),
             pa.array(names, pa.list_(pa.int64())), pa.array(starts, pa.list_(pa.int64()))],
            names=["ids", "positions", "segment_ends", "doc_ids", "doc_starts"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer(shared.value)
        end = np.array([end_id], known.id_type).tobytes()
        waiting: list[tuple] = []
        held = 0
        for batch in batches:
            for part in text_slices(batch, 1):
                for name, raw in zip(part.column(0).to_pylist(), known.encode(part.column(1).to_pylist())):
                    ids = np.frombuffer(raw + end, known.id_type)
                    waiting += [(name, k, ids[k:k + length]) for k in range(0, len(ids), length)]
                    held += len(ids)
                    if held >= tokens_at_once:
                        yield packed(waiting, known.id_type)
                        waiting, held = [], 0
        if waiting:
            yield packed(waiting, known.id_type)

    rows = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        pack, "ids binary, positions binary, segment_ends array<int>, doc_ids array<long>, doc_starts array<long>")
    return rows.select(F.monotonically_increasing_id().alias("row_id"), "*")
