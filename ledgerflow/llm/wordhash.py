"""Words and word windows of many texts at once, on the bytes of an Arrow string column.

Texts are never turned into Python strings: word boundaries, word hashes and the rolling
hashes of word windows are array operations over the UTF-8 bytes of a block of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Bytes of a normalised word: digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Words:
    """The words of a block of texts; ``doc`` numbers the texts from 0 within the block."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    position: np.ndarray
    hash: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays([c.cast(pa.large_string()) for c in column.chunks]) if column.num_chunks \
            else pa.array([], pa.large_string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    off = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[off[0]:off[-1]], off - off[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text; a longer text is a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, stop
        row = stop


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash ratio and of its inverse modulo 2**64, up to ``n``."""
    if len(_powers["up"]) <= n:
        for name, ratio in (("up", int(_RATIO)), ("down", pow(int(_RATIO), -1, 2**64))):
            steps = np.full(max(n, BLOCK_BYTES) + 1, ratio, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def words_of(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of a block of texts, given which bytes belong to words."""
    data = LOWER[data] if lower else data
    inside = letters[data]
    before = np.zeros(len(data), bool)
    after = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    up, down = _power(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=total[1:])
    hashed = _mixed((total[end] - total[start]) * down[start])
    doc = np.searchsorted(offsets, start, "right") - 1
    first = np.searchsorted(doc, np.arange(len(offsets) - 1), "left")
    return Words(data, offsets, start, end, doc, np.arange(len(start)) - first[doc], hashed)


def window_hashes(words: Words, length: int, ratio: int = 0xD6E8FEB86659FD93) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from each word on, and whether they lie in one text."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(ratio) + words.hash[k:k + n]
    return _mixed(total), words.doc[:n] == words.doc[length - 1:]


def covered(start: np.ndarray, length: int | np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges [start, start + length)."""
    edge = np.zeros(size + 1, np.int32)
    np.add.at(edge, start, 1)
    np.add.at(edge, np.minimum(start + length, size), -1)
    return np.cumsum(edge[:-1]) > 0


def text_without(words: Words, removed: np.ndarray) -> list[bytes]:
    """Each text of the block without the removed words and the separators after them."""
    if not removed.any():
        raw = words.data.tobytes()
        return [raw[a:b] for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())]
    stop = words.offsets[words.doc + 1].copy()
    stop[:-1] = np.where(words.doc[1:] == words.doc[:-1], words.start[1:], stop[:-1])
    gone = covered(words.start[removed], (stop - words.start)[removed], len(words.data))
    kept = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(~gone, out=kept[1:])
    raw = words.data[~gone].tobytes()
    cut = kept[words.offsets].tolist()
    return [raw[a:b] for a, b in zip(cut[:-1], cut[1:])]
