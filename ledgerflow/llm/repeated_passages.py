"""Remove passages that already stand earlier in the corpus.

Two equal runs of words need not start at comparable places, so hashing every n-th window
would miss them, and hashing every window would shuffle the corpus several times over. The
windows hashed here start only at word positions whose remainder modulo a period lies in a
difference cover: for any two positions some common shift brings both into the cover. Two
equal passages of ``window`` words therefore share an anchor of ``window - period + 1`` words.
Anchors that occur once end there; around the others the search extends to whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import parts_for, schema_with, without
from ledgerflow.llm.wordhash import SPACED, blocks, covered, text_bytes, text_without, window_hashes, words_of

# Perfect difference sets: every non-zero remainder is the difference of exactly one pair.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
ADDED = "n_words long, n_removed long, kept_text string"
NOTE = "chunk int, bucket int, hashes binary"


def period_for(window: int) -> int:
    """The longest period that leaves anchors of at least two fifths of a window (1: every position)."""
    return max([p for p in COVERS if window - p + 1 >= 0.4 * window], default=1)


def _anchors(words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors among the words of a block, and their hashes."""
    period = period_for(window)
    hashed, whole = window_hashes(words, window - period + 1)
    if period > 1:
        whole = whole & np.isin(words.position[:len(whole)] % period, COVERS[period])
    place = np.flatnonzero(whole)
    return place, hashed[place]


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(buckets)


def _dealt(chunk: int, hashes: np.ndarray, buckets: int, kind=np.uint64) -> Iterator[tuple[int, int, bytes]]:
    """The hashes of a chunk split by bucket, each bucket's packed into one value."""
    bucket = _bucket(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        yield chunk, b, hashes[order[edges[b]:edges[b + 1]]].astype(kind).tobytes()


def _notes(rows) -> pa.Table:
    chunk, bucket, hashes = zip(*rows) if rows else ((), (), ())
    return pa.table({"chunk": pa.array(chunk, pa.int32()), "bucket": pa.array(bucket, pa.int32()),
                     "hashes": pa.array(hashes, pa.binary())})


def _gathered(table: pa.Table, kind) -> tuple[np.ndarray, np.ndarray]:
    """All packed hashes of a group, with the row each came from."""
    parts = [np.frombuffer(v, kind) for v in table["hashes"].to_pylist()]
    row = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return (np.concatenate(parts) if parts else np.zeros(0, kind)), row


def _rows(row: np.ndarray, hashes: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The wanted hashes by the row they came from; ``row`` is in ascending order."""
    row, hashes = row[wanted], hashes[wanted]
    numbers, begin = np.unique(row, return_index=True)
    yield from zip(numbers.tolist(), np.split(hashes, begin[1:]))


def _member(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values an ordered set holds, and where."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values, at


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                             text_col: str = "text", chunk_bytes: int = 8 << 20) -> DataFrame:
    """Drop every word covered by a window of ``window`` words that also starts earlier.

    Words are runs of anything but ASCII white space. "Earlier" is a smaller id, or an earlier
    start in the same text; windows are judged on the input, not on what is left of it. Returns
    all rows and columns plus ``n_words``, ``n_removed`` and ``kept_text`` (the text without the
    removed words; other spacing stays). Input columns of those names are replaced.

    Null and empty texts have no words and an empty ``kept_text``; texts shorter than a window
    stay whole. Rows that share an id count in the order of their texts, rows without an id as
    the earliest of all. An empty table gives an empty result.

    Documents are handled in chunks of neighbouring ids. A chunk sends each hash once however
    often it holds it, so a passage that a third of the corpus repeats costs one entry a chunk.
    Windows are compared by 64-bit hashes.
    """
    docs = without(docs, ["n_words", "n_removed", "kept_text", "_chunk"])
    size = docs.agg(F.sum(F.octet_length(text_col)).alias("size")).first()["size"]
    buckets = parts_for(size, chunk_bytes)
    shares = [i / buckets for i in range(1, buckets)]
    edges = np.unique(np.array(docs.approxQuantile(id_col, shares, 0.1 / buckets), dtype=np.float64))

    @F.pandas_udf("int")
    def chunk_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.astype("float64").fillna(-np.inf).to_numpy(), "left"))

    docs = docs.withColumn("_chunk", chunk_of(id_col))
    schema = schema_with(docs.drop("_chunk"), ADDED)

    def first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            chunk = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in blocks(offsets):
                words = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], SPACED)
                place, hashed = _anchors(words, window)
                of = chunk[a:b][words.doc[place]]
                for c in np.unique(of).tolist():
                    seen.setdefault(c, []).append(hashed[of == c])
        for c, parts in seen.items():
            every, times = np.unique(np.concatenate(parts), return_counts=True)
            rows = [*_dealt(c, every, buckets, np.uint32), *_dealt(c, every[times > 1], buckets, np.uint32)]
            yield from _notes(rows).to_batches()

    def met_again(notes: pa.Table) -> pa.Table:
        """The anchors of one bucket that came more than once, told to each chunk that sent them."""
        hashed, row = _gathered(notes, np.uint32)
        _, at, times = np.unique(hashed, return_inverse=True, return_counts=True)
        chunk, bucket = notes["chunk"].to_pylist(), notes["bucket"][0].as_py()
        return _notes([(chunk[r], bucket, part.tobytes()) for r, part in _rows(row, hashed, times[at] > 1)])

    def extend(texts: pa.Table, notes: pa.Table) -> pa.Table:
        """Hashes of the whole windows around a chunk's repeated anchors."""
        pa.default_memory_pool().release_unused()
        if not len(texts) or not len(notes):
            return _notes([])
        known = np.unique(np.concatenate([
            np.frombuffer(h, np.uint32).astype(np.uint64) | np.uint64(b << 32)
            for b, h in zip(notes["bucket"].to_pylist(), notes["hashes"].to_pylist())]))
        data, offsets = text_bytes(texts[text_col])
        found, reach = [], period_for(window)
        for a, b in blocks(offsets):
            words = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], SPACED)
            place, hashed = _anchors(words, window)
            key = (hashed & np.uint64(0xFFFFFFFF)) | (_bucket(hashed, buckets) << np.uint64(32))
            place = place[_member(key, known)[0]]
            near = covered(np.maximum(place - reach + 1, 0), np.minimum(place + 1, reach), len(words.hash))
            whole, valid = window_hashes(words, window)
            found.append(whole[valid & near[:len(whole)]])
        every, times = np.unique(np.concatenate(found), return_counts=True)
        chunk = texts["_chunk"][0].as_py()
        return _notes([*_dealt(2 * chunk, every, buckets), *_dealt(2 * chunk + 1, every[times > 1], buckets)])

    def judge(notes: pa.Table) -> pa.Table:
        """Which windows a chunk drops: all that an earlier chunk has, all but the first of its own.

        An odd number stands for the windows that half of it, as a chunk, holds more than once.
        """
        hashed, row = _gathered(notes, np.uint64)
        number = notes["chunk"].to_numpy()
        chunk, inner = number[row] // 2, number[row] % 2 == 1
        _, at = np.unique(hashed, return_inverse=True)
        first = np.full(len(hashed), np.iinfo(np.int64).max)
        np.minimum.at(first, at, chunk)
        told = [(int(number[r]) // 2, 0, part.tobytes()) for r, part in _rows(row, hashed, ~inner & (chunk > first[at]))]
        told += [(int(number[r]) // 2, 1, part.tobytes()) for r, part in _rows(row, hashed, inner & (chunk == first[at]))]
        return _notes(told)

    def finish(texts: pa.Table, notes: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # A worker handles many chunks, one after another.
        texts = texts.take(pc.sort_indices(texts, [(id_col, "ascending"), (text_col, "ascending")],
                                           null_placement="at_start")).drop_columns("_chunk")
        told: dict[int, list[np.ndarray]] = {0: [np.zeros(0, np.uint64)], 1: [np.zeros(0, np.uint64)]}
        for kind, value in zip(notes["bucket"].to_pylist(), notes["hashes"].to_pylist()):
            told[kind].append(np.frombuffer(value, np.uint64))
        late, own = np.unique(np.concatenate(told[0])), np.unique(np.concatenate(told[1]))
        met = np.zeros(len(own), bool)
        data, offsets = text_bytes(texts[text_col])
        n_words, n_removed, kept = [], [], []
        for a, b in blocks(offsets):
            words = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], SPACED)
            whole, valid = window_hashes(words, window)
            drop = _member(whole, late)[0] & valid
            mine, at = _member(whole, own)
            place = np.flatnonzero(mine & valid)
            if len(place):
                which, first = np.unique(at[place], return_index=True)
                later = np.ones(len(place), bool)
                later[first] = met[which]
                met[which] = True
                drop[place[later]] = True
            gone = covered(np.flatnonzero(drop), window, len(words.hash))
            n_words.append(np.bincount(words.doc, minlength=b - a))
            n_removed.append(np.bincount(words.doc[gone], minlength=b - a))
            kept += text_without(words, gone)
        count = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64))
        return pa.Table.from_arrays([*texts.columns, count(n_words), count(n_removed),
                                     pa.array(kept, pa.binary()).cast(pa.string())],
                                    names=[*texts.column_names, "n_words", "n_removed", "kept_text"])

    by_chunk = lambda notes: notes.groupBy(F.col("chunk"))
    anchors = docs.select("_chunk", text_col).mapInArrow(first_look, NOTE)
    repeated = anchors.groupBy("bucket").applyInArrow(met_again, NOTE)
    windows = docs.select("_chunk", text_col).groupBy("_chunk").cogroup(by_chunk(repeated)).applyInArrow(extend, NOTE)
    dropped = windows.groupBy("bucket").applyInArrow(judge, NOTE)
    return docs.groupBy("_chunk").cogroup(by_chunk(dropped)).applyInArrow(finish, schema)
