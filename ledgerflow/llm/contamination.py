"""Find and cut benchmark passages out of training documents.

Both sides are normalised to lower-case words of letters and digits. The hashes of all
benchmark windows are broadcast as one sorted array per pass, each pass holding a bounded
number of them and writing what it found before the next one starts; the windows of every document are looked up in it and hits are verified
against the benchmark's own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import in_slices, schema_with, settled, without
from ledgerflow.llm.wordhash import ALPHANUMERIC, Words, blocks, covered, text_bytes, text_without, window_hashes, words_of

ADDED = "n_words long, n_hit long, item_ids array<string>, clean_text string"
GRAM = "hash long, length int, words binary, item_id string"


def _gram(words: Words, start: int, length: int) -> bytes:
    """The words of one window, joined by blanks."""
    raw = words.data
    return b" ".join(raw[a:b].tobytes() for a, b in
                     zip(words.start[start:start + length], words.end[start:start + length]))


def benchmark_windows(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Every distinct window of every item; an item with fewer words is one window."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            data, offsets = text_bytes(batch.column(1))
            rows = []
            for i in range(len(ids)):
                words = words_of(data[offsets[i]:offsets[i + 1]], np.array([0, offsets[i + 1] - offsets[i]]),
                                 ALPHANUMERIC, lower=True)
                length = min(window, len(words.hash))
                if length:
                    hashed, _ = window_hashes(words, length)
                    rows += [(h, length, _gram(words, k, length), ids[i])
                             for k, h in enumerate(hashed.view(np.int64).tolist())]
            columns = list(zip(*rows)) or [[], [], [], []]
            kinds = (pa.int64(), pa.int32(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["hash", "length", "words", "item_id"])

    return benchmark.select(F.col(id_col).cast("string"), text_col).mapInArrow(grams, GRAM).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       windows_a_pass: int = 1_000_000) -> DataFrame:
    """Mark the words of each document that stand in a benchmark window, and cut them out.

    Returns all rows and columns of ``docs`` plus ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``item_ids`` (the items met, sorted as strings) and ``clean_text``
    (the text without the hit words). Input columns of those names are replaced.

    Null and empty texts have no words, no hits and an empty ``clean_text``. Items without words
    match nothing; repeated items are named once; items without an id hit words but are not named.
    An empty benchmark leaves every document clean.

    A benchmark of more than ``windows_a_pass`` windows is looked up in several passes over the
    documents. Each pass is written to the checkpoint folder and its broadcast released before the
    next begins, so what driver and executors hold at once stays bounded however large the benchmark is.
    """
    docs = without(docs, ["n_words", "n_hit", "item_ids", "clean_text", "_hits"])
    grams = settled(benchmark_windows(benchmark, window, item_col, item_text_col))
    passes = max(1, -(-grams.count() // windows_a_pass))
    names = docs.columns
    found = docs.withColumn("_hits", F.expr("cast(array() as array<struct<start:int,length:int,item:string>>)"))
    for k in range(passes):
        found, shared = _marked(found, grams.where(F.pmod("hash", F.lit(passes)) == k), text_col)
        if k < passes - 1:
            found = settled(found)
            shared.unpersist()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            data, offsets = text_bytes(batch.column(names.index(text_col)))
            hits = batch.column(len(names)).to_pylist()
            n_words, n_hit, clean = [], [], []
            for a, b in blocks(offsets):
                words = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], ALPHANUMERIC)
                first = np.searchsorted(words.doc, np.arange(b - a), "left")
                spans = np.array([(first[i] + h["start"], h["length"]) for i in range(b - a)
                                  for h in hits[a + i]], np.int64).reshape(-1, 2)
                hit = covered(spans[:, 0], spans[:, 1], len(words.hash))
                n_words.append(np.bincount(words.doc, minlength=b - a))
                n_hit.append(np.bincount(words.doc[hit], minlength=b - a))
                clean += text_without(words, hit)
            items = [sorted({h["item"] for h in row if h["item"] is not None}) for row in hits]
            count = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], count(n_words), count(n_hit), pa.array(items, pa.list_(pa.string())),
                 pa.array(clean, pa.binary()).cast(pa.string())],
                names=[*names, "n_words", "n_hit", "item_ids", "clean_text"])

    return found.mapInArrow(cut, schema_with(docs, ADDED))


def _marked(docs: DataFrame, grams: DataFrame, text_col: str) -> tuple[DataFrame, Broadcast]:
    """``docs`` with the hits of one bounded set of benchmark windows added to ``_hits``, and the broadcast set."""
    known: dict[int, dict[int, dict[bytes, list[str]]]] = {}
    for row in grams.collect():
        known.setdefault(row["length"], {}).setdefault(row["hash"], {}) \
            .setdefault(bytes(row["words"]), []).append(row["item_id"])
    sets = {length: np.sort(np.array(list(by_hash), np.int64).view(np.uint64)) for length, by_hash in known.items()}
    shared = docs.sparkSession.sparkContext.broadcast((known, sets))
    text_at = docs.columns.index(text_col)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sets = shared.value
        for batch in in_slices(batches):
            data, offsets = text_bytes(batch.column(text_at))
            hits = batch.column(batch.num_columns - 1).to_pylist()
            named = set()
            for a, b in blocks(offsets):
                words = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], ALPHANUMERIC, lower=True)
                for length, ordered in sets.items():
                    hashed, whole = window_hashes(words, length)
                    at = np.minimum(np.searchsorted(ordered, hashed), len(ordered) - 1)
                    for k in np.flatnonzero(whole & (ordered[at] == hashed)).tolist():
                        row, gram = a + int(words.doc[k]), _gram(words, k, length)
                        items = known[length][int(hashed[k:k + 1].view(np.int64)[0])].get(gram, ())
                        # A window names its items once a document, at later places it only marks its words.
                        if (row, gram) in named:
                            items = items[:1]
                        named.add((row, gram))
                        hits[row] += [{"start": int(words.position[k]), "length": length, "item": i} for i in items]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(hits, batch.schema.types[-1])],
                                             schema=batch.schema)

    return docs.mapInArrow(look_up, docs.schema), shared
