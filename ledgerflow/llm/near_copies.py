"""Near copies by SimHash fingerprints and an inverted index over their bytes.

Two 64-bit fingerprints that differ in at most d bits differ in at most d of their eight bytes,
so they share at least 8 - d bytes at the same positions. One byte at one position is no useful
index key, as its list would hold 1/256 of the corpus. The index therefore keeps a list for each
combination of 8 - d positional bytes: two fingerprints meet in a list exactly when the count of
bytes they share reaches that minimum. Those pairs are then verified by their bit distance. A list
holds at most 256**d different fingerprints, whatever the corpus looks like, and copies with one
fingerprint stand in it once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import component_roots
from ledgerflow.llm.frames import in_slices, schema_with, settled, without

SEED = 42
_SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of one text; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(words)) - 1:]
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for k in range(0, len(ends), _SHINGLES_AT_ONCE):
        part = b"".join([digest(joined[a:b], SEED) for a, b in
                         zip(starts[k:k + _SHINGLES_AT_ONCE], ends[k:k + _SHINGLES_AT_ONCE])])
        ones += np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` with the SimHash of each text's word shingles as the long column ``fingerprint``.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Shingles count as
    often as they occur and are hashed with XXH64; a bit is set if over half the hashes have it. A
    text of fewer words is one shingle; a null text or one without words has fingerprint 0. An
    input column named ``fingerprint`` is replaced.
    """
    docs = without(docs, ["fingerprint"])
    at = docs.columns.index(text_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            prints = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(at)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], names=[*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(add, schema_with(docs, "fingerprint long"))


def near_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs a < b of different values of ``fingerprint`` that differ in at most ``max_bits`` bits."""
    masks = [sum(0xFF << (8 * p) for p in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    lists = F.explode(F.array(*[F.struct(F.lit(n).alias("bytes"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
                                for n, m in enumerate(signed)]))
    index = prints.select("fingerprint").distinct().select("fingerprint", lists.alias("key")) \
        .select("key.bytes", "key.value", "fingerprint")
    one = index.withColumnRenamed("fingerprint", "a")
    other = index.withColumnRenamed("fingerprint", "b")
    return one.join(other.hint("merge"), ["bytes", "value"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def near_copy_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row for each input row: the id, ``fingerprint`` and ``component_id``, the smallest
    id in reach, its own included. Documents without words share fingerprint 0 and are linked by it
    like any others. Rows with equal ids keep their own fingerprints. Rows without an id are grouped
    but never name a group; a group of such rows alone has a null ``component_id``. An empty table
    gives an empty result. All joins shuffle, so that no list of fingerprints meets on the driver.
    """
    prints = settled(with_fingerprints(docs.select(id_col, text_col), shingle, text_col).select(id_col, "fingerprint"))
    nodes = settled(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least_id")))
    roots = component_roots(near_pairs(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    names = settled(grouped.join(named.hint("merge"), "root").select("fingerprint", "component_id"))
    return prints.join(names.hint("merge"), "fingerprint").select(id_col, "fingerprint", "component_id")
