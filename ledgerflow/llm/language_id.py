"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts: how often each byte followed each run of up to ``order``
bytes. A byte is coded in the longest context that the tree knows; a byte never seen there costs an
escape to the next shorter context, where the bytes already ruled out no longer take up room. The
language whose frozen tree codes a text in the fewest bits is the text's language.

The length of a byte's code depends on that byte and the ``order`` bytes before it alone, so workers
keep the lengths of byte runs that they have met, for all languages together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import in_slices, schema_with, without

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_FOLD = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256))
_KEPT_LENGTHS = 1 << 22
_BLOCK = 1 << 20


def _folded(text: str, order: int) -> bytes:
    """Lower-case letters with single blanks between words, after ``order`` blanks of context."""
    return b" " * order + b" ".join(text.lower().encode("utf-8", "replace").translate(_FOLD).split()) + b" "


def _runs(data: bytes, order: int) -> np.ndarray:
    """For each byte after the first ``order``: that byte and the ``order`` before it, as one number."""
    symbols = np.frombuffer(data, np.uint8).astype(np.uint64)
    runs = symbols[order:].copy()
    for back in range(1, order + 1):
        runs |= symbols[order - back:len(symbols) - back] << np.uint64(8 * back)
    return runs


def _low_bytes(numbers: np.ndarray, n: int) -> np.ndarray:
    return numbers & np.uint64((1 << 8 * n) - 1)


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in a sorted table, and whether it does."""
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


class ContextTree:
    """The frozen statistics of one language, as one sorted table for each context length."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, order: int):
        self.order = order
        self.grams, self.counts, self.contexts, self.sizes, self.left = [], [], [], [], []
        for k in range(order + 1):
            grams, group = np.unique(_low_bytes(runs, k + 1), return_inverse=True)
            seen = np.bincount(group, counts, len(grams)).astype(np.int64)
            contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
            sizes = np.stack([np.add.reduceat(seen, first), np.diff(np.append(first, len(grams)))])
            if k:
                # What remains of the next shorter context without the bytes that follow this one.
                shorter = self.counts[k - 1][np.searchsorted(self.grams[k - 1], _low_bytes(grams, k))]
                at = np.searchsorted(self.contexts[k - 1], _low_bytes(contexts, k - 1))
                self.left.append(self.sizes[k - 1][:, at] - np.stack([np.add.reduceat(shorter, first), sizes[1]]))
            else:
                self.left.append(np.zeros((2, 1), np.int64))
            self.grams.append(grams)
            self.counts.append(seen)
            self.contexts.append(contexts)
            self.sizes.append(sizes)

    def code_lengths(self, runs: np.ndarray) -> np.ndarray:
        """Bits that the last byte of each run costs after the bytes before it."""
        bits, pending = np.zeros(len(runs)), np.arange(len(runs))
        size = np.full((2, len(runs)), -1, np.int64)
        for k in range(self.order, -1, -1):
            at, known = _find(self.contexts[k], _low_bytes(runs[pending] >> np.uint64(8), k))
            here, at = pending[known], at[known]
            count, kinds = np.where(size[:, here] < 0, self.sizes[k][:, at], size[:, here])
            gram, met = _find(self.grams[k], _low_bytes(runs[here], k + 1))
            chance = np.where(met, self.counts[k][gram], kinds) / np.maximum(count + kinds, 1)
            bits[here] -= np.log2(np.where(count + kinds > 0, chance, 1.0))
            size[:, here] = self.left[k][:, at]
            pending = np.concatenate([pending[~known], here[~met]])
        bits[pending] += np.log2(256 - self.sizes[0][1, 0])
        return bits


@dataclass
class LanguageModel:
    """One context tree for each language; its size follows the training sample, not the corpus."""

    order: int
    languages: list[str] = field(default_factory=list)
    runs: list[np.ndarray] = field(default_factory=list)
    counts: list[np.ndarray] = field(default_factory=list)
    shares: list[float] = field(default_factory=list)

    @cached_property
    def trees(self) -> list[ContextTree]:
        return [ContextTree(r, c, self.order) for r, c in zip(self.runs, self.counts)]

    @cached_property
    def _kept(self) -> tuple[np.ndarray, np.ndarray]:
        slots = 1 << (_KEPT_LENGTHS // max(len(self.languages), 4)).bit_length() - 1
        return np.full(slots, (1 << 64) - 1, np.uint64), np.zeros((slots, len(self.languages)))

    def code_lengths(self, runs: np.ndarray) -> np.ndarray:
        """Bits of each run's last byte, one column for each language."""
        keys, rows = self._kept
        slot = (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - len(keys).bit_length())
        found, new = rows[slot], keys[slot] != runs
        if new.any():
            fresh, first, back = np.unique(runs[new], return_index=True, return_inverse=True)
            exact = np.stack([tree.code_lengths(fresh) for tree in self.trees], axis=1)
            found[new] = exact[back]
            place = slot[new][first]
            _, one = np.unique(place, return_index=True)
            keys[place[one]], rows[place[one]] = fresh[one], exact[one]
        return found

    def judge(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        texts = [t if t is not None and self.languages and _LETTER.search(t) else None for t in texts]
        bits = np.tile(-np.log2(np.array(self.shares)), (len(texts), 1))
        step = max(_BLOCK // max(len(self.languages), 1), 4096)
        waiting: list[tuple[int, bytes]] = []
        size = 0
        for k, text in enumerate(texts):
            data = b"" if text is None else _folded(text, self.order)
            for start in range(0, len(data) - self.order, step):
                waiting.append((k, data[start:start + step + self.order]))
                size += len(waiting[-1][1])
                if size >= step:
                    self._add(bits, waiting)
                    waiting, size = [], 0
        self._add(bits, waiting)
        return [(UNDETERMINED, 0.0) if text is None else self._nearest(row) for text, row in zip(texts, bits)]

    def _nearest(self, bits: np.ndarray) -> tuple[str, float]:
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())

    def _add(self, bits: np.ndarray, pieces: list[tuple[int, bytes]]) -> None:
        """Add the code lengths of pieces of texts, each after its context bytes, to the texts' sums."""
        if pieces:
            ends = np.cumsum([len(p) for _, p in pieces])
            starts = np.append(0, ends[:-1])
            lengths = self.code_lengths(_runs(b"".join(p for _, p in pieces), self.order))
            # Position i of the runs is byte i + order; a piece's own bytes begin after its context.
            bounds = np.stack([starts, ends - self.order], axis=1).ravel()[:-1]
            np.add.at(bits, [k for k, _ in pieces], np.add.reduceat(lengths, bounds)[::2])


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", order: int = 4,
          texts_per_language: int = 1000) -> LanguageModel:
    """Count the byte runs of labelled texts into one tree for each language.

    About ``texts_per_language`` different texts of each language are learnt from, whole, chosen by the
    hash of the text; a language with fewer gives all it has. That bound is the only one. Rows without text
    or language teach nothing. ``order`` is the longest context in bytes, 6 at most.
    """
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel(order)
    share = F.element_at(F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, texts_per_language / sizes[k]))]),
                         F.col("lang"))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            table = pa.Table.from_batches([batch])
            for lang in table["lang"].unique():
                texts = table.filter(pc.equal(table["lang"], lang))["text"].to_pylist()
                runs = np.concatenate([_runs(_folded(t, order), order) for t in texts])
                kinds, counts = np.unique(runs, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(kinds)), pa.array(kinds.astype(np.int64)),
                                                  pa.array(counts)], names=["lang", "run", "n"])

    counted = sample.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    total = sum(sizes.values())
    parts = {lang: part for lang, part in found.groupby("lang")}
    languages = [lang for lang in languages if lang in parts]
    return LanguageModel(order, languages, [parts[k]["run"].to_numpy(np.uint64) for k in languages],
                         [parts[k]["n"].to_numpy() for k in languages], [sizes[k] / total for k in languages])


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), judged on each whole text.

    The score is the share of the predicted language in the probability that all trees give the text. A text
    that is null or has no letter is ``und`` with score 0, as is every text if nothing was learnt. Equal lengths go to the
    alphabetically first language. Input columns with the new names are replaced.
    """
    docs = without(docs, ["lang_pred", "lang_score"])
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = shared.value.judge(batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(add, schema_with(docs, "lang_pred string, lang_score double"))
