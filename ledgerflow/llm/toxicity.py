"""Toxicity by compression: which of two dictionaries makes a passage shorter.

One zstandard dictionary is trained on toxic and one on ordinary text. Each holds the word stems
that are typical of its own class and the same common vocabulary, so that they compress neutral
text alike. A document is cut into short windows; each window's gain is how many bytes shorter it
becomes with the toxic dictionary. A threshold calibrated on labelled documents turns the gains
into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import in_slices, schema_with, without

WINDOW_BYTES = 128
OVERLAP_BYTES = 12
STEM_LENGTHS = (4, 5, 6, 7, 8, 10)
STEM_BYTES = 2048  # at least; every typical stem is kept
COMMON_BYTES = 8192
_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)).lower()


def _plain(text: str | None) -> bytes:
    """Lower-case letters and blanks only, so that layout does not count."""
    return b" %s " % b" ".join((text or "").lower().encode().translate(_LETTERS).split())


def _stems(texts: Iterable[bytes]) -> Counter:
    """In how many texts each word start occurs."""
    counts: Counter = Counter()
    for text in texts:
        counts.update({word[:n] for word in set(text.split()) for n in STEM_LENGTHS})
    return counts


def _typical(own: Counter, n_own: int, other: Counter, n_other: int, ratio: float = 4.0,
             least_keyness: float = 25.0, least_share: float = 0.015) -> list[bytes]:
    """Stems in over ``ratio`` times as large a share of the own texts, by log-likelihood not by chance.

    A stem also has to be in ``least_share`` of the own texts, which a few copies of one text are not.
    """
    found = []
    share = n_own / max(n_own + n_other, 1)
    for stem, k in own.items():
        j = other.get(stem, 0)
        if k < max(3, least_share * n_own) or k * (n_other + 1) <= ratio * (j + 0.5) * (n_own + 1):
            continue
        rest = j * math.log(j / ((k + j) * (1 - share))) if j else 0.0
        if 2 * (k * math.log(k / ((k + j) * share)) + rest) > least_keyness:
            found.append((k, len(stem), stem))
    kept: list[bytes] = []
    for count, _, stem in sorted(found, reverse=True):
        if not any(stem.startswith(k) or k.startswith(stem) for k in kept):
            kept.append(max((s for k, _, s in found if s.startswith(stem) and k >= 0.7 * count), key=len))
    return kept


def _parameters() -> zstandard.ZstdCompressionParameters:
    return zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=13, chain_log=13, search_log=2, min_match=4, target_length=0,
        strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_checksum=False, write_dict_id=False)


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibration of their window gains; small enough to ship to every task."""

    toxic: bytes
    ordinary: bytes
    mean: np.ndarray = field(default_factory=lambda: np.zeros(9))
    scale: np.ndarray = field(default_factory=lambda: np.ones(9))
    weight: np.ndarray = field(default_factory=lambda: np.zeros(9))

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.toxic, self.ordinary):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=_parameters())
            made.append(zstandard.ZstdCompressor(dict_data=words, compression_params=_parameters()))
        return made

    @staticmethod
    def evidence(text: str | None, toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor) -> list[float]:
        """What the gains of a whole text's windows amount to."""
        plain = _plain(text)
        short, long = toxic.compress, ordinary.compress
        windows = [plain[k:k + WINDOW_BYTES] for k in range(0, len(plain), WINDOW_BYTES - OVERLAP_BYTES)]
        gain = np.array([len(long(w)) - len(short(w)) for w in windows], float)
        top = np.zeros(3)
        top[:min(3, len(gain))] = -np.sort(-gain)[:3]
        return [*top, *(math.log1p((gain >= least).sum()) for least in (2, 3, 4)), gain.mean(), math.log(len(gain)), 1.0]

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """The calibrated probability that a text is toxic."""
        return 1 / (1 + np.exp(-np.clip(((evidence - self.mean) / self.scale) @ self.weight, -30, 30)))

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the weights of the evidence by penalised logistic regression."""
        self.mean, self.scale = evidence.mean(0), evidence.std(0) + 1e-9
        self.mean[-1], self.scale[-1] = 0, 1
        x, w = (evidence - self.mean) / self.scale, np.zeros(evidence.shape[1])
        penalty = 1e-4 * len(toxic) + 1e-3
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)),
                                   x.T @ (p - toxic) + penalty * w)
            w = w - step
            if np.abs(step).max() < 1e-6:
                break
        self.weight = w


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", toxic_texts: int = 1500, ordinary_texts: int = 4500) -> ToxicityModel:
    """Train both dictionaries and their calibration on labelled texts.

    About ``toxic_texts`` and ``ordinary_texts`` labels at most, chosen by the hash of their ids, are
    looked up among the documents. That bound is the only one: scoring reads every text. Null labels and
    null texts are skipped, repeated texts count once. Without both classes there is nothing to tell them
    apart by, and every text scores 0.5 or the one class that was seen.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, toxic_texts / max(sizes.get(1, 1), 1)).otherwise(ordinary_texts / max(sizes.get(0, 1), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    found = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(chosen), "id").select("label", "text")
    texts: dict[int, set[str]] = {0: set(), 1: set()}
    for row in found.toLocalIterator():
        texts[row["label"]].add(row["text"])
    return fit(sorted(texts[1]), sorted(texts[0]))


def fit(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """The model that two lists of texts give."""
    learn = {1: [_plain(t) for t in toxic], 0: [_plain(t) for t in ordinary]}
    counts = {label: _stems(part) for label, part in learn.items()}
    common: Counter = Counter()
    for text in learn[0]:
        common.update(w for w in text.split())
    shared = b" ".join(w for w, _ in sorted(common.items(), key=lambda x: (-x[1], x[0]))[:COMMON_BYTES])[:COMMON_BYTES]

    stems = [b" %s " % b" ".join(_typical(counts[own], len(learn[own]), counts[1 - own], len(learn[1 - own])))
             for own in (1, 0)]
    # Both are as long as the longer one needs, so that the shared words lie at the same distance.
    width = max(STEM_BYTES, *map(len, stems))
    model = ToxicityModel(*(part.rjust(width, b"\0") + shared for part in stems))
    judged = [(t, 1.0) for t in toxic] + [(t, 0.0) for t in ordinary]
    if judged:
        two = model.compressors()
        model.calibrate(np.array([model.evidence(t, *two) for t, _ in judged]), np.array([label for _, label in judged], float))
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the double column ``toxicity``, from 0 to 1, judged on each whole text.

    Null and empty texts are scored as texts without any toxic window. An input column named
    ``toxicity`` is replaced.
    """
    docs = without(docs, ["toxicity"])
    at = docs.columns.index(text_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        two = model.compressors()
        for batch in in_slices(batches):
            found = [model.evidence(t.as_py(), *two) for t in batch.column(at)]
            scores = model.score(np.array(found).reshape(-1, 9))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "toxicity"])

    return docs.mapInArrow(add, schema_with(docs, "toxicity double"))
