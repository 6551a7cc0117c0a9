"""Token ids of texts by a public tokenizer file, fast enough for whole corpora.

Most words of a corpus are repeats. For tokenizers that drop white space and encode every word on
its own, ids are kept per word, and only words that a worker has not met go through the library.
Other tokenizers, and texts beyond the Latin letters, always take the library's own path.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

_KEPT_WORDS = 50_000
_KEPT_CHUNKS = 50_000
# Texts for the library's own path: beyond the Latin letters, or with characters that only Python takes for white space.
_UNUSUAL = regex.compile(r"[^\x00-\x1B\x20-ɏ]")


class Kept:
    """Ids by word in two generations: when the recent one is full, what went unused since the last time goes."""

    def __init__(self, most: int):
        self.most = most
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def find(self, words: list[str], learn: Callable[[list[str]], Iterable[bytes]]) -> list[bytes]:
        """The ids of each of some different words; ``learn`` gives those of the words that are not known."""
        if len(self.recent) > self.most:
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, words))
        places = [k for k, ids in enumerate(found) if ids is None]
        again = [words[k] for k in places]
        older = list(map(self.older.get, again))
        new = [word for word, ids in zip(again, older) if ids is None]
        learnt = iter(learn(new) if new else ())
        for k, ids in zip(places, older):
            found[k] = next(learnt) if ids is None else ids
        self.recent.update(zip(again, [found[k] for k in places]))
        return found


class WordCachedTokenizer:
    """Encodes lists of texts into little-endian ids of ``id_type``."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(definition)
        self.id_type = np.dtype("<u2") if self.library.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.pattern = self._word_pattern(json.loads(definition))
        self.word_model = self._for_words(json.loads(definition)) if self.pattern else None
        self.closes = np.zeros(self.library.get_vocab_size(), bool)
        for token, number in self.library.get_vocab().items():
            self.closes[number] = token.endswith("</w>")
        self.words, self.chunks = Kept(_KEPT_WORDS), Kept(_KEPT_CHUNKS)

    @staticmethod
    def _word_pattern(definition: dict) -> regex.Pattern | None:
        """The pattern of separately encoded words, if the tokenizer lower-cases and drops the rest."""
        try:
            split = definition["pre_tokenizer"]["pretokenizers"][0]
            kinds = [n["type"] for n in definition["normalizer"]["normalizers"]]
            if (kinds, split["behavior"], split["invert"], definition["model"]["end_of_word_suffix"]) == (
                    ["NFC", "Replace", "Lowercase"], "Removed", True, "</w>"):
                return regex.compile(split["pattern"]["Regex"])
        except (KeyError, TypeError, IndexError):
            pass
        return None

    def _direct(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, self.id_type).tobytes()

    @staticmethod
    def _for_words(definition: dict) -> Tokenizer:
        """The same vocabulary for words that are normalised and separated by blanks already."""
        steps = definition["pre_tokenizer"]["pretokenizers"]
        return Tokenizer.from_str(json.dumps(definition | {
            "added_tokens": [], "normalizer": None,
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, *steps[1:]]}}))

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        size = self.id_type.itemsize
        # Short lines are faster, and one at a time keeps the library's own records of them small.
        for k in range(0, len(words), 256):
            line = self.word_model.encode(" ".join(words[k:k + 256]), add_special_tokens=False)
            ids = np.array(line.ids, self.id_type)
            raw, start = ids.tobytes(), 0
            for stop in ((np.flatnonzero(self.closes[ids]) + 1) * size).tolist():
                yield raw[start:stop]
                start = stop

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        parts = list(map(self.pattern.findall, chunks))
        words = list(set().union(*parts))
        known = dict(zip(words, self.words.find(words, self._encode_words))).__getitem__
        return [b"".join(map(known, part)) for part in parts]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text without special tokens; a null text has none."""
        texts = [t or "" for t in texts]
        if self.pattern is None:
            return [self._direct(t) for t in texts]
        unusual = {k for k, t in enumerate(texts) if _UNUSUAL.search(t) or any(s in t for s in self.special)}
        lower = pa.array(["" if k in unusual else t.lower() for k, t in enumerate(texts)], pa.large_string())
        split = pc.ascii_split_whitespace(lower)
        chunks = split.flatten().dictionary_encode()
        different = chunks.dictionary.to_numpy(zero_copy_only=False)
        # Chunks of letters alone are words; the others hold some.
        whole = np.fromiter(map(str.isalpha, different), bool, len(different))
        each = (self.words.find(different[whole].tolist(), self._encode_words)
                + self.chunks.find(different[~whole].tolist(), self._encode_chunks))
        place = np.where(whole, np.cumsum(whole), whole.sum() + np.cumsum(~whole)) - 1
        # All ids of the different chunks in one line, from which every chunk of the texts takes its own.
        line = np.frombuffer(b"".join(each), self.id_type)
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // self.id_type.itemsize
        begins, chosen, cuts = np.cumsum(sizes) - sizes, place[chunks.indices.to_numpy()], split.offsets.to_numpy()

        def joined(k: int) -> bytes:
            mine = chosen[cuts[k]:cuts[k + 1]]
            counts = sizes[mine]
            ends = np.cumsum(counts)
            return line[np.repeat(begins[mine] - ends + counts, counts) + np.arange(counts.sum())].tobytes()

        return [self._direct(t) if k in unusual else joined(k) for k, t in enumerate(texts)]


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> WordCachedTokenizer:
    """One tokenizer for each definition and worker process, with what it has learnt so far."""
    return WordCachedTokenizer(definition)


def shared_definition(spark: SparkSession, path: str | None):
    """The tokenizer file's content, broadcast so that executors need no copy of the file.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def slices(texts: list, most: int = 500):
    """Bounded runs of a list, to keep what is in memory at once small."""
    for k in range(0, len(texts), most):
        yield texts[k:k + most]


def text_slices(batch: pa.RecordBatch, column: int, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Runs of a batch's rows with about ``most`` bytes of text each: many texts share their words."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(edges, edges[1:]):
        yield batch.slice(begin, end - begin)
        pa.default_memory_pool().release_unused()
