"""Cached token ids equal the tokenizer library's own, also when the cache overflows."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerflow.llm import tokens


def test_ids_equal_the_library(monkeypatch):
    monkeypatch.setattr(tokens, "_KEPT_WORDS", 50)
    monkeypatch.setattr(tokens, "_KEPT_CHUNKS", 80)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    cached, library = tokens.WordCachedTokenizer(definition), Tokenizer.from_str(definition)
    texts = [f"Ab{chr(c)}cd {chr(c)} it's {chr(c)}9" for c in [*range(0x250), 0x2028, 0x3000, 0x200B, 0x4E00, 0x1F600]]
    texts += ["", None, "<|endoftext|> x", " \t", "word " * 3000] + [f"w{k} common, w{k % 9}." for k in range(400)]
    for part in tokens.slices(texts, 40):
        for text, raw in zip(part, cached.encode(part)):
            assert np.frombuffer(raw, cached.id_type).tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_slices_bound_the_text_and_keep_every_row():
    batch = pa.RecordBatch.from_pydict({"n": [*range(6)], "text": ["aaaa", None, "b" * 11, "c", "", "dd"]})
    parts = list(tokens.text_slices(batch, 1, most=6))
    assert [part.column(0).to_pylist() for part in parts] == [[0, 1], [2, 3, 4], [5]]
