"""Byte context trees against a plain recursive coder, and language prediction on made-up texts."""

import math
from collections import defaultdict

import numpy as np
import pytest

from ledgerflow.llm import language_id

ORDER = 3
# Made-up sentences, only to have words that differ by language.
SAMPLES = {"en": ["the house and the garden with the old tree", "this is the thing that they want"],
           "de": ["das haus und der garten mit dem alten baum", "dies ist die sache, die sie wollen"]}


def plain_bits(training: list[str], text: str) -> float:
    """Code length by following contexts one byte at a time, with sets of ruled-out bytes."""
    follow = defaultdict(lambda: defaultdict(int))
    for sample in training:
        data = language_id._folded(sample, ORDER)
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                follow[data[i - k:i]][data[i]] += 1
    data, bits = language_id._folded(text, ORDER), 0.0
    for i in range(ORDER, len(data)):
        out = set()
        for k in range(ORDER, -1, -1):
            seen = {b: n for b, n in follow.get(data[i - k:i], {}).items() if b not in out}
            total = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits += math.log2(total / seen[data[i]])
                break
            if seen:
                bits += math.log2(total / len(seen))
            out |= set(seen)
        else:
            bits += math.log2(256 - len(out))
    return bits


@pytest.mark.parametrize("text", ["the hose, THE hat!", "zebra été xyz", "a", "dass " * 40, "你好 the"])
def test_code_lengths_match_plain_coder(text):
    for training in SAMPLES.values():
        data = [language_id._runs(language_id._folded(t, ORDER), ORDER) for t in training]
        tree = language_id.ContextTree(*np.unique(np.concatenate(data), return_counts=True), ORDER)
        runs = language_id._runs(language_id._folded(text, ORDER), ORDER)
        assert tree.code_lengths(runs).sum() == pytest.approx(plain_bits(training, text))


def test_languages_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_BLOCK", 4096)
    rows = [(t, lang, "clash") for lang, texts in SAMPLES.items() for t in texts]
    docs = spark.createDataFrame([*rows, ("the the", None, "x"), (None, "en", "x")], "text string, lang string, lang_pred string")
    model = language_id.train(docs, order=ORDER)
    assert model.languages == ["de", "en"]
    texts = {"the old house": "en", "der alte baum": "de", None: "und", "": "und", " 12 – ²!": "und",
             "the tree and " * 5000: "en", "und die sache " * 5000: "de"}
    found = model.judge(list(texts))
    assert [lang for lang, _ in found] == list(texts.values())
    assert all(0 <= score <= 1 for _, score in found) and found[2] == ("und", 0.0)
    # A text cut into blocks costs what it costs in one piece.
    monkeypatch.setattr(language_id, "_BLOCK", 1 << 24)
    assert [x[1] for x in model.judge(list(texts))] == pytest.approx([x[1] for x in found])
    judged = language_id.with_language(docs, model)
    assert judged.columns == ["text", "lang", "lang_pred", "lang_score"]
    assert {r["text"]: r["lang_pred"] for r in judged.collect()} == {**{t: k for t, k, _ in rows}, "the the": "en", None: "und"}
    nothing = language_id.train(docs.where("lang = 'xx'"))
    assert {r["lang_pred"] for r in language_id.with_language(docs, nothing).collect()} == {"und"}
    assert language_id.with_language(docs.limit(0), model).count() == 0
