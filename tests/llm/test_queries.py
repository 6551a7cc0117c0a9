"""The digests that the table-level queries derive, against plain versions over small made-up tables."""

import hashlib
import os
import re
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import queries

RNG = np.random.default_rng(11)


def words(n):
    return " ".join(RNG.choice([f"word{k}" for k in range(900)], n))


PASSAGE, ITEM = words(70), words(30)
TEXTS = {1: words(90), 2: words(40) + " " + PASSAGE, 3: words(20) + "\n" + PASSAGE + "  " + words(30), 4: None, 5: "",
         6: words(50) + " " + ITEM + " " + words(50), 7: words(25) + "  ", 8: "a\x1cb \x85c\x0b d", 10: words(4000)}
TEXTS[9] = TEXTS[1]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, t, "en", "made up", len(t or "")) for k, t in TEXTS.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(7, ITEM), (12, ITEM)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in TEXTS], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digest_of_kept_words(spark, folder):
    seen, want = set(), {}
    for doc_id, text in sorted(TEXTS.items()):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(found)
        for k in range(len(found) - 19):
            window = tuple(found[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        want[doc_id] = (len(found), sum(gone), sha(" ".join(w for w, g in zip(found, gone) if not g)))
    assert {r[0]: tuple(r)[1:] for r in queries.repeated_passage_removal(spark, folder).collect()} == want


def test_digest_of_benchmark_items(spark, folder):
    got = {r["doc_id"]: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert {k for k, r in got.items() if r["contaminated"]} == {6}
    assert (got[6]["n_hit"], got[6]["n_items"], got[6]["items_sha256"]) == (30, 2, sha("12,7"))
    assert got[4]["n_words"] == 0 and got[4]["items_sha256"] == sha("")


def test_checksums_of_packed_ids(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for k, t in TEXTS.items()}
    pieces = queries.packed_pieces(spark, folder).collect()
    for r in pieces:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part)) and r["doc_tokens"] == len(ids[r["doc_id"]])
    assert sum(r["length"] for r in pieces) == sum(map(len, ids.values()))
    filled = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 2048


def test_pipeline_goes_on_behind_its_last_finished_stage(spark, folder, scratch, monkeypatch):
    calls = []

    def counted(name, stage):
        def call(*given):
            calls.append(name)
            if name == "packing" and calls.count(name) == 1:
                raise RuntimeError("broken off")
            return stage(*given)
        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in corpus_pipeline.STAGES])
    with pytest.raises(RuntimeError, match="broken off"):
        corpus_pipeline.run(spark, folder, scratch)
    pieces = corpus_pipeline.run(spark, folder, scratch)
    assert calls == ["toxicity", "near_copies", "repeated_passages", "benchmark_passages", "packing", "packing"]
    # The copy of the first document is gone, as are the repeated passage and the benchmark item.
    left = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{scratch}/benchmark_passages/*").collect()}
    assert left[1] == TEXTS[1] and 9 not in left and {r["doc_id"] for r in pieces.collect()} == set(left)
    assert PASSAGE in left[2] and PASSAGE not in left[3] and ITEM not in left[6] and len(left[6].split()) == 100
