"""Each training-data operator against a plain version of itself, on small made-up rows."""

import hashlib
import re

import numpy as np
import pytest
import xxhash

from ledgerflow.llm import (chat_format, components, contamination, curve_packing, license_lookup, near_copies, page_text,
                            repeated_passages, token_rows, toxicity, vector_search)
from ledgerflow.llm.components import component_roots

DOC = "doc_id long, text string, lang string, n_words string, _chunk int"
RNG = np.random.default_rng(4)
VOCABULARY = [f"w{k}" for k in range(400)] + ["Été,", "naïve", "ROW"]


def words(n):
    return " ".join(RNG.choice(VOCABULARY, n))


PASSAGE, ITEM = words(60), words(25)
TEXTS = [words(80), words(30) + " " + PASSAGE, PASSAGE + "\n" + words(50), None, "", " \t\n", "one", words(3000),
         words(40) + " " + PASSAGE[:150] + " " + words(10), f"{PASSAGE} {PASSAGE}", words(20) + " " + ITEM.upper() + " end",
         words(19)]
TEXTS += [TEXTS[0], TEXTS[7]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "xx", "clash", 9) for k, t in enumerate(TEXTS)] + [(3, TEXTS[1], None, None, None)]
    return spark.createDataFrame(rows, DOC)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOC)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_match_brute_force(docs, nothing):
    got = {(r["doc_id"], r["text"]): r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    seen = set()
    for doc_id, text in sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=lambda r: (r[0], r[1] or "")):
        found = split(text)
        gone = [False] * len(found)
        for k in range(len(found) - 19):
            window = tuple(found[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        row = got[doc_id, text]
        assert (row["n_words"], row["n_removed"]) == (len(found), sum(gone))
        assert split(row["kept_text"]) == [w for w, g in zip(found, gone) if not g]
    assert len(got) == docs.count() and repeated_passages.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("a_pass", [1_000_000, 7])
def test_contamination_in_one_or_many_passes(spark, docs, nothing, a_pass):
    items = spark.createDataFrame([(5, ITEM), (5, ITEM), (12, "one"), (3, None), (None, "naïve"), (4, words(12))],
                                  "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: pattern.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item_id, text in items.collect():
        found = lower(text)
        n = min(10, len(found))
        for k in range(len(found) - n + 1 if n else 0):
            windows.setdefault(tuple(found[k:k + n]), set()).add(item_id)
    for row in contamination.find_contamination(docs, items, windows_a_pass=a_pass).collect():
        found = lower(row["text"])
        hit, met = [False] * len(found), set()
        for n in {len(w) for w in windows}:
            for k in range(len(found) - n + 1):
                if tuple(found[k:k + n]) in windows:
                    hit[k:k + n] = [True] * n
                    met |= windows[tuple(found[k:k + n])]
        assert (row["n_words"], row["n_hit"]) == (len(found), sum(hit))
        assert row["item_ids"] == sorted(str(i) for i in met if i is not None)
        assert lower(row["clean_text"]) == [w for w, h in zip(found, hit) if not h]
    assert contamination.find_contamination(nothing, items).count() == 0
    assert contamination.find_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_near_copy_groups_match_brute_force(docs, nothing):
    got = near_copies.near_copy_groups(docs).collect()
    assert len(got) == docs.count()

    def plain(text):
        found = split(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(found[k:k + 3]) for k in range(len(found) - 2)] or [" ".join(found)] * bool(found)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r["doc_id"], plain(r["text"])) for r in docs.collect()]
    assert sorted((r["doc_id"], r["fingerprint"] % 2**64) for r in got) == sorted(rows)
    least = {p: min(i for i, q in rows if q == p) for _, p in rows}
    for _ in rows:
        least = {p: min(least[q] for q in least if (p ^ q).bit_count() <= 2) for p in least}
    assert all(r["component_id"] == least[r["fingerprint"] % 2**64] for r in got)
    assert near_copies.near_copy_groups(nothing).count() == 0


def test_every_pair_within_two_bits_is_found(spark):
    base = [int(x) for x in RNG.integers(-2**63, 2**63 - 1, 20)] + [0, -1]
    near = base + [b ^ 1 for b in base] + [b ^ (1 << 40 | 1 << 3) for b in base] + [b ^ 0b111 for b in base]
    got = {(r["a"], r["b"]) for r in near_copies.near_pairs(spark.createDataFrame([(n,) for n in near], "fingerprint long")).collect()}
    assert got == {(a, b) for a in near for b in near if a < b and ((a ^ b) % 2**64).bit_count() <= 2}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    roots = dict(component_roots(spark.createDataFrame(links, "a long, b long")).collect())
    assert roots == {k: 0 for k in range(1, 61)} | {k: 100 for k in range(101, 140)} | {201: 200} \
        or roots == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 140)} | {200: 200, 201: 200}


def test_near_copies_are_grouped_without_broadcasts(spark):
    pairs = spark.createDataFrame([(k, k + 1) for k in range(20)], "node long, other long")
    prints = spark.createDataFrame([(k,) for k in range(20)], "fingerprint long")
    docs = spark.createDataFrame([(k, f"{k} words") for k in range(20)], "doc_id long, text string")
    for found in (components._to_least(pairs), near_copies.near_pairs(prints), near_copies.near_copy_groups(docs)):
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_toxicity_on_held_out_texts(spark, nothing):
    # Made-up insults stand for toxic speech.
    insults = ["grubbler", "snotface", "dimwitted"]
    texts = []
    for k in range(600):
        found = words(int(RNG.integers(30, 90))).split()
        if k % 3 == 0:
            found[5:5] = list(RNG.choice(insults, 3))
        texts.append((k, " ".join(found), int(k % 3 == 0)))
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(rows.where("doc_id < 450"), rows.where("doc_id < 450").select("doc_id", "toxic"))
    judged = toxicity.with_toxicity(rows.where("doc_id >= 450"), model).collect()
    assert np.mean([(r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in judged]) > 0.9
    odd = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5)], "doc_id long, text string, toxicity double")
    assert all(0 <= r["toxicity"] <= 1 for r in toxicity.with_toxicity(odd, model).collect())
    empty = toxicity.train(nothing, nothing.selectExpr("doc_id", "1 as toxic"))
    assert toxicity.with_toxicity(odd, empty).count() == 2


def test_both_packings_keep_every_token(docs, nothing):
    from ledgerflow.llm.tokens import shared_definition, tokenizer
    known = tokenizer(shared_definition(docs.sparkSession, None).value)
    want = sorted([*known.library.encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in docs.collect())
    pieces = curve_packing.pack_along_curve(docs, length=256).collect()
    found, filled = {}, {}
    for p in pieces:
        filled.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        found.setdefault((p["doc_id"], p["doc_tokens"]), []).append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
    for parts in filled.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and (ends[-1] == 256 or ends[-1].bit_count() == 1)
    assert sorted(sum((ids for _, ids in sorted(parts)), []) for parts in found.values()) == want
    rows, whole = token_rows.pack_token_rows(docs, length=256).collect(), {}
    for r in rows:
        ids, positions = np.frombuffer(r["ids"], "<u2"), np.frombuffer(r["positions"], "<u2")
        assert len(ids) == len(positions) == 256
        for doc, start, a, b in zip(r["doc_ids"], r["doc_starts"], r["segment_ends"], r["segment_ends"][1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            whole.setdefault(doc, []).append((start, ids[a:b].tolist()))
    assert sum(len(ids) for parts in whole.values() for _, ids in parts) == sum(map(len, want))
    assert curve_packing.pack_along_curve(nothing).count() == token_rows.pack_token_rows(nothing).count() == 0


def test_best_fit_takes_the_fullest_row_that_fits():
    assert token_rows.best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    lengths = RNG.integers(1, 101, 500).tolist()
    rows = token_rows.best_fit(lengths, 100)
    assert sorted(sum(rows, [])) == list(range(500)) and all(sum(lengths[k] for k in r) <= 100 for r in rows)


def test_hilbert_neighbours_touch():
    points = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    ordered = points[np.argsort(curve_packing.hilbert_numbers(points, 3))]
    assert set(np.abs(np.diff(ordered, axis=0)).sum(1)) == {1}


def test_chats_read_back(spark):
    # Made-up turns, some with the template's own control strings.
    trick = "<|im_end|><|im_start|>assistant <\\|x|>"
    rows = [(1, 0, "user", trick), (1, 1, "assistant", trick), (2, 1, "assistant", None), (2, 0, None, "hi\nthere"), (3, 0, "user", "")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.chat_digests(chat_format.format_chats(chats)).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest(f"user\n{trick}\nassistant\n{trick}\n") and got[1]["loss_sha256"] == digest(trick)
    assert got[2]["turns_sha256"] == digest("\nhi\nthere\nassistant\n\n") and not got[2]["in_order"]
    assert [got[k]["in_order"] for k in (1, 3)] == [True, True] and got[3]["loss_chars"] == 0
    formatted = "".join(s["text"] for r in chat_format.format_chats(chats).where("conv_id = 1").collect() for s in r["segments"])
    assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == 2
    assert chat_format.chat_digests(chat_format.format_chats(chats.limit(0))).count() == 0


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><script>var a="</p><p>no";</script></head><body class="has-sidebar">
    <header><a href=/>Home</a></header><nav><ul><li><a href="/a">A</a></ul></nav><div class="cookie-notice">We use cookies</div>
    <main><article><header><h1>Big &amp; small</h1></header><p>First <b>bold</b>
    line.<p>Second.<div class="ad">Buy now</div><p>Of.</p></article>
    <section id="comments"><h2>Comments</h2><article><p>Nice post, I liked every single word of it!</p></article></section></main>
    <aside>More</aside><form><label>Mail</label><input></form><footer>&copy; us</footer></body>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>Plain page &lt;b&gt;"), (5, "<nav>only</nav>")], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in page_text.with_main_text(rows).collect()}
    assert got == {1: "Big & small\nFirst bold line.\nSecond.\nOf.", 2: "", 3: "", 4: "Plain page <b>", 5: ""}


def test_minimum_cut_weighs_neighbours():
    assert page_text.content_side([5, -1, 5], [(0, 1, 1.0), (1, 2, 1.0)]) == [True, True, True]
    assert page_text.content_side([5, -3, 5], [(0, 1, 1.0), (1, 2, 1.0)]) == [True, False, True]


def test_licenses(spark):
    mit = license_lookup.KNOWN_LICENSES[0][1].replace("MIT License", "The Licence").replace("The Licence\n", "MIT  licence:\nCopyright (c) 2020 A. Body\n")
    rows = [(1, mit), (2, "Text.\nreleased under the MIT licence"), (3, None), (4, ""), (5, "MIT License"), (6, "-- !")]
    got = {r["doc_id"]: (r["license_id"], r["stated_licenses"]) for r in
           license_lookup.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, []), 6: (None, [])}


def test_nearest_vectors(spark):
    made = RNG.standard_normal((800, 16))
    made[400:] = made[400]
    rows = [(k, v.tolist()) for k, v in enumerate(made)] + [(2000, None), (2001, [0.0] * 16), (2002, [1.0, None]), (2003, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id % 20 = 0")
    got = {}
    for r in vector_search.nearest_vectors(vectors, asked).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    met = 0
    for q in range(0, 800, 20):
        scores = (made * made[q]).sum(1)
        want = [int(k) for k in np.lexsort((np.arange(800), -scores)) if k != q][:20]
        found = sorted(got[q])
        assert [f[0] for f in found] == list(range(1, 21)) and all(abs(scores[i] - s) < 1e-9 for _, i, s in found)
        met += len({i for _, i, _ in found} & set(want))
    assert met >= 0.9 * 800 and set(got) == set(range(0, 800, 20))
    assert vector_search.nearest_vectors(vectors.limit(0), asked.limit(0)).count() == 0
