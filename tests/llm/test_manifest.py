"""The Merkle manifest against trees built in plain lists."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout):
    """The root of a list of nodes, and for each of them the siblings of every level."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, place in enumerate(places):
            first = place - place % fanout
            paths[k].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + fanout])))
            places[k] = place // fanout
        nodes = [digest(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 8])
def test_proofs_match_plain_trees(spark, fanout):
    rows = [(k, f"text {k}", "a", "clash") for k in range(131)] + [(k % 7, "same", None, "x") for k in range(9)]
    rows += [(1, None, "single", None), (None, "", "é", ""), (2, "x", "z", ""), (3, "y", "z", "")]
    docs = spark.createDataFrame(rows, "id long, text string, lang string, root string").repartition(5)
    records = docs.withColumn("leaf", manifest.record_digest([F.col("id"), F.col("text")]))
    proofs = manifest.merkle_proofs(records, "leaf", "lang", ["id"], fanout)
    assert proofs.columns == ["id", "text", "lang", "leaf", "subroot", "root", "siblings"]
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for k, text, lang, _ in rows:
        trees.setdefault(lang, []).append((k is not None, k or 0, digest(field(k), field(text))))
    langs = sorted(trees, key=lambda v: (v is not None, (v or "").encode()))
    grown = [climb([leaf for *_, leaf in sorted(trees[lang])], fanout) for lang in langs]
    root, upper = climb([subroot for subroot, _ in grown], fanout)
    want = [(leaf, subroot, root, path + above) for lang, (subroot, paths), above in zip(langs, grown, upper)
            for (*_, leaf), path in zip(sorted(trees[lang]), paths)]
    got = [(r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["siblings"]]) for r in proofs.collect()]
    assert sorted(got) == sorted(want)
    checked = proofs.select(manifest.folded(F.col("leaf"), F.col("siblings")).alias("good"), "root",
                            manifest.folded(F.sha2(F.lit("forged"), 256), F.col("siblings")).alias("bad")).collect()
    assert all(r["good"] == r["root"] != r["bad"] for r in checked)


def test_empty_table_has_no_proofs(spark):
    records = spark.createDataFrame([], "id long, lang string, leaf string")
    assert manifest.merkle_proofs(records, "leaf", "lang", ["id"]).count() == 0
