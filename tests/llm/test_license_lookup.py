"""Standard licence files are found however they are wrapped, titled and decorated."""

import textwrap

from ledgerflow.llm import license_lookup


def test_full_licenses_in_any_layout(spark):
    rows, want = [], {}
    for name, text in license_lookup.KNOWN_LICENSES:
        title, _, body = text.partition("\n")
        if not body:
            continue
        for width in (30, 72, 10_000):
            for head in (title, f"The {title} ({name})\n\nCopyright (c) 2021, A. Body", "Copyright 2020 A. Body <a@example.org>", ""):
                want[len(rows)] = name
                rows.append((len(rows), f"{head}\n\n" + textwrap.fill(" ".join(body.split()), width, break_long_words=False)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["license_id"] for r in license_lookup.find_licenses(docs).collect()} == want
    assert license_lookup.find_licenses(docs.limit(0)).count() == 0


def test_decorated_notices_are_found(spark):
    docs = spark.createDataFrame([(1, "x\n" + "*" * 300 + " Released under the MIT License. " + "*" * 300 + "\ny")], "doc_id long, text string")
    assert license_lookup.find_licenses(docs).first()["stated_licenses"] == ["MIT"]
