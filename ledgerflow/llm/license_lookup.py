"""Recognise licences by the digest of their canonical text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

# Standard licence texts, each below its title, and the one-line notices by which works state a licence.
KNOWN_LICENSES = [
    ("MIT", f"""MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
{_NO_WARRANTY}"""),
    ("ISC", f"""ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
{_ISC_WARRANTY}"""),
    ("BSD-2-Clause", f"BSD 2-Clause License\n{_BSD}\n{_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"BSD 3-Clause License\n{_BSD}\n{_BSD_NAMES}\n{_BSD_WARRANTY}"),
    ("0BSD", f"""BSD Zero Clause License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.
{_ISC_WARRANTY}"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

# Spellings that count as the same.
EQUIVALENT = [("licence", "license"), ("licencing", "licensing"), ("sub-license", "sublicense"),
              ("non-infringement", "noninfringement"), ("copyright owner", "copyright holder"), ("https://", "http://")]


def canonical_digest(text: Column) -> Column:
    """SHA-256 of a text without case, punctuation, copyright lines and differences of spelling."""
    plain = F.regexp_replace(F.lower(text), r"(?m)^\W*(copyright\b(?!\s+(notice|holder|owner|law|and\b))|\(c\)\W*\d|©).*$", " ")
    for spelling, standard in EQUIVALENT:
        plain = F.replace(plain, F.lit(spelling), F.lit(standard))
    return F.sha2(F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")), 256)


def known_digests(spark: SparkSession, licenses: list[tuple[str, str]] | None = None) -> DataFrame:
    """Canonical digests of known licence texts: digest, license_id. A fixed list, small enough to broadcast.

    A text of several lines starts with its title, which a copy may lack or extend by "The" and the short name.
    """
    texts = []
    for name, text in licenses or KNOWN_LICENSES:
        title, _, body = text.partition("\n")
        titles = [title, f"The {title}", f"{title} ({name})", f"The {title} ({name})", ""] if body else [title]
        texts += [(name, f"{t}\n{body}") for t in titles]
    table = spark.createDataFrame(texts, "license_id string, text string")
    return table.groupBy(canonical_digest(F.col("text")).alias("digest")).agg(F.min("license_id").alias("license_id"))


def find_licenses(docs: DataFrame, licenses: list[tuple[str, str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Look up every whole text, and every line of it, among the known licences.

    Returns one row for each input row: the id, ``text_digest``, ``license_id`` (the licence that the
    whole text is, or null) and ``stated_licenses`` (the licences named by lines of the text, sorted and
    without repeats). Null, empty and purely decorative texts match nothing. Extra columns are left out.

    Whole texts are hash-joined to the known digests, which every task holds, so a source with a third
    of all rows is no group anywhere. Every line is digested too, and looked up row by row in a map of
    the same digests.
    """
    known = known_digests(docs.sparkSession, licenses)
    notices = F.create_map(*[F.lit(v) for row in known.collect() for v in row])
    text = F.coalesce(text_col, F.lit(""))
    stated = F.transform(F.split(text, r"\R"), lambda line: notices[canonical_digest(line)])
    found = docs.select(F.col(id_col), canonical_digest(text).alias("text_digest"),
                        F.array_sort(F.array_distinct(F.array_compact(stated))).alias("stated_licenses"))
    return found.join(F.broadcast(known), found["text_digest"] == known["digest"], "left") \
        .select(id_col, "text_digest", "license_id", "stated_licenses")
