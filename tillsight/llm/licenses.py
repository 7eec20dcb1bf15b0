"""Licence texts and notices recognised by the digest of their canonical form."""

from __future__ import annotations

import json
import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word, each with the form that is hashed.
SPELLINGS = {
    "licence": "license", "https": "http",
    "organisation": "organization", "acknowledgement": "acknowledgment", "merchantibility": "merchantability", "favour": "favor",
}
#: Words also written in two, which may stand on two lines.
SPLIT_WORDS = r"\b(non(?=\s+(?:commercial|infringement))|sub(?=\s+license))\s+"
#: Places where licences name the holder of the copyright: what stands there, up to a long list of names, is no part of the licence.
HOLDER_PLACES = r"\b(software\s+is\s+provided\s+by|in\s+no\s+event\s+shall|neither\s+the\s+names?\s+of)\s[\p{L}\p{N}\s]{1,5000}?\s(as\s+is|be\s+liable|nor\s+the\s+names\s+of)\b"

#: A line that states who holds the copyright.  Licences also use the word in their own sentences, and mark list
#: items with (c): a line that a wrapped sentence or an item begins is none.
COPYRIGHT_STATEMENT = (
    r"(?m)^[^\p{L}\n]*(?:©|all rights reserved(?=[^\p{L}\n]*$)"
    r"|copyright\b(?=[^\n]*[\p{L}\p{N}])(?![^\p{L}\p{N}\n]*(?:notices?|holders?|owners?|ownership|laws?|licen[sc]es?|and|or|of|on|in|is|are|if|also|like|those|line|more|then|including"
    r"|statements?|disclaimer|interests?|permission|patents?|protection|treaty|doctrines|resulting|the (?:software|program|library|work))\b)"
    r"|\(c\)(?=[^\n]*[\p{L}\p{N}])(?![^\p{L}\p{N}\n]*(?:you|the|their|under|allow|representations|if|any|a|an|to)\b))[^\n]*$"
)

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
ZERO_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."""
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Names under which short licences are headed; their texts are also used without a heading.
HEADINGS = {
    "MIT": ["MIT"], "ISC": ["ISC"], "0BSD": ["BSD Zero Clause", "Zero-Clause BSD"], "Zlib": ["zlib"],
    "BSD-2-Clause": ["BSD", "BSD 2-Clause", 'BSD 2-Clause "Simplified"'], "BSD-3-Clause": ["BSD", "BSD 3-Clause", 'BSD 3-Clause "New" or "Revised"'],
}


def whole_licenses() -> list[tuple[str, str]]:
    """SPDX identifier and full text: the short ones above and files, with ``~<n>`` for a licence's other editions."""
    texts = sorted(files("tillsight.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)
    short = [("MIT", MIT_GRANT), ("ISC", f"{ISC_GRANT}\n{ISC_WARRANTY}"), ("0BSD", f"{ZERO_GRANT}\n{ISC_WARRANTY}")]
    return short + [(file.name.removesuffix(".txt").partition("~")[0], file.read_text("utf-8")) for file in texts]


def usual_forms(license: str, text: str) -> list[str]:
    """``text`` as it is used: with and without heading, list numbers, and the advice after its terms."""
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    if license not in HEADINGS:
        return [text, terms + end, terms]
    headings = [form.format(name) for name in HEADINGS[license] for form in ("{0} License", "The {0} License", "{0} License ({0})", "The {0} License ({0})")]
    return [heading + "\n" + body for heading in ["", *headings] for body in (text, re.sub(r"(?m)^\d\. ", "", text))]


#: Known texts by SPDX identifier: whole licences and the usual one-line notices.
KNOWN_TEXTS = [
    *((license, form) for license, text in whole_licenses() for form in dict.fromkeys(usual_forms(license, text))),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."), ("MIT", "This project is licensed under the MIT License."),
    *((f"Apache-{n}", f"Licensed under the Apache License, Version {n}.") for n in ("1.1", "2.0")),
    *((f"GPL-{n}.0-only", f"This work is licensed under the GNU General Public License, version {n}.") for n in (1, 2, 3)),
    *((f"GPL-{n}.0-only", f"Licensed under the GNU General Public License, version {n}.") for n in (1, 2, 3)),
    *(
        (f"CC-{kind}-{n}", f"{opening} under CC {kind} {n}.")
        for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for n in ("1.0", "2.0", "2.5", "3.0", "4.0")
        for opening in ("Licensed", "This work is licensed")
    ),
]


def canonical_lines(text: Column) -> Column:
    """Lower case without copyright statements, holders, punctuation, doubled blanks and variant spellings; line ends stay."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_STATEMENT, "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    for other, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    return F.regexp_replace(F.regexp_replace(plain, SPLIT_WORDS, "$1"), HOLDER_PLACES, "$1 $2")


def in_one_line(lines: Column) -> Column:
    return F.trim(F.regexp_replace(lines, r"\s+", " "))


def known_digests(spark: SparkSession) -> DataFrame:
    """(digest, license, length) of the canonical form of all known texts."""
    known = spark.createDataFrame(KNOWN_TEXTS, "license string, text string").select("license", in_one_line(canonical_lines(F.col("text"))).alias("text"))
    return known.select(F.sha2("text", 256).alias("digest"), "license", F.length("text").alias("length")).distinct()


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_digest, text_license, licenses.

    text_digest is the SHA-256 of the whole text's canonical form and text_license the known licence it equals,
    if any.  licenses lists, sorted, those whose text equals the whole document, one of its paragraphs or one
    of its lines.  Null and blank texts have no digest and no licences.  Every row is looked at for itself, also if
    it repeats a doc_id or has none.  Other columns are ignored.
    """
    known = known_digests(docs.sparkSession)
    # The library's own texts: some hundred digests.
    by_digest: dict[str, list[str]] = {}
    lengths = set()
    for row in known.orderBy("license").collect():
        by_digest.setdefault(row.digest, []).append(row.license)
        lengths.add(row.length)
    lookup = F.from_json(F.lit(json.dumps(by_digest)), "map<string,array<string>>")
    rows = docs.select("doc_id", canonical_lines(F.col("text").cast("string")).alias("lines"))

    # Only parts as long as a known text can equal one; the others need no digest.
    tight = F.replace(F.replace("lines", F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n"))
    parts = F.concat(F.split(tight, r"\n\n+"), F.split(tight, r"\n"))
    parts = F.filter(F.transform(parts, lambda part: F.trim(F.translate(part, "\n", " "))), lambda part: F.length(part).isin(sorted(lengths)))
    found = F.flatten(F.array_compact(F.transform(F.array_distinct(parts), lambda part: lookup[F.sha2(part, 256)])))
    line = in_one_line(F.col("lines"))
    rows = rows.select("doc_id", F.coalesce(found, F.array().cast("array<string>")).alias("found"), line.alias("line"))
    rows = rows.select("doc_id", "found", F.when(F.col("line") != "", F.sha2("line", 256)).alias("text_digest"))

    names = known.groupBy(F.col("digest").alias("text_digest")).agg(F.min("license").alias("text_license"))
    matched = rows.join(F.broadcast(names), "text_digest", "left")
    listed = F.array_distinct(F.concat("found", F.array_compact(F.array("text_license"))))
    return matched.select("doc_id", "text_digest", "text_license", F.array_sort(listed).alias("licenses"))
