"""Licence texts inside documents, found by digests of a canonical spelling.

A text is put into canonical form (no copyright lines, lower case, no
punctuation, one spelling for equivalent words, no names of holders) and its SHA-256 is looked up
among the digests of known licences. The whole document, each of its paragraphs
(parted by empty lines) and each of its lines are looked up, so a licence is
found alone, inside a page, or as a closing notice. A licence of several
paragraphs is found where all of them follow one another.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.llm.contamination import SEPARATORS, lower_ascii

# Short licences and longer notices as their publishers word them.
KNOWN_LICENSES = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:\n\nThe above copyright notice and this permission notice shall be included in all "
        'copies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY '
        "KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
        "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
        "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n"
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
        "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
        "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
        "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at\n\n"
        "http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions "
        "and limitations under the License.",
    ),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

# How notices name each licence after "licensed under" and the like.
LICENSE_NAMES = {
    "MIT": ["the MIT License", "MIT", "MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GPLv2", "the GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GPLv3", "the GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1", "the LGPL v2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0", "the LGPL v3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0", "the AGPL v3"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the CC0 1.0 Universal license"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
LICENSED_THINGS = ["", *(f"This {thing} is " for thing in "project work software program library package code file document".split())]
LICENSED_HOW = ["licensed", "released", "distributed", "published"]

# Spellings that licence texts use for one another, as words of the canonical form.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "favour": "favor",
    "whilst": "while",
    "noninfringement": "non infringement",
    "cc by": "creative commons by",
    "v": "version",
}
# Lines with a sign, a year or a holder; licences also begin lines with "copyright notice" or "(c) You must".
COPYRIGHT_LINE = (
    "^[^a-z0-9(©]*(©|all rights reserved|\\(c\\)\\s*(copyright|[0-9]{4})|copyright\\s*[^a-z\\s,.;]|copyright\\s+"
    "(?!(notices?|holders?|owners?|licen[cs]es?|laws?|statements?|permission|disclaimers?|treaty|interests?|rights?|"
    "and|or|in|on|of|to|for|the software|the program|is|as|does|resulting|control|ownership|doctrines|conditions)\\b)[a-z])"
)
# Names of people and organizations stand between these words of the canonical form.
NAMED_HOLDER = (
    "(neither the name of|provided by|in no event shall|to the extent possible under law) .{1,300}? "
    "(nor the names of|as is|be liable|has waived all copyright)"
)
TEXTS = Path(__file__).with_name("license_texts")
LICENSE_SCHEMA = "license string, text string"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form; copyright lines become empty."""
    lines = F.split(lower_ascii(text), "\\r\\n?|\\n")

    def canonical(line: Column) -> Column:
        spelled = F.concat(F.lit(" "), F.regexp_replace(line, SEPARATORS, " "), F.lit(" "))
        for variant, usual in EQUIVALENT_WORDS.items():
            spelled = F.replace(spelled, F.lit(f" {variant} "), F.lit(f" {usual} "))
        return F.when(line.rlike(COPYRIGHT_LINE), "").otherwise(F.trim(spelled))

    return F.transform(lines, canonical)


def without_holders(part: Column) -> Column:
    return F.regexp_replace(part, NAMED_HOLDER, "$1 $2")


def joined(lines: Column) -> Column:
    return without_holders(F.array_join(F.filter(lines, lambda line: line != ""), " "))


def notices() -> list[tuple[str, str]]:
    """One-line notices for each licence: every usual wording, and the SPDX tag."""
    found = [
        (license, f"{thing}{how} under {name}")
        for license, names in LICENSE_NAMES.items() for name in names for thing in LICENSED_THINGS for how in LICENSED_HOW
    ]
    tags = [(license, license) for license in LICENSE_NAMES]
    tags += [(license, f"{license}-{scope}") for license in LICENSE_NAMES if "GPL" in license for scope in ("only", "or-later")]
    return found + [(license, f"SPDX-License-Identifier: {tag}") for license, tag in tags]


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in notices and full texts, columns ``license`` and ``text``."""
    full = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    # The conditions of the BSD licences are also written without empty lines between them.
    full += [(name, text.replace("\n\n2. ", "\n2. ").replace("\n\n3. ", "\n3. ")) for name, text in full if name.startswith("BSD")]
    return spark.createDataFrame(KNOWN_LICENSES + notices() + full, LICENSE_SCHEMA)


def paragraphs(lines: Column) -> Column:
    parts = F.split(F.array_join(lines, "\n"), "\n\n+")
    return F.filter(F.transform(parts, lambda p: without_holders(F.trim(F.replace(p, F.lit("\n"), F.lit(" "))))), lambda p: p != "")


def license_mentions(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """Each licence a document holds: ``doc_id``, ``license``, ``scope``.

    ``scope`` is the widest part that equals the licence: ``document``,
    ``paragraph`` or ``line``. Null and empty texts hold none; texts of one
    licence that differ only in canonical form count once.
    """
    known = licenses.select("license", F.xxhash64("text").alias("version"), paragraphs(canonical_lines(F.col("text"))).alias("parts"))
    whole = F.struct(F.lit(0).alias("index"), F.lit(1).alias("n"), without_holders(F.array_join("parts", " ")).alias("part"))
    each = F.transform("parts", lambda p, i: F.struct(i.alias("index"), F.size("parts").alias("n"), p.alias("part")))
    wanted = known.filter(F.size("parts") > 0).select("license", "version", F.explode(F.array_distinct(F.concat(F.array(whole), each))).alias("piece"))
    digests = wanted.select("license", "version", "piece.index", "piece.n", F.sha2("piece.part", 256).alias("digest")).distinct()
    texts = documents.filter("text is not null")
    lined = texts.select("doc_id", F.xxhash64("text").alias("text_key"), canonical_lines(F.col("text")).alias("lines"))

    def piece(rank: int, at: Column, part: Column) -> Column:
        return F.struct(F.lit(rank).alias("rank"), at.alias("at"), part.alias("part"))

    pieces = F.concat(
        F.array(piece(1, F.lit(0), joined(F.col("lines")))),
        F.transform(paragraphs(F.col("lines")), lambda p, i: piece(2, i, p)),
        F.transform("lines", lambda line, i: piece(3, i, line)),
    )
    split = lined.select("doc_id", "text_key", F.explode_outer(pieces).alias("piece"))
    hashed = split.select("doc_id", "text_key", "piece.rank", "piece.at", F.sha2("piece.part", 256).alias("digest"))
    hits = hashed.join(F.broadcast(digests), "digest").filter("n = 1 or rank = 2")
    start = (F.col("at") - F.col("index")).alias("start")
    complete = hits.groupBy("doc_id", "text_key", "license", "version", "n", "rank", start).agg(F.size(F.collect_set("index")).alias("found"))
    scope = F.element_at(F.array(F.lit("document"), F.lit("paragraph"), F.lit("line")), F.min("rank"))
    return complete.filter("found = n").groupBy("doc_id", "license").agg(scope.alias("scope"))


def document_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, its ``licenses`` sorted by name and ``n_licenses``."""
    found = (
        license_mentions(documents, licenses)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(F.array_sort(F.collect_set("license")).alias("found"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id"))
    names = F.coalesce("found", F.array().cast("array<string>"))
    return documents.select("doc_id").join(found, same, "left").select(
        "doc_id", names.alias("licenses"), F.size(names).alias("n_licenses")
    )
