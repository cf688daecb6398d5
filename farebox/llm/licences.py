"""Find licence texts and notices by digest of their canonical form.

Texts that differ only in case, punctuation, line breaks, copyright lines or
British and American spelling have one canonical form. Its digest is looked up
in a catalogue of known licences by a hash join.
"""

from __future__ import annotations

import json
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.tables import read_table

# Spellings that mean the same in a licence.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "organisation": "organization",
    "favour": "favor",
    "whilst": "while",
    "wilful": "willful",
    "copyright holder": "copyright owner",
    "https": "http",
}

# What follows the word "copyright" in the sentences of licences, and never names an owner.
AFTER_COPYRIGHT = [
    "also", "and", "are", "disclaimer", "doctrines", "if", "in", "infringement", "interest", "is", "laws?", "license",
    "like", "line", "notices?", "of", "on", "or", "owners?", "ownership", "patent", "permission", "protection", "resulting",
    "statement", "the software", "those", "to", "treaty",
]

# Public licence texts and the notices that stand for a licence.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
ISC = ISC_GRANT + """, provided that the above
copyright notice and this permission notice appear in all copies.\n""" + ISC_DISCLAIMER
ZERO_BSD = ISC_GRANT + ".\n" + ISC_DISCLAIMER
KNOWN_LICENCES = [
    ("MIT", MIT),
    *[("MIT", f"{heading}\n{MIT}") for heading in ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)")],
    *[("ISC", heading + ISC) for heading in ("", "ISC License\n", "The ISC License\n", "ISC License (ISC)\n")],
    *[("0BSD", heading + ZERO_BSD) for heading in ("", "BSD Zero Clause License\n", "Zero-Clause BSD\n")],
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


def canonical_line(line: Column) -> Column:
    """Lower-case words with single spaces; a line that names the copyright owner becomes empty.

    Every line that starts with "copyright" or "portions copyright" does, unless
    the next word shows that it is a sentence of a licence.
    """
    plain = F.btrim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}©]+", " "))
    for variant, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(variant), F.lit(usual))
    owner = plain.rlike(rf"^((portions )?copyright (?!({'|'.join(AFTER_COPYRIGHT)})\b)|\(?c \d{{4}} |©|all rights reserved$)")
    return F.when(owner, F.lit("")).otherwise(plain)


def text_digests(docs: DataFrame, carry: list[str]) -> DataFrame:
    """A digest of every whole text (``line`` 0) and of each of its lines (from 1)."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), canonical_line)
    canonical = docs.select(*carry, lines.alias("canonical_lines"))
    whole = F.array_join(F.filter("canonical_lines", lambda x: x != ""), " ")
    parts = F.concat(F.array(whole), F.col("canonical_lines"))
    each = canonical.select(*carry, F.posexplode(parts).alias("line", "canonical")).where("canonical <> ''")
    return each.select(*carry, "line", F.sha2("canonical", 256).alias("digest"))


def longer_licences() -> list[tuple[str, str]]:
    """The licences of ``licences.json``, in every form in which they are usual.

    A text stands with or without a heading and its appendix, and each of its
    ``alternatives`` (such as the publisher's postal addresses) lists wordings
    of which a copy uses one throughout.
    """
    found = []
    for entry in json.loads(files("farebox.llm").joinpath("licences.json").read_text("utf-8")):
        body, appendix = entry["body"], entry.get("appendix", "")
        whole = [f"{heading}\n{body}\n{end}" for heading in ["", *entry.get("headings", [])] for end in {"", appendix}]
        for wording in product(*entry.get("alternatives", [])):
            for text in whole + entry.get("notices", []):
                for usual, other in zip(entry.get("alternatives", []), wording):
                    text = text.replace(usual[0], other)
                found.append((entry["licence"], text))
    return sorted(set(found))


def licence_catalogue(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``(digest, licence)`` of known licence texts, each digest once."""
    texts = spark.createDataFrame(known or KNOWN_LICENCES + longer_licences(), "licence string, text string")
    return text_digests(texts, ["licence"]).where("line = 0").groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Where documents hold a known licence: doc_id, line, licence, digest.

    Line 0 stands for the whole text, other numbers for one line. Every row of
    ``docs`` is reported for itself, also where ids repeat or are NULL; NULL
    and empty texts match nothing.
    """
    return text_digests(docs, ["doc_id"]).join(catalogue, "digest").select("doc_id", "line", "licence", "digest")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences in ``documents``. The catalogue is a fixed list of digests, so it is broadcast."""
    return find_licences(read_table(spark, folder, "documents"), F.broadcast(licence_catalogue(spark)))
