"""Licence texts and notices in documents, found by canonical digest with built-in functions only.

A text is reduced to what carries its meaning: lower case, one spelling, no punctuation
and no copyright lines. Its digest is looked up among those of known licences. That is
done for whole documents and for each of their lines and sentences, also wrapped ones, so
that a notice within other text is found too. The folder license_texts holds full texts.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Licence id and the names by which notices call it.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License", "MIT Licence"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
SUBJECTS = ["", "This work is ", "This software is ", "This program is ", "This project is ", "This code is ", "This document is "]
VERBS = ["Licensed under ", "Released under ", "Distributed under ", "Available under "]
JOINTS = ["", "the ", "the terms of the "]

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

""" + _WARRANTY
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
# Licence id and its full texts, with and without their title.
TEXTS = {"MIT": [_MIT, "MIT License\n\n" + _MIT], "ISC": [_ISC, "ISC License\n\n" + _ISC]}

# What the headers of source files say, by licence.
_GNU = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
        "as published by the Free Software Foundation{} {}version {} of the License{}")
_APACHE = 'Licensed under the Apache License, Version 2.0 (the "License")'
HEADERS = {
    "Apache-2.0": [_APACHE, _APACHE + "; you may not use this file except in compliance with the License."],
    # Sentences end after a full stop and a space, so also before the number of this version.
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v."],
} | {
    name: [_GNU.format(what, ";", kind, end, either, version, later)
           for what in ("program", "library", "software", "file") for end in (";", ", ")
           for either, later in (("either ", ", or (at your option) any later version."), ("", "."))]
    for name, kind, version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
                                ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))
}


def full_texts() -> list[tuple[str, str]]:
    """Full licence texts in their usual forms, each with its licence id."""
    found = [(text, name) for name, texts in TEXTS.items() for text in texts]
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text, end = path.read_text("utf-8"), "END OF TERMS AND CONDITIONS"
        found.append((text, path.stem))
        if end in text:  # what follows tells how to apply the licence
            found += [(text.split(end)[0], path.stem), (text.split(end)[0] + end, path.stem)]
        if path.stem == "BSD-3-Clause":
            usual = (text.replace("REGENTS AND", "COPYRIGHT HOLDERS AND").replace("REGENTS OR", "COPYRIGHT HOLDER OR")
                     .replace("the University nor", "the copyright holder nor"))
            short = usual[:usual.index("3. Neither")] + usual[usual.index("THIS SOFTWARE"):]
            for form, name in ((usual, "BSD-3-Clause"), (short, "BSD-2-Clause")):
                bare = form.replace("\n1. ", "\n").replace("\n2. ", "\n").replace("\n3. ", "\n")
                found += [(title + x, name) for x in (form, bare) for title in ("", name.replace("-", " ") + " License\n\n")]
    return found


# Spellings that mean the same: British and American forms, and forms of the copyright holder.
SPELLINGS = {"licence": "license", "sublicence": "sublicense", "organisation": "organization", "judgement": "judgment",
             "merchantibility": "merchantability", "copyright owner": "copyright holder", "non infringement": "noninfringement",
             "per cent": "percent", "whilst": "while", "wilful": "willful"}


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, in one spelling, words joined by one space."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\S\n]*(?:copyright\b|\(c\)|©)[^\n]*$|all rights reserved\.?", " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(other), F.lit(usual))
    return text


def known_licenses(spark: SparkSession) -> DataFrame:
    """Digests of known licence texts and notices: digest, license."""
    rows = full_texts() + [(text, name) for name, texts in HEADERS.items() for text in texts]
    for name, calls in NAMES.items():
        rows += [(f"SPDX-License-Identifier: {name}", name), (f"License: {name}", name)]
        rows += [(f"{s}{v}{j}{call}", name) for call in calls for s in SUBJECTS for v in VERBS for j in JOINTS]
    frame = spark.createDataFrame(rows, "text string, license string")
    return frame.select(F.md5(canonical(F.col("text"))).alias("digest"), "license").distinct()


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence: id, license, whole_text (the document is nothing else) and notices (lines and sentences that name it).

    ``known`` (digest, license) may be any size; Spark decides how to join it. Null texts
    have no licence. Rows that share an id are one document; rows with a null id are one too.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    whole = texts.select("id", F.lit(True).alias("whole"), F.col("text").alias("part"))
    parts = texts.select("id", F.lit(False).alias("whole"), F.explode(F.split("text", r"(?<=[.!?])\s+|\n")).alias("part"))
    sentences = texts.select("id", F.lit(False).alias("whole"), F.explode(F.split("text", r"(?<=[.!?])\s+|\n\s*\n")).alias("part"))
    wrapped = sentences.where(F.col("part").rlike(r"\A[^\p{L}\p{N}]*+[\p{L}\p{N}][^\n]*+\n"))  # the others are lines already
    digests = whole.unionAll(parts).unionAll(wrapped).withColumn("part", canonical(F.col("part"))).where("part != ''")
    return (digests.select("id", "whole", F.md5("part").alias("digest")).join(known, "digest").groupBy("id", "license")
            .agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("notices")))
