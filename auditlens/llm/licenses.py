"""Licence texts and notices in documents, found by the digest of their canonical form.

A text's canonical form has no case, punctuation, copyright lines or line breaks, and one spelling for words that
are written in several ways. Two copies of a licence then have one digest, whoever owns the work, and the scan is a
hash join of digests. Whole documents are looked up, and so is every line and every paragraph, as notices and the headers
of source files stand apart from the rest.
"""

from __future__ import annotations

import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.words import NOT_WORD, bind

# Spellings that mean the same in a licence, and the one kept.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "non commercial": "noncommercial",
             "gpl": "gnu general public license", "lgpl": "gnu lesser general public license", "cc": "creative commons",
             "copyright owner": "copyright holder", "v": "version", "http": "https"}

# Names of licences as notices give them.
NAMES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "MIT": "MIT License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "GPL-2.0-only": "GNU General Public License, version 2",
    "GPL-3.0-only": "GNU General Public License, version 3",
    "LGPL-3.0-only": "GNU Lesser General Public License, version 3",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "CC0-1.0": "CC0 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
}

# What notices say around the name.
NOTICES = ("{}", "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}", "Distributed under the {}",
           "Available under the {}", "This work is licensed under {}", "This work is licensed under the {}",
           "This software is licensed under the {}", "This file is licensed under the {}", "This project is licensed under the {}")

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in all copies"""
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Texts of licences short enough to be pasted whole.
TEXTS = {"MIT": [_MIT, "MIT License\n" + _MIT, "The MIT License\n" + _MIT, "The MIT License (MIT)\n" + _MIT],
         "ISC": [_ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER, "ISC License\n" + _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER],
         "0BSD": [_ISC_GRANT + _ISC_DISCLAIMER, "BSD Zero Clause License\n" + _ISC_GRANT + _ISC_DISCLAIMER]}

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{0}Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
{1}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_3 = _BSD_2 + """
{2}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT {3} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
for _id, _title, _text in (("BSD-2-Clause", "BSD 2-Clause License\n", _BSD_2), ("BSD-3-Clause", "BSD 3-Clause License\n", _BSD_3)):
    TEXTS[_id] = [title + (_text + _BSD_DISCLAIMER).format(*marks, holder) for title in ("", _title)
                  for marks in (("1. ", "2. ", "3. "), ("* ", "* ", "* ")) for holder in ("HOLDER", "HOLDERS", "OWNER")]

# Longer texts lie beside this module, one file a licence.
_FOLDER = Path(__file__).parent / "license_texts"

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at"""
_APACHE_REST = """ http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_GNU_HEADER = """{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."""

# The paragraphs by which files of source code name their licence.
HEADERS = {
    "Apache-2.0": [_APACHE_HEADER, _APACHE_HEADER + _APACHE_REST],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    **{license_id: [_GNU_HEADER.format(name, ":", lesser, ",", version) for name in ("This program", "This file", "This library", "This software")]
       for license_id, lesser, version in (("GPL-2.0-or-later", "", 2), ("GPL-3.0-or-later", "", 3), ("LGPL-3.0-or-later", "Lesser ", 3))},
}

# A canonical line that only names who holds the copyright. Licence texts may wrap a line before "copyright holders".
_COPYRIGHT_LINE = r"^(copyright (?!(holder|owner|notice|law|and|or|in)s?\b)|(c|©) ?[0-9]|all rights reserved$)"

# Typographic marks that separate words, as ASCII punctuation does.
_MARKS = "“”‘’«»–—…•"


def _plain_lines(text: Column) -> Column:
    """The lines of a text without case and punctuation; those that name a copyright holder are empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + _MARKS, string.ascii_lowercase + " " * len(_MARKS))
    lines = F.transform(F.split(lowered, "\n", -1), lambda line: F.btrim(F.array_join(F.split(line, NOT_WORD), " ")))
    return F.transform(lines, lambda line: F.when(line.rlike(_COPYRIGHT_LINE), "").otherwise(line))


def _whole(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def _digest(plain: Column) -> Column:
    """SHA-256 of a plain line or text in its agreed spelling."""
    plain = F.concat(F.lit(" "), plain, F.lit(" "))
    for spelling, kept in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {kept} "))
    # never null, so a join on it needs no second look at the text
    return F.coalesce(F.sha2(plain, 256), F.lit(""))


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the canonical form of a whole text."""
    return _digest(_whole(_plain_lines(text)))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``text`` of the licences and notices known to this module."""
    rows = [(license_id, notice.format(name)) for license_id, name in NAMES.items() for notice in NOTICES]
    rows += [(license_id, text) for license_id, texts in TEXTS.items() for text in texts]
    rows += [(license_id, text) for license_id, texts in HEADERS.items() for text in texts]
    for file in sorted(_FOLDER.glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        # many copies stop where the advice on using the licence begins
        ends = [text.find(mark) for mark in ("END OF TERMS AND CONDITIONS", "APPENDIX: How to apply") if mark in text]
        rows += [(file.stem, part) for part in (text, *(text[:end] for end in ends), *(text[:end] + "END OF TERMS AND CONDITIONS" for end in ends[:1]))]
    return spark.createDataFrame(rows, "license_id string, text string")


def license_matches(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row a match: ``doc_id``, ``license_id``, ``line`` and ``digest``.

    ``line`` is the number (from 0) of the line that is a licence or notice, or opens a paragraph that is one, or null where the whole document is
    one. Lines and texts with nothing left in canonical form match nothing, so null and empty texts have no row.
    ``known`` (``license_id, text``) replaces the built-in licences; texts that several of them share match each.
    """
    # the built-in table has a few hundred rows; one that the caller brings is broadcast only if Spark finds it small
    built_in = known is None
    known = known_licenses(documents.sparkSession) if built_in else known
    digests = known.select("license_id", canonical_digest(F.col("text")).alias("digest")).distinct()

    def units(lines: Column) -> Column:
        """The numbered lines, then paragraphs of several lines and the whole text where it has more than one line."""
        unit = lambda plain, line: F.struct(line.alias("line"), plain.alias("plain"))
        numbered = F.transform(lines, unit)
        filled = lambda i: F.get(lines, i) != ""
        opening = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: filled(i) & ((i == 0) | ~F.coalesce(filled(i - 1), F.lit(False))))
        paragraphs = F.split(F.btrim(F.array_join(lines, "\n"), F.lit("\n")), "\n\n+")
        several = F.filter(F.zip_with(paragraphs, opening, unit), lambda u: F.contains(u["plain"], F.lit("\n")))
        joined = F.transform(several, lambda u: unit(F.replace(u["plain"], F.lit("\n"), F.lit(" ")), u["line"]))
        return F.when(F.size(lines) > 1, F.concat(numbered, joined, F.array(unit(_whole(lines), F.lit(None).cast("int"))))).otherwise(numbered)

    return (documents.select("doc_id", F.explode(bind(_plain_lines(F.col("text")), units)).alias("unit")).where("unit.plain <> ''")
            .select("doc_id", "unit.line", _digest(F.col("unit.plain")).alias("digest"))
            .join(F.broadcast(digests) if built_in else digests, "digest").select("doc_id", "license_id", "line", "digest"))
