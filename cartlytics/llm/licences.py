"""Licence texts and notices found by digests of their canonical form.

Two texts are the same licence when they agree after lower-casing, removing
copyright notices, replacing equivalent spellings, and reducing everything but
letters and digits to single spaces. Whole documents, and each line of a
document as a notice, are joined by hash to the digests of known licences.

A copyright notice may share its paragraph with the licence, or be wrapped over
several lines. So a text has two digests, one without the lines that begin a
notice and one without the paragraphs that do, and either may match. The second
does not depend on where lines are wrapped.

Null and empty texts match nothing. Repeated rows with one id are reported
once each with the notices of all of them. Other columns are ignored.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Spellings that count as the same word.
SPELLINGS = (("licence", "license"), ("favour", "favor"), ("organisation", "organization"), ("https", "http"))
#: The same for several words, between which a line may end.
PHRASES = (("sub license", "sublicense"), ("non commercial", "noncommercial"), ("copyright owner", "copyright holder"),
           ("per cent", "percent"))

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: Lines that may stand above the texts in the folder licence_texts, whose files are named by identifier.
TITLES = {"BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
          "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
          "MPL-2.0": ("Mozilla Public License, version 2.0",), "Unlicense": ("The Unlicense",)}
_LAST_TERM = "END OF TERMS AND CONDITIONS"

#: Identifier and text: short licences, and notices of one line.
KNOWN_LICENCES = (
    ("MIT", _MIT), ("MIT", "The MIT License (MIT)\n" + _MIT), ("MIT", "MIT License\n" + _MIT),
    ("ISC", _ISC), ("ISC", "ISC License\n" + _ISC),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)
#: How a notice begins in canonical words: with a sign, a year or a name, not as "copyright holders" does in a sentence.
_NOTICE = (r" ?(?:copyright (?!(?:notices?|holders?|owners?|laws?|licen[sc]es?|permission|statements?|disclaimer|interests?"
           r"|patent|trademark|treaty|and|or|on|in|is|to|for|as|by|of|that|this|which|the software|the library)\b)"
           r"|c (?:copyright|\d{4})|(?<=\A ?|\A ?[^\n]{1,60}\n ?\n? ?)c \p{L}|all rights reserved)")
_NOTICE_LINES = rf"(?m)^{_NOTICE}[^\n]*+"
#: From a notice at the start of a paragraph, or below a title, to the paragraph's end.
_NOTICE_PARAGRAPHS = rf"(?m)^(?={_NOTICE})(?<=\A|\n ?\n|\A ?[^\n]{{1,60}}\n)(?:[^\n]*[^\n ][^\n]*+\n?)++"


def canonical(text: str | Column) -> Column:
    """The canonical form, line breaks kept: one line of the text, one line here."""
    text = F.replace(F.lower(text), F.lit("©"), F.lit(" copyright "))
    for spelling, usual in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _digest(words: Column) -> Column:
    """Digest of canonical words, spaces and line breaks reduced; null without words."""
    words = F.trim(F.regexp_replace(words, r"\s+", " "))
    for phrase, usual in PHRASES:
        words = F.replace(words, F.lit(phrase), F.lit(usual))
    return F.when(words != "", F.sha2(words, 256))


def _text_digests(words: Column) -> list[Column]:
    """Digests of canonical words without the lines, and without the paragraphs, of copyright notices."""
    return [_digest(F.regexp_replace(words, notices, "")) for notices in (_NOTICE_LINES, _NOTICE_PARAGRAPHS)]


def licence_digests(licences: DataFrame) -> DataFrame:
    """Columns digest, licence from columns licence, text."""
    return (licences.select(F.explode(F.array(*_text_digests(canonical("text")))).alias("digest"), "licence")
            .where("digest is not null")
            .groupBy("digest").agg(F.min("licence").alias("licence")))


def full_texts() -> list[tuple[str, str]]:
    """Identifier and text of the licences in the folder licence_texts, in their usual forms.

    These are with and without a title, the advice after the last term, and
    the numbers of listed conditions.
    """
    found = []
    for file in sorted(resources.files("cartlytics.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        forms = [text]
        if _LAST_TERM in text:
            terms = text[:text.index(_LAST_TERM)]
            forms += [terms, terms + _LAST_TERM]
        if name.startswith("BSD"):
            forms.append(re.sub(r"(?m)^\d\. ", "* ", text))
        found += [(name, f"{title}\n\n{form}") for form in forms for title in ("", *TITLES.get(name, ()))]
    return found


def known_licences(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([*KNOWN_LICENCES, *full_texts()], "licence string, text string")


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Columns doc_id, text_digest, licence, notices, one row per document.

    ``licence`` names the licence that the whole text is, ``notices`` lists, in
    order, those whose notice stands on a line of its own.
    """
    known = licence_digests(licences)
    plain = docs.select("doc_id", canonical(F.col("text").cast("string")).alias("words"))
    by_lines, by_paragraphs = _text_digests(F.col("words"))
    whole = (plain.select("doc_id", by_lines.alias("text_digest"), by_paragraphs.alias("other_digest"))
             .join(known.toDF("text_digest", "licence"), "text_digest", "left")
             .join(known.toDF("other_digest", "other_licence"), "other_digest", "left")
             .withColumn("licence", F.coalesce("licence", "other_licence")))
    notices = (plain.select("doc_id", F.explode(F.split("words", "\n")).alias("line"))
               .select("doc_id", _digest(F.col("line")).alias("digest")).join(known, "digest")
               .groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_set("licence")).alias("notices")))
    return (whole.join(notices, F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "text_digest", "licence",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
