"""Licence notices in documents, by the digest of their normalised wording.

Whole texts, paragraphs and lines are brought to a canonical form - one case, no
punctuation, no copyright lines, one spelling of equivalent words - and their
digests are joined with those of known licences.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Equivalent spellings and the one that stands for them, as (pattern, replacement) over normalised text.
SPELLINGS = (
    (r"\blicence(s|d)?\b", "license$1"),
    (r"\bversion (\d+) 0\b", "version $1"),
    (r"\bv ?(\d+)( 0)?\b", "version $1"),
    (r"\bhttps?( www)?\b", "http"),
    (r"\bgnu gpl\b", "gnu general public license"),
    (r"\bcreative commons attribution noncommercial\b", "cc by nc"),
    (r"\b(this (work|software|project|file|code) is |(released|distributed|available|licensed) under (the terms of )?(the )?)", "under "),
    (r"\b(under )+", "under "),
    (r"\b(merchantibility)\b", "merchantability"),
    (r"\bnon infringement\b", "noninfringement"),
    (r"\bmodify and or distribute\b", "modify and distribute"),
    (r"^.{1,60}? is free software you can redistribute it\b", "this program is free software you can redistribute it"),
    (r"\b(copyright owner|copyright holder)s?( or contributors| and contributors)?\b", "copyright holder"),
    # BSD licences name their authors inside the text and number their conditions or not.
    (r"\b\d (redistributions (of|in)|neither the name)\b", "$1"),
    (r"\bneither the names? of .{1,120}? nor the names of (its|their|the|any) contributors\b", "neither the name of the copyright holder nor the names of its contributors"),
    (r"\bprovided by .{1,120}? as is and any express\b", "provided by the copyright holder as is and any express"),
    (r"\bin no event shall .{1,120}? be liable\b", "in no event shall the copyright holder be liable"),
    (r"\bthe authors? disclaims? all\b", "the author disclaims all"),
)
# Every known wording has one of these; text without any is left alone.
CUE = r"(?i)licen[cs]e|permission|creative commons|\bcc[ 0-]|redistribution|public domain"
# A copyright line names a year, a (c) sign or an owner; prose that is wrapped before the word "copyright" does not.
_YEAR = r"[<\[{(]?(?:years?\b|yyyy|(?:19|20)\d\d)"
_PROSE = r"(?:holders?|owners?|ownership|notices?|licen[cs]es?|laws?|statements?|and|or|in|on|is|to|interests?|permission|disclaimer)\b"
_COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\n©]*(?:"
    rf"copyright\b[^\p{{L}}\p{{N}}\n(©<\[{{]*(?:(?:by|the)\s+)*(?:\(c\)|©|{_YEAR}|(?!{_PROSE})(?-i:\p{{Lu}}))[^\n]*"
    r"|©[^\n]*|\(c\)[ \t]*copyright\b[^\n]*|\(c\)[^\n]*\b(?:19|20)\d\d\b[^\n]*"
    r"|\(c\)(?:[ \t]+(?-i:\p{Lu})[\p{L}.,'&-]*){2,6}[ \t]*"
    r"|all rights reserved[^\p{L}\n]*)$")
# Lines without letters or digits part paragraphs, as in comment blocks.
_GAP = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
_GAP_IN_LIST = r"(?i)" + _GAP + r"(?=[^\p{L}\n]*(?:redistributions? (?:of|in)|neither the names?)\s)"

_TERMS_END = "END OF TERMS AND CONDITIONS"
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
_MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.")
_MIT_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_MIT_TEXT = "\n\n".join((_MIT_GRANT, _MIT_NOTICE, _MIT_WARRANTY))
_APACHE_GRANT = (
    "under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
    "the License. You may obtain a copy of the License at")
_APACHE_URL = "http://www.apache.org/licenses/LICENSE-2.0"
_APACHE_WARRANTY = (
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
    "specific language governing permissions and limitations under the License.")
_ASF_GRANT = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file "
    "distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to you "
    + _APACHE_GRANT)
_MPL_NOTICE = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")
_AGPL_NETWORK_USE = (
    "Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently "
    "offer all users interacting with it remotely through a computer network (if your version supports such interaction) an "
    "opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a "
    "network server at no charge, through some standard or customary means of facilitating copying of software.")


def _full_texts(name: str) -> tuple[str, ...]:
    """A licence as it is laid out in its own file, with and without the advice that follows its terms."""
    text = resources.files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8")
    terms, end, _ = text.partition(_TERMS_END)
    return (text, terms + end, terms) if end else (text,)


def _titled(texts: tuple[str, ...], *titles: str) -> tuple[str, ...]:
    """The texts alone and under each title, and the titles alone."""
    return (*texts, *(f"{title}\n\n{text}" for title in titles for text in texts), *titles)


def _conditions(name: str) -> str:
    """A BSD licence without its disclaimer."""
    text = _full_texts(name)[0]
    return text[text.index("Redistribution and use"): text.index("THIS SOFTWARE IS PROVIDED")]


def _gnu_notices(license: str, version: str, later: bool) -> tuple[str, ...]:
    """The usual file headers of a GNU licence."""
    option = f"either version {version} of the License, or (at your option) any later version." if later else f"version {version} of the License."
    return tuple(
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {license} "
        f"as published by the Free Software Foundation; {option}" for work in ("program", "library"))


def _creative_commons(code: str, name: str) -> tuple[str, ...]:
    notice = f"This work is licensed under a Creative Commons {name} 4.0 International License."
    visit = f"To view a copy of this license, visit http://creativecommons.org/licenses/{code.lower()}/4.0/"
    return (
        f"Licensed under CC {code} 4.0.", f"Creative Commons {name} 4.0", f"Creative Commons {name} 4.0 International",
        f"Creative Commons {name} 4.0 International License", f"Creative Commons {name} 4.0 International Public License",
        notice, f"This work is licensed under the Creative Commons {name} 4.0 International License.", f"{notice} {visit}",
        f"{notice} {visit} or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.")


# Known wordings by SPDX identifier: whole licences, their telling paragraphs, file headers and common one-line notices.
KNOWN_TEXTS = {
    "MIT": (*_titled((_MIT_TEXT,), "MIT License", "The MIT License", "The MIT License (MIT)"), _MIT_GRANT, "Released under the MIT License."),
    "ISC": (*_titled(_full_texts("ISC"), "ISC License", "The ISC License", "ISC License (ISC)"), (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."), "Released under the ISC License."),
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",),
    "BSD-2-Clause": (*_titled(_full_texts("BSD-2-Clause"), "BSD 2-Clause License", "The BSD 2-Clause License"), _conditions("BSD-2-Clause"),
                     "Released under the BSD 2-Clause License."),
    "BSD-3-Clause": (*_titled(_full_texts("BSD-3-Clause"), "BSD 3-Clause License", "The BSD 3-Clause License"), _conditions("BSD-3-Clause"),
                     "Released under the BSD 3-Clause License."),
    "Zlib": (*_titled(_full_texts("Zlib"), "zlib License", "The zlib License"), (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:")),
    "BSL-1.0": (*_full_texts("BSL-1.0"), "Boost Software License - Version 1.0 - August 17th, 2003",
                "Distributed under the Boost Software License, Version 1.0."),
    "Unlicense": (*_full_texts("Unlicense"), "This is free and unencumbered software released into the public domain."),
    "Apache-2.0": (
        *_full_texts("Apache-2.0"), f"Apache License Version 2.0, January 2004 {_APACHE_URL[:31]}", "Apache License Version 2.0, January 2004",
        *(text for grant in (f"Licensed {_APACHE_GRANT}", _ASF_GRANT)
          for text in (grant, f"{grant} {_APACHE_URL}", f"{grant} {_APACHE_URL} {_APACHE_WARRANTY}")),
        "Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0"),
    "MPL-1.1": (*_full_texts("MPL-1.1"), "Mozilla Public License Version 1.1"),
    "MPL-2.0": (*_full_texts("MPL-2.0"), _MPL_NOTICE, "Mozilla Public License Version 2.0", "Licensed under the Mozilla Public License, version 2.0."),
    "GPL-2.0-only": (*_full_texts("GPL-2.0-only"), "GNU General Public License Version 2, June 1991", *_gnu_notices("General Public License", "2", False),
                     "This work is licensed under the GNU General Public License, version 2.", "GNU General Public License version 2"),
    "GPL-2.0-or-later": _gnu_notices("General Public License", "2", True),
    "GPL-3.0-only": (*_full_texts("GPL-3.0-only"), "GNU General Public License Version 3, 29 June 2007", *_gnu_notices("General Public License", "3", False),
                     "This work is licensed under the GNU General Public License, version 3.", "GNU General Public License version 3"),
    "GPL-3.0-or-later": _gnu_notices("General Public License", "3", True),
    "LGPL-2.1-only": (*_full_texts("LGPL-2.1-only"), "GNU Lesser General Public License Version 2.1, February 1999",
                      *_gnu_notices("Lesser General Public License", "2.1", False), "GNU Lesser General Public License version 2.1"),
    "LGPL-2.1-or-later": _gnu_notices("Lesser General Public License", "2.1", True),
    "LGPL-3.0-only": (*_full_texts("LGPL-3.0-only"), "GNU Lesser General Public License Version 3, 29 June 2007",
                      *_gnu_notices("Lesser General Public License", "3", False), "GNU Lesser General Public License version 3"),
    "LGPL-3.0-or-later": _gnu_notices("Lesser General Public License", "3", True),
    "AGPL-3.0-only": ("GNU Affero General Public License Version 3, 19 November 2007", _AGPL_NETWORK_USE,
                      *_gnu_notices("Affero General Public License", "3", False), "GNU Affero General Public License version 3"),
    "AGPL-3.0-or-later": _gnu_notices("Affero General Public License", "3", True),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC0-1.0": (*_full_texts("CC0-1.0"), "Released under CC0 1.0.", "CC0 1.0 Universal"),
}
KNOWN_TEXTS = {name: (*texts, f"SPDX-License-Identifier: {name}") for name, texts in KNOWN_TEXTS.items()}


def normalized(text: str | Column) -> Column:
    """The canonical form of a licence text."""
    column = F.col(text) if isinstance(text, str) else text
    column = F.lower(F.regexp_replace(column, _COPYRIGHT_LINE, " "))
    column = F.trim(F.regexp_replace(column, r"[^\p{L}\p{N}]+", " "))
    for pattern, replacement in SPELLINGS:
        column = F.regexp_replace(column, pattern, replacement)
    return F.trim(column)


def known_digests(spark: SparkSession, texts: dict[str, tuple[str, ...]] = KNOWN_TEXTS) -> DataFrame:
    """``digest, license, longest``: one row per known wording."""
    rows = [(name, text) for name, wordings in texts.items() for text in wordings]
    known = spark.createDataFrame(rows, "license string, text string")
    return known.select(F.sha2(normalized("text"), 256).alias("digest"), "license").dropDuplicates(["digest"])


def find_licenses(documents: DataFrame, known: DataFrame | None = None, cue: str = CUE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, license, scope`` of every known licence wording in the documents.

    ``scope`` tells whether the wording is the ``text`` itself, a ``paragraph`` or a
    ``line`` of it.  The parts of a text that is a known wording as a whole are not
    looked at: a licence may quote notices for its users to copy.  Units without any letter or digit, null and empty texts match
    nothing; a repeated notice counts once per document row's id.  ``known`` holds
    the columns ``digest`` and ``license``, by default those of ``KNOWN_TEXTS``; all of
    its wordings must match the regular expression ``cue``.
    """
    if known is None:
        known = known_digests(documents.sparkSession)
    text = F.col("text")
    part_of = lambda scope, parts: F.transform(parts, lambda part: F.struct(F.lit(scope).alias("scope"), part.alias("unit")))
    whole = F.array(F.struct(F.lit("text").alias("scope"), text.alias("unit")))
    # A paragraph also counts together with the conditions it introduces.
    paragraphs = F.array_union(F.split(text, _GAP), F.split(F.regexp_replace(text, _GAP_IN_LIST, "\n"), _GAP))
    units = F.when(F.col("whole").isNotNull(), whole).otherwise(
        F.concat(part_of("paragraph", paragraphs), part_of("line", F.split(text, r"\n"))))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.col("text").rlike(cue))
    whole_texts = F.broadcast(known.select(F.col("digest").alias("whole")).distinct())
    parts = texts.join(whole_texts, F.sha2(normalized("text"), 256) == F.col("whole"), "left").select("id", F.explode(units).alias("part"))
    digests = parts.where(F.col("part.unit").rlike(cue)).select("id", "part.scope", normalized("part.unit").alias("form")).where("form <> ''").select(
        "id", "scope", F.sha2("form", 256).alias("digest"))
    order = F.when(F.col("scope") == "text", 0).when(F.col("scope") == "paragraph", 1).otherwise(2)
    return digests.join(F.broadcast(known), "digest").groupBy("id", "license").agg(F.min_by("scope", order).alias("scope"))


def license_report(documents: DataFrame) -> DataFrame:
    """``doc_id, licenses, scopes`` for every document; both lists are empty where no notice is known."""
    found = find_licenses(documents).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("license", "scope"))).alias("found"))
    ids = documents.select("doc_id")
    return ids.join(found, ids["doc_id"].eqNullSafe(found["id"]), "left").select(
        "doc_id", F.coalesce("found.license", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("found.scope", F.array().cast("array<string>")).alias("scopes"))
