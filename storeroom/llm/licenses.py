"""Licence recognition by sentence rules.

A text is cut into pieces at line breaks and end punctuation, and each piece is normalised. A known
licence sentence is recognised wherever it equals one piece or several in a row, so it may be wrapped
over lines, stand in a comment or hold punctuation itself. An equi-join on the first two words finds
the candidates. Runs of neighbouring identifiers are then matched against ordered licence rules. Only
column expressions, windows within a document and joins are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Licences that an SPDX line may name, with the name that the rules give them.
SPDX = {
    "Apache-2.0": "Apache-2.0", "MIT": "MIT", "ISC": "ISC", "Zlib": "Zlib", "BSL-1.0": "BSL-1.0",
    "0BSD": "0BSD", "BSD-2-Clause": "BSD", "BSD-3-Clause": "BSD", "Unlicense": "Unlicense",
    "MPL-2.0": "MPL-2.0", "EPL-2.0": "EPL-2.0", "CC0-1.0": "CC0-1.0", "CC-BY-4.0": "CC-BY-4.0",
    "CC-BY-SA-4.0": "CC-BY-SA-4.0", "CC-BY-NC-4.0": "CC-BY-NC-4.0",
    **{f"{name}{end}": name for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
       for end in ("", "+", "-only", "-or-later")},
}

#: GNU licences by name and version: the licence's name in full, its version and its date.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}


def _gnu_sentences() -> list[tuple[str, str]]:
    """Titles and file headers. Headers begin after "This program is free software:"."""
    out = []
    for name, (licence, version, date) in GNU.items():
        terms = f"you can redistribute it and/or modify it under the terms of the {licence}"
        out += [(f"{name}-title", f"{licence} Version {version}, {date}"),
                (f"{name}-terms", f"{terms} version {version} as published by the Free Software"
                                  " Foundation.")]
        out += [(f"{name}-terms", f"{terms} as published by the Free Software Foundation, {which}")
                for which in (f"either version {version} of the License, or (at your option) any"
                              " later version.", f"version {version} of the License.",
                              f"version {version}.")]
    return out


#: Known sentences of public licences: identifier and wording. An identifier may have several.
SENTENCES = [
    ("apache2-under", "Licensed under the Apache License, Version 2.0."),
    ("apache2-under-the", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("apache2-compliance",
     "you may not use this file except in compliance with the License."),
    ("apache2-copy", "You may obtain a copy of the License at"),
    ("apache2-url", "http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache2-url", "https://www.apache.org/licenses/LICENSE-2.0"),
    ("apache2-under-the", "The ASF licenses this file to You under the Apache License, Version 2.0"
                          " (the \"License\");"),
    ("apache2-warranty", "Unless required by applicable law or agreed to in writing, software"
                         " distributed under the License is distributed on an \"AS IS\" BASIS,"
                         " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("apache2-see", "See the License for the specific language governing permissions and"
                    " limitations under the License."),
    ("apache2-title", "Apache License Version 2.0, January 2004"),
    ("mit-released", "Released under the MIT License."),
    ("mit-under", "Licensed under the MIT License."),
    ("mit-title", "The MIT License (MIT)"),
    ("mit-title", "The MIT License"),
    ("mit-title", "MIT License"),
    ("mit-permission", "Permission is hereby granted, free of charge, to any person obtaining a copy"
                       " of this software and associated documentation files (the \"Software\"), to"
                       " deal in the Software without restriction, including without limitation the"
                       " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or"
                       " sell copies of the Software, and to permit persons to whom the Software is"
                       " furnished to do so, subject to the following conditions:"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all"
                   " copies or substantial portions of the Software."),
    ("as-is", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR"
              " IMPLIED."),
    ("as-is", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,"
              " INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A"
              " PARTICULAR PURPOSE AND NONINFRINGEMENT."),
    ("no-liability", "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,"
                     " DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR"
                     " OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE"
                     " OR OTHER DEALINGS IN THE SOFTWARE."),
    ("gpl3-work", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl2-work", "This work is licensed under the GNU General Public License, version 2."),
    ("gpl-redistribute", "This program is free software: you can redistribute it and/or modify it"
                         " under the terms of the GNU General Public License."),
    ("gpl-hope", "This program is distributed in the hope that it will be useful, but WITHOUT ANY"
                 " WARRANTY."),
    *[("gpl-hope", f"This {what} is distributed in the hope that it will be useful, but WITHOUT ANY"
                   " WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A"
                   " PARTICULAR PURPOSE.") for what in ("program", "library", "software", "file")],
    *_gnu_sentences(),
    ("cc-by-nc4", "Licensed under CC BY-NC 4.0."),
    ("cc-by4", "Licensed under CC BY 4.0."),
    ("cc-by-sa4", "Licensed under CC BY-SA 4.0."),
    ("cc0", "Released under CC0 1.0."),
    ("bsd-redistribute", "Redistribution and use in source and binary forms, with or without"
                         " modification, are permitted provided that the following conditions are"
                         " met:"),
    *[("bsd-source", f"{mark}Redistributions of source code must retain the above copyright notice,"
                     " this list of conditions and the following disclaimer.")
      for mark in ("", "1. ")],
    *[("bsd-binary", f"{mark}Redistributions in binary form must reproduce the above copyright notice,"
                     " this list of conditions and the following disclaimer in the documentation"
                     " and/or other materials provided with the distribution.")
      for mark in ("", "2. ")],
    *[("bsd-names", f"{mark}Neither the name of the {holder} nor the names of its contributors may be"
                    " used to endorse or promote products derived from this software without specific"
                    " prior written permission.")
      for mark in ("", "3. ") for holder in ("copyright holder", "University")],
    *[("isc-permission", f"Permission to use, copy, modify, {link} distribute this software for any"
                         " purpose with or without fee is hereby granted, provided that the above"
                         " copyright notice and this permission notice appear in all copies.")
      for link in ("and", "and/or")],
    ("0bsd-permission", "Permission to use, copy, modify, and/or distribute this software for any"
                        " purpose with or without fee is hereby granted."),
    ("zlib-permission", "Permission is granted to anyone to use this software for any purpose,"
                        " including commercial applications, and to alter it and redistribute it"
                        " freely, subject to the following restrictions:"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    ("boost", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("epl2", "This program and the accompanying materials are made available under the terms of the"
             " Eclipse Public License 2.0 which is available at"),
    ("epl2", "This program and the accompanying materials are made available under the terms of the"
             " Eclipse Public License v2.0 which accompanies this distribution"),
    ("mpl2-form", "This Source Code Form is subject to the terms of the Mozilla Public License,"
                  " v. 2.0."),
    ("mpl2-copy", "If a copy of the MPL was not distributed with this file, You can obtain one at"),
    *[("mpl2-copy", "If a copy of the MPL was not distributed with this file, You can obtain one at"
                    f" {scheme}://mozilla.org/MPL/2.0/.") for scheme in ("http", "https")],
    ("mpl2-title", "Mozilla Public License Version 2.0"),
    ("cc0", "CC0 1.0 Universal"),
    *[(name, f"This work is licensed under a Creative Commons {terms} 4.0 International License.")
      for name, terms in (("cc-by4", "Attribution"), ("cc-by-sa4", "Attribution-ShareAlike"),
                          ("cc-by-nc4", "Attribution-NonCommercial"))],
    *[(f"spdx-{name}", f"SPDX-License-Identifier: {name}") for name in SPDX],
    ("all-rights", "All rights reserved."),
]

#: Licence rules in the order in which they apply: name and sentence identifiers.
RULES = [
    *[(name, [f"spdx-{spdx}"]) for spdx, name in SPDX.items()],
    ("Apache-2.0", ["apache2-under-the", "apache2-compliance", "apache2-copy", "apache2-url",
                    "apache2-warranty", "apache2-see"]),
    ("Apache-2.0", ["apache2-under-the", "apache2-compliance", "apache2-copy", "apache2-url"]),
    ("Apache-2.0", ["apache2-under-the", "apache2-compliance"]),
    ("Apache-2.0", ["apache2-under"]),
    ("Apache-2.0", ["apache2-under-the"]),
    ("Apache-2.0", ["apache2-title"]),
    ("MIT", ["mit-title", "mit-permission", "mit-notice", "as-is", "no-liability"]),
    ("MIT", ["mit-permission", "mit-notice", "as-is", "no-liability"]),
    ("MIT", ["mit-permission", "mit-notice", "as-is"]),
    ("MIT", ["mit-permission"]),
    ("MIT", ["mit-title", "mit-notice", "as-is"]),
    ("MIT", ["mit-notice", "as-is"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-under"]),
    ("MIT", ["mit-title"]),
    ("GPL-3.0", ["gpl3-work"]),
    ("GPL-2.0", ["gpl2-work"]),
    *[(name, ids) for name in GNU
      for ids in ([f"{name}-terms", "gpl-hope"], [f"{name}-terms"], [f"{name}-title"])],
    ("GPL", ["gpl-redistribute", "gpl-hope"]),
    ("GPL", ["gpl-redistribute"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4"]),
    ("CC-BY-4.0", ["cc-by4"]),
    ("CC0-1.0", ["cc0"]),
    *[("BSD", [*first, "bsd-redistribute", *rest])
      for rest in (["bsd-source", "bsd-binary", "bsd-names"], ["bsd-source", "bsd-binary"], [])
      for first in (["all-rights"], [])],
    ("ISC", ["isc-permission"]),
    ("0BSD", ["0bsd-permission"]),
    ("Zlib", ["zlib-permission"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["boost"]),
    ("EPL-2.0", ["epl2"]),
    ("MPL-2.0", ["mpl2-form", "mpl2-copy"]),
    ("MPL-2.0", ["mpl2-form"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("Proprietary", ["all-rights"]),
]

#: Up to this many known sentences go to every executor; more are joined by a shuffle.
MOST_BROADCAST = 100_000

#: Pieces are looked at further if the code of their first words is that of a known sentence.
HEAD_CODES = 1 << 16

#: A piece ends at a line break, or after end punctuation that white space follows.
SENTENCE_END = r"\s*[\r\n]+\s*|(?<=[.!?;:])\s+"


def normalised(sentence: Column) -> Column:
    """Lower case; every run of characters but letters, digits, '+' and '-' becomes one space.

    Words of only '+' and '-' are comment marks, bullets or rules, and go.
    """
    words = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}+\-]+", " ")
    return F.trim(F.regexp_replace(words, r"(?<!\S)[+\-]+(?: |$)", ""))


def _head_code(head: Column) -> Column:
    return F.pmod(F.xxhash64(head), F.lit(HEAD_CODES)).cast("int")


def _candidates(docs: DataFrame, codes: list[int], longest: int) -> DataFrame:
    """Places where a known sentence may begin: doc_id, version, place, head, tail.

    ``tail`` holds the pieces from there on, one a line, as many as the longest sentence has words.
    """
    pieces = docs.select("doc_id", F.xxhash64("text").alias("version"), F.filter(
        F.transform(F.split("text", SENTENCE_END), normalised), lambda p: p != "").alias("pieces"))

    def begins(piece: Column, place: Column) -> Column:
        two = F.substring_index(F.concat_ws(" ", piece, F.get("pieces", place + 1)), " ", 2)
        known = _head_code(two).isin(codes) | _head_code(F.substring_index(two, " ", 1)).isin(codes)
        return F.when(known, F.struct(place.alias("place"), F.array_join(
            F.slice("pieces", place + 1, F.lit(longest)), "\n").alias("tail")))

    starts = F.filter(F.transform("pieces", begins), lambda s: s.isNotNull())
    tail = F.translate("tail", "\n", " ")
    return (pieces.select("doc_id", "version", F.explode_outer(starts).alias("start"))
            .select("doc_id", "version", "start.*")
            .select("*", F.explode(F.array_distinct(F.array(
                F.substring_index(tail, " ", 1), F.substring_index(tail, " ", 2)))).alias("head")))


def sentence_table(spark: SparkSession,
                   sentences: list[tuple[str, str]] | None = None) -> DataFrame:
    """The known sentences as a table: sentence_id, sentence."""
    return spark.createDataFrame(sentences or SENTENCES, "sentence_id string, sentence string")


def scan_licenses(docs: DataFrame, sentences: DataFrame,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Documents with licence sentences: doc_id, licenses, sentence_ids, unmatched.

    ``licenses`` names the rules that fit, in rule order, each once. A rule fits where its
    identifiers stand in neighbouring sentences; sentences that a rule has used are free for no
    later rule. ``sentence_ids`` lists what was recognised, in text order, and ``unmatched`` what
    no rule used. Documents without a known sentence, with NULL or with empty text have no row.
    Rows that repeat a document in full count once; rows that share an id but not the text are
    judged apart. Other columns of ``docs`` are not read.
    """
    known = (sentences.select("sentence_id", normalised(F.col("sentence")).alias("sentence"))
             .where("sentence <> ''").groupBy("sentence")
             .agg(F.min("sentence_id").alias("sentence_id"))
             .withColumn("head", F.substring_index("sentence", " ", 2)))
    number, longest, codes = known.agg(
        F.count("*"), F.max(F.size(F.split("sentence", " "))),
        F.collect_set(_head_code(F.col("head")))).first()
    if number <= MOST_BROADCAST:
        known = F.broadcast(known)
    size = F.length("sentence")
    found = (
        _candidates(docs, codes, longest or 1).join(known, "head")
        .where((F.translate(F.substring("tail", F.lit(1), size), "\n", " ") == F.col("sentence"))
               & F.substring("tail", size + 1, F.lit(1)).isin("", "\n"))
        .withColumn("last", F.col("place") - 1 + F.size(F.split(
            F.substring("tail", F.lit(1), size), "\n")))
        .groupBy("doc_id", "version", "place")
        .agg(F.max(F.struct("last", "sentence_id")).alias("hit"))
        .select("doc_id", "version", "place", "hit.*"))
    # A sentence inside a longer one is no hit of its own.
    before = (Window.partitionBy("doc_id", "version").orderBy("place")
              .rowsBetween(Window.unboundedPreceding, -1))
    runs = (found.withColumn("reach", F.max("last").over(before))
            .where("reach is null or last > reach").groupBy("doc_id", "version")
            .agg(F.array_sort(F.collect_list(F.struct(
                "place", "sentence_id", (F.col("place") > F.col("reach") + 1).alias("apart"))))
                .alias("hits")))
    # Identifiers as "<a><b>", with "|" where unknown text stands between two of them.
    sequence = F.array_join(F.transform("hits", lambda hit: F.concat(
        F.when(hit["apart"], "|").otherwise(""), F.lit("<"), hit["sentence_id"], F.lit(">"))), "")
    steps = F.array(*[F.struct(F.lit(name).alias("name"),
                               F.lit("".join(f"<{i}>" for i in ids)).alias("ids"))
                      for name, ids in (RULES if rules is None else rules)])
    start = F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("licenses"))
    matched = F.aggregate(steps, start, lambda done, rule: F.when(
        F.contains(done["rest"], rule["ids"]),
        F.struct(F.replace(done["rest"], rule["ids"], F.lit("|")).alias("rest"),
                 F.array_union(done["licenses"], F.array(rule["name"])).alias("licenses")),
    ).otherwise(done))
    return runs.withColumn("matched", matched).select(
        "doc_id", F.col("matched.licenses").alias("licenses"),
        F.col("hits.sentence_id").alias("sentence_ids"),
        F.regexp_extract_all("matched.rest", F.lit("<([^>]+)>"), 1).alias("unmatched"))
