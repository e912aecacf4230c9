"""License scan: exact set-similarity join of text blocks with license notices and texts.

Notices are short references to a license or the license's own text.  A block
is a stretch of a document's words, at least twice as long as the notice it is
compared with and overlapping the next by half, so a notice that stands in a
text lies whole in a block.  A block meets a notice if it contains at least a given share
of the notice's distinct words.  Words are ordered by the number of documents
that hold them, rarest first; such a pair must then share one of the first few
words of both (prefix filter), hold enough words (length filter), and have
enough words left behind the shared one (positional filter).

Most words of a short notice also stand in the notices of other licenses, so a
notice must then be found word for word.  Of license texts that overlap in a
document only the one that is contained best counts.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.tables import checkpointed
from rillflow.sources.tables import read_table

LEAST_CONTAINMENT = 0.8
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases whose every place is counted, with the label that they give.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# The wording of common notices, which must stand in a text word for word.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License, Version 2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "under the BSD License"],
    "cc-by": ["licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "gpl-3.0": ["licensed under the GNU General Public License, version 3"],
    "lgpl": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}
# The licenses' own texts, or the statement that they ask to put into files.
TEXTS = {
    "apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE "
        'COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
        "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
        "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
        "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
        "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND "
        "ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
        "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
        "DAMAGE."
    ),
    "bsl-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        'software and accompanying documentation covered by this license (the "Software") to use, reproduce, '
        "display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, "
        "and to permit third-parties to whom the Software is furnished to do so, all subject to the following: The "
        "copyright notices in the Software and this entire statement, including the above license grant, this "
        "restriction and the following disclaimer, must be included in all copies of the Software, in whole or in "
        "part, and all derivative works of the Software, unless such copies or derivative works are solely in the "
        "form of machine-executable object code generated by a source language processor. THE SOFTWARE IS PROVIDED "
        '"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE "
        "COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, "
        "WHETHER IN CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE "
        "USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version. This program is distributed in the hope that it will be useful, but "
        "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
        "PURPOSE. See the GNU General Public License for more details."
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE "
        "FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS "
        "OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING "
        "OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        'copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY '
        "KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
        "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
        "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "unlicense": (
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
        "source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
        "means. In jurisdictions that recognize copyright laws, the author or authors of this software dedicate "
        "any and all copyright interest in the software to the public domain. We make this dedication for the "
        "benefit of the public at large and to the detriment of our heirs and successors."
    ),
    "zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
        "be held liable for any damages arising from the use of this software. Permission is granted to anyone to "
        "use this software for any purpose, including commercial applications, and to alter it and redistribute it "
        "freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; "
        "you must not claim that you wrote the original software. If you use this software in a product, an "
        "acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source "
        "versions must be plainly marked as such, and must not be misrepresented as being the original software. "
        "3. This notice may not be removed or altered from any source distribution."
    ),
}
# (label, text, whether it must stand word for word).
TEMPLATES = [
    *((label, text, True) for label, texts in NOTICES.items() for text in texts),
    *((label, text, False) for label, text in TEXTS.items()),
]
# Blocks overlap by this many words at least.
LEAST_STEP = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def notice_words(text: str) -> list[str]:
    """Words of a notice, in the form that documents' words have."""
    folded = re.sub(SEPARATORS, " ", text.translate(str.maketrans(UPPER, LOWER)))
    return [w for w in folded.split(" ") if w]


def block_step(n_words: int) -> int:
    """Words from one block to the next for a notice of so many words: the next power of two."""
    return max(LEAST_STEP, 1 << (n_words - 1).bit_length())


def words(text: Column) -> Column:
    """Words of a text: runs of letters, digits and non-ASCII characters, A to Z as lower case."""
    lowered = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS, " ")
    return F.filter(F.split(lowered, " "), lambda w: w != "")


def phrase_places(of: Column, phrase: str) -> Column:
    """Numbers, from 0, of the words at which the phrase begins."""
    parts = phrase.split(" ")
    begins = F.transform(of, lambda w, i: F.when((w == parts[0]) & (F.slice(of, i + 1, len(parts)) == F.array(*map(F.lit, parts))), i))
    return F.when(F.array_contains(of, parts[0]), F.filter(begins, lambda i: i.isNotNull())).otherwise(F.array().cast("array<int>"))


def scan(docs: DataFrame, notices: list[tuple[str, str, bool]] = TEMPLATES, least: float = LEAST_CONTAINMENT) -> DataFrame:
    """``(doc_id, n_words, places, notices)`` for every row of ``docs`` (doc_id, text).

    ``places`` lists (start, label) of each phrase; ``notices`` lists (start,
    label, containment) of each block that meets a notice.  A null text has no
    words.  Rows that share a ``doc_id``, or have none, are told apart only by the
    notices that must stand word for word.
    """
    # By label, exact wording, distinct words and step: how many of the words a block must hold.
    wanted_of = {}
    for label, text, exact in notices:
        if all_words := notice_words(text):
            found = tuple(dict.fromkeys(all_words))
            wording = f" {' '.join(all_words)} " if exact else None
            wanted_of[label, wording, found, block_step(len(all_words))] = len(found) if exact else math.ceil(least * len(found) - 1e-9)
    vocabulary = sorted({w for _, _, found, _ in wanted_of for w in found})

    def literal(of: list[str]) -> Column:
        return F.array(*map(F.lit, of)).cast("array<string>")

    places = F.concat(
        *(F.transform(phrase_places(F.col("words"), phrase), _labelled(label)) for phrase, label in PHRASES.items())
    )
    shared = F.array_intersect(literal(vocabulary), "words")
    # Only documents that hold enough of a notice's words anywhere can have such a block.
    steps = F.array_distinct(F.array_compact(F.array(*(
        F.when(F.size(F.array_intersect(F.col("shared"), literal(found))) >= wanted, F.lit(step))
        for (_, _, found, step), wanted in wanted_of.items()
    )).cast("array<int>")))
    scanned = checkpointed(
        docs.select(F.col("doc_id").cast("long"), words(F.col("text").cast("string")).alias("words"))
        .select("doc_id", "words", shared.alias("shared"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), places.alias("places"), "shared", "words", steps.alias("steps"))
        .withColumn("words", F.when(F.size("steps") > 0, F.col("words")))
    )
    held = {r.word: r["count"] for r in scanned.select(F.explode("shared").alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (held.get(w, 0), w))
    # One row for each notice and word of its prefix.
    prefixes = [
        F.struct(
            F.lit(label).alias("label"), F.lit(wording).cast("string").alias("wording"), literal(ranked).alias("notice"), F.lit(wanted).alias("wanted"),
            F.lit(step).alias("step"), F.lit(at).alias("notice_at"), F.lit(word).alias("word"),
        )
        for (label, wording, found, step), wanted in wanted_of.items()
        for ranked in [sorted(found, key=order.index)]
        for at, word in enumerate(ranked[: len(ranked) - wanted + 1])
    ]
    index = docs.sparkSession.range(1).select(F.inline(F.array(*prefixes)))
    least_of_step = F.lit(None).cast("int")
    for step in {step for *_, step in wanted_of}:
        fewest = min(wanted for (*_, own), wanted in wanted_of.items() if own == step)
        least_of_step = F.when(F.col("step") == step, fewest).otherwise(least_of_step)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.col("step"))
    blocks = (
        scanned.where("words is not null").select("doc_id", "words", F.explode("steps").alias("step"))
        .select("doc_id", "words", "step", F.explode(starts).alias("start"))
        .select("doc_id", "step", "start", F.array_intersect(literal(order), F.slice("words", F.col("start") + 1, 2 * F.col("step"))).alias("block"))
        .withColumn("least", least_of_step)
        .where(F.size("block") >= F.col("least"))
        # A block that meets a notice also shares one of its own first words.
        .select("doc_id", "step", "start", "block", F.posexplode(F.slice("block", 1, F.size("block") - F.col("least") + 1)).alias("block_at", "word"))
    )
    left = F.least(F.size("notice") - F.col("notice_at"), F.size("block") - F.col("block_at"))
    common = F.size(F.array_intersect("notice", "block"))
    met = (
        blocks.join(F.broadcast(index), ["word", "step"])  # a few words for each notice
        .where((F.size("block") >= F.col("wanted")) & (F.col("notice_at") + left >= F.col("wanted")))
        .where(common >= F.col("wanted"))
        .select("doc_id", F.struct("start", "label", (common / F.size("notice")).alias("containment"), "step", "wording").alias("notice"))
        .groupBy(F.col("doc_id").alias("found_in")).agg(F.array_sort(F.collect_set("notice")).alias("notices"))
    )
    empty = F.array().cast("array<struct<start:int,label:string,containment:double,step:int,wording:string>>")

    def stands(n: Column) -> Column:
        block = F.array_join(F.slice("words", n["start"] + 1, 2 * n["step"]), " ")
        return n["wording"].isNull() | F.contains(F.concat(F.lit(" "), block, F.lit(" ")), n["wording"])

    def best(n: Column) -> Column:
        def better(other: Column) -> Column:
            overlap = (other["start"] < n["start"] + 2 * n["step"]) & (n["start"] < other["start"] + 2 * other["step"])
            return other["wording"].isNull() & overlap & (other["label"] != n["label"]) & (other["containment"] > n["containment"])

        return n["wording"].isNotNull() | ~F.exists("notices", better)

    def shown(n: Column) -> Column:
        return F.struct(n["start"].alias("start"), n["label"].alias("label"), n["containment"].alias("containment"))

    return (
        scanned.join(met, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
        .select("doc_id", "n_words", "places", F.filter(F.coalesce("notices", empty), stands).alias("notices"))
        .select("doc_id", "n_words", "places", F.array_distinct(F.transform(F.filter("notices", best), shown)).alias("notices"))
    )


def _labelled(label: str):
    return lambda start: F.struct(start.cast("long").alias("start"), F.lit(label).alias("label"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document; the score is the best containment, 1 for a phrase."""

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    by_phrase, by_notice = F.col("places.label"), F.col("notices.label")
    best = F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    return scan(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        listed(by_phrase).alias("base_labels"),
        listed(F.concat(by_phrase, by_notice)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"),
    )
