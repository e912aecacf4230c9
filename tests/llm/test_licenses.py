from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from rillflow.llm import licenses as m

TEXTS = [
    None,
    "",
    " .,;\n",
    "CC BY! cc-by cc  by ccby all rights\nreserved. All Rights Reserved all all rights reserved",
    "é GENERAL public/license 漢字 general public licenses",
    "Licensed, under this Apache license (version 2.0)",
    "licensed under the apache " + "filler " * 200 + "license version 2.0",
    "word " * 37 + "Released under the MIT License" + " tail" * 5_000,
    "mit license released",
    "under the the the the",
]


def plain(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [
        (i, label) for phrase, label in m.PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    exact, texts = set(), []
    for label, notice, word_for_word in m.TEMPLATES:
        own = m.notice_words(notice)
        step, wanted = m.block_step(len(own)), set(own)
        for start in range(0, len(words), step):
            block = words[start : start + 2 * step]
            common = wanted & set(block)
            if word_for_word:
                if any(block[i : i + len(own)] == own for i in range(len(block))):
                    exact.add((start, label, 1.0))
            elif len(common) / len(wanted) >= 0.8:
                texts.append((start, start + 2 * step, label, len(common) / len(wanted)))
    best = {
        (a, label, x) for a, b, label, x in texts
        if not any(c < b and a < d and other != label and y > x for c, d, other, y in texts)
    }
    return len(words), sorted(places), exact | best


def check(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = m.scan(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, sorted(map(tuple, r.places)), set(map(tuple, r.notices))) == plain(texts[r.doc_id]), r.doc_id


def test_odd_texts_equal_all_comparisons(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    check(docs.withColumn("words", F.lit("clash")).withColumn("label", F.lit(1)))


def test_labels_name_the_right_license(spark, tmp_path):
    sentences = {
        "Released under the BSD License": "bsd",
        "Released under the Apache License": "",
        "The album was released under the label without a license fee": "",
        "Licensed under CC BY 4.0": "cc-by",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "This work is licensed under the GNU General Public License, version 2": "gpl",
        "This work is licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        m.TEXTS["gpl"]: "gpl",
        m.TEXTS["mit"]: "mit",
        m.TEXTS["isc"]: "isc",
        m.TEXTS["bsl-1.0"]: "bsl-1.0",
        "Released under the MIT License": "mit",
    }
    rows = [(i, f"{'word ' * i}{text}. And then more.") for i, text in enumerate(sentences)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.labels for r in m.document_licenses(spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(len(rows))] == list(sentences.values())


def test_licenses_are_known_by_their_own_text(spark):
    isc = """Permission to use, copy, modify, and/or distribute this software for any
        purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.

        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
        REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
        AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
        LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
        OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE."""
    texts = [("isc", isc), *m.TEXTS.items()]
    rows = [(i, "word " * (97 * i) + f"Copyright 2020 Someone\n\n{text}" + " tail" * 700) for i, (_, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(docs)
    for row in m.scan(docs).collect():
        assert texts[row.doc_id][0] in {x.label for x in row.notices}, row


def test_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    check(spark.read.parquet(f"{folder}/documents.parquet"))
    rows = m.document_licenses(spark, folder).where("labels != ''").collect()
    assert {x for r in rows for x in r.labels.split(",")} >= {"apache-2.0", "mit", "gpl", "gpl-3.0", "reserved", "cc-by", "cc-by-nc"}
    assert all(0 < r.score <= 1 for r in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert m.scan(docs).collect() == []
