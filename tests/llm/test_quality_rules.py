from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from rillflow.llm import quality_rules as m

TEXTS = [
    None,
    "",
    " \n\t\x0b",
    "é漢 \x1cword\x85 #*$%&|<> x",
    "same line here\nother\nsame line here\n \n \nother\nother ",
    "a b c d e a b c d e f g",
    "la " * 9_000,
    " ".join(map(str, range(60))) + " 1 2 3 4 5 6",
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [words[i : i + 5] for i in range(len(words) - 4)]
    inside = set()
    keys = [tuple(w) for w in windows]
    repeated = {k for k in set(keys) if keys.count(k) > 1}
    for i, k in enumerate(keys):
        if k in repeated:
            inside |= set(range(i, i + 5))
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(inside))
    return *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0]


def test_counts_equal_plain_rules(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("n_words", F.lit("x"))
    for r in m.judge(docs, None).collect():
        assert (*(r[c] for c in m.COUNTS), r.base_failed) == plain(TEXTS[r.doc_id])
        assert r.kept != r.base_failed
    assert m.judge(docs.limit(0), None).collect() == []


def test_held_out_accuracy_beyond_the_limits(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    sample = m.training_rows(docs, labels, 1_000).cache()
    model = m.train(sample)
    unseen = labels.join(sample, "doc_id", "left_anti").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    judged = m.judge(docs.join(unseen, "doc_id", "left_semi"), model).where("not base_failed").join(unseen, "doc_id")
    right = judged.groupBy("quality").agg(F.avg(((F.col("probability") >= m.KEEP) == (F.col("quality") == 1)).cast("int")).alias("share"))
    share = {r.quality: r.share for r in right.collect()}
    assert share[1] >= 0.99 and share[0] >= 0.9, share


def test_one_label_gives_no_model(spark):
    rows = spark.createDataFrame([(i, "some text", 1) for i in range(9)], "doc_id long, text string, quality int")
    assert m.train(rows) is None
    assert m.train(rows.limit(0)) is None
