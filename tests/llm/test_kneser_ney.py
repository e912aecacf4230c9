from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow.llm import kneser_ney as m
from rillflow.llm.tables import SHUFFLE_CLEANUP, shared_folder

TRUSTED = ["The quiet river runs past the old mill.", "An old miller quietly ran the mill!\nIt ran.", "é 漢 12", "a", "", " \n", None] * 2
ENDS = ("<start>", "<end>")


def words(text):
    found = re.findall(r"[A-Za-z0-9\x80-\U0010ffff]+|[^\x20\x09-\x0DA-Za-z0-9]", text or "")
    return [ENDS[0], *(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found), ENDS[1]] if found else []


def plain_probability(texts):
    """Probability of a word after another, straight from the definition."""
    pairs = Counter(pair for t in texts for pair in zip(words(t), words(t)[1:]))
    singles = Counter(word for _, word in pairs)
    of_pairs, of_singles = (m.discounts([sum(n == i for n in c.values()) for i in range(1, 5)]) for c in (pairs, singles))

    def interpolated(n, seen, taken, lower):
        left = sum(taken[min(k, 3) - 1] for k in seen)
        return ((n - taken[min(n, 3) - 1] if n else 0) + left * lower) / sum(seen)

    def probability(before, word):
        alone = interpolated(singles[word], list(singles.values()), of_singles, 1 / m.VOCABULARY)
        seen = [n for pair, n in pairs.items() if pair[0] == before]
        return interpolated(pairs[before, word], seen, of_pairs, alone) if seen else alone

    return probability


@pytest.mark.parametrize("head_entries, known_bits", [(m.HEAD_ENTRIES, m.KNOWN_BITS), (6, 64), (0, 1 << 20)])
def test_perplexity_equals_the_definition(spark, monkeypatch, head_entries, known_bits):
    monkeypatch.setattr(m, "HEAD_ENTRIES", head_entries)
    monkeypatch.setattr(m, "KNOWN_BITS", known_bits)
    texts = [*TRUSTED[:7], "the mill ran off", "THE mill,the Mill ran ran ran", "ZZ##@@ 漢", "x" * 5_000, "the mill " * 900]
    model = m.train(spark.createDataFrame([(t,) for t in TRUSTED], "text string"))
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7])], "key long, text string")
    found = {r.key: r.perplexity for r in m.perplexities(docs, model).collect()}
    probability = plain_probability(TRUSTED)
    for key, text in enumerate(texts):
        logs = [math.log(probability(*pair)) for pair in zip(words(text), words(text)[1:])]
        assert found.get(key) == (pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-9) if logs else None), text


def test_long_texts_are_hashed_in_runs(monkeypatch):
    data = np.frombuffer(("one two, three " * 40 + "x" * 300 + " end").encode(), np.uint8)
    bounds = np.array([0, 5, 5, len(data)])
    whole = m.word_hashes(data, bounds)
    monkeypatch.setattr(m, "BLOCK_BYTES", 50)
    assert all(map(np.array_equal, whole, m.word_hashes(data, bounds)))


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    held_out = labels.where("doc_id % 2 = 0")
    judged = m.judge(docs, labels.where("doc_id % 2 = 1 and quality = 1").select("doc_id"))
    share = dict(judged.join(held_out, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert share[1] >= 0.98 and share[0] <= 0.2, share


def test_clean_text_of_rare_languages_stays(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    docs = m.stored(docs.join(good, "doc_id").select("doc_id", "lang", "text"))
    common = docs.where("lang = 'en'").limit(1_000)
    rare = docs.where("lang = 'de'").orderBy("doc_id").limit(250)
    for n in (0, 10, 49, 50):
        trusted = common.select("doc_id").union(rare.select("doc_id").orderBy("doc_id").limit(n))
        others = m.judge(common.union(rare), trusted).where("lang = 'de'").join(trusted, "doc_id", "left_anti")
        row = others.agg(F.avg(F.col("kept").cast("int")).alias("kept"), F.count("threshold").alias("judged")).first()
        assert row.kept >= 0.95 and (row.judged > 0) == (n > 0), (n, row)


def test_thresholds_keep_their_share(spark):
    for n in (1, 3, 50, 199, 1_000):
        scored = spark.range(1, n + 1).selectExpr("'en' AS lang", "double(id * id) AS perplexity")
        (row,) = m.thresholds(scored, 0.995).collect()
        assert scored.where(f"perplexity <= {row.threshold}").count() >= 0.995 * n


def test_toxic_text_is_not_trusted(spark, scratch_dir):
    labels = [(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 1, 0), (4, 1, 1), (5, 1, 0), (5, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert sorted(r.doc_id for r in m.trusted_documents(spark, scratch_dir).collect()) == [1, 5]


def test_counts_and_shuffles_leave_the_disk(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(TRUSTED)], "doc_id long, text string, lang string")
    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    judged = m.judge(docs, docs.select("doc_id"))
    end = time.time() + 20
    while (left := shuffle_files() - before) and time.time() < end:
        time.sleep(0.2)
    assert not left
    assert not [name for name in os.listdir(urlparse(shared_folder(spark)).path) if name.startswith("temporary-")]
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert judged.count() == len(TRUSTED)


def test_odd_rows(spark):
    draw = random.Random(5)
    words = "the quiet river runs past an old mill where people meet".split()
    rows = [(i, " ".join(draw.choices(words, k=30)), "en", "x") for i in range(80)]
    rows += [rows[0], (100, None, "en", "x"), (101, "", None, "x"), (None, rows[1][1], None, "x"), (102, "#q0Z" * 9_000, "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    trusted = spark.createDataFrame([(i,) for i in [*range(70), None]], "doc_id long")
    judged = [(r.doc_id, r.kept) for r in m.judge(docs, trusted, 1.0).collect()]
    assert len(judged) == len(rows)
    assert {i for i, kept in judged if not kept} <= {100, 101, 102, *range(70, 80)}
    assert {100, 101, 102} <= {i for i, kept in judged if not kept}
    # Without trusted text only texts that are null or empty go.
    assert {r.doc_id for r in m.judge(docs, trusted.limit(0)).where("not kept").collect()} == {100, 101}
    assert m.judge(docs.limit(0), trusted).collect() == []
