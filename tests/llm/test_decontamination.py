from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillflow.llm import decontamination as d


def plain_leaks(docs, items):
    """Every item compared with every document as a whole."""
    found = set()
    for doc, text in docs:
        words = d.words_of(text)
        for item, question, answer in items:
            wanted = d.shingles(d.words_of(question) + d.words_of(answer))
            if wanted:
                n = len(next(iter(wanted)))
                own = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
                if len(wanted & own) >= 0.8 * len(wanted):
                    found.add((doc, item))
    return found


@pytest.mark.parametrize("max_items", [20_000, 15])
def test_planted_items_are_found(spark, max_items, monkeypatch):
    monkeypatch.setattr(d, "MAX_ITEMS", max_items)
    draw = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "the of to in re on er ti".split() for b in "an sh ed ly or es ing ou".split()]

    def prose(n):
        return " ".join(draw.choice(vocabulary) for _ in range(n))

    items = [(i, prose(draw.randrange(8, 40)), prose(draw.randrange(5, 12))) for i in range(40)]
    items += [(90, None, None), (91, "", " "), (92, prose(300), None), (None, prose(9), None)]
    docs = [(0, None), (1, ""), (2, prose(20_000)), (3, items[3][1])]
    for i, (_, question, answer) in enumerate(items[:40] + [items[42]], 10):
        text = f"{question.upper()}, {answer or ''}!".split(" ")
        if i % 3 == 0 and len(text) > 30:
            text[3] = "changed"
        docs.append((i, " ".join([prose(draw.randrange(0, 400)), *text, prose(draw.randrange(0, 90))])))
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash"))
    bank = spark.createDataFrame(items, "item_id long, question string, answer string")
    found = {(r.doc_id, r.item_id) for r in d.leaks(table, bank).collect()}
    assert found == plain_leaks(docs, [x for x in items if x[0] is not None])
    assert len(found) == 41
    assert {r.doc_id for r in d.drop_contaminated(table, bank).collect()} == {i for i, _ in docs} - {i for i, _ in found}


def test_scores_do_not_depend_on_how_items_and_texts_are_cut(spark, monkeypatch):
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randrange(6, 20))), None) for i in range(60)]
    long = " ".join(" ".join(draw.choices(vocabulary, k=draw.randrange(50))) + " " + items[i][1] for i in range(60))
    docs = spark.createDataFrame([(1, long), (2, items[7][1]), (3, long[5_000:])], "doc_id long, text string")
    bank = spark.createDataFrame(items, "item_id long, question string, answer string")
    whole = sorted(map(tuple, d.leaks(docs, bank).collect()))
    assert len(whole) > 60
    monkeypatch.setattr(d, "MAX_ITEMS", 9)
    assert sorted(map(tuple, d.leaks(docs, bank).collect())) == whole
    rows = [(r.item_id, r.question, r.answer, {bytes(w.word): w.held for w in r.words}) for r in d.with_frequencies(bank).collect()]
    index = d.ItemIndex(rows, len(rows), 12.0, 19)
    texts = [r.text for r in docs.collect()]

    def found(batch_words, batch_weights):
        monkeypatch.setattr(d, "BATCH_WORDS", batch_words)
        monkeypatch.setattr(d, "BATCH_WEIGHTS", batch_weights)
        best = {}
        for segments in d._batches(pa.array(texts), index.reach):
            for at, start, block in index.candidates([w for _, _, w in segments]):
                row, before, words = segments[at]
                for item, *rest in index.matches(words[start : start + 2 * index.reach], block):
                    best[row, item] = max(best.get((row, item), (0,)), (rest[0], -before - start, *rest[1:]))
        return best

    assert found(100, 50) == found(10**6, 10**7) and len(found(100, 50)) == len(whole)


def test_texts_that_share_an_id_or_have_none(spark):
    texts = ["which river runs past the old mill", "who wrote the letter by the garden window", "where do market people meet in winter"]
    docs = spark.createDataFrame([(i, f"so {t} then") for i, t in enumerate([*texts, "nothing of the kind"])], "doc_id long, text string")
    items = spark.createDataFrame([(0, texts[0], None), (0, texts[1], None), (None, texts[2], None)], "item_id long, question string, answer string")
    assert {(r.doc_id, r.item_id) for r in d.leaks(docs, items).collect()} == {(0, 0), (1, 0), (2, None)}
    assert [r.doc_id for r in d.drop_contaminated(docs, items).collect()] == [3]


def test_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in d.benchmark_items(spark, folder).collect()]
    found = {(r.doc_id, r.item_id) for r in d.document_leaks(spark, folder).collect()}
    assert found == plain_leaks(docs, items) and found


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text", None)], "item_id long, question string, answer string")
    assert d.leaks(docs, items.limit(0)).collect() == []
    assert d.leaks(docs.limit(0), items).collect() == []
    assert d.drop_contaminated(docs, items.limit(0)).count() == 1
