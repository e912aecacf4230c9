from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillflow.llm import packing
from rillflow.llm.bpe_words import tokenizer_definition

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
# Invented texts with everything that the short way through the word table must not get wrong.
ODD_TEXTS = [
    None, "", " \n\t ", "It's HERE, isn't it? I'LL 'see ''s", "a<|endoftext|>B <|startoftext|>", "<|ENDOFTEXT|> <| >",
    "w\x1cx\x85y\xa0z q　", "İstanbul ǅ ß ﬁ", "é ́a ÉtÉ", "½ ² ª 12३ 3.14", "日本語 текст ΣΑΣ",
    "a_b-c.d,e\x00f", "\U0001f642\U0001f44d\U0001f3fd ok", "so­ft", "word " * 5_000,
]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_PATH)


def library_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_library(definition, library):
    found = packing.WordIds(definition).encode(pa.array(ODD_TEXTS))
    for text, ids in zip(ODD_TEXTS, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library_ids(library, text), text


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8", categories=["L", "N", "P", "S", "Z", "M", "Cc"]), max_size=30))
def test_any_text_equals_the_library(text):
    words, library = _tables()
    assert np.frombuffer(next(words.encode(pa.array([text]))), "<u4").tolist() == library_ids(library, text)


def _tables(found=[]):
    if not found:
        found += [packing.WordIds(tokenizer_definition(TOKENIZER_PATH)), Tokenizer.from_file(TOKENIZER_PATH)]
    return found


def test_packed_pieces_give_back_every_text(spark, definition, library):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS * 3)), "doc_id long, text string").withColumn("piece", F.lit("clash"))
    found = packing.checkpointed(packing.pieces(docs, definition, size=64).withColumn("length", F.expr("octet_length(ids) div 4")))
    packed = packing.checkpointed(packing.pack_pieces(found, size=64))
    rows = packed.collect()
    assert len(rows) == found.count()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    assert all(0 < len(ids) <= 64 for ids in sequences.values())
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows)
    texts = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(texts[r.doc_id]) == 64 * r.piece
        texts[r.doc_id] += sequences[r.sequence_id][r.offset : r.offset + r.length]
    assert texts == {i: [*library_ids(library, text), 0] for i, text in enumerate(ODD_TEXTS * 3)}


def test_best_fit_takes_the_tightest_sequence():
    number, offset = packing.best_fit(np.array([3, 10, 6, 4, 7, 1]), 10)
    assert number.tolist() == [1, 0, 2, 2, 1, 3]
    assert offset.tolist() == [7, 0, 0, 6, 0, 0]


@pytest.mark.parametrize("group_items", [300, 1 << 20])
def test_rounds_leave_little_room(spark, group_items):
    draw = random.Random(13)
    # As read, no partition can fill its sequences: some have long items only, others short ones.
    lengths = [draw.randint(600, 990) for _ in range(900)] + [draw.randint(1, 60) for _ in range(3_600)]
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length long").coalesce(1).repartitionByRange(9, "item")
    rows = packing.pack(packing.checkpointed(items), 1_000, group_items=group_items).collect()
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence, r.offset)):
        assert r.offset == filled[r.sequence]
        filled[r.sequence] += lengths[r.item]
    assert sorted(r.item for r in rows) == list(range(len(lengths)))
    assert max(filled.values()) <= 1_000
    best = int(packing.best_fit(np.array(lengths), 1_000)[0].max()) + 1
    assert len(filled) <= best * 1.02


def test_items_that_never_fit_together_end_the_rounds(spark):
    items = spark.range(300).select(F.col("id").alias("item"), F.lit(6).alias("length"))
    rows = packing.pack(items, 10, group_items=20).collect()
    assert len({r.sequence for r in rows}) == len(rows) == 300


def test_empty_table(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = packing.pieces(docs, definition).withColumn("length", F.octet_length("ids"))
    assert packing.pack_pieces(packing.checkpointed(found)).collect() == []
