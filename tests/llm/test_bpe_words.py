from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillflow.llm import bpe_words

ODD = [
    None,
    "",
    " ",
    "  two  spaces \n\n here \t",
    "it's they'll 's don 't x's",
    "a<|endoftext|> b<|endoftext|><|endoftext|>",
    "naïve éè 漢字 😀😀 ﷽    x 　",
    "control \x00\x1c \x1f x \x85 y",
    "price $12.50!! ### a|b || c_d",
    "thththtion " * 5_000,
]


@pytest.fixture()
def documents(spark):
    stored = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    odd = spark.createDataFrame([(i % 3 or None, t) for i, t in enumerate(ODD * 2)], "doc_id long, text string")
    return odd.union(stored.select("doc_id", "text")).withColumn("token_ids", F.lit(7)).withColumn("at", F.lit("extra"))


@pytest.mark.parametrize("chunks", [0, 50, 1 << 18])
def test_ids_equal_the_library(documents, chunks, monkeypatch):
    monkeypatch.setattr(bpe_words, "TABLE_CHUNKS", chunks)
    definition = bpe_words.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    encoded = bpe_words.encode(documents.withColumn("same", F.col("text")), definition)
    rows = bpe_words.decode(encoded, definition).collect()
    assert len(rows) == documents.count()
    for row in rows:
        ids = library.encode(row.same or "", add_special_tokens=False).ids
        assert [int.from_bytes(row.token_ids[i : i + 4], "little") for i in range(0, len(row.token_ids), 4)] == ids
        assert row.text == library.decode(ids, skip_special_tokens=False) == (row.same or "")
        assert row["at"] == "extra"


def test_empty_table(spark):
    definition = bpe_words.tokenizer_definition()
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe_words.decode(bpe_words.encode(docs, definition), definition).collect() == []
