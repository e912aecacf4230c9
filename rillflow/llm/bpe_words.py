"""Byte-level BPE through tables of distinct words.

Texts are split into words where Spark reads them.  Each task encodes every
distinct chunk of words once, joins the ids back by place, and forgets nothing
until its table is full.  Ids are decoded by joining them with the table of
pieces.

Token ids are kept as one binary value per text: unsigned 32-bit integers, low
byte first, the form that training jobs map into memory.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from rillflow.llm.tables import bound_batches
from rillflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# Chunks in a task's table, about 60 MB; later ones are encoded each time.
TABLE_CHUNKS = 1 << 18
# The byte-level split rule.  All versions of Unicode agree on the characters
# below the limit; chunks with others are split by the library itself.
SPLIT_RULE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPLIT_RULE_BELOW = "\u0550"

# Byte-level files write a byte as the character of the same number where that
# is visible, and number the characters for all others from 256.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordSplitter:
    """Splits texts into the words that the BPE model encodes on their own.

    No word continues across a space that a visible character follows, so the
    library's own rules run once for each distinct chunk between such spaces.
    """

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def model(self) -> models.Model:
        return self.tokenizer.model

    @cached_property
    def added(self) -> dict[str, int]:
        return {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}

    @cached_property
    def special(self) -> re.Pattern | None:
        """Strings that are a token wherever they stand in a text."""
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError("added tokens that take in spaces or need word ends aren't supported")
        found = sorted((t.content for t in added), key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, found))})") if found else None

    def words(self, chunk: str) -> list[str]:
        if chunk and max(chunk) < SPLIT_RULE_BELOW:
            return SPLIT_RULE.findall(chunk)
        return [chunk[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(chunk)]

    def ids(self, word: str) -> bytes:
        if word in self.added:
            return struct.pack("<I", self.added[word])
        written = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = [t.id for t in self.model.tokenize(written)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def chunks(self, text: str) -> tuple[list[str], list[str]]:
        """Words that need care, in front, and then chunks that each follow one space."""
        if re.search(r" (?:\s|$)", text) or (self.special and self.special.search(text)):
            parts = self.special.split(text) if self.special else [text]
            words = []
            for i, part in enumerate(parts):
                words += [part] if i % 2 else chain.from_iterable(map(self.words, re.split(r"(?= \S)", part)))
            return words, []
        first, *rest = text.split(" ")
        return self.words(first), rest


def _texts(column: pa.Array) -> Iterator[str]:
    return (value.as_py() or "" for value in column)


class WordTable(dict):
    """Token ids of the chunks that follow a space."""

    def __init__(self, splitter: WordSplitter):
        super().__init__()
        self.splitter = splitter

    def __missing__(self, chunk: str) -> bytes:
        ids = self.of_words(self.splitter.words(" " + chunk))
        if len(self) < TABLE_CHUNKS:
            self[chunk] = ids
        return ids

    def of_words(self, words: list[str]) -> bytes:
        return b"".join(map(self.splitter.ids, words))

    def encode(self, text: str) -> bytes:
        first, rest = self.splitter.chunks(text)
        return self.of_words(first) + b"".join(map(self.__getitem__, rest))


def encode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``token_ids``, equal to encoding each whole text on its own.

    ``definition`` is the content of a byte-level BPE file of the tokenizers
    library.  Special tokens in a text become their ids, none are added.  A
    null text counts as empty.  A column named ``token_ids`` is replaced.
    """
    splitter = WordSplitter(definition)
    bound_batches(docs.sparkSession)

    def encode_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(splitter)
        for batch in batches:
            ids = pa.array(map(table.encode, _texts(batch.column(0))), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], ids], [*batch.schema.names[1:], "token_ids"])

    kept = [f for f in docs.schema if f.name not in (text, "token_ids")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "token_ids binary"])
    return docs.select(F.col(text).cast("string"), *(f"`{f.name}`" for f in kept)).mapInArrow(encode_each, schema)


def pieces(definition: str) -> pa.Array:
    """The bytes of each token id."""
    tokenizer = Tokenizer.from_str(definition)
    byte_of = {BYTE_CHARACTERS.get(b, chr(b)): b for b in range(256)}
    added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    found = [b""] * (max(tokenizer.get_vocab().values(), default=-1) + 1)
    for token, i in tokenizer.get_vocab().items():
        found[i] = added[i] if i in added else bytes(byte_of[c] for c in token)
    return pa.array(found, pa.large_binary())


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with its ``token_ids`` decoded to a column ``text``; null ids give a null text.

    The pieces are as many as the vocabulary, so each task joins ids with the
    whole table.  Bytes that aren't UTF-8 become replacement characters.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(definition)
        for batch in batches:
            texts = []
            for value in batch["token_ids"]:
                data = table.take(pa.array(np.frombuffer(value.as_py() or b"", "<u4"))).buffers()[2]
                texts.append((data.to_pybytes() if data else b"").decode("utf-8", "replace") if value.is_valid else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    rest = encoded.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(of, f"{schema}, text string")


def tokenizer_definition(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the English one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    definition = tokenizer_definition()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, definition), definition).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
