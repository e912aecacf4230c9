"""Packs token sequences of documents into training sequences of a fixed size.

Each task packs its own pieces best-fit, longest first.  Sequences with hardly
any room left are done; the others become items themselves and are packed again
in larger groups, until one group holds all that are left.  A group is
numbers only, so a task holds millions of items; what is left after a round is
a small share of what came in.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from rillflow.llm.bpe_words import BYTE_CHARACTERS, tokenizer_definition
from rillflow.llm.tables import bound_batches, checkpointed
from rillflow.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Items that one task packs at a time, 16 bytes each.
GROUP_ITEMS = 1 << 16
# Words in a task's table, about 60 MB.
TABLE_WORDS = 1 << 18
# Text split at a time inside a task; a longer text is a block of its own.
BLOCK_BYTES = 1 << 22

# The word-end tokenizer's split rule, and the chunks that it can be applied to
# here: their characters have one lower-case and one composed form everywhere.
SPLIT_RULE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
PLAIN_CHUNK = regex.compile(r"[!-~¡-ɏ]+")


class PartIds(dict):
    """Token ids of the parts that the split rule finds, as unsigned 32-bit integers, low byte first."""

    def __init__(self, model: models.Model):
        super().__init__()
        self.model = model

    def __missing__(self, part: str) -> bytes:
        written = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = id_bytes([token.id for token in self.model.tokenize(written)])
        if len(self) < TABLE_WORDS:
            self[part] = ids
        return ids


class WordIds(dict):
    """Token ids of chunks between white space; each task makes its own table."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.parts = PartIds(self.tokenizer.model)
        added = [regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = regex.compile("|".join(added) or "(?!)")

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.lower()
        if word.isascii() and word.isalpha():
            ids = self.parts[word]
        elif word.isascii() and word[:-1].isalpha() and word[-1] in ".,":
            ids = self.parts[word[:-1]] + self.parts[word[-1]]
        elif PLAIN_CHUNK.fullmatch(chunk) and not self.added.search(chunk):
            ids = b"".join(map(self.parts.__getitem__, SPLIT_RULE.findall(word)))
        else:
            ids = id_bytes(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        if len(self) < TABLE_WORDS:
            self[chunk] = ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Token ids of each text; every distinct chunk of a block of texts is looked up once."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy())
        first = 0
        while first < len(texts):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, "right")))
            chunks = pc.ascii_split_whitespace(texts.slice(first, last - first))
            found = chunks.flatten().dictionary_encode()
            ids = pa.array([self[c] for c in found.dictionary.to_pylist()], pa.large_binary()).take(found.indices)
            bounds = np.concatenate(([0], np.cumsum(pc.binary_length(ids).to_numpy())))
            data = memoryview(ids.buffers()[2] or b"")
            ends = np.concatenate(([0], np.cumsum(pc.list_value_length(chunks).to_numpy())))
            for start, stop in zip(bounds[ends[:-1]], bounds[ends[1:]], strict=True):
                yield bytes(data[start:stop])
            first = last


def id_bytes(ids: list[int]) -> bytes:
    """Unsigned 32-bit integers in this machine's byte order, which is low byte first but on a few mainframes."""
    return array("I", ids).tobytes()


def pieces(docs: DataFrame, definition: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, ids)``: the token ids of each whole text and an end mark, cut every ``size`` ids.

    ``definition`` is the content of a file of the tokenizers library with a
    byte-level BPE of lower-case words with word ends.  Ids are unsigned 32-bit
    integers, low byte first.  A null text counts as empty and has the end
    mark only.
    """
    bound_batches(docs.sparkSession)
    end = id_bytes([END_OF_DOCUMENT])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(definition)
        for batch in batches:
            rows, piece, start, ids = [], [], [], []
            for row, found in enumerate(words.encode(batch["text"])):
                found += end
                for number, at in enumerate(range(0, len(found), 4 * size)):
                    rows.append(row)
                    piece.append(number)
                    start.append(at // 4)
                    ids.append(found[at : at + 4 * size])
            columns = [batch["doc_id"].take(pa.array(rows, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        of, f"doc_id {id_type}, piece int, start long, ids binary"
    )


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and place there of each item: longest first, always where the least room is left."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_: list[list[int]] = [[] for _ in range(size + 1)]  # sequences by the room they have left
    rooms = 0  # bit r is set where a sequence has room for r
    count = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = open_[room].pop()
            if not open_[room]:
                rooms ^= 1 << room
        else:
            room, number = size, count
            count += 1
        sequence[item], offset[item] = number, size - room
        left = room - length
        if left:
            open_[left].append(number)
            rooms |= 1 << left
    return sequence, offset


def _packed_groups(items: DataFrame, size: int, groups: int) -> DataFrame:
    """``(item, sequence, offset, filled)`` with each of ``groups`` groups of items packed on its own.

    Groups are drawn by hash, so that each has long and short items.  A
    sequence has the name of its first item: names stay unique over all rounds.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = list(batches)
        if not group:
            return
        items, lengths = (column.to_numpy() for column in pa.Table.from_batches(group).columns)
        number, offset = best_fit(lengths, size)
        filled = np.bincount(number, lengths).astype(np.int64)
        names = np.empty(len(filled), np.int64)
        names[number[offset == 0]] = items[offset == 0]
        yield pa.RecordBatch.from_pydict(
            {"item": items, "sequence": names[number], "offset": offset, "filled": filled[number]}
        )

    return items.repartition(groups, "item").mapInArrow(of, "item long, sequence long, offset long, filled long")


def pack(
    items: DataFrame, size: int = SEQUENCE_TOKENS, spare: int | None = None, group_items: int = GROUP_ITEMS
) -> DataFrame:
    """``(item, sequence, offset)``: items ``(item, length)`` laid into sequences of at most ``size``.

    ``item`` is a unique long and lengths are from 1 to ``size``.  Each round
    packs groups of about ``group_items``.  Sequences with at most ``spare``
    places left (one in 256 by default) are done; the others are the items of
    the next round.  The rounds end when one group held all that were left, or
    when a round joined less than one in a hundred of them: then they are too
    full to be joined at all.
    """
    enough = size - (size // 256 if spare is None else spare)
    left = items.select("item", F.col("length").cast("long"))
    count = left.count()
    placed = moves = None
    while True:
        groups = max(1, -(-count // group_items))
        packed = checkpointed(_packed_groups(left, size, groups))
        left = packed.where((F.col("offset") == 0) & (F.col("filled") < enough)).select(
            F.col("sequence").alias("item"), F.col("filled").alias("length")
        )
        packed = packed.drop("filled")
        if placed is None:
            placed = packed
        else:
            moves = packed if moves is None else checkpointed(_moved(moves, packed))
        before, count = count, left.count()
        if groups == 1 or count > 0.99 * before:
            return placed if moves is None else _moved(placed, moves)


def _moved(placed: DataFrame, moves: DataFrame) -> DataFrame:
    """Items whose sequence became an item itself, at their place in the sequence that took it in."""
    moves = moves.toDF("sequence", "to", "by")
    return placed.join(moves, "sequence", "left").select(
        "item", F.coalesce("to", "sequence").alias("sequence"), (F.col("offset") + F.coalesce("by", F.lit(0))).alias("offset")
    )


def pack_pieces(found: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``found`` (with a column ``length``) with the ``sequence_id`` and ``offset`` of every row.

    ``found`` must keep its rows and their order when it is read again, as a
    checkpoint or a written table does.
    """
    numbered = found.withColumn("item", F.monotonically_increasing_id())
    return numbered.join(pack(numbered, size).withColumnRenamed("sequence", "sequence_id"), "item").drop("item")


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of each packed sequence, from rows with ``ids`` and their places."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of every document lie in the packed sequences, with a checksum of their ids."""
    definition = tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    found = pieces(read_table(spark, tables_dir, "documents"), definition).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")
    )
    return pack_pieces(checkpointed(found)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
