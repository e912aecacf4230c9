"""Benchmark decontamination: BM25 retrieval of test items for every passage.

Test items are indexed by word.  Their BM25 weights are scaled so that an
item's own text scores 1, and items stand in blocks that keep the largest
weight of each word (block-max WAND).  Every passage of every document is a
query: a block is scored only where the sum of its largest weights can reach
the threshold.  Bounds are worked out for many passages at a time.  Retrieved
items then need their word sequences, their question and their answer to
stand in the passage.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.tables import bound_batches, checkpointed, without_ids
from rillflow.sources.tables import read_table

K1, B = 1.2, 0.75
# Least share of an item's own BM25 score that a passage must reach.
LEAST_SCORE = 0.5
# Least share of word sequences, question words and answer words found again.
LEAST_OVERLAP = 0.8
SHINGLE_WORDS = 5
BLOCK_ITEMS = 8
# Words in more than this share of the items are bounded together, not one by one.
COMMON_SHARE = 0.05
# Items indexed at a time; more are indexed in turn, each index reading the documents once.
# Frequencies and lengths are those of all items, so results don't depend on it.
MAX_ITEMS = 20_000
# Words of documents, and weights of blocks, that are handled at a time.
BATCH_WORDS = 400_000
BATCH_WEIGHTS = 1_000_000
COLUMNS = [
    "doc_id", "item_id", "passage_start",
    "score", "sequence_overlap", "question_overlap", "answer_overlap",
]

# A to Z become lower case, other ASCII characters but digits become spaces.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    n = min(SHINGLE_WORDS, len(words))
    return set(zip(*(words[i:] for i in range(n)), strict=False))


class ItemIndex:
    """Inverted index of test items ``(item_id, question, answer, held)`` with block maxima.

    ``held`` tells for the item's words how many of ``total`` items hold them;
    ``mean`` and ``reach`` are the mean and largest length of all items.  Each row is an item of its own,
    also where rows share an id or have none.
    """

    def __init__(self, items: list[tuple], total: int, mean: float, reach: int):
        texts = [(i, words_of(q), words_of(a), held) for i, q, a, held in items]
        self.items = [(i, q, a) for i, q, a, _ in texts]
        self.reach = reach
        self.weights = []
        common = set()
        for _, question, answer, held in texts:
            words = Counter(question + answer)
            own = {
                w: math.log(1 + (total - held[w] + 0.5) / (held[w] + 0.5))
                * tf * (K1 + 1) / (tf + K1 * (1 - B + B * words.total() / mean))
                for w, tf in words.items()
            }
            self.weights.append({w: x / sum(own.values()) for w, x in own.items()})
            common |= {w for w in own if held[w] > max(1, COMMON_SHARE * total)}
        self.blocks = -(-len(texts) // BLOCK_ITEMS)
        self.most_common = np.zeros(self.blocks)  # what common words can add in each block
        postings: dict[bytes, dict[int, float]] = {}
        for at, own in enumerate(self.weights):
            block = at // BLOCK_ITEMS
            self.most_common[block] = max(self.most_common[block], sum(own[w] for w in own if w in common))
            for w in own.keys() - common:
                best = postings.setdefault(w, {})
                best[block] = max(best.get(block, 0.0), own[w])
        self.number = {w: i for i, w in enumerate(postings)}
        self.first = np.concatenate([[0], np.cumsum([len(p) for p in postings.values()])]).astype(np.int64)
        self.block_of = np.array([b for p in postings.values() for b in p], np.int64)
        self.largest = np.array([x for p in postings.values() for x in p.values()])
        # Blocks that common words alone can lift to the least score are open to every passage.
        self.always = np.flatnonzero(self.most_common >= LEAST_SCORE)

    def candidates(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
        """``(text, first word, block)`` of each passage that may reach the least score in a block.

        A passage is two neighbouring stretches, each as long as the longest
        item, so every item that stands in a text lies whole in a passage.
        Only blocks that a passage's words lead to are looked at.
        """
        stretches = [max(1, -(-len(t) // self.reach)) for t in texts]
        starts = np.concatenate([[0], np.cumsum(stretches)])
        numbers = [np.fromiter(map(self.number.get, t, repeat(-1)), np.int64, len(t)) for t in texts]
        stretch = np.concatenate([s + np.arange(len(t)) // self.reach for s, t in zip(starts, texts, strict=False)])
        number = np.concatenate(numbers)
        known = number >= 0
        # A stretch belongs to the passage that it begins and to the one before, if its text has one.
        before = known & ~np.isin(stretch, starts)
        passage = np.concatenate([stretch[known], stretch[before] - 1])
        number = np.concatenate([number[known], number[before]])
        seen = np.unique(passage * max(1, len(self.number)) + number)  # a repeated word counts once
        passage, number = np.divmod(seen, max(1, len(self.number)))
        for part in self._parts(passage, number):
            found, blocks = self._open_blocks(passage[part], number[part])
            yield from self._places(found, blocks, starts)
        if len(self.always):
            found = np.arange(starts[-1])
            yield from self._places(np.repeat(found, len(self.always)), np.tile(self.always, len(found)), starts)

    def _parts(self, passage: np.ndarray, number: np.ndarray) -> Iterator[slice]:
        """Stretches of ``passage``, none cut in two, whose words have about :data:`BATCH_WEIGHTS` weights."""
        size = np.cumsum(self.first[number + 1] - self.first[number])
        first = 0
        while first < len(passage):
            done = size[first - 1] if first else 0
            last = min(len(passage) - 1, int(np.searchsorted(size, done + BATCH_WEIGHTS)))
            last = int(np.searchsorted(passage, passage[last], "right"))
            yield slice(first, last)
            first = last

    def _open_blocks(self, passage: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and blocks whose largest weights add up to the least score."""
        size = self.first[number + 1] - self.first[number]
        posting = np.repeat(self.first[number] - np.cumsum(size) + size, size) + np.arange(size.sum())
        pairs, at = np.unique(np.repeat(passage, size) * self.blocks + self.block_of[posting], return_inverse=True)
        passage, block = np.divmod(pairs, self.blocks)
        bound = np.bincount(at, self.largest[posting], len(pairs)) + self.most_common[block]
        open_ = (bound >= LEAST_SCORE - 1e-9) & (self.most_common[block] < LEAST_SCORE)
        return passage[open_], block[open_]

    def _places(self, found: np.ndarray, blocks: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        of = np.searchsorted(starts, found, "right") - 1
        return zip(of.tolist(), ((found - starts[of]) * self.reach).tolist(), blocks.tolist(), strict=True)

    def matches(self, words: list[bytes], block: int) -> Iterator[tuple]:
        """Places of a block's items that the passage reaches and whose overlaps hold."""
        present = set(words)
        sequences = None
        for at in range(block * BLOCK_ITEMS, min(len(self.items), (block + 1) * BLOCK_ITEMS)):
            own = self.weights[at]
            score = sum(own[w] for w in own.keys() & present)
            if score < LEAST_SCORE:
                continue
            _, question, answer = self.items[at]
            sequences = sequences or {n: set(zip(*(words[i:] for i in range(n)), strict=False)) for n in range(1, SHINGLE_WORDS + 1)}
            wanted = shingles(question + answer)
            shares = [
                len(wanted & sequences[len(next(iter(wanted)))]) / len(wanted),
                *(len(present & set(part)) / len(set(part)) if part else 1.0 for part in (question, answer)),
            ]
            if min(shares) >= LEAST_OVERLAP:
                yield at, score, *shares


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text) and test item that it contains.

    ``items`` has item_id (a whole number), question and answer; either text
    may be null, and an item without words is never found.  Different texts
    with one id, or with none, are different items.  ``passage_start``
    is the first word of the best passage.  Repeated rows of a document give
    repeated rows.
    """
    schema = ", ".join(f"{c} {'long' if i < 3 else 'double'}" for i, c in enumerate(COLUMNS))
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = with_frequencies(items.select("item_id", "question", "answer").distinct())
    total, mean, reach = items.agg(F.count(F.lit(1)), F.mean("n_words"), F.max("n_words")).first()
    found = None
    parts = max(1, -(-total // MAX_ITEMS))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts)) == part)
        rows = [(r.item_id, r.question, r.answer, {bytes(w.word): w.held for w in r.words}) for r in own.collect()]
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(rows, total, mean, reach))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            if not index.value.items:
                return
            for batch in batches:
                best: dict[tuple[int, int], tuple] = {}
                for segments in _batches(batch["text"], index.value.reach):
                    for at, start, block in index.value.candidates([words for _, _, words in segments]):
                        row, before, words = segments[at]
                        for item, score, *shares in index.value.matches(words[start : start + 2 * index.value.reach], block):
                            best[row, item] = max(best.get((row, item), (0,)), (score, -before - start, *shares))
                if best:
                    ids = batch["doc_id"].take(pa.array([row for row, _ in best]))
                    items_found = pa.array([index.value.items[item][0] for _, item in best], pa.int64())
                    rest = zip(*((-start, score, *shares) for score, start, *shares in best.values()), strict=True)
                    yield pa.RecordBatch.from_arrays([ids, items_found, *map(pa.array, rest)], COLUMNS)

        one = texts.mapInArrow(search, schema)
        found = one if found is None else found.union(one)
    return found


def with_frequencies(items: DataFrame) -> DataFrame:
    """Items that have words, with ``n_words`` and, in ``words``, how many of all items hold each word."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words_of(q.as_py()) + words_of(a.as_py()) for q, a in zip(batch["question"], batch["answer"], strict=True)]
            words = pa.array([list(dict.fromkeys(w)) for w in found], pa.list_(pa.binary()))
            sizes = pa.array(map(len, found), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sizes, words], [*batch.schema.names, "n_words", "own"])

    own = items.select(F.col("item_id").cast("long"), *(F.col(c).cast("string") for c in ("question", "answer")))
    split_ = own.mapInArrow(split, "item_id long, question string, answer string, n_words long, own array<binary>")
    numbered = checkpointed(split_.where("n_words > 0").withColumn("row", F.monotonically_increasing_id()))
    each = numbered.select("row", F.explode("own").alias("word"))
    words = (
        each.join(each.groupBy("word").agg(F.count(F.lit(1)).alias("held")), "word")
        .groupBy("row").agg(F.collect_list(F.struct("word", "held")).alias("words"))
    )
    return checkpointed(numbered.join(words, "row").select("item_id", "question", "answer", "n_words", "words"))


def _batches(column: pa.Array, reach: int) -> Iterator[list[tuple[int, int, list[bytes]]]]:
    """``(row, words before, words)`` of whole texts, about :data:`BATCH_WORDS` words at a time.

    A longer text comes in several segments, each with the first ``reach`` words
    of the next, so that every passage lies whole in one.
    """
    step = -(-BATCH_WORDS // reach) * reach
    segments, size = [], 0
    for row, text in enumerate(column):
        rest, before, held = (text.as_py() or "").encode().translate(FOLDED), 0, []
        while True:
            *words, rest = [*rest.split(None, step + reach - len(held)), b""][: step + reach - len(held) + 1]
            words = held + words
            segments.append((row, before, words))
            size += len(words)
            if size >= BATCH_WORDS:
                yield segments
                segments, size = [], 0
            if not rest:
                break
            before, held = before + step, words[step:]
    if segments:
        yield segments


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items; sentences at the end that have five words or more are the answer."""
    items = read_table(spark, tables_dir, "benchmark")
    parts = r"(?s)^(.*[.!?])\s+((?:\S+\s+){4,}\S+)\s*$"
    answer = F.regexp_extract("text", parts, 2)
    question = F.when(answer != "", F.regexp_extract("text", parts, 1)).otherwise(F.col("text"))
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain a test item."""
    return without_ids(docs, checkpointed(leaks(docs, items).select("doc_id").distinct()))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items that stand in documents."""
    return leaks(read_table(spark, tables_dir, "documents"), benchmark_items(spark, tables_dir))
