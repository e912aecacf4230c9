"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

The model predicts each word from the one before it (interpolated modified
Kneser-Ney).  A word is a run of ASCII letters in either case, digits and
non-ASCII characters, or one other character.  The model is a table with a
weight for each word and word pair of the trusted text, so it grows with it.
Weights are such that the log probability of a text is the sum over its words
and pairs, where those that the table lacks count nothing:

* a pair weighs how much likelier it is than its word alone;
* a word weighs how much likelier it is than an unknown one, and what it leaves
  to unseen pairs as the word before.

So a text is scored by one join of its words and pairs with the table, dealt by
their hashes.  The texts take turns in a few portions, so that the disk holds the
shuffled words and pairs of one portion at a time.  Two parts of fixed size spare
most of that join: every task holds the weights of the most frequent entries, and
a bit map that tells most entries that the table lacks.  Neither changes a result.

Half of the trusted documents train the model, the others set the thresholds: a
document is kept when its perplexity is at most the chosen quantile of those of
its language.  A language without any isn't judged.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.tables import (
    BLOCK_BYTES,
    bound_batches,
    short_lived_shuffles,
    stored,
    temporary_folder,
    text_blocks,
    with_ids,
)
from rillflow.sources.tables import read_table

# Share of held-out trusted documents that the threshold of their language keeps.
KEEP_QUANTILE = 0.995
# A threshold set by n documents is raised by this share / n: the fewer, the less they show of the range.
WIDENING = 2.0
# What the lowest order leaves over is spread over this many words.
VOCABULARY = 1 << 20
# Entries that every task holds (16 bytes each).
HEAD_ENTRIES = 1 << 18
# Bits of the map of known entries (32 MB).
KNOWN_BITS = 1 << 28
# Portions of the texts that are scored one after another; each reads the whole table of weights.
PORTIONS = 4

SPACE, WORD, SYMBOL = range(3)
TEXT_START, TEXT_END = np.array([0x5851F42D4C957F2D, 0x14057B7EF767814F], np.uint64)
PAIR_CODE = "(shiftleft(before, 1) | shiftrightunsigned(before, 63)) ^ word"


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Kind of each byte value, and a random number for it that both cases of a letter share."""
    kinds = np.full(256, SYMBOL, np.uint8)
    kinds[list(b" \t\n\v\f\r")] = SPACE
    kinds[list((string.ascii_letters + string.digits).encode())] = WORD
    kinds[128:] = WORD
    numbers = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64)
    numbers[list(string.ascii_uppercase.encode())] = numbers[list(string.ascii_lowercase.encode())]
    numbers[kinds == SPACE] = 0
    return kinds, numbers


KINDS, NUMBERS = _byte_tables()


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly over their range."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in the texts ``data[bounds[i]:bounds[i + 1]]``."""
    kinds = KINDS[data]
    begins = kinds == SYMBOL
    begins[1:] |= (kinds[1:] == WORD) & (kinds[:-1] != WORD)
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    begins[firsts] = kinds[firsts] != SPACE
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    # A long text is hashed in runs of whole words, as each byte takes some 30 bytes here.
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_BYTES)))
        end = starts[last] if last < len(starts) else len(data)
        own = starts[first:last]
        lengths = np.diff(own, append=end)
        places = np.arange(own[0], end) - np.repeat(own, lengths)
        powers = np.full(lengths.max(), 0xD6E8FEB86659FD93, np.uint64).cumprod(dtype=np.uint64)
        hashes[first:last] = np.add.reduceat(NUMBERS[data[own[0] : end]] * powers[places], own - own[0])
        first = last
    return starts, mixed(hashes)


@dataclass(frozen=True)
class WordPairs:
    """Consecutive words of texts, their ends included; texts without a word have none."""

    text: np.ndarray
    before: np.ndarray
    word: np.ndarray

    @property
    def codes(self) -> np.ndarray:
        """Both hashes in one; ``PAIR_CODE`` is the same in SQL."""
        return (self.before << np.uint64(1) | self.before >> np.uint64(63)) ^ self.word


def word_pairs(data: np.ndarray, bounds: np.ndarray) -> WordPairs:
    starts, hashes = word_hashes(data, bounds)
    text = np.searchsorted(bounds, starts, "right") - 1
    full, counts = np.unique(text, return_counts=True)
    ends = np.cumsum(counts)
    before = np.insert(hashes, ends - counts, TEXT_START)
    word = np.insert(hashes, ends, TEXT_END)
    return WordPairs(np.repeat(full, counts + 1), before, word)


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, bounds in text_blocks(batch.column(0)):
            pairs = word_pairs(data, bounds)
            _, at, n = np.unique(pairs.codes, return_index=True, return_counts=True)
            columns = [signed(pairs.before[at]), signed(pairs.word[at]), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["before", "word", "n"])


def discounts(seen: list[int]) -> list[float]:
    """Discounts for counts of 1, 2 and 3 or more, from how many entries occur 1 to 4 times."""
    n1, n2, n3, n4 = seen
    if not n1 or not n2:
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 0.5]
    return [min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1)]


def discount_of(counts: DataFrame) -> Column:
    """Discount of each row's ``n``."""
    seen = counts.agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).first()
    one, two, more = discounts(list(seen))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


@dataclass(frozen=True)
class Model:
    """``weights`` has all entries (code, uses, weight); the arrays are what every task holds."""

    weights: DataFrame
    unknown: float
    head_codes: np.ndarray
    head_weights: np.ndarray
    known: np.ndarray


def train(texts: DataFrame) -> Model | None:
    """Model of the single text column of ``texts``; none if that has no word."""
    with temporary_folder(texts.sparkSession) as folder:
        found = word_weights(texts, folder)
    if found is None:
        return None
    weights, unknown = found
    head = weights.where(most_used(weights)).select("code", "weight").toArrow()
    codes = head["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return Model(weights, unknown, codes[order], head["weight"].to_numpy()[order], known_entries(weights))


def word_weights(texts: DataFrame, folder: str) -> tuple[DataFrame, float] | None:
    """Stored weights of all entries, and the probability of an unknown word; counts are kept in ``folder``."""
    counted = texts.mapInArrow(count_pairs, "before long, word long, n long")
    pairs = stored(counted.groupBy("before", "word").agg(F.sum("n").alias("n")), folder)
    if pairs.isEmpty():
        return None
    # Alone, a word counts once for each word seen before it.
    alone = stored(pairs.groupBy("word").agg(F.count("*").alias("n"), F.sum("n").alias("uses")), folder)
    taken = discount_of(alone)
    total, left = alone.agg(F.sum("n"), F.sum(taken)).first()
    unknown = left / total / VOCABULARY
    alone = alone.select("word", "uses", ((F.col("n") - taken) / total + unknown).alias("p"))
    taken = discount_of(pairs)
    # left / total is the share that a word leaves to the words alone.
    contexts = pairs.groupBy("before").agg(F.sum("n").alias("total"), F.sum(taken).alias("left"))
    words = stored(
        alone.join(contexts, F.col("word") == F.col("before"), "full").select(
            F.coalesce("word", "before").alias("code"), F.coalesce("uses", "total").alias("uses"), "p", "left", "total"
        ),
        folder,
    )
    frequent = most_used(words)
    known_pairs = with_entry(with_entry(pairs, "before", "left", words, frequent), "word", "p", words, frequent)
    of_pairs = known_pairs.select(
        F.expr(PAIR_CODE).alias("code"),
        F.col("n").alias("uses"),
        F.log1p((F.col("n") - taken) / (F.col("left") * F.col("p"))).alias("weight"),
    )
    likelier, leaves = F.log(F.col("p") / unknown), F.log(F.col("left") / F.col("total"))
    of_words = words.select("code", "uses", (F.coalesce(likelier, F.lit(0.0)) + F.coalesce(leaves, F.lit(0.0))).alias("weight"))
    return stored(of_pairs.union(of_words)), unknown


def most_used(entries: DataFrame) -> Column:
    """Condition that holds for the rows of ``entries`` with most ``uses``, HEAD_ENTRIES at most."""
    level = F.floor(F.log2("uses") * 8)  # 8 levels a doubling
    sizes = sorted(entries.groupBy(level.alias("level")).count().collect(), reverse=True)
    fits = np.cumsum([r["count"] for r in sizes]) <= HEAD_ENTRIES
    lowest = min((r.level for r, fit in zip(sizes, fits) if fit), default=None)
    return F.lit(False) if lowest is None else level >= lowest


def with_entry(pairs: DataFrame, column: str, value: str, words: DataFrame, frequent: Column) -> DataFrame:
    """``pairs`` with the ``value`` that ``words`` has for the word in ``column``.

    Frequent words, whose pairs would gather in few tasks, are sent to the pairs.
    """
    head, rest = (
        words.where(part).select(F.col("code").alias(column), value) for part in (frequent, ~frequent)
    )
    head = F.broadcast(head)
    return pairs.join(head, column).unionByName(pairs.join(head, column, "left_anti").join(rest, column))


def known_entries(weights: DataFrame) -> np.ndarray:
    """Bit map with a bit set for each entry's code, in words of 64 bits."""
    place = F.col("code").bitwiseAND(KNOWN_BITS - 1)
    bit = F.expr("shiftleft(1L, cast(code & 63 AS int))")
    found = weights.groupBy(F.shiftright(place, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    known = np.zeros(KNOWN_BITS // 64, np.uint64)
    known[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return known


def perplexities(texts: DataFrame, model: Model) -> DataFrame:
    """``(key, perplexity)`` of the texts in ``texts`` (key, text) that have a word.

    Rows with one key must hold one text; they count as one.
    """
    shared = texts.sparkSession.sparkContext.broadcast((model.head_codes, model.head_weights, model.known))
    unknown = np.log(model.unknown)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with its length and what the task knows, and one for each entry to look up."""
        codes, weights, known = shared.value
        for batch in batches:
            keys, first = batch.column(0).to_numpy(), 0
            for data, bounds in text_blocks(batch.column(1)):
                pairs = word_pairs(data, bounds)
                n = np.bincount(pairs.text, minlength=len(bounds) - 1)
                sums = n * unknown
                rest = []
                # A text's start is looked up as the word before; its end only as a word.
                ends = pairs.word == TEXT_END
                for text, code in (
                    (pairs.text, pairs.codes), (pairs.text, pairs.before), (pairs.text[ends], pairs.word[ends]),
                ):
                    at = np.searchsorted(codes, code)
                    at[at == len(codes)] = 0
                    held = codes[at] == code if len(codes) else np.zeros(len(code), bool)
                    sums += np.bincount(text[held], weights[at[held]], len(sums))
                    place = code & np.uint64(KNOWN_BITS - 1)
                    maybe = (known[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool) & ~held
                    rest.append((text[maybe], code[maybe]))
                text, code = map(np.concatenate, zip(*rest))
                order = np.lexsort((code, text))
                text, code = text[order], code[order]
                new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (code[1:] != code[:-1])][: len(text)])
                full = np.flatnonzero(n)
                own = keys[first : first + len(n)]
                first += len(n)
                columns = [
                    pa.array(np.r_[own[full], own[text[new]]]),
                    # Rows of texts find no entry; their place only spreads them.
                    signed(np.r_[mixed(own[full].view(np.uint64) + full.astype(np.uint64)), code[new]]),
                    pa.array(np.r_[n[full], np.diff(new, append=len(text))]),
                    pa.array(np.r_[sums[full], np.zeros(len(new))], mask=np.arange(len(full) + len(new)) >= len(full)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "code", "n", "known"])

    log_p = F.coalesce("known", F.col("n") * F.col("weight"))
    perplexity = F.exp(-F.sum(log_p) / F.sum(F.when(F.col("known").isNotNull(), F.col("n")))).alias("perplexity")
    # Each code has one weight, so the table is dealt evenly and a share fits a task unsorted.
    weights = model.weights.select("code", "weight").hint("shuffle_hash")
    scored = []
    for number in range(PORTIONS):
        portion = texts.where(F.pmod(texts.columns[0], F.lit(PORTIONS)) == number)
        found = portion.mapInArrow(parts, "key long, code long, n long, known double")
        scored.append(stored(found.join(weights, "code", "left").groupBy("key").agg(perplexity)))
    shared.destroy()
    return reduce(DataFrame.union, scored)


def thresholds(scored: DataFrame, quantile: float = KEEP_QUANTILE) -> DataFrame:
    """``(judged_lang, threshold)``: the widened quantile of each language in ``scored`` (lang, perplexity).

    The quantile is the lowest step that at least this share of the documents
    reaches; steps of a thousandth keep the values that one task holds few.
    """
    scored = scored.where("perplexity is not null").withColumn("step", F.ceil(F.log("perplexity") * 1000))
    step = F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY step)")
    most = F.exp(step / 1000) * (1 + WIDENING / F.count("*"))
    return scored.groupBy(F.col("lang").alias("judged_lang")).agg(most.alias("threshold"))


def judge(docs: DataFrame, trusted_ids: DataFrame, quantile: float = KEEP_QUANTILE) -> DataFrame:
    """``docs`` (doc_id, text, lang, ...) with ``perplexity``, ``threshold`` and ``kept``.

    Trusted text is that of the documents in ``trusted_ids``.  Null texts and
    those without a word have no perplexity and are not kept.  Where a language,
    or a null ``lang``, has no trusted text to set a threshold, other documents
    are kept unjudged, with a null threshold.  Columns of ``docs`` with the
    names of the added ones are replaced.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("perplexity", "threshold", "kept")
    has_word = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # With the id in the key, copies of a text don't meet in one task.
    key = F.xxhash64("doc_id", "text")
    score_key = max(docs.columns, key=len) + "_key"  # longer than any name of docs
    with short_lived_shuffles(docs.sparkSession):
        trains = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
        trusted = with_ids(docs.select("doc_id", "lang", "text"), trusted_ids)
        model = train(trusted.where(trains).select("text"))
        if model is None:
            nothing = F.lit(None).cast("double")
            return docs.withColumns({"perplexity": nothing, "threshold": nothing, "kept": has_word})
        scores = perplexities(docs.select(key.alias("key"), "text"), model).withColumnRenamed("key", score_key)
        held_out = trusted.where(~trains).select("lang", key.alias(score_key)).join(scores, score_key)
        by_language = stored(thresholds(held_out, quantile))
    return (
        docs.withColumns({score_key: key, "kept": has_word})
        .join(scores, score_key, "left")
        .join(F.broadcast(by_language), F.col("lang").eqNullSafe(F.col("judged_lang")), "left")  # a row a language
        .withColumn("kept", F.col("kept") & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))
        .select(*docs.columns, "perplexity", "threshold", "kept")
    )


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good text and never as toxic."""
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.expr("bool_or(quality = 1 and toxic = 0)").alias("good"), F.expr("bool_or(toxic = 1)").alias("toxic")
    )
    return labels.where("good and not toxic").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity, threshold and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return judge(docs, trusted_documents(spark, tables_dir)).drop("text")
