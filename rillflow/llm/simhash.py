"""SimHash near-duplicates: fingerprints compared exactly, tile by tile.

A tile holds fingerprints with the same number of one bits.  Two fingerprints
whose numbers differ by more than the radius cannot be within it, so only the
pairs of tiles that are close enough are compared.  A tile has a fixed maximum
size; the work is spread over one task group per pair of tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.components import connected_components
from rillflow.llm.tables import bound_batches, checkpointed, without_ids
from rillflow.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS = 64
TILE_ROWS = 32_768
# Rows and columns compared at a time; the bits of such a block fit in a core's cache.
BLOCK = (64, 2_048)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as unsigned 64 bits.

    A to Z count as lower case and words end at ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4_096):
        part = np.unpackbits(hashes[at : at + 4_096].view(np.uint8)).reshape(-1, BITS)
        ones += part.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; the fingerprint's bits are held in a long."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, fingerprint long"
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give linked positions, and all that share their labels, the smallest label among them."""
    while True:
        a, b = labels[left], labels[right]
        open_ = a != b
        if not open_.any():
            return labels
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (further := labels[labels] != labels).any():
            labels[further] = labels[labels[further]]


def link_tiles(pair: pd.DataFrame, max_distance: int = MAX_DISTANCE) -> pd.DataFrame:
    """Links that connect all fingerprints of two tiles which lie within the distance.

    ``pair`` holds the rows of the two tiles ``low`` and ``high``, or of one
    tile where they are equal.  Each connected row gets one link, to the
    smallest document of its group, so dense groups don't multiply.
    """
    pair = pair.sort_values("doc_id")
    bits, ids = pair["fingerprint"].to_numpy().view(np.uint64), pair["doc_id"].to_numpy()
    left = np.flatnonzero(pair["tile"] == pair["low"])
    right = np.flatnonzero(pair["tile"] == pair["high"])
    labels = np.arange(len(ids))
    rows, columns = BLOCK
    for i in range(0, len(left), rows):
        own = left[i : i + rows]
        for j in range(0, len(right), columns):
            other = right[j : j + columns]
            near = np.bitwise_count(bits[own][:, None] ^ bits[other]) <= max_distance
            if near.any():
                x, y = np.nonzero(near)
                labels = merge_labels(labels, own[x], other[y])
    linked = np.flatnonzero(labels != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]]})


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(a, b)`` between the documents of distinct fingerprints within the distance.

    Fingerprints with as many one bits are split by hash into tiles of about
    ``tile_rows``; every row goes to each pair of tiles that its own belongs to.
    """
    ones = F.bit_count("fingerprint")
    sizes = {row.ones: row["count"] for row in prints.groupBy(ones.alias("ones")).count().collect()}
    tiles = F.array(*(F.lit(math.ceil(sizes.get(n, 0) / tile_rows)) for n in range(BITS + 1)))

    def tile(n: Column, part: Column) -> Column:
        return F.shiftleft(n.cast("long"), 32) + part

    near = F.filter(
        F.sequence(F.greatest(ones - max_distance, F.lit(0)), F.least(ones + max_distance, F.lit(BITS))),
        lambda n: tiles[n] > 0,
    )
    others = F.flatten(
        F.transform(near, lambda n: F.transform(F.sequence(F.lit(0), tiles[n] - 1), lambda part: tile(n, part)))
    )
    own = tile(ones, F.pmod(F.xxhash64("fingerprint"), tiles[ones]))
    pairs = (
        prints.select("doc_id", "fingerprint", own.alias("tile"), F.explode(others).alias("other"))
        .select("doc_id", "fingerprint", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    )
    return pairs.groupBy("low", "high").applyInPandas(
        lambda pair: link_tiles(pair, max_distance), "a long, b long"
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints within ``max_distance`` bits, itself included.  Documents
    without words all have fingerprint 0 and are linked like any others.  Rows
    with a null ``doc_id`` keep their fingerprint and follow their copies.
    """
    bound_batches(docs.sparkSession)
    prints = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    found = connected_components(near_links(distinct.where("doc_id is not null"), max_distance), "a", "b")
    classes = distinct.join(found, distinct.doc_id == found.id, "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near-duplicates."""
    others = near_duplicates(docs).where("doc_id != component_id")
    return without_ids(docs, checkpointed(others.select("doc_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
