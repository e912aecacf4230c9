from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from rillflow.llm import simhash
from rillflow.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def expected(rows):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    groups = plain_components(prints, links)
    return {(i, prints[i], groups[i]) for i in prints}


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "É é"), (6, "é é")]
    for i in range(10, 60, 5):
        text = [draw.choice(words) for _ in range(draw.choice((4, 80, 3_000)))]
        for k in range(5):  # copies with ever more changed words
            text[draw.randrange(len(text))] = f"new{k}"
            rows.append((i + k, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    found = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found} == expected(rows)
    kept = {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()}
    assert kept == {group for _, _, group in expected(rows)}


@pytest.mark.parametrize("tile_rows", [7, 1_000])
def test_tiles_lose_no_link(spark, tile_rows):
    draw = random.Random(tile_rows)
    bits = [draw.getrandbits(64) for _ in range(30)]
    bits += [b ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for b in bits for _ in range(4)]
    prints = {i: b for i, b in enumerate(dict.fromkeys(bits))}
    signed = [(i, b - 2**64 if b >> 63 else b) for i, b in prints.items()]
    table = spark.createDataFrame(signed, "doc_id long, fingerprint long")
    links = [(r.a, r.b) for r in simhash.near_links(table, tile_rows=tile_rows).collect()]
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert plain_components(prints, links) == plain_components(prints, near)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.drop_near_duplicates(docs).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y")
    nodes = {n for pair in links[:-2] for n in pair}
    groups = plain_components(nodes, links[:-2])
    assert {(r.id, r.component) for r in found.collect()} == {(n, g) for n, g in groups.items() if n != g}
