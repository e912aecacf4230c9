"""Secret scan: known credential forms, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples.  A long token is reported when
the first explains it clearly better than the second.  Everything is built-in
column functions: a document is scanned where it is read, without a shuffle.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.sources.tables import read_table

# Known forms: pattern, group whose length counts, least length.
KNOWN_FORMS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# What the Markov models judge: long tokens of the characters that keys are made of.
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
CHARACTERS = 128
# Documents whose words stand for ordinary text in the training samples.
SAMPLE_DOCUMENTS = 200
# Least log-likelihood ratio, in all and for each character.
LEAST_RATIO = 12.0
LEAST_RATIO_PER_CHARACTER = 0.5
REDACTED = "[REDACTED]"
# Matches of a text that are put in place together.
BLOCK_MATCHES = 256


def labelled_samples(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``(sample, is_random)``: digests of document ids, and identifiers made of document words.

    The sample is the ``documents`` rows with the smallest hashed id.  Digests
    are uniformly random characters, as keys are; ordinary identifiers are
    words, alone, numbered, or joined by marks or capitals.
    """
    few = docs.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    digest = F.sha2(F.col("doc_id").cast("string"), 512)
    keys = F.array(F.substring(digest, 1, 64), F.base64(F.unhex(digest)), F.upper(F.substring(digest, 1, 32)))
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]+"), 0)
    numbered = F.transform(words, lambda w, i: F.concat(w, F.lit("_"), (i % 100).cast("string")))
    joined = F.array(F.array_join(words, "_"), F.array_join(F.transform(words, F.initcap), ""))
    ordinary = F.concat(words, numbered, joined)
    return (
        few.where("doc_id is not null").select(F.explode(keys).alias("sample"), F.lit(True).alias("is_random"))
        .union(few.select(F.explode(ordinary), F.lit(False)))
    )


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, random against ordinary.

    The ratio of the pair ``a``, ``b`` stands at ``128 * code(a) + code(b)``.
    A kind without samples counts as uniform.
    """
    codes = F.transform(F.split("sample", ""), lambda c: F.ascii(c))
    pairs = F.arrays_zip(
        F.slice(codes, 1, F.greatest(F.size(codes) - 1, F.lit(0))).alias("a"),
        F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))).alias("b"),
    )
    counted = (
        samples.where("sample is not null").select("is_random", F.explode(pairs).alias("pair"))
        .where(f"pair.a < {CHARACTERS} and pair.b < {CHARACTERS}")
        .groupBy("is_random", "pair").count().collect()
    )
    counts, totals = defaultdict(int), defaultdict(int)
    for row in counted:
        counts[row.is_random, row.pair.a, row.pair.b] = row["count"]
        totals[row.is_random, row.pair.a] += row["count"]

    def log_p(is_random: bool, a: int, b: int) -> float:
        return math.log((counts[is_random, a, b] + 0.5) / (totals[is_random, a] + 0.5 * 64))

    every = range(CHARACTERS)
    return [round(log_p(True, a, b) - log_p(False, a, b), 4) for a in every for b in every]


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def in_blocks(of: Column) -> Column:
    """The array cut into arrays of :data:`BLOCK_MATCHES`.

    Adding to an array copies it, so results are gathered block by block:
    the time for a text then grows with its matches, not with their square.
    """

    def cut(of: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(of), F.lit(1)), F.lit(BLOCK_MATCHES))
        return F.transform(starts, lambda at: F.slice(of, at, BLOCK_MATCHES))

    return once(of, cut)


def matches(text: Column, found: Column, pattern: str) -> Column:
    """Start, end (exclusive, in code points) and text of each match in ``found``.

    The text between the matches gives their places.
    """
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")
    gaps = F.split(text, pattern, -1)
    each = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("found")))

    def end(places: Column) -> Column:
        return F.try_element_at(places, F.lit(-1))["end"]

    def add_block(blocks: Column, block: Column) -> Column:
        def add(places: Column, m: Column) -> Column:
            before = F.coalesce(end(places), end(F.try_element_at(blocks, F.lit(-1))), F.lit(0))
            start = before + m["gap"]
            own = F.struct(start.alias("start"), (start + F.length(m["found"])).alias("end"), m["found"].alias("found"))
            return F.concat(places, F.array(own))

        return F.concat(blocks, F.array(F.aggregate(block, empty, add)))

    placed = F.flatten(F.aggregate(in_blocks(each), F.array().cast("array<array<struct<start:int,end:int,found:string>>>"), add_block))
    return F.when(F.size(found) > 0, placed).otherwise(empty)


def looks_random(token: Column, ratios: list[float]) -> Column:
    """Whether the model of random strings explains ``token`` clearly better."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last"))
    ratio = F.aggregate(
        codes, start,
        lambda s, c: F.struct(
            (s["sum"] + F.when(s["last"] < 0, 0.0).otherwise(table[s["last"] * CHARACTERS + c])).alias("sum"),
            c.alias("last"),
        ),
        lambda s: s["sum"],
    )
    return (ratio >= LEAST_RATIO) & (ratio >= LEAST_RATIO_PER_CHARACTER * F.length(token))


def kind_spans(kind: str, rank: int, ratios: list[float]) -> Column:
    """Spans of one kind, from its matches in ``secret_found_<kind>``."""
    pattern, group, least = KNOWN_FORMS.get(kind, (TOKEN, 0, 0))

    def holds(m: Column) -> Column:
        if kind not in KNOWN_FORMS:
            return looks_random(m["found"], ratios)
        return F.length(F.regexp_extract(m["found"], pattern, group)) >= least

    def span(m: Column) -> Column:
        return F.struct(m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind).alias("kind"))

    return F.transform(F.filter(f"secret_found_{kind}", holds), span)


def with_spans(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with ``secret_spans``: an array of (start, rank, end, kind), by start and then kind.

    Kinds are those of :data:`KNOWN_FORMS` in their order, then ``random``.
    Spans of different kinds may overlap.  A null text has none.  Working
    columns replace columns of the same names.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kinds = {**KNOWN_FORMS, "random": (TOKEN, 0, 0)}
    kept = [c for c in docs.columns if c != "secret_spans" and not c.startswith("secret_found_")]
    # Each step is a projection of its own, so that no pattern is searched twice.
    df = docs.select(*kept, *(F.regexp_extract_all(text, F.lit(p), 0).alias(f"secret_found_{k}") for k, (p, _, _) in kinds.items()))
    df = df.withColumns({f"secret_found_{k}": matches(text, F.col(f"secret_found_{k}"), p) for k, (p, _, _) in kinds.items()})
    spans = [kind_spans(kind, rank, ratios) for rank, kind in enumerate(kinds)]
    return df.select(*kept, F.array_sort(F.concat(*spans)).alias("secret_spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by one mark."""
    nothing = F.array().cast("array<string>")

    def add_block(done: Column, block: Column) -> Column:
        # A place in a text is found by counting from its start, so each block has a piece of its own.
        base = done["at"]
        piece = F.substr(text, base + 1, F.greatest(F.array_max(block["end"]) - base, F.lit(0)))

        def with_piece(piece: Column) -> Column:
            def add(part: Column, span: Column) -> Column:
                before = F.substr(piece, part["at"] - base + 1, span["start"] - part["at"])
                more = F.when(span["start"] >= part["at"], F.concat(part["parts"], F.array(before, F.lit(REDACTED))))
                return F.struct(F.greatest(part["at"], span["end"]).alias("at"), more.otherwise(part["parts"]).alias("parts"))

            start = F.struct(base.alias("at"), nothing.alias("parts"))
            return F.aggregate(block, start, add, lambda part: F.struct(
                part["at"].alias("at"), F.concat(done["parts"], F.array(F.array_join(part["parts"], ""))).alias("parts")
            ))

        return once(piece, with_piece)

    start = F.struct(F.lit(0).alias("at"), nothing.alias("parts"))
    whole = F.aggregate(
        in_blocks(spans), start, add_block, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1))
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced and ``n_chars``, where present, counted anew."""
    found = with_spans(docs, train(labelled_samples(docs)))
    found = found.withColumn("text", redacted(F.col("text"), F.col("secret_spans")))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("secret_spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        found = found.withColumn("n_chars", changed.otherwise(F.col("n_chars")))
    return found.select(*docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the known forms and places of all secrets, for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.col("secret_spans")

    def listed(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter(spans, lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return with_spans(docs, train(labelled_samples(docs))).select(
        "doc_id", *map(count, KNOWN_FORMS), F.sha2(listed(known), 256).alias("base_sha256"), listed(spans).alias("spans")
    )
