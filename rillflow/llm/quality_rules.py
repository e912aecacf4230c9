"""Quality rules: fixed limits on counts, and a trained n-gram classifier.

The classifier is a logistic regression on hashed word and character n-grams,
trained on labelled documents.  Its scores are turned into probabilities on
labelled documents that it hasn't seen.  Documents are scored in Arrow batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.tables import bound_batches
from rillflow.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
# Least probability of good text for a document to be kept, and to be ranked high.
KEEP, HIGH = 0.5, 0.9

FEATURES = 1 << 14
CHARACTER_SIZES = (3, 5)
# Labelled documents used: those with the smallest hashed ids.  Every fourth calibrates.
TRAINING_DOCUMENTS = 3_000
HELD_OUT = 4
STEPS, PENALTY = 300, 1e-5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated 5-word windows."""
    data = text.encode()
    words = data.split()
    characters = len(text) - (len(data) - sum(map(len, words)))  # white space takes one byte each
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS)), strict=False))
    seen = Counter(windows)
    repeated = 0
    if len(seen) < len(windows):
        covered = 0  # words before this one are counted
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + WINDOW_WORDS - max(covered, at)
                covered = at + WINDOW_WORDS
    return len(words), characters, symbols, len(lines) - len(set(lines)), repeated


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed word and character n-grams, each kind half of the whole."""
    data = text.encode()
    found = np.zeros(FEATURES, np.float32)
    words = np.fromiter(map(crc32, data.split()), np.uint32)
    kinds = [words, words[:-1] * np.uint32(31) + words[1:]] if len(words) else []
    letters = np.frombuffer(data, np.uint8).astype(np.uint32)
    for size in CHARACTER_SIZES:
        if len(letters) >= size:
            code = np.zeros(len(letters) - size + 1, np.uint32)
            for at in range(size):
                code = code * np.uint32(0x01000193) + letters[at : at + len(code)]
            kinds.append(code)
    for salt, codes in enumerate(kinds):
        mixed = (codes + np.uint32(salt)) * np.uint32(0x9E3779B1)
        if len(mixed):
            found += np.bincount(mixed >> np.uint32(18), minlength=FEATURES) / (len(mixed) * len(kinds))
    return np.sqrt(found)


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, text: str) -> float:
        score = float(features(text) @ self.weights) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -50, 50))))


def fit_regression(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated gradient descent; rows of ``x`` have length 1."""
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for step in range(STEPS):
        p = 1 / (1 + np.exp(-(x @ ahead[:-1] + ahead[-1])))
        off = (p - y).astype(np.float32) / len(y)
        slope = np.append(off @ x, off.sum()) + PENALTY * ahead
        now = ahead - 2 * slope
        ahead = now + step / (step + 3) * (now - w)
        w = now
    return w[:-1], float(w[-1])


def calibrate(scores: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities (Platt scaling, by Newton's method)."""
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    x, found = np.stack([scores, np.ones(len(scores))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        change = np.linalg.solve(curve, x.T @ (target - p) - 1e-3 * (found - [1.0, 0.0]))
        found = found + np.clip(change, -2, 2)
    return float(found[0]), float(found[1])


def train(labelled: DataFrame) -> Model | None:
    """Model of a bounded table ``(doc_id, text, quality)``; none unless both labels occur."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(i, features(t or ""), q) for b in batches for i, t, q in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        rows.sort(key=lambda r: r[0])
        x, y = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
        held_out = np.arange(len(y)) % HELD_OUT == 0
        if len({*y[~held_out]}) == 2:
            w, bias = fit_regression(x[~held_out], y[~held_out])
            slope, shift = calibrate(x[held_out] @ w + bias, y[held_out])
            yield pa.RecordBatch.from_pylist([{"weights": w.tobytes(), "bias": bias, "slope": slope, "shift": shift}])

    # A bounded sample, so one task can hold it.
    rows = labelled.select("doc_id", "text", F.col("quality").cast("int")).coalesce(1)
    found = rows.mapInArrow(fit, "weights binary, bias double, slope double, shift double").first()
    return found and Model(np.frombuffer(found.weights, np.float32), found.bias, found.slope, found.shift)


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> DataFrame:
    """At most ``rows`` labelled documents; of several labels of a document the lowest counts."""
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def judge(docs: DataFrame, model: Model | None) -> DataFrame:
    """Counts, ``base_failed``, ``probability`` and ``kept`` for each row of ``docs`` (doc_id, text).

    A null text has no words and so fails the limits.  Without a model the
    probability is null and the limits alone decide.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
            p = pa.array([model and model.probability(t) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, counts.T.copy()), p], ["doc_id", *COUNTS, "probability"])

    bound_batches(docs.sparkSession)
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", probability double"
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    p = F.coalesce("probability", F.lit(1.0))
    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, schema)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated)
        .withColumn("kept", ~F.col("base_failed") & (p >= KEEP))
        .withColumn("high", F.col("kept") & (p >= HIGH))
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge(docs, train(training_rows(docs, read_table(spark, tables_dir, "labels"))))
