"""Quality scores from a factorisation machine.

A text is a set of features: its hashed words, and its structure statistics and
metadata in steps (shares of capitals, digits, signs and repeated words, lengths
of text, lines and words).  The machine gives every feature a weight and a short
vector; two features that occur together add the product of their vectors.  The
sum over all pairs takes linear time, because it is half of the squared sum less
the sum of squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedframe.session import ensure_importable

WORD_BUCKETS = 1 << 16
STEPS = 24
STATISTICS = 13
FEATURES = WORD_BUCKETS + STATISTICS * STEPS
FACTORS = 6
#: Labelled rows that the model is fitted on at most; those with the smallest hashes are taken.
FIT_ROWS = 20_000
FIT_STEPS = 1200
BATCH = 100

#: Classes of bytes: 0 small letter or beyond ASCII, 1 capital, 2 digit, 3 blank, 4 line end, 5 sentence sign, 6 other.
CLASS = np.full(256, 6, dtype=np.uint8)
CLASS[0x61:0x7B] = CLASS[0x80:] = 0
CLASS[0x41:0x5B] = 1
CLASS[0x30:0x3A] = 2
CLASS[[0x20, 0x09]] = 3
CLASS[[0x0A, 0x0D]] = 4
CLASS[[ord(c) for c in ".,;:?'"]] = 5


def features(text: str | None, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text and their values; statistics weigh as much as all words together."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    split = raw.lower().split()
    hashes = np.fromiter(map(zlib.crc32, split), dtype=np.uint32, count=len(split))
    distinct = np.unique(hashes)
    counts = np.bincount(CLASS[np.frombuffer(raw, dtype=np.uint8)], minlength=7)
    size, n_words = max(1, len(raw)), max(1, len(split))
    lines = raw.split(b"\n")
    neighbours = np.unique(hashes[1:].astype(np.uint64) << np.uint64(32) | hashes[:-1]) if len(split) > 1 else distinct
    shares = [
        counts[1] / size,
        counts[2] / size,
        counts[5] / size,
        counts[6] / size,
        len(distinct) / n_words,
        len(neighbours) / max(1, len(split) - 1),
        1 - len(set(lines)) / len(lines),
        raw.count(b"!") / n_words,
        raw.count(b"|") / n_words,
    ]
    known = n_chars is not None and n_chars == n_chars
    lengths = [len(split), size / n_words * 8, size / len(lines), (n_chars if known else len(text or "")) + 1]
    # Shares step finely near 0, lengths with each factor of the square root of 2.
    steps = [int(np.sqrt(max(0.0, s)) * (STEPS - 1)) for s in shares] + [int(2 * np.log2(max(1, n))) for n in lengths]
    fixed = WORD_BUCKETS + np.arange(STATISTICS) * STEPS + np.clip(steps, 0, STEPS - 1)
    numbers = np.unique(distinct % WORD_BUCKETS)
    values = np.full(len(numbers) + STATISTICS, 1 / np.sqrt(STATISTICS))
    values[: len(numbers)] = 1 / np.sqrt(max(1, len(numbers)))
    return np.concatenate([numbers, fixed]).astype(np.int64), values


@dataclass
class FactorisationMachine:
    """Weights and vectors of all features."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of many texts, and their sums of vectors; ``starts`` is where each text's features begin."""
        parts = self.vectors[numbers] * values[:, None]
        sums = np.add.reduceat(parts, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(parts**2, starts)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[numbers] * values, starts) + pairs, sums

    def scores(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The probability of good quality for each text's features."""
        numbers, values, starts = together(rows)
        return 1 / (1 + np.exp(-np.clip(self.raw(numbers, values, starts)[0], -30, 30)))


def together(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of several texts in one line, and where each text begins."""
    lengths = np.array([len(numbers) for numbers, _ in rows])
    return np.concatenate([n for n, _ in rows]), np.concatenate([v for _, v in rows]), np.cumsum(lengths) - lengths


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
    """Fit by gradient steps on the log loss, each feature at its own pace (AdaGrad)."""
    random = np.random.default_rng(7)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    model = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(FEATURES), random.normal(0, 0.05, (FEATURES, FACTORS))
    )
    pace_w, pace_v = np.full(FEATURES, 1e-3), np.full((FEATURES, FACTORS), 1e-3)
    order = np.zeros(0, dtype=np.int64)
    for _ in range(FIT_STEPS if 0 < labels.sum() < len(labels) else 0):
        if len(order) < BATCH:
            order = np.append(order, random.permutation(len(rows)))
        own, order = order[:BATCH], order[BATCH:]
        numbers, values, starts = together([rows[i] for i in own])
        logits, sums = model.raw(numbers, values, starts)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[own]) / len(own)
        text = np.repeat(np.arange(len(own)), np.diff(np.append(starts, len(numbers))))
        used, place = np.unique(numbers, return_inverse=True)
        step_w = np.bincount(place, error[text] * values)
        inner = (error[text] * values)[:, None] * (sums[text] - model.vectors[numbers] * values[:, None])
        step_v = np.stack([np.bincount(place, inner[:, f]) for f in range(FACTORS)], axis=1)
        step_w += 1e-5 * model.weights[used]
        step_v += 1e-5 * model.vectors[used]
        pace_w[used] += step_w**2
        pace_v[used] += step_v**2
        model.weights[used] -= 0.1 * step_w / np.sqrt(pace_w[used])
        model.vectors[used] -= 0.03 * step_v / np.sqrt(pace_v[used])
        model.bias -= 0.1 * float(error.sum())
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> FactorisationMachine:
    """Fit a model on labelled documents.

    ``labels`` has doc_id and quality (0 or 1).  At most ``fit_rows`` of its
    rows are used, spread evenly by a hash of doc_id; null labels and ids are
    left out.  With labels of one kind or none, all texts get the same score.
    """
    ensure_importable(docs.sparkSession)
    chosen = (
        labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_rows)
    )

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t, n) for t, n in zip(batch["text"], batch["n_chars"], strict=True)]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].array,
                    "quality": batch["quality"].array,
                    "numbers": [n.astype("<i4").tobytes() for n, _ in found],
                    "values": [v.astype("<f4").tobytes() for _, v in found],
                }
            )

    rows = (
        docs.select("doc_id", "text", "n_chars")
        .join(F.broadcast(chosen), "doc_id")  # bounded by fit_rows
        .mapInPandas(extract, "doc_id long, quality int, numbers binary, values binary")
        .toPandas()
        .sort_values(["doc_id", "quality", "numbers"])
    )
    found = [
        (np.frombuffer(n, "<i4").astype(np.int64), np.frombuffer(v, "<f4").astype(np.float64))
        for n, v in zip(rows["numbers"], rows["values"], strict=True)
    ]
    return fit(found, rows["quality"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add score (0 to 1, higher for better texts) to ``docs``, from text and n_chars only.

    Null and empty texts are scored by their statistics.  All rows and other
    columns stay; a column named score is replaced.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series, n_chars: pd.Series) -> pd.Series:
        parts = [np.zeros(0)]
        for at in range(0, len(texts), 500):
            found = [features(t, n) for t, n in zip(texts[at : at + 500], n_chars[at : at + 500], strict=True)]
            parts.append(shared.value.scores(found))
        return pd.Series(np.concatenate(parts))

    return docs.withColumn("score", score("text", "n_chars"))
