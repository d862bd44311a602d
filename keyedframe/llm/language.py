"""Language identification by naive Bayes over hashed character n-grams.

Learning counts, for each language, how often each bucket of hashed n-grams of
one to three characters occurs in all labelled texts.  Scoring adds the log
probabilities of all n-grams of a text for each language at once, in numpy,
from a matrix that every executor holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedframe.llm.storage import stored, unused
from keyedframe.session import ensure_importable

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
#: Languages whose log probabilities are in memory at once (a matrix of 52 MB at most).
AT_ONCE = 400
#: Languages that a task counts before it passes the counts on (17 MB).
COUNTED = 64
#: Characters that are hashed at once.
RUN = 100_000
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """N-gram counts of the learned languages: one stored row for each, with the part it belongs to."""

    counts: DataFrame
    texts: int
    parts: int

    def part(self, number: int) -> Matrix:
        """The log probabilities of up to AT_ONCE languages."""
        rows = sorted(self.counts.where(F.col("part") == number).collect(), key=lambda row: row["lang"])
        totals = np.zeros((len(rows), BUCKETS + 1))
        for total, row in zip(totals, rows, strict=True):
            total[row["bucket"]] = row["n"]
        seen = totals[:, :BUCKETS] + 0.5
        probability = np.log(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32)
        return Matrix([row["lang"] for row in rows], np.log(totals[:, BUCKETS] / self.texts), probability)


@dataclass
class Matrix:
    """Log probabilities of every n-gram bucket (columns) in some languages (rows)."""

    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray


def runs(texts: Iterable[str]) -> Iterator[tuple[list[int], list[str]]]:
    """The texts in lower case, in lists of about RUN characters, with the number of each text.

    A long text is cut into pieces.  The last two characters of a piece belong to
    the next one; two line ends follow each text.
    """
    numbers, held, size = [], [], 0
    for i, text in enumerate(texts):
        text = text.lower() + "\n\n"
        for at in range(0, len(text) - 2, RUN):
            piece = text[at : at + RUN + 2]
            numbers.append(i)
            held.append(piece)
            size += len(piece)
            if size >= RUN:
                yield numbers, held
                numbers, held, size = [], [], 0
    if held:
        yield numbers, held


def buckets(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that begin at each character, a row for each order, and the lengths of the pieces.

    None begins at the last two characters of a piece, so no n-gram sees two texts.
    """
    chars = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.array([len(piece) for piece in pieces])
    own = np.ones(len(chars), dtype=bool)
    own[np.cumsum(lengths) - 1] = own[np.cumsum(lengths) - 2] = False
    mixed, rows = np.zeros(len(chars), dtype=np.uint32), []
    for order in ORDERS:
        mixed = (mixed[: len(chars) - order + 1] ^ chars[order - 1 :]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        rows.append((mixed & np.uint32(BUCKETS - 1))[own[: len(mixed)]])
    return np.array(rows), lengths - 2


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows whose text and lang are not null.

    Every row counts, repeated ones too.  Without any row the model knows no
    language and finds every text undetermined.
    """
    ensure_importable(labelled.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                if len(totals) >= COUNTED and lang not in totals:
                    yield from frames(totals)
                    totals.clear()
                total = totals.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                total[BUCKETS] += len(texts)
                for _, pieces in runs(texts):
                    total[:BUCKETS] += np.bincount(buckets(pieces)[0].ravel(), minlength=BUCKETS)
        yield from frames(totals)

    def frames(totals: dict[str, np.ndarray]) -> Iterator[pd.DataFrame]:
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # One row for each language, with at most one count for each bucket.
    sums = counts.groupBy("lang").agg(F.collect_list("bucket").alias("bucket"), F.collect_list("n").alias("n"))
    languages = stored(sums, "languages")
    number = F.row_number().over(Window.orderBy("lang")) - 1
    parts = languages.select("lang", F.floor(number / AT_ONCE).cast("int").alias("part"))
    texts = F.sum(F.element_at("n", F.array_position("bucket", F.lit(BUCKETS)).cast("int")))
    found, total = languages.agg(F.count("*"), texts).first()
    return LanguageModel(languages.join(parts, "lang"), total or 0, -(-found // AT_ONCE))


def score_texts(model: Matrix, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts that have letters: the best language's row, its log score, and the sum of all scores relative to it.

    N-grams of one text depend on each other, which makes plain posteriors 0 or
    1; the log probabilities are therefore divided by the root of their number.
    """
    sums = np.tile(model.prior, (len(texts), 1))
    lengths = np.zeros(len(texts))
    for numbers, pieces in runs(texts):
        grams, sizes = buckets(pieces)
        np.add.at(lengths, numbers, sizes)
        starts = np.cumsum(sizes) - sizes
        for k, row in enumerate(model.log_probability):
            per_char = row[grams[0]]
            for order in grams[1:]:
                per_char += row[order]
            np.add.at(sums[:, k], numbers, np.add.reduceat(per_char, starts, dtype=np.float64))
    sums /= np.sqrt(len(ORDERS) * lengths)[:, None]
    best = sums.argmax(axis=1)
    top = sums[np.arange(len(texts)), best]
    return best, top, np.exp(sums - top[:, None]).sum(axis=1)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to ``docs``, which needs a text column.

    lang_pred is a learned language, or ``und`` with score 0 when the text is
    null or has no letter or the model is empty.  Equal probabilities go to the
    language that comes first by name.  All rows and other columns stay; columns
    named lang_pred or score are replaced.  More than AT_ONCE languages are
    compared in several passes.
    """
    ensure_importable(docs.sparkSession)
    found = docs.drop("lang_pred", "score")
    held = unused(found, "language")
    found = found.withColumn(held, F.lit(None).cast("struct<lang string, top double, total double>"))
    for number in range(model.parts):
        found = found.withColumn(held, compared(docs.sparkSession, model.part(number))("text", held))
        if number < model.parts - 1:
            found = stored(found, "compared-languages")
    score = F.coalesce(1 / F.col(held)["total"], F.lit(0.0))
    return found.select(
        *docs.drop("lang_pred", "score").columns,
        F.coalesce(F.col(held)["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        score.alias("score"),
    )


def compared(spark: SparkSession, part: Matrix) -> Callable[..., Column]:
    """A function that compares texts with some languages, and these with the best of earlier ones."""
    shared = spark.sparkContext.broadcast(part)

    @F.pandas_udf("lang string, top double, total double")
    def compare(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        matrix, out = shared.value, earlier.reset_index(drop=True)
        known = np.array([i for i, text in enumerate(texts) if text and LETTER.search(text)], dtype=int)
        if not len(known):
            return out
        best, top, total = score_texts(matrix, [texts.iloc[i] for i in known])
        before = out.loc[known, "top"].astype(float).fillna(-np.inf).to_numpy()
        held = out.loc[known, "total"].astype(float).fillna(0).to_numpy()
        greatest = np.maximum(top, before)
        names = np.array(matrix.languages, dtype=object)[best]
        out["lang"] = out["lang"].astype(object)
        out.loc[known, "lang"] = np.where(top > before, names, out.loc[known, "lang"])
        out.loc[known, "total"] = total * np.exp(top - greatest) + held * np.exp(before - greatest)
        out.loc[known, "top"] = greatest
        return out

    # Spark runs other functions twice where a filter on their result follows.
    return compare.asNondeterministic()
