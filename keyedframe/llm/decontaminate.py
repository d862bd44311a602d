"""Finds passages of test questions and answers in documents.

All windows of ten words of the test items form one Aho-Corasick automaton,
which reads each document once.  Items too large for one automaton are dealt to
several, and what each finds in a document is joined.  Both sides are compared as
lower-case words without punctuation; what is found is mapped back to the original
text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyarrow import fs
from pyarrow.dataset import dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedframe.llm.storage import stored
from keyedframe.session import ensure_importable, new_output_path

WINDOW = 10
#: About how many bytes of test items go into one automaton, which takes up to 400 times as much memory.
PART_BYTES = 500_000
#: Items are dealt to the automata in runs of so many words.
RUN = 1_000
#: Every byte of a word in lower case, every other byte as a space.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Runs of digits, lower-cased letters and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def joined(found: list[bytes]) -> str:
    """Words between single spaces; one character for each byte, as the automaton reads them."""
    return f" {b' '.join(found).decode('latin-1')} "


def runs(found: list[bytes]) -> list[bytes]:
    """Words in runs that overlap, so that every window lies in one of them."""
    step = RUN - WINDOW + 1
    return [b" ".join(found[at : at + RUN]) for at in range(0, max(1, len(found) - WINDOW + 1), step)] if found else []


def automaton_of(items: Iterable[tuple[str | None, bytes]]) -> ahocorasick.Automaton:
    """An automaton of all windows; each leads to its number of words and the items that hold it."""
    windows: dict[str, tuple[int, set]] = {}
    for item_id, run in items:
        found = run.split()
        for start in range(max(1, len(found) - WINDOW + 1)):
            part = found[start : start + WINDOW]
            windows.setdefault(joined(part), (len(part), set()))[1].add(item_id)
    machine = ahocorasick.Automaton()
    for window, meaning in windows.items():
        machine.add_word(window, meaning)
    if windows:
        machine.make_automaton()
    return machine


@lru_cache(maxsize=1)
def stored_automaton(folder: str) -> ahocorasick.Automaton:
    """The automaton of one part of the items; a Python worker holds one at a time."""
    store, path = fs.FileSystem.from_uri(folder)
    rows = dataset(path, filesystem=store, format="parquet").to_table(["item_id", "words"])
    return automaton_of(zip(rows["item_id"].to_pylist(), rows["words"].to_pylist(), strict=True))


def deal_items(benchmark: DataFrame) -> list[str]:
    """Store the words of all items in parts of about ``PART_BYTES`` each; returns their folders."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, run) for i, text in zip(batch["item_id"], batch["text"], strict=True) for run in runs(words(text))]
            yield pd.DataFrame(found, columns=["item_id", "words"])

    items = benchmark.selectExpr("cast(item_id as string) as item_id", "text")
    cut_up = stored(items.mapInPandas(cut, "item_id string, words binary").distinct(), "item-words")
    size = cut_up.selectExpr("sum(octet_length(words)) as n").first()["n"] or 0
    part = F.pmod(F.xxhash64("item_id", "words"), F.lit(-(-size // PART_BYTES) or 1))
    folder = new_output_path(benchmark.sparkSession, "item-parts")
    cut_up.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(folder)
    return [f"{folder}/part={row['part']}" for row in cut_up.select(part.alias("part")).distinct().sort("part").collect()]


def scan(machine: ahocorasick.Automaton, text: str | None) -> tuple[int, np.ndarray, set]:
    """The number of words, which of them lie in a window, and the items found."""
    found = words(text)
    hit, items = np.zeros(len(found), dtype=bool), set()
    if found and len(machine):
        line = joined(found)
        matches = list(machine.iter(line))
        if matches:
            # A match ends on the space behind its last word.
            spaces = np.cumsum(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 0x20)
            for end, (length, own) in matches:
                last = int(spaces[end]) - 1
                hit[last - length : last] = True
                items |= own
    return len(found), hit, items


def spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Character ranges of the original text that the hit words cover, neighbours joined."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = np.frombuffer(WORD_BYTES, dtype=np.uint8)[raw] != 0x20
    borders = np.flatnonzero(np.diff(np.concatenate([[0], inside, [0]])))
    starts, stops = borders[::2], borders[1::2]
    chars = np.append(0, np.cumsum((raw & 0xC0) != 0x80))  # characters before each byte
    return [(int(chars[starts[a]]), int(chars[stops[b - 1]])) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def find_test_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Look for windows of ten benchmark words in every whole text of ``docs``.

    An item of fewer words, but not none, is one window.  Returns per row of
    ``docs``: doc_id, n_words, n_hit (words inside any occurrence of a window),
    n_items (different item_ids found), items_sha256 (of those ids, sorted as
    text and joined by commas), contaminated, and spans (start and end of each
    found passage in the characters of the original text).  A null text has no
    words.  An item without an id marks words but is not counted; repeated items
    count once.  Other columns are not read.  Each batch of documents is searched with
    one automaton after the other, so the work grows with the size of the benchmark
    but the memory does not.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    parts = deal_items(benchmark)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [scan(stored_automaton(parts[0]) if parts else automaton_of([]), text) for text in batch["text"]]
            for part in parts[1:]:
                more = (scan(stored_automaton(part), text) for text in batch["text"])
                found = [(n, hit | hit2, own | own2) for (n, hit, own), (_, hit2, own2) in zip(found, more, strict=True)]
            rows = []
            for doc_id, text, (n_words, hit, own) in zip(batch["doc_id"], batch["text"], found, strict=True):
                ids = sorted(own - {None})
                digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
                n_hit = int(hit.sum())
                where = [{"start": a, "stop": b} for a, b in spans(text, hit)] if n_hit else []
                rows.append((doc_id, n_words, n_hit, len(ids), digest, n_hit > 0, where))
            columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"]
            yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(
        search,
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean,"
        " spans array<struct<start: long, stop: long>>",
    )
