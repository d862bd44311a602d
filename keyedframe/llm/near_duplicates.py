"""Finds groups of documents that share most of their text.

Every document is a set of five-word shingles, summed up by a SetSketch: 128
registers, each the smallest of the shingles' exponential hash values, kept on
an exponential scale.  Equal registers are likelier the more two sets share.

1. Texts with equal sets become one node.
2. Nodes that agree in a band of four registers meet in a bucket; every similar pair
   shares one.
3. Every node is compared with the smallest node of each of its buckets.  This
   connects most of a large group with one comparison a node.
4. Where the other nodes of a bucket are not all connected by then, those outside
   its largest connected part are compared with all of them, in blocks by many tasks.
5. Connected nodes form a group.

A comparison first asks for the likelihood of the registers, which rules out most
pairs that are not similar; the others are confirmed on their full sets.

Two sets with a similarity of 0.75 agree in no band with a probability of 5 in a
million, the only way to lose a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedframe.llm.components import connected_components
from keyedframe.llm.storage import stored, task_count
from keyedframe.session import ensure_importable

SHINGLE = 5
SIMILAR = 0.75
REGISTERS, BAND = 128, 4
#: Ratio between neighbouring register values, and the value of the smallest hash.
BASE, TOP = 1.001, 60_000
#: Odd factors that give each register its own order of the shingles.
FACTORS = np.random.default_rng(5).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: A pair is ruled out if a similarity of SIMILAR is this many times less likely than the best estimate.
UNLIKELY = 1e7
#: Shingles and nodes of a block: what one task compares with another block at once.
BLOCK_SHINGLES, BLOCK_NODES = 2_000_000, 2_000
#: Bits of the filter that tells which documents are candidates (1 MB, whatever the number of documents).
MARKS, MARKS_PER_ROW = 1 << 23, 1 << 15


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the different shingles of a text, in ascending order.

    A to Z are lower-cased and words end at ASCII white space.  Fewer words than
    a shingle has are one shingle; no word gives none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE, len(words))
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(words) - size + 1 + k]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of non-empty sets, one row for each."""
    together, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat(together * factor, starts) for factor in FACTORS], axis=1)
    uniform = np.clip(least / 2.0**64, 2.0**-64, 1 - 2.0**-53)
    exponential = -np.log1p(-uniform)
    return np.clip(TOP // 4 - np.floor(np.log(exponential) / np.log(BASE)), 0, 65_535).astype("<u2")


def describe(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, digest (of the set; null if empty) and the registers as 32 bands."""

    def map_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.iloc[at : at + 100]
                sets = [shingles(text) for text in part["text"]]
                full = [s for s in sets if len(s)]
                bands = iter(sketches(full).view("<i8") if full else [])
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].array,
                        "n_shingles": [len(s) for s in sets],
                        "digest": [digest_of(s) if len(s) else None for s in sets],
                        "bands": [next(bands) if len(s) else None for s in sets],
                    }
                )

    return docs.select("doc_id", "text").mapInPandas(
        map_texts, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def digest_of(own: np.ndarray) -> bytes:
    """A digest that only equal sets share."""
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """Every node (with n, its shingles) in each bucket that it shares, and the smallest node there (first)."""
    bands = nodes.select("node", "n", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.min("node").alias("first"), F.count("*").alias("nodes")).where("nodes > 1")
    return bands.join(stored(shared.drop("nodes"), "buckets"), ["band", "value"])


def possible(same: np.ndarray, above: np.ndarray, size: int | np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which pairs may be similar, by the likelihood of their registers.

    ``same`` and ``above`` count, for each pair, the registers in which the first
    set equals and exceeds the other; ``size`` (of one set, or of each) and ``sizes``
    are those of the sets.
    """
    u = (size / (size + sizes))[:, None]
    grid = np.linspace(0, 1, 41)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)
    grid = np.concatenate([grid, np.full_like(u, SIMILAR)], axis=1)

    def differ(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    more, less = differ(u - (1 - u) * grid), differ(1 - u - u * grid)
    below = REGISTERS - same - above
    fit = same[:, None] * np.log(np.clip(1 - more - less, 1e-9, 1))
    fit += above[:, None] * np.log(more) + below[:, None] * np.log(less)
    likely = np.where(grid >= SIMILAR, fit, -np.inf).max(axis=1)
    in_size = np.minimum(size, sizes) >= SIMILAR * np.maximum(size, sizes)
    return in_size & (likely > fit.max(axis=1) - np.log(UNLIKELY))


def links(
    sets: list[np.ndarray], registers: np.ndarray, first: np.ndarray, second: np.ndarray, parts: np.ndarray
) -> list[tuple[int, int]]:
    """Links that connect all similar sets of ``first`` with those of ``second`` (the same, or other places).

    Sets with the same number in ``parts`` are connected already.
    """
    root = parts.copy()
    sizes = np.array([len(s) for s in sets])
    found, same_block = [], first is second
    for k, i in enumerate(first):
        others = second[k + 1 :] if same_block else second
        others = others[root[others] != root[i]]
        same = (registers[others] == registers[i]).sum(axis=1)
        near = same > REGISTERS * 0.45  # far below what 0.75 gives; spares the exact likelihood
        others, same = others[near], same[near]
        if not len(others):
            continue
        above = (registers[i] > registers[others]).sum(axis=1)
        keep = possible(same, above, sizes[i], sizes[others])
        others = others[keep][np.argsort(-same[keep], kind="stable")]
        step = 4
        while len(others):
            part, others = others[:step], others[step:]
            together = np.concatenate([sets[j] for j in part])
            place = np.minimum(np.searchsorted(sets[i], together), sizes[i] - 1)
            starts = np.cumsum(sizes[part]) - sizes[part]
            common = np.add.reduceat((sets[i][place] == together).astype(np.int64), starts)
            for j in part[100 * common >= 100 * SIMILAR * (sizes[i] + sizes[part] - common)]:
                if root[j] != root[i]:
                    found.append((i, j))
                    root[root == root[j]] = root[i]
            others = others[root[others] != root[i]]
            step = min(step * 4, 256)
    return found


def groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each key, from batches in the order of the key."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        borders = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(batch)]
        for start, stop in zip(borders[:-1], borders[1:], strict=True):
            part = batch.iloc[start:stop]
            if held and len(part) and held[0][key].iloc[0] != part[key].iloc[0]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            if len(part):
                held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def mark() -> Column:
    """The place of a document's id in the filter."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))


def candidate_filter(nodes: DataFrame) -> np.ndarray:
    """Whether each place of the filter belongs to a candidate's id."""
    bits = nodes.select(mark().alias("mark")).groupBy(F.expr(f"mark div {MARKS_PER_ROW}").alias("row"))
    found = np.zeros((MARKS // MARKS_PER_ROW, MARKS_PER_ROW), dtype=bool)
    for row, bitmap in bits.agg(F.bitmap_construct_agg(F.col("mark") % MARKS_PER_ROW)).collect():
        found[row] = np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8), bitorder="little")
    return found.ravel()


def registers_of(bands: pd.Series) -> np.ndarray:
    """The registers of some nodes, one row for each."""
    return np.stack(bands.to_list()).astype("<i8").view("<u2")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar; ``sets`` has the shingles and bands of each node."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            one, other = registers_of(batch["bands"]), registers_of(batch["other_bands"])
            sizes = [batch[name].str.len().to_numpy() // 8 for name in ("shingles", "other_shingles")]
            keep = possible((one == other).sum(axis=1), (one > other).sum(axis=1), *sizes)
            for i in np.flatnonzero(keep):
                x, y = (np.frombuffer(batch[name].iat[i], dtype=np.uint64) for name in ("shingles", "other_shingles"))
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep[i] = 100 * common >= 100 * SIMILAR * (len(x) + len(y) - common)
            yield batch.loc[keep, ["a", "b"]]

    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other_shingles"), F.col("bands").alias("other_bands"))
    both = pairs.join(sets.withColumnRenamed("node", "a"), "a").join(second, "b")
    columns = ["a", "b", "shingles", "bands", "other_shingles", "other_bands"]
    return both.select(*columns).mapInPandas(compare, "a long, b long")


def load_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, shingles and bands of ``nodes``, which also have the doc_id of one of their texts.

    A filter keeps most other documents from being shuffled; the join drops the rest.
    """
    marks = docs.sparkSession.sparkContext.broadcast(np.packbits(candidate_filter(nodes)))

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = np.unpackbits(marks.value).astype(bool)
        for batch in batches:
            batch = batch[marked[batch["mark"].to_numpy()]]
            for at in range(0, len(batch), 100):
                sets = [shingles(text) for text in batch["text"].iloc[at : at + 100]]
                sets = [s for s in sets if len(s)]
                yield pd.DataFrame({"digest": [digest_of(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    sets = docs.select(mark().alias("mark"), "text").mapInPandas(load, "digest binary, shingles binary")
    # One row for each node, however many copies a text has.
    different = sets.groupBy("digest").agg(F.first("shingles").alias("shingles"))
    return different.join(nodes.select("digest", "node", "bands"), "digest").drop("digest")


def remaining_links(buckets: DataFrame, parts: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between nodes of a bucket that the comparison with its smallest node left apart.

    ``parts`` has the connected part of each node that has a link.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups(batches, "task"):
            sides = rows["block"].to_numpy()
            first = np.flatnonzero(sides == sides.min())
            second = first if bool(rows["single"].iloc[0]) else np.flatnonzero(sides != sides.min())
            if len(rows) > 1 and len(second):
                own = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
                pairs = links(own, registers_of(rows["bands"]), first, second, pd.factorize(rows["part"])[0])
                nodes = rows["node"].to_numpy()
                yield pd.DataFrame({"a": [nodes[i] for i, _ in pairs], "b": [nodes[j] for _, j in pairs]})

    bucket = ["band", "value"]
    members = buckets.where("node <> first").drop("first").join(parts, "node", "left")
    members = stored(members.withColumn("part", F.coalesce("part", "node")), "members")
    in_part = members.groupBy(*bucket, "part").agg(F.count("*").alias("nodes"), F.sum("n").alias("n"))
    sizes = in_part.groupBy(*bucket).agg(
        F.max(F.struct("nodes", "n", "part")).alias("main"), F.sum("nodes").alias("nodes"), F.sum("n").alias("n")
    )
    blocks = lambda n, nodes: F.ceil(F.greatest(n / BLOCK_SHINGLES, nodes / BLOCK_NODES)).cast("int")
    split = sizes.where(F.col("nodes") > F.col("main.nodes")).select(
        *bucket,
        F.col("main.part").alias("main"),
        blocks(F.col("main.n"), F.col("main.nodes")).alias("main_blocks"),
        blocks(F.col("n") - F.col("main.n"), F.col("nodes") - F.col("main.nodes")).alias("rest_blocks"),
    )
    in_main, place = F.col("part") == F.col("main"), F.xxhash64("node")
    placed = members.join(stored(split, "sizes"), bucket).withColumn(
        "block",
        F.when(in_main, F.col("rest_blocks") + F.pmod(place, "main_blocks")).otherwise(F.pmod(place, "rest_blocks")).cast("int"),
    )
    # Each block outside the largest part meets every block of its bucket, itself included, in one task.
    last = F.col("rest_blocks") + F.when(in_main, 0).otherwise(F.col("main_blocks")) - 1
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), last))).select(
        F.concat_ws("/", "band", "value", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        "block",
        (F.col("block") == F.col("other")).alias("single"),
        "node",
        "part",
    )
    tasks = met.join(sets, "node").repartition(task_count(sets.sparkSession), "task").sortWithinPartitions("task")
    return tasks.mapInPandas(compare, "a long, b long")


def confirmed_links(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links that connect all nodes that are similar on their full sets."""
    buckets = stored(shared_buckets(nodes), "shared-buckets")
    candidates = buckets.select("node").distinct().join(nodes.select("node", "digest", "doc_id", "bands"), "node")
    sets = stored(load_sets(docs, stored(candidates, "candidates")), "shingles")
    pairs = buckets.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    direct = stored(similar_pairs(pairs, sets), "direct-links")
    parts = stored(connected_components(direct).withColumnRenamed("root", "part"), "parts")
    return direct.union(remaining_links(buckets, parts, sets))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents whose shingle sets have a similarity of 0.75 or more.

    Returns per row of ``docs``: doc_id, n_shingles, component_id (the smallest
    doc_id of all documents that it reaches over similar ones, itself included)
    and kept (whether it is that document).  Null, empty and blank texts are
    linked with nothing.  Rows that repeat an id and its text are all kept or
    all not; a null id counts as larger than all others.  Other columns are not
    read, and an empty table gives an empty result.
    """
    ensure_importable(docs.sparkSession)
    described = stored(describe(docs), "described")
    nodes = described.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.first("bands").alias("bands"),
        F.first("n_shingles").alias("n"),
        F.count("*").alias("copies"),
    )
    # Numbers are smaller than digests, and Spark groups them without sorting; stored, so that they last.
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    roots = connected_components(confirmed_links(docs, nodes))
    ids = nodes.where("copies > 1").select("digest", "doc_id")
    if_linked = roots.join(nodes.select("node", "digest", "doc_id"), "node")
    smallest = if_linked.groupBy("root").agg(F.min("doc_id").alias("least"))
    linked = if_linked.join(smallest, "root").select("digest", "least")
    # Only nodes of several documents need a lookup; stored, so that a hot one can be split.
    single = ids.join(linked, "digest", "left_anti").select("digest", F.col("doc_id").alias("least"))
    found = described.drop("bands").join(stored(linked.union(single), "components"), "digest", "left")
    component = F.coalesce("least", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
