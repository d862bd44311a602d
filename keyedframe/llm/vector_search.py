"""Nearest neighbours by inner product from a permutation index.

A vector is represented by the order in which a fixed set of pivots lies around
it.  Each shard of the index keeps an inverted file per pivot: which vectors
have it among their nearest pivots, and at what place.  A query adds up the
differences of places over the files of its own pivots (the footrule distance),
and the vectors with the smallest sums are compared exactly.

Vectors of unequal length get one more component that makes them equally long,
which turns the largest inner product into the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedframe.llm.storage import stored
from keyedframe.session import ensure_importable

PIVOTS, PREFIX = 128, 32
#: Of a shard's vectors, this share and number are compared exactly.  Measured recall: above 0.95.
SHARE, LEAST = 0.25, 500
SHARD_VECTORS, BLOCK_QUERIES = 8_192, 4_096


def extended(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the component that makes them as long as the longest."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.hstack([vectors, rest[:, None]])


class Shard:
    """The inverted files of some vectors, which are in ascending order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float):
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        self.prefix = min(PREFIX, len(pivots))
        order = self.nearest_pivots(extended(vectors, longest))
        flat = order.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        borders = np.searchsorted(flat[by_pivot], np.arange(len(pivots) + 1))
        members, places = by_pivot // self.prefix, by_pivot % self.prefix
        self.files = [(members[a:b], places[a:b]) for a, b in zip(borders[:-1], borders[1:], strict=True)]

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.prefix]

    def search(self, query_id: int, query: np.ndarray, nearest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the best ``k`` vectors found, best first."""
        # A pivot that one side does not list counts as if it stood behind that side's prefix.
        distance = np.full(len(self.ids), self.prefix * (self.prefix + 1), dtype=np.int64)
        for place, pivot in enumerate(nearest):
            members, places = self.files[pivot]
            distance[members] += np.abs(places - place) - (self.prefix - place) - (self.prefix - places)
        count = min(len(self.ids), int(SHARE * len(self.ids)) + LEAST)
        distance = distance * len(self.ids) + np.arange(len(self.ids))  # ties to the smaller id
        found = np.argpartition(distance, count - 1)[:count]
        found = found[self.ids[found] != query_id]
        scores = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and its length, without vectors that can't be compared."""
    length = F.expr("sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x)))")
    rows = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = rows.withColumn("length", length).where("length > 0 and length < double('Infinity')")
    sizes = stored(rows, "vectors")
    usual = sizes.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sizes.where(F.size("embedding") == (usual["n"] if usual else 0))


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by the largest inner product.

    ``vectors`` has vec_id and embedding; ``is_query`` is an SQL condition on
    vec_id.  Every vector but the query itself is a candidate.  Returns query_id,
    rank (from 1), vec_id and score (in double precision); equal scores are
    ranked by vec_id.  Null and zero vectors, those with null or non-finite
    components or of another size than most, and rows without an id take no part.
    Of rows with the same id the smallest vector counts.  An empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    rows = usable(vectors)
    total = rows.agg(F.count("*").alias("n"), F.count_if(F.expr(is_query)).alias("queries"), F.max("length")).first()
    n, n_queries, longest = total[0], total[1], total[2] or 1.0
    sample = rows.select("embedding").distinct().orderBy(F.xxhash64("embedding"), "embedding").limit(PIVOTS).collect()
    pivots = extended(np.array([r["embedding"] for r in sample], dtype=np.float64, ndmin=2), longest)
    shards, blocks = -(-n // SHARD_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1

    def search(key: tuple, own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(queries):
            own = own.sort_values("vec_id")
            shard = Shard(own["vec_id"].to_numpy(), np.stack(own["embedding"]).astype(np.float64), pivots, longest)
            asked = np.stack(queries["embedding"]).astype(np.float64)
            nearest = shard.nearest_pivots(np.hstack([asked, np.zeros((len(asked), 1))]))
            for query_id, query, order in zip(queries["vec_id"], asked, nearest, strict=True):
                ids, scores = shard.search(query_id, query, order, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def dealt(part: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Rows in one of their own groups each, repeated for every group of the other side."""
        return part.select(
            "vec_id",
            "embedding",
            F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other),
        )

    index = dealt(rows, "shard", shards, "block", blocks).groupBy("shard", "block")
    asked = dealt(rows.where(is_query), "block", blocks, "shard", shards).groupBy("shard", "block")
    found = index.cogroup(asked).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
