"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedframe.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has columns a and b of one orderable type.  Returns node and root;
    the root of a component is listed too.  Each round connects the neighbours of
    every node to the smallest of them, first the larger ones, then the smaller
    ones, so that all components become stars after few rounds.  Edges with a
    null end and loops are left out.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (now := _signature(links)) != before:
        before = now
        links = stored(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _anew(column: str, dtype: str) -> Column:
    """A join key that is computed anew, so that Spark shuffles for the join itself and may split a hot one."""
    if dtype in ("binary", "string"):
        return F.concat(F.col(column), F.lit(b"" if dtype == "binary" else ""))
    return F.col(column).bitwiseXOR(F.lit(0)) if dtype in ("int", "bigint") else F.col(column)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(_anew("a", dict(links.dtypes)["a"]).alias("a"), F.least("a", "least").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    anew = least.withColumn("a", _anew("a", dict(links.dtypes)["a"]))
    rest = links.join(anew, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return rest.union(least.select("a", F.col("least").alias("b"))).distinct()
