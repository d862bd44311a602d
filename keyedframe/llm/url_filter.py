"""Decides by rules and by the link graph which web pages to keep.

Rules allow or block a host with its subdomains under a path.  Pages that no
rule fits are judged by their host: trust spreads from hosts with allowed pages
to the hosts they name, and distrust spreads back from hosts with blocked pages
to the hosts that name them, both as personalised PageRank.  Hosts without pages
of their own count as well if a rule fits all of their pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedframe.llm.storage import stored

#: The share of a host's score that comes from its links.
FOLLOW = 0.85
#: Scores are settled when none changes by more than this part of itself within so many steps.
SETTLED, STEPS = 1e-4, 4
#: Hosts with at least this share of distrust in their score are blocked.
MOST_DISTRUST = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Names with a dot, in links or plain text; only those of hosts with pages or a rule are used.
HOST_NAMES = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"


def host_of(url: Column) -> Column:
    """The part after the first ``://``, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The part from the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host the rules of it and of the domains above it, as an array."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    own = F.struct(F.length("rule").alias("length"), "rule", "verdict", F.expr("substring(rule, instr(rule, '/'))").alias("path"))
    parts = rules.select(F.substring_index("rule", "/", 1).alias("domain"), own.alias("own"))
    return (
        hosts.select("host", F.explode(above).alias("domain"))
        .join(parts, "domain")
        .groupBy("host")
        .agg(F.collect_list("own").alias("rules"))
    )


def named_hosts(pages: DataFrame) -> DataFrame:
    """Which host has which other name in its pages (source, target), and on how many of them."""
    names = F.array_distinct(F.regexp_extract_all(F.translate("html", UPPER, LOWER), F.lit(HOST_NAMES), F.lit(0)))
    named = pages.select(F.col("host").alias("source"), F.explode(names).alias("target")).where("source <> target")
    return named.groupBy("source", "target").agg(F.count("*").alias("n"))


def seeds_without_pages(named: DataFrame, hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Trust and distrust of named hosts that have no pages, by the longest rule that fits a whole host."""
    others = named.select(F.col("target").alias("host")).distinct().join(hosts, "host", "left_anti")
    fitting = rules_by_host(others, rules.where("substring(rule, instr(rule, '/')) = '/'"))
    verdict = F.array_max("rules")["verdict"]
    return fitting.select("host", *[(verdict == v).cast("double").alias(k) for v, k in (("allow", "trust"), ("block", "distrust"))])


def spread_scores(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of trust along the links and of distrust against them.

    ``seeds`` has host, trust and distrust.  Returns the same columns for every
    host that either reaches, over any number of links.  Steps are repeated until
    the scores are settled.  Hosts without links pass nothing on.
    """
    forward = links.select(F.lit("trust").alias("kind"), "source", "target", "n")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "n")
    edges = forward.union(backward)
    out = edges.groupBy("kind", "source").agg(F.sum("n").alias("all"))
    edges = stored(edges.join(out, ["kind", "source"]).selectExpr("kind", "source", "target", "n / `all` as part"), "edges")
    start = stored(seeds.selectExpr("host", "stack(2, 'trust', trust, 'distrust', distrust) as (kind, score)").where("score > 0"), "seeds")
    given = start.select("host", "kind", (F.col("score") * (1 - FOLLOW)).alias("score"))
    scores, moving = start, True
    while moving:
        before = scores
        for _ in range(STEPS):
            moved = edges.join(scores.withColumnRenamed("host", "source"), ["kind", "source"]).select(
                F.col("target").alias("host"), "kind", (F.col("score") * F.col("part") * FOLLOW).alias("score")
            )
            scores = moved.union(given).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        scores = stored(scores, "scores")
        old = before.withColumnRenamed("score", "old")
        change = F.abs(F.col("score") - F.coalesce("old", F.lit(0.0)))
        moving = not scores.join(old, ["host", "kind"], "left").where(change > SETTLED * F.col("score")).isEmpty()
    pick = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(pick("trust"), pick("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Give every page a verdict, ``allow`` or ``block``.

    ``pages`` has page_id, url and html; ``rules`` are pairs of a verdict and a
    host with a path, like ``("block", "example.com/shop/")``.  A rule fits its
    host and all subdomains if the page's path starts with its own; the longest
    one wins.  Returns per row: page_id, host, path, rule (null if none fits),
    verdict, and the host's trust and distrust.  A host that neither reaches is
    allowed, as are urls that are null or have no ``://``.  Rows are not merged,
    and an empty table gives an empty result.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame([tuple(r) for r in rules], "verdict string, rule string")
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    hosts = stored(located.select("host").distinct(), "hosts")
    # Stored tables leave the planner free to broadcast a small one or to split a frequent host.
    by_host = stored(rules_by_host(hosts, table), "rules")
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["path"])))
    ruled = located.drop("html").join(by_host, "host", "left").withColumn("best", best).drop("rules")
    share = lambda verdict: F.count_if(F.col("best.verdict") == verdict) / F.count("*")
    seeds = ruled.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    named = stored(named_hosts(located), "named-hosts")
    outside = stored(seeds_without_pages(named, hosts, table), "hosts-without-pages")
    known = hosts.union(outside.select("host")).withColumnRenamed("host", "target")
    scores = spread_scores(named.join(known, "target", "left_semi"), seeds.union(outside))
    judged = ruled.join(stored(scores, "host-scores"), "host", "left").na.fill(0.0, ["trust", "distrust"])
    distrusted = (F.col("distrust") > 0) & (F.col("distrust") >= MOST_DISTRUST * (F.col("trust") + F.col("distrust")))
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(distrusted, "block").otherwise("allow")).alias("verdict"),
        "trust",
        "distrust",
    )
