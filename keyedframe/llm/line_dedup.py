"""Removes lines that many sites repeat, such as menus, notices and licences.

A line is boilerplate if it occurs on many sites, wherever it stands.  Copied
documents are on many sites too: a text that has next to nothing else stays
whole for a comparison of documents.  Sites are counted by HyperLogLog sketches;
lines near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedframe.llm.storage import stored, unused

#: Sites from which on a line is boilerplate.
SITES = 5
#: A text stays whole if no more than one in this many of its characters is its own.  Two texts
#: that have the other six sevenths in common have a similarity of 0.75, so they are near copies.
OWN_PART = 7
#: White space within a line.
BLANKS = " \t\r\x0b\x0c"
#: The precision of the sketches (2^10 registers: 3 % error), and how near the threshold they are not trusted.
PRECISION, UNSURE = 10, 0.25


def line_hashes(text: Column) -> Column:
    """Hashes of a text's lines; 0 for blank ones."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.translate(line, BLANKS, "") == "", F.lit(0)).otherwise(F.xxhash64(line)))


def line_uses(docs: DataFrame, site: str) -> DataFrame:
    """The hash and the site of every line that is not blank."""
    lines = F.explode(line_hashes(F.col("text"))).alias("line")
    return docs.select(F.col(site).alias("site"), lines).where("line <> 0")


def boilerplate_lines(docs: DataFrame, site: str = "source", sites: int = SITES) -> DataFrame:
    """Hashes of the lines that at least ``sites`` sites repeat."""
    uses = line_uses(docs, site)
    spread = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(PRECISION))).alias("spread")
    counted = uses.groupBy("line").agg(F.count("*").alias("n"), spread)
    near = stored(
        counted.where(F.col("n") >= sites).select("line", "spread").where(F.col("spread") >= sites * (1 - UNSURE)),
        "spread-lines",
    )
    unsure = near.where(F.col("spread") <= sites * (1 + UNSURE)).select("line")
    # Distinct sites one by one: no task holds all sites of a frequent line.
    exact = (
        uses.join(unsure, "line", "left_semi")
        .where(F.col("site").isNotNull())
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("sites"))
        .where(F.col("sites") >= sites)
    )
    return near.where(F.col("spread") > sites * (1 + UNSURE)).select("line").union(exact.select("line"))


def characters(text: Column) -> Column:
    """How many characters of a text are not white space."""
    return F.length(F.translate(text, " \t\r\n", ""))


def remove_boilerplate(docs: DataFrame, site: str = "source", sites: int = SITES) -> DataFrame:
    """``docs`` without the lines that at least ``sites`` sites repeat.

    Needs doc_id, text and the column that names the site.  All rows and columns
    stay; text loses the lines, removed_lines says how many (a column of that name
    is replaced), and n_chars is brought up to date where a line went.  A text of
    which at least six sevenths would go is a copy and stays as it is, as does a
    null text.  Blank lines are kept.  A null site does not count as one.
    """
    bad = stored(boilerplate_lines(docs, site, sites), "boilerplate")
    of_id, of_text, found, rest = (unused(docs, name) for name in ("of_id", "of_text", "found", "rest"))
    key = [F.col("doc_id").alias(of_id), F.xxhash64("text").alias(of_text)]
    held = docs.select(*key, F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line"))
    by_doc = held.join(bad, "line").groupBy(of_id, of_text).agg(F.collect_set("line").alias(found))
    own = docs["doc_id"].eqNullSafe(F.col(of_id)) & (F.xxhash64(docs["text"]) == F.col(of_text))
    joined = docs.drop("removed_lines").join(stored(by_doc, "boilerplate-of-documents"), own, "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(found, F.xxhash64(line)))
    some_own = OWN_PART * characters(F.array_join(rest, "\n")) > characters(F.col("text"))
    cleaned = joined.withColumn(rest, F.when(F.col(found).isNotNull(), kept)).withColumn(rest, F.when(some_own, F.col(rest)))
    columns = {
        "removed_lines": F.coalesce(F.size(lines) - F.size(rest), F.lit(0)),
        "text": F.coalesce(F.array_join(rest, "\n"), "text"),
    }
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col(rest).isNull(), F.col("n_chars")).otherwise(
            F.length(F.array_join(rest, "\n")).cast(docs.schema["n_chars"].dataType)
        )
    return cleaned.withColumns(columns).drop(of_id, of_text, found, rest)
