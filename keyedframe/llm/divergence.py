"""Audits how the wording of each source differs from that of its language.

For every language the terms that enough documents use are kept.  Each source has
a smoothed share of every kept term, in billionths, and all arithmetic is exact.

* ``pair`` rows say how far two sources of a language are apart: the sum of the
  differences of their shares over all kept terms.
* ``term`` rows name the terms that a source uses more than its language does.

A term's difference depends only on how often the source and the language use it.
Terms are therefore counted by these two numbers, the difference is worked out once
for each such cell, and the cells are ranked by how many terms they hold.  Only the
cells that reach the wanted ranks are turned back into terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedframe.llm.storage import stored
from keyedframe.session import ensure_importable

#: Documents of a language that a term must occur in, and how many terms of a source are named.
DOCUMENTS, NAMED = 30, 50
#: What is added to every count, and the number of parts of a whole share.
ADDED, WHOLE = 5, 1_000_000_000
#: Different terms that a task counts before it passes them on.
HELD = 400_000
#: Shares (terms times sources) that are compared at once.
COMPARED = 1 << 20
#: Every byte of a term in lower case, every other byte as a space.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def terms(text: str) -> list[bytes]:
    """Runs of letters and of characters beyond ASCII, A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each source uses a term (n) and in how many documents (docs); a group may have several rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                n, documents = uses[lang, source]
                found, before = terms(text), len(n)
                n.update(found)
                documents.update(set(found))
                held += len(n) - before
                if held >= HELD:
                    yield from frames(uses)
                    uses.clear()
                    held = 0
        yield from frames(uses)

    def frames(uses: dict) -> Iterator[pd.DataFrame]:
        for (lang, source), (n, documents) in uses.items():
            columns = {"term": list(n), "n": list(n.values()), "docs": [documents[term] for term in n]}
            yield pd.DataFrame({"lang": lang, "source": source, **columns})

    counted = docs.mapInPandas(count, "lang string, source string, term binary, n long, docs long")
    return counted.withColumn("term", F.col("term").cast("string"))


def kept_terms(docs: DataFrame, documents: int) -> DataFrame:
    """lang, source, term, n for terms in enough documents; all_n is the language's count, first marks one row a term."""
    # Dealt by language and term, which serves the sums of a source and those of a language.
    counted = count_terms(docs).repartition("lang", "term").groupBy("lang", "source", "term")
    of_term = Window.partitionBy("lang", "term")
    return (
        counted.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumns(
            {
                "all_docs": F.sum("docs").over(of_term),
                "all_n": F.sum("n").over(of_term),
                "first": F.min("source").over(of_term) == F.col("source"),
            }
        )
        .where(F.col("all_docs") >= documents)
        .select("lang", "source", "term", "n", "all_n", "first")
    )


def share(count: str, total: str) -> Column:
    """A smoothed share in billionths, in whole numbers; null without kept terms."""
    return F.expr(f"1 + cast({count} + {ADDED} as decimal(20, 0)) * {WHOLE} div nullif({total} + {ADDED} * kept, 0)")


def group_totals(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Every lang and source with total, all_total (of the language), kept (its terms) and absent (an unused term's share)."""
    of_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = kept.groupBy("lang").agg(F.sum("n").alias("all_total"), F.count_if("first").alias("kept"))
    found = docs.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
    return found.na.fill(0, ["total", "all_total", "kept"]).withColumn("absent", share("0", "total"))


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of every two sources of a language: lang, source, item, value."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, vectors in batch.groupby("lang")["shares"]:
                width = len(vectors.iloc[0])
                total = sums.setdefault(lang, np.zeros((width, width), dtype=np.int64))
                step = max(1, COMPARED // width)
                for at in range(0, len(vectors), step):
                    shares = np.stack(vectors.iloc[at : at + step].to_list())
                    for k in range(width):
                        total[k] += np.abs(shares - shares[:, k : k + 1]).sum(axis=0)
        for lang, total in sums.items():
            one, other = np.triu_indices(len(total), 1)
            yield pd.DataFrame({"lang": lang, "one": one, "other": other, "value": total[one, other]})

    sources = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "absent"))).alias("sources"))
    used = kept.join(groups, ["lang", "source"]).withColumn("share", share("n", "total"))
    by_source = F.map_from_entries(F.collect_list(F.struct("source", "share"))).alias("by_source")
    of_term = used.groupBy("lang", "term").agg(by_source).join(sources, "lang")
    shares = F.transform("sources", lambda s: F.coalesce(F.element_at("by_source", s["source"]), s["absent"]))
    # A term without any difference gives languages that keep no term their pairs, too.
    equal = sources.select("lang", F.transform("sources", lambda s: F.lit(0).cast("long")).alias("shares"))
    vectors = of_term.select("lang", shares.alias("shares")).union(equal)
    parts = vectors.mapInPandas(compare, "lang string, one int, other int, value long")
    pairs = parts.groupBy("lang", "one", "other").agg(F.sum("value").alias("value")).join(sources, "lang")
    one, other = F.col("sources")[F.col("one")]["source"], F.col("sources")[F.col("other")]["source"]
    both = F.array(F.struct(one.alias("source"), other.alias("item")), F.struct(other.alias("source"), one.alias("item")))
    return pairs.select("lang", F.explode(both).alias("ends"), "value").select("lang", "ends.*", "value")


def leading_terms(kept: DataFrame, groups: DataFrame, named: int) -> DataFrame:
    """The terms that a source uses more than its language does, largest difference first, equal ones by name."""
    of_source = Window.partitionBy("lang", "source")
    cells = kept.groupBy("lang", "source", "n", "all_n").agg(F.count("*").alias("terms")).join(groups, ["lang", "source"])
    excess = share("n", "total") - share("all_n", "all_total")
    cells = cells.select("lang", "source", "n", "all_n", "terms", excess.alias("value")).where("value > 0")
    # Every value has a term, so no value after the first ``named`` ones counts.
    values = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    falling = of_source.orderBy(F.desc("value"))
    values = values.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= named)
    before = F.coalesce(F.sum("terms").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = values.withColumn("before", before).where(F.col("before") < named).select("lang", "source", "value")
    wanted = cells.join(reached, ["lang", "source", "value"]).select("lang", "source", "n", "all_n", "value")
    found = kept.join(wanted, ["lang", "source", "n", "all_n"]).select("lang", "source", F.col("term").alias("item"), "value")
    rank = F.row_number().over(of_source.orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where(F.col("rank") <= named)


def audit_sources(docs: DataFrame, documents: int = DOCUMENTS, named: int = NAMED) -> DataFrame:
    """Compare the wording of all sources of each language.

    Needs text, lang and source, of which a null counts as empty; other columns are
    not read.  A term is a run of letters or characters beyond ASCII, with A to Z
    lower-cased, and is kept if ``documents`` documents of the language have it;
    repeated rows count each time.  Returns lang, source, part, item, value and rank
    (from 1 for each source and part): in part ``pair`` every other source of the
    language with the summed difference, which is 0 if no term is kept; in part
    ``term`` up to ``named`` terms.  Equal values go by the UTF-8 order of the items.
    A task holds a number for every two sources of a language, as the result does.
    An empty table gives an empty result.
    """
    ensure_importable(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(kept_terms(docs, documents), "kept-terms")
    groups = stored(group_totals(docs, kept), "source-totals")
    of_source = Window.partitionBy("lang", "source")
    pairs = source_distances(kept, groups)
    pairs = pairs.withColumn("rank", F.row_number().over(of_source.orderBy(F.desc("value"), "item")))
    columns = ["item", "value", "rank"]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), *columns).union(
        leading_terms(kept, groups, named).select("lang", "source", F.lit("term").alias("part"), *columns)
    )
