"""The audit of sources against exact sums over all terms, on made-up documents."""

import random
import re
from collections import Counter, defaultdict

from keyedframe.llm.divergence import audit_sources

LOWER = {c: c + 32 for c in range(0x41, 0x5B)}


def audited(rows, documents, named):
    spread, uses = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        found = [t.translate(LOWER) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        spread[lang or ""].update(set(found))
        uses[lang or ""][source or ""].update(found)
    for lang, sources in uses.items():
        kept = [t for t, n in spread[lang].items() if n >= documents]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), s.encode()) for s, q in own.items() if s != source]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:named])):
                for rank, (value, item) in enumerate(items, 1):
                    yield lang, source, part, item.decode(), -value, rank


def test_audit_equals_exact_sums(spark):
    rng = random.Random(4)
    words = ["Aa", "aa", "b", "c", "É", "é", "中", "ß", "d1e", "f_g", "zz", "y"]
    rows = [
        (" ".join(rng.choices(words, k=rng.randint(0, 9))), rng.choice(["x", "y", None]), rng.choice(["s", "T", "é", None]), 1)
        for _ in range(300)
    ]
    rows += [(None, "x", "only null", 1), ("rare", "no kept term", "one", 1), ("", "no kept term", "two", 1), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term long")
    for documents, named in ((3, 4), (30, 50)):
        found = [tuple(r) for r in audit_sources(docs, documents, named).collect()]
        assert sorted(found) == sorted(audited([row[:3] for row in rows], documents, named))
    assert audit_sources(docs.limit(0)).count() == 0
