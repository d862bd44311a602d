"""The search for personal data against the plain patterns; all data is made up for the tests."""

import random
import re

import pytest

from keyedframe.llm.personal_data import find_personal_data, personal_data, written

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes_check(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and passes_check(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def test_plain_data_is_found_as_the_patterns_find_it():
    rng = random.Random(2)
    parts = ["1", "2", "55", ".", ".", "@", "a", "b.c", "-", " ", "+", "(", ")", "255", "300", "é", "%", "x@y.z", "\n"]
    parts += ["4111 1111 1111 1111", "+1 555", "0"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 16)))
        found = [(s["kind"], s["start"], s["stop"]) for s in personal_data(text) if not s["disguised"]]
        assert found == list(plain_spans(text)), text


@pytest.mark.parametrize(
    ("kind", "before", "hidden", "after"),
    [
        ("email", "mail ", "john (at) example (dot) com", " now"),
        ("email", "", "john[@]example[.]com", ""),
        ("email", "é ", "JOHN at example dot co dot uk", "."),
        ("email", "", "john＠example.com", " x"),
        ("email", "to ", "jo​hn@exam​ple.com", ""),
        ("ip", "host ", "192[.]168[.]1[.]1", ""),
        ("ip", "", "１９２.168.1.1", " up"),
        ("card", "card ", "4111–1111–1111–1111", "!"),
        ("card", "", "four" + " one" * 15, "."),
        ("phone", "call ", "plus one five five five one two three four five six seven", " now"),
        ("phone", "", "+33\xa01\xa023\xa045\xa067\xa089", ""),
    ],
)
def test_disguised_data_is_mapped_back(kind, before, hidden, after):
    span = {"kind": kind, "start": len(before), "stop": len(before) + len(hidden), "disguised": True}
    assert span in personal_data(before + hidden + after)


@pytest.mark.parametrize("text", ["see us at example.com today", "At home, dot by dot.", "one two three", "", None])
def test_prose_is_left_alone(text):
    assert personal_data(text) == []


def test_rows_and_other_columns_stay(spark):
    rows = [(1, "a@b.c", 7), (1, "a@b.c", 7), (None, None, 8), (2, "", 9), (3, "1 " * 100_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal_data long")
    found = find_personal_data(docs).select("doc_id", "personal_data")
    result = sorted((r.doc_id or 0, len(r.personal_data)) for r in found.collect())
    assert result == [(0, 0), (1, 1), (1, 1), (2, 0), (3, 0)]
    assert find_personal_data(docs.limit(0)).count() == 0
    texts = find_personal_data(docs.where("doc_id = 1")).select(written("personal_data").alias("t")).collect()
    assert {r.t for r in texts} == {"email:0:5"}
