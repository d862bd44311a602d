"""Finds e-mail addresses, IP addresses, card and phone numbers, disguised ones too.

Every text is searched as it stands.  Then transducers undo common disguises, one
after the other: characters that look like Latin ones, invisible characters, digits
spelled as words, and words or brackets in place of ``@``, ``.`` and ``+``.  Each
keeps the places that it changed, so what is found in the plain text is mapped back
to the characters of the original.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedframe.session import ensure_importable

KINDS = ("email", "ip", "card", "phone")
#: What each kind looks like.  Atomic groups keep long runs of digits from being read again and again.
NAME_CHARACTERS = "A-Za-z0-9._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD_DIGITS, PHONE_DIGITS = range(13, 20), range(9, 16)

#: Cyrillic and Greek letters, and the Latin ones that they look like.
FOREIGN = "авеікмнорстухѕјһԁԛԝАВЕІКМНОРСТУХЅЈοαινρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
LATIN = "abeikmhopctyxsjhdqwABEIKMHOPCTYXSJoaivpABEZHIKMNOPTYX"
#: Dashes, and the decompositions of characters that are forms of a plain one.
DASHES = "‐‑‒–—―−"
FORMS = ("<wide>", "<narrow>", "<small>", "<font>", "<noBreak>")
INVISIBLE = re.compile("[­​-‏⁠﻿]+")

#: Digits as words in English, German, French and Spanish; "un" is left out, as it is an article too.
DIGIT_WORDS = {
    "0": "zero null zéro cero",
    "1": "one eins uno",
    "2": "two zwei deux dos",
    "3": "three drei trois tres",
    "4": "four vier quatre cuatro",
    "5": "five fünf cinq cinco",
    "6": "six sechs seis",
    "7": "seven sieben sept siete",
    "8": "eight acht huit ocho",
    "9": "nine neun neuf nueve",
}
DIGIT_OF = {word: digit for digit, words in DIGIT_WORDS.items() for word in words.split()}
WORD = "(?:" + "|".join(sorted(DIGIT_OF, key=len, reverse=True)) + ")"
#: At least three digits in a row are a spelled number.
SPELLED = re.compile(rf"\b{WORD}(?:[ -]{WORD}){{2,}}\b", re.IGNORECASE)
#: Found in every such number; it begins with a fixed character, which makes it four times as fast.
IN_SPELLED = re.compile(rf"[ -]{WORD}[ -]{WORD}", re.IGNORECASE)

#: Disguises of the signs: in brackets, or as a word between spaces.
AT_WORD, DOT_WORD = r"\s(?:at|arroba|arobase)\s", r"\s(?:dot|punkt|punto|point)\s"
AT_BRACKETS = r"\s?[\[({<]\s?(?:at|@|arroba|arobase)\s?[\])}>]\s?"
DOT_BRACKETS = r"\s?[\[({<]\s?(?:dot|\.|punkt|punto|point)\s?[\])}>]\s?"
LABEL = "[a-z0-9-]+"
#: A word stands for "@" only before spelled dots; "at example.com" alone is plain prose.
ADDRESS = re.compile(
    rf"(?<=[a-z0-9])(?:(?:{AT_BRACKETS}|\s?@\s?){LABEL}(?:(?:{DOT_BRACKETS}|\.){LABEL})+"
    rf"|(?:{AT_WORD}|{AT_BRACKETS}|\s?@\s?){LABEL}(?:(?:{DOT_WORD}|{DOT_BRACKETS}){LABEL})+)",
    re.IGNORECASE,
)
NUMBERS = re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:(?:{DOT_WORD}|{DOT_BRACKETS}|\.)[0-9]{{1,3}}){{3}}(?![0-9])", re.IGNORECASE)
#: Where an address may hold its "@", again with a fixed beginning.
MAYBE_AT = re.compile(r"[\s\[({<]\s?(?:at|arroba|arobase)\s?[\s\])}>]|@", re.IGNORECASE)
SIGN = re.compile(rf"(?P<at>{AT_BRACKETS}|{AT_WORD}|\s?@\s?)|{DOT_BRACKETS}|{DOT_WORD}", re.IGNORECASE)
PLUS = re.compile(r"\bplus\s(?=[0-9])", re.IGNORECASE)

Span = tuple[int, int]
Edit = tuple[int, int, str]


def looks_like() -> dict[int, str]:
    """Characters that stand for an ASCII one."""
    found = {ord(a): b for a, b in zip(FOREIGN, LATIN, strict=True)} | {ord(dash): "-" for dash in DASHES}
    for code in range(0x80, sys.maxunicode + 1):
        char = chr(code)
        form, _, plain = unicodedata.decomposition(char).partition(" ")
        if unicodedata.decimal(char, None) is not None:
            found[code] = str(unicodedata.decimal(char))
        elif form in FORMS and " " not in plain and int(plain, 16) < 0x80:
            found[code] = chr(int(plain, 16))
    return found


LOOKALIKES = looks_like()
#: Every such character lies outside the Latin letters.
NOT_LATIN = re.compile("[^\x00-\x9f\xa1-\u024f]")


class Rewritten:
    """A text after some edits, which knows where its characters come from."""

    def __init__(self, text: str, edits: list[Edit]):
        parts, at, length = [], 0, 0
        self.begins, self.ends, self.edits = [], [], edits
        for start, stop, new in edits:
            parts += [text[at:start], new]
            length += start - at
            self.begins.append(length)
            length += len(new)
            self.ends.append(length)
            at = stop
        self.text = "".join([*parts, text[at:]])

    def source(self, span: Span) -> Span:
        """The characters of the text before the edits that a span stands for."""
        return self._place(span[0])[0], self._place(span[1] - 1)[1]

    def _place(self, at: int) -> Span:
        k = bisect_right(self.begins, at) - 1
        while k >= 0 and self.begins[k] == self.ends[k] == at:  # a deletion just before
            k -= 1
        if k >= 0 and at < self.ends[k]:
            return self.edits[k][:2]
        k = bisect_right(self.begins, at) - 1
        moved = at if k < 0 else at - self.ends[k] + self.edits[k][1]
        return moved, moved + 1


def invisible(text: str) -> Iterator[Edit]:
    """Characters without width go."""
    for found in INVISIBLE.finditer(text):
        yield *found.span(), ""


def spelled_digits(text: str) -> Iterator[Edit]:
    """Numbers spelled digit by digit; what stands between the digits stays."""
    for number in SPELLED.finditer(text) if IN_SPELLED.search(text) else ():
        for word in re.finditer(r"\w+", number[0]):
            yield number.start() + word.start(), number.start() + word.end(), DIGIT_OF[word[0].lower()]


def spoken_signs(text: str) -> Iterator[Edit]:
    """Words and brackets in place of the signs of an address, and "plus" before a number."""
    edits = [(*found.span(), "+") for found in PLUS.finditer(text)]
    # An opening bracket or "@" may have a space before it, which belongs to the sign.
    places = [at for found in MAYBE_AT.finditer(text) for at in (found.start() - 1, found.start()) if at >= 0]
    for address in [*filter(None, (ADDRESS.match(text, at) for at in places)), *NUMBERS.finditer(text)]:
        for sign in SIGN.finditer(text, *address.span()):
            edits.append((*sign.span(), "@" if sign["at"] else "."))
    at = 0
    for start, stop, new in sorted(set(edits)):
        if start >= at:
            yield start, stop, new
            at = stop


def emails(text: str) -> Iterator[Span]:
    """Addresses from the left; the name before each "@" is read backwards, so every character is read once."""
    last, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > last and text[start - 1] in EMAIL_NAME:
            start -= 1
        domain = DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            yield start, domain.end()
            last = domain.end()
        sign = text.find("@", max(sign + 1, last))


EMAIL_NAME = frozenset(chr(c) for c in range(0x80) if re.match(f"[{NAME_CHARACTERS}]", chr(c)))


def ips(text: str) -> Iterator[Span]:
    """Four numbers up to 255 with dots between."""
    for found in IP.finditer(text):
        parts = found[0].split(".")
        if len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts):
            yield found.span()


def cards(text: str) -> Iterator[Span]:
    """Numbers of 13 to 19 digits whose check digit is right."""
    for found in CARD.finditer(text):
        digits = [int(c) for c in found[0] if c not in " -"] if len(found[0]) < 2 * CARD_DIGITS.stop else []
        if len(digits) in CARD_DIGITS:
            doubled = sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
            if (doubled + sum(digits[::-2])) % 10 == 0:
                yield found.span()


def phones(text: str) -> Iterator[Span]:
    """International numbers of 9 to 15 digits."""
    for found in PHONE.finditer(text):
        if sum(c.isdigit() for c in found[0]) in PHONE_DIGITS:
            yield found.span()


FINDERS = {"email": emails, "ip": ips, "card": cards, "phone": phones}


def disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans of the original text that only the transducers reveal; none lies within a plain one of its kind."""
    rewritten, layers = text, []
    if NOT_LATIN.search(text):
        rewritten = text.translate(LOOKALIKES)
    for transducer in (invisible, spelled_digits, spoken_signs):
        edits = list(transducer(rewritten))
        if edits:
            layers.append(Rewritten(rewritten, edits))
            rewritten = layers[-1].text
    found = {kind: [] for kind in KINDS}
    if rewritten is text:
        return found
    for kind, finder in FINDERS.items():
        for span in finder(rewritten):
            here = span
            for layer in reversed(layers):
                here = layer.source(here)
            within = any(a <= here[0] and here[1] <= b for a, b in plain[kind])
            if not within and text[slice(*here)] != rewritten[slice(*span)]:
                found[kind].append(here)
    return found


def personal_data(text: str | None) -> list[dict]:
    """All spans of a text by kind and place, each with its kind, start, stop and whether it was disguised."""
    text = text or ""
    plain = {kind: list(finder(text)) for kind, finder in FINDERS.items()}
    hidden = disguised(text, plain)
    return [
        {"kind": kind, "start": start, "stop": stop, "disguised": was_disguised}
        for kind in KINDS
        for start, stop, was_disguised in sorted(
            [(*span, False) for span in plain[kind]] + [(*span, True) for span in hidden[kind]]
        )
    ]


def find_personal_data(docs: DataFrame, column: str = "personal_data") -> DataFrame:
    """Add the personal data in each whole text as an array of (kind, start, stop, disguised).

    Kinds are email, ip, card and phone.  Places count characters from 0, without the
    last one.  Spans that stand in plain text are found from the left and never
    overlap within their kind; disguised ones are added to them.  Null and empty
    texts have an empty array.  All rows and other columns stay, and a column of the
    given name is replaced.
    """
    ensure_importable(docs.sparkSession)

    @F.pandas_udf("array<struct<kind string, start long, stop long, disguised boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(personal_data)

    return docs.withColumn(column, find("text"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
