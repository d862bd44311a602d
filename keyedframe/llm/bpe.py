"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A byte-level vocabulary leaves most pairs of bytes unused: no token holds them
side by side.  Wherever such a pair occurs, every encoding has a token border,
so the text can be cut there and the fragments encoded one by one.  The pair
"anything but white space, then a space" is one of them, which makes words the
natural first fragments; they repeat, so their ids are kept and looked up.
Fragments within a word are cut at the other unused pairs.

Cutting never changes the ids.  Where white space meets white space, the split
pattern of the vocabulary looks ahead, so such texts are first split by that
pattern itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from keyedframe.session import ensure_importable

#: The split pattern of the vocabulary.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Unicode white space, as character ranges.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The same pattern with all that is not white space taken together.
WORDS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: All white space but the plain space.
OTHER_WHITE = re.findall(f"[{WHITE}]", "".join(map(chr, [*range(0x20), *range(0x21, 0x3001)])))
#: What ``is_uneven`` looks for, as a regular expression.
UNEVEN = "  | $|[{0}] | [{0}]".format("".join(OTHER_WHITE))
#: Pieces whose ids a task keeps at once, and the longest piece it keeps.
KEPT, KEPT_CHARS = 600_000, 64
#: Bytes of words that an encoder of whole columns keeps, and bytes of text that it takes at once.
KEPT_BYTES, PART_BYTES = 16 << 20, 4 << 20


class Known(dict):
    """Ids of pieces as little-endian 32-bit integers, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes], kept: int = KEPT):
        super().__init__()
        self.encode, self.kept = encode, kept

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= KEPT_CHARS:
            if len(self) >= self.kept:
                self.clear()
            self[piece] = ids
        return ids


def is_uneven(text: str) -> bool:
    """Whether a space stands beside other white space or at the end, so that a plain split at spaces would not do."""
    if "  " in text or text.endswith(" "):
        return True
    return any(white in text and (white + " " in text or " " + white in text) for white in OTHER_WHITE)


def as_bytes(ids: Iterable[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return b"".join([i.to_bytes(4, "little") for i in ids])


class WordEncoder:
    """Encodes texts word by word; ``encode_word`` gives the ids of one word with its space."""

    def __init__(self, path: str, encode_word: Callable[[str], bytes]):
        with open(path, encoding="utf-8") as file:
            added = json.load(file)["added_tokens"]
        self.special = {token["content"]: as_bytes([token["id"]]) for token in added}
        self.borders = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if added else None
        self.words = Known(encode_word)
        self.after_space = Known(lambda word: encode_word(" " + word))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null."""
        if not text:
            return b""
        if not self.has_special(text):
            return self._ordinary(text)
        return b"".join(self.special.get(part) or self._ordinary(part) for part in self.borders.split(text))

    def has_special(self, text: str) -> bool:
        """Whether a text holds one of the vocabulary's added tokens."""
        return any(token in text for token in self.special)

    def _ordinary(self, text: str) -> bytes:
        if is_uneven(text):
            return b"".join(map(self.words.__getitem__, WORDS.findall(text)))
        return self._even(text.split(" "))

    def _even(self, words: list[str]) -> bytes:
        first, *rest = words
        return (self.words[first] if first else b"") + b"".join(map(self.after_space.__getitem__, rest))


class Pieces:
    """Ids of pieces of text that the split pattern leaves whole."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # The tokenizer is held because its model goes with it.
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.characters = {b: c for c, b in byte_characters().items()}

    def __call__(self, piece: str) -> bytes:
        written = piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.characters)
        return as_bytes([token.id for token in self.model.tokenize(written)])

    def encode_all(self, pieces: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many pieces; those of piece k stand from place k of the second array to the next."""
        # No UTF-8 text has the byte 0xFF, which vocabulary files write as itself.
        written = b"\xff".join(map(str.encode, pieces)).decode("latin-1").translate(self.characters)
        ids, starts, tokenize = [], [0], self.model.tokenize
        for piece in written.split("\xff"):
            ids += [token.id for token in tokenize(piece)]
            starts.append(len(ids))
        return np.array(ids, dtype="<u4"), np.array(starts)


class ForcedBoundaries:
    """Encodes one word by cutting it between bytes that no token holds side by side."""

    def __init__(self, path: str):
        self.inside = {pair for token in token_bytes(path).values() for pair in zip(token, token[1:], strict=False)}
        self.fragments = Known(Pieces(path))
        self.cuts: dict[tuple[str, str], bool] = {}

    def is_cut(self, left: str, right: str) -> bool:
        """Whether a token border must lie between two neighbouring characters."""
        known = self.cuts.get((left, right))
        if known is None:
            pair = left.encode()[-1], right.encode()[0]
            known = self.cuts[left, right] = pair not in self.inside
        return known

    def cut(self, piece: str) -> Iterator[str]:
        """The fragments of a piece of text between its forced borders."""
        start = 0
        for i in range(1, len(piece)):
            if self.is_cut(piece[i - 1], piece[i]):
                yield piece[start:i]
                start = i
        yield piece[start:]

    def __call__(self, word: str) -> bytes:
        return b"".join(self.fragments[part] for piece in SPLIT.findall(word) for part in self.cut(piece))


def byte_characters() -> dict[str, int]:
    """The characters by which vocabulary files write bytes.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def token_bytes(path: str) -> dict[int, bytes]:
    """What each token id of a byte-level vocabulary stands for."""
    byte_of = byte_characters()
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary = spec["model"]["vocab"] | {token["content"]: token["id"] for token in spec["added_tokens"]}
    return {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}


def forced_encoder(path: str) -> WordEncoder:
    """The encoder that cuts at forced borders; each task makes its own, so no worker keeps its words."""
    return WordEncoder(path, ForcedBoundaries(path))


def picked(ids: np.ndarray, starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words at some places, one word after the other, and the borders between them.

    The ids of word k stand from ``starts[k]`` to ``starts[k + 1]``.
    """
    lengths = np.diff(starts)[places]
    borders = np.append(0, np.cumsum(lengths))
    return ids[np.repeat(starts[places] - borders[:-1], lengths) + np.arange(borders[-1])], borders


class LibraryEncoder(WordEncoder):
    """Leaves new words to the tokenizers library, many in one call, and looks words up by the column."""

    def __init__(self, path: str):
        self.pieces = Pieces(path)
        super().__init__(path, lambda word: b"".join(map(self.pieces, SPLIT.findall(word))))
        self._forget()

    def _forget(self) -> None:
        """Start with no known words."""
        self.known = pa.array([], pa.large_string())
        self.ids, self.starts = np.zeros(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def encode_all(self, texts: pa.Array | list[str | None]) -> Iterator[bytes]:
        """Ids of each whole text of a column, some megabytes at a time."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_string())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        borders = np.flatnonzero(np.diff(ends // PART_BYTES)) + 1
        for start, stop in pairwise([0, *borders.tolist(), len(texts)]):
            part = texts.slice(start, stop - start)
            odd = pc.match_substring_regex(part, UNEVEN)
            for token in self.special:
                odd = pc.or_(odd, pc.match_substring(part, token))
            odd = pc.fill_null(odd, True)
            even = self._even_texts(part.filter(pc.invert(odd)))
            others = iter(part.filter(odd).to_pylist())
            for is_odd in odd.to_pylist():
                yield self.encode(next(others)) if is_odd else next(even)

    def _even_texts(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of texts that a plain split at spaces suits."""
        if not len(texts):
            return
        split = pc.split_pattern(texts, " ")
        words, first = split.flatten(), split.offsets.to_numpy()[:-1]
        later = np.ones(len(words), dtype=bool)
        later[first] = False
        coded = words.filter(pa.array(later)).dictionary_encode()
        place = self._learn(coded.dictionary)[coded.indices.to_numpy()]
        # No space stands before the first word of a text; these words follow the known ones.
        opening = [self.words[word] for word in words.take(pa.array(first)).to_pylist()]
        ids = np.append(self.ids, np.frombuffer(b"".join(opening), dtype="<u4"))
        starts = np.append(self.starts, len(self.ids) + np.cumsum([len(own) // 4 for own in opening]))
        places = np.zeros(len(words), dtype=np.int64)
        places[later], places[first] = place, len(self.known) + np.arange(len(first))
        ids, borders = picked(ids, starts, places)
        data = ids.tobytes()
        for begin, end in pairwise([*(borders[first] * 4).tolist(), len(data)]):
            yield data[begin:end]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """The places of different words among the known ones, after encoding those that are new.

        Spaces stand only before words, so they tell the words' ids apart.
        """
        if self.known.nbytes > KEPT_BYTES:
            self._forget()
        found = pc.index_in(words, self.known)
        new = words.filter(pc.is_null(found))
        place = pc.fill_null(found, 0).to_numpy().astype(np.int64)
        place[found.is_null().to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
        if len(new):
            pieces = pa.array(SPLIT.findall(" " + " ".join(new.to_numpy(zero_copy_only=False))), new.type).dictionary_encode()
            codes = pieces.indices.to_numpy()
            ids, borders = picked(*self.pieces.encode_all(pieces.dictionary.to_numpy(zero_copy_only=False)), codes)
            opens = pc.starts_with(pieces.dictionary, " ").to_numpy(zero_copy_only=False)[codes]
            stops = np.append(borders[:-1][opens][1:], len(ids))
            self.starts = np.append(self.starts, len(self.ids) + stops)
            self.ids = np.append(self.ids, ids)
            self.known = pa.concat_arrays([self.known, new])
        return place


def library_encoder(path: str) -> LibraryEncoder:
    """The encoder that asks the library for whole words, made by each task."""
    return LibraryEncoder(path)


class Decoder:
    """Turns ids back into text; bytes that are not UTF-8 become replacement characters."""

    def __init__(self, path: str):
        self.tokens = {as_bytes([i]): token for i, token in token_bytes(path).items()}

    def decode(self, ids: bytes) -> str:
        parts = [self.tokens[ids[i : i + 4]] for i in range(0, len(ids), 4)]
        return b"".join(parts).decode("utf-8", errors="replace")


def decoder(path: str) -> Decoder:
    """The decoder of a vocabulary."""
    return Decoder(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``tokenizer`` is the path of a byte-level vocabulary file, which must exist
    on every executor.  Returns per row of ``docs``: doc_id, ids (binary,
    little-endian unsigned 32-bit integers), n_tokens and decoded (the text
    that the ids stand for).  A null or empty text has no ids and decodes to
    the empty text.  Repeated rows and repeated or null ids are kept as they
    are, other columns are not read, and an empty table gives an empty result.
    """
    ensure_importable(docs.sparkSession)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, back = forced_encoder(tokenizer), decoder(tokenizer)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                ids = [encoder.encode(text) for text in part["text"]]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].array,
                        "ids": ids,
                        "n_tokens": [len(x) // 4 for x in ids],
                        "decoded": [back.decode(x) for x in ids],
                    }
                )

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, n_tokens long, decoded string")
