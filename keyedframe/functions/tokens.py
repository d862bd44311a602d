"""Partition tokens: a stable 64-bit position for each partition key.

The token decides which slice of the key space a partition belongs to.  It is
used to cut a table into disjoint, whole-partition slices (resumable copies,
repeatable samples, size profiles) and to pick a destination shard.

The token is the first 15 hexadecimal digits of the MD5 digest of the key's
UTF-8 bytes, read as an unsigned integer, so ``0 <= token < 2**60``.  MD5 is
available in Spark, DuckDB and Python alike, which keeps the token identical
on every engine, run and machine.  A composite key hashes the concatenation
of its parts, each prefixed by its byte length as a two-byte big-endian
number, so that ``("ab", "c")`` and ``("a", "bc")`` differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_BITS = 60
TOKEN_SPACE = 1 << TOKEN_BITS  # tokens lie in [0, TOKEN_SPACE)


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _length_prefixed(part: Column) -> Column:
    data = F.encode(part.cast("string"), "UTF-8")
    length = F.unhex(F.lpad(F.hex(F.octet_length(data)), 4, "0"))
    return F.concat(length, data)


def partition_token(*key: str | Column) -> Column:
    """Token of a single or composite partition key; null if any part is null."""
    if not key:
        raise ValueError("a partition key needs at least one column")
    if len(key) == 1:
        digest = F.md5(_as_col(key[0]).cast("string"))
    else:
        digest = F.md5(F.concat(*[_length_prefixed(_as_col(k)) for k in key]))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def slice_bounds(n_slices: int) -> list[tuple[int, int]]:
    """Half-open token bounds ``[lo, hi)`` of ``n_slices`` equal slices.

    Bounds are computed with Python integers so no 64-bit overflow can occur.
    """
    if n_slices < 1:
        raise ValueError("n_slices must be positive")
    cuts = [k * TOKEN_SPACE // n_slices for k in range(n_slices + 1)]
    return [(cuts[k], cuts[k + 1]) for k in range(n_slices)]


def token_slice(token: str | Column, n_slices: int) -> Column:
    """Slice number ``k`` in ``[0, n_slices)`` with ``lo_k <= token < hi_k``."""
    tok = _as_col(token)
    if n_slices & (n_slices - 1) == 0:
        shift = TOKEN_BITS - (n_slices.bit_length() - 1)
        return F.shiftright(tok, shift).cast("int")
    # floor(token * n / 2**60) without overflow: exact decimal arithmetic.
    scaled = tok.cast("decimal(38,0)") * F.lit(n_slices) / F.lit(TOKEN_SPACE).cast("decimal(38,0)")
    return F.floor(scaled).cast("int")


def in_slice(token: str | Column, n_slices: int, k: int) -> Column:
    """Predicate: the token lies in slice ``k`` of ``n_slices``."""
    lo, hi = slice_bounds(n_slices)[k]
    tok = _as_col(token)
    return (tok >= F.lit(lo)) & (tok < F.lit(hi))


def shard_of(token: str | Column, n_shards: int) -> Column:
    """Destination shard ``token mod n_shards``."""
    return F.pmod(_as_col(token), F.lit(n_shards)).cast("int")


