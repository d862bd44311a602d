"""Compressed files of token ids that training jobs read from any position.

A file holds the ids of many documents, one after the other, in blocks of 128.
Each block is stored as the differences from its smallest id, packed at the
width that suits most of them (the 90th percentile); the few that need more
bits are kept whole in an exception list.  The index at the end of a file says
where each block starts, so any range of ids is read without the rest.

Layout of a file: packed blocks; then the index as little-endian arrays (block
starts, smallest ids, widths, exception counts, exception places, exception
differences, document ids, whether a document has an id, token counts); then
the numbers of blocks, exceptions and documents, the CRC-32 of the index and
``TOKPFOR1``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedframe.llm.bpe import library_encoder
from keyedframe.llm.storage import new_file, open_file, stored, task_count
from keyedframe.session import ensure_importable, new_output_path

BLOCK = 128
PERCENTILE = 90
#: Blocks that are packed or unpacked at once.
RUN = 2048
MAGIC = b"TOKPFOR1"
TAIL = struct.Struct("<QQQI8s")


def pack(ids: np.ndarray) -> tuple[bytes, dict[str, np.ndarray]]:
    """Pack whole blocks of ids; returns the packed bytes and the index of the blocks."""
    blocks = ids.reshape(-1, BLOCK).astype(np.int64)
    least = blocks.min(axis=1)
    rest = blocks - least[:, None]
    most = np.partition(rest, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    width = np.frexp(most.astype(np.float64))[1]  # how many bits the number has
    sizes = width * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), dtype=np.uint8)
    for bits in np.unique(width[width > 0]):
        own = np.flatnonzero(width == bits)
        planes = np.unpackbits(rest[own].astype("<u4").view("u1").reshape(-1, 4), axis=1, bitorder="little")
        data = np.packbits(planes[:, :bits], bitorder="little").reshape(len(own), -1)
        packed[starts[own][:, None] + np.arange(data.shape[1])] = data
    odd = rest >> width[:, None] > 0
    index = {
        "starts": starts.astype("<u8"),
        "least": least.astype("<u4"),
        "width": width.astype("u1"),
        "odd": odd.sum(axis=1).astype("u1"),
        "places": np.nonzero(odd)[1].astype("u1"),
        "values": rest[odd].astype("<u4"),
    }
    return packed.tobytes(), index


def unpack(packed: bytes, index: dict[str, np.ndarray]) -> np.ndarray:
    """The ids of blocks packed by ``pack``; ``starts`` count from the first byte given."""
    width, starts = index["width"], index["starts"].astype(np.int64)
    data = np.frombuffer(packed, dtype=np.uint8)
    rest = np.zeros((len(width), BLOCK), dtype=np.int64)
    for bits in np.unique(width[width > 0]).astype(int):
        own = np.flatnonzero(width == bits)
        rows = data[starts[own][:, None] + np.arange(bits * BLOCK // 8)]
        planes = np.zeros((len(own) * BLOCK, 32), dtype=np.uint8)
        planes[:, :bits] = np.unpackbits(rows, bitorder="little").reshape(-1, bits)
        rest[own] = np.packbits(planes, bitorder="little").view("<u4").reshape(-1, BLOCK)
    rest[np.repeat(np.arange(len(width)), index["odd"]), index["places"]] = index["values"]
    return (rest + index["least"][:, None]).astype("<u4").ravel()


class TokenWriter:
    """Writes documents one after the other into an open file."""

    def __init__(self, out):
        self.out, self.written = out, 0
        self.waiting: list[bytes] = []
        self.waiting_bytes = 0
        self.blocks: list[dict[str, np.ndarray]] = []
        self.doc_ids: list[int | None] = []
        self.counts: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append one document, given as little-endian unsigned 32-bit ids."""
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids) // 4)
        self.waiting.append(ids)
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= RUN * BLOCK * 4:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), dtype="<u4")
        full = len(ids) // BLOCK * BLOCK
        rest = ids[full:]
        if last and len(rest):  # the last block is filled up with its own last id
            ids, full, rest = np.append(ids, np.repeat(ids[-1:], BLOCK - len(rest))), full + BLOCK, rest[:0]
        for start in range(0, full, RUN * BLOCK):
            packed, index = pack(ids[start : min(full, start + RUN * BLOCK)])
            index["starts"] += np.uint64(self.written)
            self.out.write(packed)
            self.written += len(packed)
            self.blocks.append(index)
        self.waiting, self.waiting_bytes = [rest.tobytes()], rest.nbytes

    def close(self) -> None:
        """Write what is left and the index."""
        self._flush(last=True)
        arrays = [
            np.concatenate([b[name] for b in self.blocks]) if self.blocks else np.zeros(0, kind)
            for name, kind in BLOCK_ARRAYS
        ]
        arrays += [
            np.array([i or 0 for i in self.doc_ids], dtype="<i8"),
            np.array([i is not None for i in self.doc_ids], dtype="u1"),
            np.array(self.counts, dtype="<u8"),
        ]
        index = b"".join(a.tobytes() for a in arrays)
        self.out.write(index)
        self.out.write(TAIL.pack(len(arrays[0]), len(arrays[4]), len(self.counts), zlib.crc32(index), MAGIC))


BLOCK_ARRAYS = [("starts", "<u8"), ("least", "<u4"), ("width", "u1"), ("odd", "u1"), ("places", "u1"), ("values", "<u4")]


class TokenReader:
    """Reads any range of ids of a file; only the index is held in memory."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        blocks, odd, docs, crc, magic = TAIL.unpack(file.read_at(TAIL.size, size - TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a token file, or cut short")
        counts = [blocks, blocks, blocks, blocks, odd, odd, docs, docs, docs]
        kinds = [*BLOCK_ARRAYS, ("doc_ids", "<i8"), ("has_id", "u1"), ("n_tokens", "<u8")]
        length = sum(n * np.dtype(kind).itemsize for n, (_, kind) in zip(counts, kinds, strict=True))
        self.end = size - TAIL.size - length
        data = file.read_at(length, self.end)
        if zlib.crc32(data) != crc:
            raise ValueError("the index of the token file is damaged")
        self.index, at = {}, 0
        for n, (name, kind) in zip(counts, kinds, strict=True):
            self.index[name] = np.frombuffer(data, dtype=kind, count=n, offset=at)
            at += self.index[name].nbytes
        self.first_odd = np.append(0, np.cumsum(self.index["odd"], dtype=np.int64))

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        if stop <= start:
            return np.zeros(0, dtype="<u4")
        low, high = start // BLOCK, -(-stop // BLOCK)
        starts = self.index["starts"]
        begin, end = int(starts[low]), int(starts[high]) if high < len(starts) else self.end
        odd = slice(self.first_odd[low], self.first_odd[high])
        part = {name: self.index[name][low:high] for name in ("starts", "least", "width", "odd")}
        part |= {"places": self.index["places"][odd], "values": self.index["values"][odd]}
        part["starts"] = part["starts"] - np.uint64(begin)
        ids = unpack(self.file.read_at(end - begin, begin), part)
        return ids[start - low * BLOCK : stop - low * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each document's id and token ids, in the order of the file."""
        stops = np.cumsum(self.index["n_tokens"]).astype(np.int64)
        starts = stops - self.index["n_tokens"].astype(np.int64)
        at = 0
        while at < len(stops):  # as many documents at once as fill a run of blocks
            to = max(at + 1, int(np.searchsorted(stops, starts[at] + RUN * BLOCK, side="right")))
            ids = self.read(int(starts[at]), int(stops[to - 1]))
            for i in range(at, to):
                doc_id = int(self.index["doc_ids"][i]) if self.index["has_id"][i] else None
                yield doc_id, ids[starts[i] - starts[at] : stops[i] - starts[at]]
            at = to


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Write the ids of all whole texts to files, in ascending order of doc_id.

    Every document is followed by ``end_id``; a null text is an empty one.
    Null ids come first, and documents of equal id stand in the order of a hash
    of their text.  ``folder`` must be new and on storage that all executors
    share; by default it lies beside the session's checkpoints.  Returns the
    list of files: shard (their order), path, n_docs, n_tokens.  An empty table
    gives an empty list.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    folder = folder or new_output_path(spark, "tokens")
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}.tokens"
        encoder = library_encoder(tokenizer)
        with new_file(path) as out:
            writer = TokenWriter(out)
            while first is not None:
                for doc_id, ids in zip(first["id"].to_pylist(), encoder.encode_all(first["text"]), strict=True):
                    writer.add(doc_id, ids + end)
                first = next(batches, None)
            writer.close()
        file = {"shard": shard, "path": path, "n_docs": len(writer.counts), "n_tokens": sum(writer.counts)}
        types = [pa.int32(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_pylist([file], schema=pa.schema(zip(file, types, strict=True)))

    # The hash spreads the rows of one repeated id over several tasks.
    order = [F.col("id"), F.xxhash64("text")]
    rows = (
        docs.select(F.col("doc_id").alias("id"), "text")
        .repartitionByRange(task_count(spark), *order)
        .sortWithinPartitions(*order)
    )
    files = rows.mapInArrow(write, "shard int, path string, n_docs long, n_tokens long")
    return stored(files, "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Read back the files of ``write_tokens``, one row per document.

    Returns doc_id, start (how many ids stand before the document in all
    files), n_tokens (with the end id) and ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["before"], strict=True):
                with open_file(path) as file:
                    rows, start = [], int(before)
                    for doc_id, ids in TokenReader(file).documents():
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield frame(rows)
                            rows = []
                    yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    # One row per file, so a single ordered window is small.
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("before", F.coalesce(before, F.lit(0)))
    spread = placed.repartition(task_count(files.sparkSession), "shard")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
