"""Writes web pages as WARC archives and reads archives back, damaged ones too.

Every record is written as a gzip member of its own.  A page whose payload another
page has already is written as a revisit that refers to it.  The reader takes
archives of other writers too, with many records in one member or none compressed.
It checks each record; after damage it searches for the next gzip member or version
line, goes on from there and reports the gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedframe.llm.storage import new_file, open_file, stored, task_count
from keyedframe.session import ensure_importable, new_output_path

#: Payloads shorter than this are always written in full.
LEAST_SHARED = 100
VERSION = b"WARC/1.1\r\n"
MEMBER = b"\x1f\x8b\x08"
#: Bytes read from a file at once, which is also the longest head of a record, and bytes unpacked at once.
STEP, PIECE = 1 << 20, 1 << 16
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    """One record; header names are in lower case, ``content`` is what follows the headers."""

    headers: dict[str, str]
    content: bytes


@dataclass
class Gap:
    """A range of bytes that can't be read, or not in full; in a compressed file it covers whole gzip members."""

    start: int
    stop: int


def file_steps(file, at: int) -> Iterator[bytes]:
    """The bytes of a file from ``at`` on."""
    size = file.size()
    while at < size:
        yield (step := file.read_at(min(STEP, size - at), at))
        at += len(step)


@dataclass
class Window:
    """The part of a file, or of what a gzip member holds, that is being read."""

    steps: Iterator[bytes]
    start: int = 0
    file: object = None
    data: bytearray = field(default_factory=bytearray)

    def fill(self, n: int) -> bool:
        """Read on until there are ``n`` bytes; false if there are fewer."""
        while len(self.data) < n and (step := next(self.steps, None)):
            self.data += step
        return len(self.data) >= n

    def skip(self, n: int) -> None:
        """Forget the first ``n`` bytes."""
        del self.data[:n]
        self.start += n

    def search(self, *marks: bytes) -> None:
        """Go to the next of some marks of up to 7 bytes, or to the end."""
        while self.fill(1):
            starts = [i for i in map(self.data.find, marks) if i >= 0]
            if starts:
                return self.skip(min(starts))
            self.skip(max(1, len(self.data) - 6))  # a mark may lie across two steps
            self.fill(7)

    def holds(self, end: int) -> bool:
        """Whether a record can end at ``end``; a file is asked before that much is read."""
        if self.file is None or end <= len(self.data):
            return True
        at = self.start + end
        return at <= self.file.size() and self.file.read_at(4, at - 4) == b"\r\n\r\n"


def record_bytes(headers: dict[str, str], content: bytes) -> bytes:
    """A record with its length and a digest of its content."""
    digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
    rows = headers | {"WARC-Block-Digest": f"sha1:{digest}", "Content-Length": str(len(content))}
    head = "".join(f"{name}: {re.sub(r'[\r\n]+', ' ', value)}\r\n" for name, value in rows.items())
    return VERSION + head.encode() + b"\r\n" + content + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A gzip member that is the same for the same data."""
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def parse(data: bytes) -> tuple[Record, int] | None:
    """The record at the start of ``data`` and its length; null if cut short or damaged."""
    head, found, _ = data.partition(b"\r\n\r\n")
    if not found or not re.match(rb"WARC/1\.\d\r\n", head):
        return None
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    headers = {k.strip().lower().decode("utf-8", "replace"): v.strip().decode("utf-8", "replace") for k, _, v in lines}
    start, length = len(head) + 4, headers.get("content-length", "")
    if not length.isdigit() or data[start + int(length) : start + int(length) + 4] != b"\r\n\r\n":
        return None
    content = bytes(data[start : start + int(length)])
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != base64.b32encode(hashlib.sha1(content).digest()).decode():
        return None
    return Record(headers, content), start + int(length) + 4


def next_plain(window: Window) -> tuple[Record, int] | None:
    """The uncompressed record at the start of the window, and its length; null if damaged."""
    window.fill(7)
    if not window.data.startswith(b"WARC/1."):
        return None
    while (head := window.data.find(b"\r\n\r\n")) < 0 and len(window.data) < STEP and window.fill(len(window.data) + 1):
        pass
    length = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d{1,18})[ \t\r]", bytes(window.data[: head + 2])) if head >= 0 else None
    need = head + 8 + int(length[1]) if length else 0
    return parse(bytes(window.data[:need])) if length and window.holds(need) and window.fill(need) else None


@dataclass
class Member:
    """The gzip member at the start of a window; ``stop`` is how far it was unpacked, from its start."""

    window: Window
    stop: int = 0
    whole: bool = False

    def steps(self) -> Iterator[bytes]:
        """What the member holds, up to its end or the first damage."""
        window, unpacker = self.window, zlib.decompressobj(31)
        held = (bytes(window.data[i : i + PIECE]) for i in range(0, len(window.data), PIECE))
        self.stop = 0
        for packed in chain(held, file_steps(window.file, window.start + len(window.data))):
            rest, full = packed, True
            while (rest or full) and not unpacker.eof:
                try:
                    step = unpacker.decompress(rest, STEP)
                except zlib.error:
                    return
                rest, full = unpacker.unconsumed_tail, len(step) == STEP
                if step:
                    yield step
            self.stop += len(packed) - len(unpacker.unused_data)
            if unpacker.eof:
                self.whole = True
                return

    def records(self) -> Iterator[Record | None]:
        """All readable records, and null for each damaged place.

        The member is unpacked once to check it and once to read it, so it is never
        held whole.  If it is damaged, only records with a digest of their own count.
        """
        for _ in self.steps():
            pass
        inner = Window(self.steps())
        while inner.fill(1):
            found = next_plain(inner)
            if found and (self.whole or "warc-block-digest" in found[0].headers):
                yield found[0]
                inner.skip(found[1])
            else:
                yield None
                inner.skip(1)
                inner.search(b"WARC/1.")
        if not self.whole:
            yield None


def read_records(file) -> Iterator[Record | Gap]:
    """All readable records of an archive, and the gaps between them.

    One record is held at a time.  A false length costs no more than the rest of its
    gzip member, and nothing in a file that is not compressed.
    """
    window = Window(file_steps(file, 0), 0, file)
    lost = None
    while window.fill(1):
        window.fill(16)
        if window.data.startswith(MEMBER):
            member, read, damaged = Member(window), 0, False
            for record in member.records():
                damaged |= record is None
                if record is not None:
                    if lost is not None:
                        yield Gap(lost, window.start)
                        lost = None
                    read += 1
                    yield record
            done = member.stop if member.whole or read else 0
        else:
            found = next_plain(window)
            if found and lost is not None:
                yield Gap(lost, window.start)
                lost = None
            if found:
                yield found[0]
            done, damaged = found[1] if found else 0, not found
        if damaged and lost is None:
            lost = window.start
        at = window.start + (done or 1)
        if done > len(window.data):
            window = Window(file_steps(file, at), at, file)
        else:
            window.skip(done or 1)
        if damaged:
            window.search(MEMBER, b"WARC/1.")
    if lost is not None:
        yield Gap(lost, file.size())


def page_record(page_id: str | None, url: str | None, payload: bytes, digest: str, first: str | None) -> bytes:
    """The record of a page; ``first`` is the page it revisits."""
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id or ''}>",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": str(len(payload)),
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        headers["WARC-Target-URI"] = url
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if first is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": REVISIT}
        return record_bytes(headers, status)
    return record_bytes(headers, status + payload)


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html).

    Of payloads that are equal and have at least 100 bytes, the one with the
    smallest page_id is written in full and the others refer to it.  A null html
    is an empty payload, a null url is left out, and a row without an id is
    written in full.  ``folder`` must be new and shared by all executors.  Returns
    the path of each archive and its number of records.
    """
    spark = pages.sparkSession
    ensure_importable(spark)
    folder = folder or new_output_path(spark, "archives")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next(batches, None)
        if batch is None:
            return
        path, n = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with new_file(path) as out:
            while batch is not None:
                for page_id, url, html, digest, first in batch.itertuples(index=False):
                    payload = (html or "").encode("utf-8", "surrogatepass")
                    out.write(member(page_record(page_id, url, payload, digest, first)))
                n += len(batch)
                batch = next(batches, None)
        yield pd.DataFrame({"path": [path], "records": [n]})

    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").alias("id"), "url", "html", F.sha2(payload, 256).alias("digest"))
    long = F.octet_length(payload) >= LEAST_SHARED
    shared = rows.where(long).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that the payload of a third of all pages can be split over tasks.
    marked = rows.join(stored(shared.drop("n"), "payloads"), "digest", "left").select(
        F.col("id").cast("string"), "url", "html", "digest", F.when(F.col("id") > F.col("first"), F.col("first")).cast("string")
    )
    return stored(marked.mapInPandas(write, "path string, records long"), "archive-files")


def read_archives(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read archives by their ``path``; returns the pages and the gaps.

    Pages have page_id, url, payload_bytes and payload_digest (SHA-256 in hex, both
    of the full payload), record_type, refers_to, and html, which revisits leave to
    the page they refer to.  Records that don't state the length of their payload, as
    other writers' revisits, have null there.  Gaps have path, start and stop in bytes.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with open_file(path) as file:
                    rows, held = [], 0
                    for item in read_records(file):
                        rows.append(row_of(path, item))
                        held += len(item.content) if isinstance(item, Record) else 0
                        if held > 16 * STEP:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names)

    columns = (
        "path string, start long, stop long, page_id long, url string, payload_bytes long, payload_digest string,"
        " record_type string, refers_to long, html string"
    )
    names = [column.split()[0] for column in columns.split(",")]
    spread = archives.select("path").repartition(task_count(archives.sparkSession), "path")
    found = spread.mapInPandas(read, columns)
    pages = found.where("start is null").drop("path", "start", "stop")
    return pages, found.where("start is not null").select("path", "start", "stop")


def row_of(path: str, item: Record | Gap) -> tuple:
    """A record or a gap as a row of ``read_archives``."""
    if isinstance(item, Gap):
        return path, item.start, item.stop, *[None] * 7
    number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", item.headers.get(name.lower(), ""))) else None
    kind, digest = item.headers.get("warc-type"), item.headers.get("warc-payload-digest", "").removeprefix("sha256:")
    stated, payload = item.headers.get("warc-payload-length", ""), None
    length = int(stated) if re.fullmatch("[0-9]{1,18}", stated) else None
    if kind == "response":  # count what is there, not what the header says
        payload = item.content.partition(b"\r\n\r\n")[2]
        length, digest = len(payload), hashlib.sha256(payload).hexdigest()
        payload = payload.decode("utf-8", "replace")
    url = item.headers.get("warc-target-uri")
    return path, None, None, number("WARC-Record-ID"), url, length, digest, kind, number("WARC-Refers-To"), payload
