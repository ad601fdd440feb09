"""Web archives (WARC 1.1): writing pages with duplicates as revisits, and reading archives in parallel.

A record states its own length, so where the next one starts is known only
from the one before; and a payload can hold the text that records start with.
Tasks therefore read blocks of a file on their own and link every *candidate*
record to its successor. Pointer jumping over these links from the start of the
file then tells the true records: those that the chain reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import text_bytes, text_slices
from feedlens.llm.files import open_file, open_new
from feedlens.llm.workspace import Workspace

ARCHIVES = "path string, size long, n_records long"
RECORDS = ("path string, offset long, record_type string, record_id string, uri string, refers_to string, "
           "payload_bytes long, payload_digest string, payload binary")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record; with ``refers_to`` a revisit, which holds the page's HTTP header but not its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"), "WARC-Payload-Digest": f"sha1:{digest}",
        **({"WARC-Refers-To": _name(refers_to), "WARC-Profile": _SAME_PAYLOAD} if revisit else {}),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages that repeat another page's payload: ``page_id``, ``digest`` and the page it ``refers_to``.

    Of pages with equal payloads of at least ``min_bytes`` the one with the
    largest id keeps its payload. Only digests are shuffled, and equal ones are
    reduced before that, so a payload that a third of all pages share is no burden.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.where(F.octet_length(html) >= min_bytes).select("page_id", F.sha1(html).alias("digest"))
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(kept, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, min_bytes: int = 0, date: str = "2000-01-01T00:00:00Z",
                   file_bytes: int = 1 << 30) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns the archives: ``path``, ``size`` and ``n_records``. A null html is
    an empty payload, a null url an empty address. Rows that share an id and a
    payload are recorded alike; a page without an id is never a revisit. Other
    columns are ignored; no rows make no archives. Pages are written where they
    are read: the table of revisits, without payloads, is what may be shuffled.
    """
    space = Workspace(pages.sparkSession, "warc")
    folder = space.folder("archives")
    revisits = space.save(find_revisits(pages, min_bytes), "revisits")
    digest = F.sha1(F.coalesce("html", F.lit("")))
    rows = (pages.select("page_id", "url", "html", digest.alias("digest"))
            .join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done = None, []
        for part in text_slices(batches, "html"):
            columns = [part.column(c).to_pylist() for c in ("page_id", "url", "refers_to")]
            for page_id, url, refers_to, html in zip(*columns, text_bytes(part, "html")):
                if out is None or out.tell() >= file_bytes:
                    if out is not None:
                        done[-1][1] = out.tell()
                        out.close()
                    path, out = open_new(folder, ".warc")
                    done.append([path, 0, 0])
                out.write(page_record(page_id, url, html, refers_to, date))
                done[-1][2] += 1
        if out is not None:
            done[-1][1] = out.tell()
            out.close()
            paths, sizes, counts = zip(*done)
            yield pa.RecordBatch.from_pydict({"path": paths, "size": sizes, "n_records": counts})

    return space.save(rows.mapInArrow(write, ARCHIVES), "list")


class _Block:
    """Bytes of a file from ``start``, read on when a record goes beyond them."""

    def __init__(self, path: str, start: int, size: int):
        self._file, self.start = open_file(path), start
        self.data = self._file.read_at(size, start)

    def read(self, start: int, size: int) -> bytes:
        at = start - self.start
        return self.data[at:at + size] if at + size <= len(self.data) else self._file.read_at(size, start)

    def header(self, offset: int) -> tuple[bytes, int] | None:
        """Header and block length of the record at ``offset``; None if there is none.

        The block grows until the header ends, whatever its length.
        """
        at = offset - self.start
        while (end := self.data.find(b"\r\n\r\n", at)) < 0:
            more = self._file.read_at(max(1 << 20, len(self.data)), self.start + len(self.data))
            if not more:
                return None
            self.data += more
        head = self.data[at:end]
        length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?:\r\n|$)", head)
        return (head, int(length[1])) if length and _MAGIC.match(head) else None


def block_links(path: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Every candidate record of a block, and where the chain from it leaves the block."""
    block = _Block(path, start, end - start + 16)
    found = [(m.start() + start, block.header(m.start() + start)) for m in _MAGIC.finditer(block.data)]
    found = [(at, at + len(h[0]) + 4 + h[1] + 4) for at, h in found if h and at < end]
    offsets, successors = (np.array(x, np.int64) for x in (zip(*found) if found else ((), ())))
    place = np.minimum(np.searchsorted(offsets, successors), max(len(offsets) - 1, 0))
    inside = offsets[place] == successors if len(offsets) else np.zeros(0, bool)
    pointer = np.where(inside, place, np.arange(len(offsets)))
    while not np.array_equal(further := pointer[pointer], pointer):
        pointer = further
    leaves = successors[pointer]
    return offsets[leaves >= end], leaves[leaves >= end]


def true_entries(archives: DataFrame, block_bytes: int) -> DataFrame:
    """The first true record of every block: ``path`` and ``offset``.

    Candidates whose chain ends inside their block are dropped at once, which
    leaves jumps from block to block. Each round doubles the blocks that a jump
    spans, so a file of n blocks takes log2(n) rounds, and one at least.
    """
    space = Workspace(archives.sparkSession, "warc-chain")
    blocks = archives.where("size > 0").select("path", "size", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_bytes).cast("long"))).alias("start"))
    reached = archives.where("size > 0").select("path", F.lit(0).cast("long").alias("offset"))
    most = archives.agg(F.max("size")).first()[0] or 0
    rounds = max(1, -(-most // block_bytes) - 1).bit_length()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                offsets, leaves = block_links(path, start, min(size, start + block_bytes))
                yield pa.RecordBatch.from_pydict({"path": pa.array([path] * len(offsets), pa.string()),
                                                  "offset": offsets, "successor": leaves})

    jumps = space.save(blocks.repartition("path", "start").mapInArrow(
        link, "path string, offset long, successor long"), "jumps_0")
    for k in range(1, rounds + 1):
        onward = reached.join(jumps, ["path", "offset"]).select("path", F.col("successor").alias("offset"))
        reached = space.save(reached.union(onward).distinct(), f"reached_{k}")
        if k < rounds:
            then = jumps.select("path", F.col("offset").alias("successor"), F.col("successor").alias("beyond"))
            jumps = space.save(jumps.join(then, ["path", "successor"]).select(
                "path", "offset", F.col("beyond").alias("successor")), f"jumps_{k}")
    return reached.join(archives.select("path", "size"), "path").where("offset < size").select("path", "offset")


def read_archives(archives: DataFrame, block_bytes: int = 16 << 20, payloads: bool = True) -> DataFrame:
    """All records of uncompressed archives (``path``, ``size``), read in blocks by many tasks.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``uri``,
    ``refers_to`` and the payload with its length and SHA-1 digest (base32).
    A revisit has no payload; its length and digest are those that it declares.
    With ``payloads`` off that column is null. Text that looks like a record
    inside a payload gives no row. Records behind a damaged one can't be
    reached and are left out; an empty file has none.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for path, offset in zip(*(c.to_pylist() for c in batch.columns)):
                end = (offset // block_bytes + 1) * block_bytes
                block, rows, held = _Block(path, offset, end - offset), [], 0
                while offset < end and (found := block.header(offset)):
                    rows.append((path, offset, *_parsed(block, offset, *found, payloads)))
                    offset += len(found[0]) + 4 + found[1] + 4
                    held += len(rows[-1][-1] or b"")
                    if held > 4 << 20 or len(rows) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(*c) for c in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(*c) for c in zip(zip(*rows), kinds)], names)

    return true_entries(archives, block_bytes).repartition("path", "offset").mapInArrow(read, RECORDS)


def _parsed(block: _Block, offset: int, head: bytes, length: int, payloads: bool) -> tuple:
    fields = dict(line.split(": ", 1) for line in head.decode(errors="replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = block.read(offset + len(head) + 4, length).partition(b"\r\n\r\n")
    kind = fields.get("WARC-Type")
    if kind == "revisit":
        declared = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        size, digest, payload = int(declared[1]) if declared else None, fields.get("WARC-Payload-Digest", ""), None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (kind, fields.get("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To"),
            size, digest.removeprefix("sha1:"), payload if payloads else None)
