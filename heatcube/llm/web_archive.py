"""Web archives: WARC files, and an index of them ordered by address and time.

Pages are written as WARC records, each a gzip member of its own.  Of records
with the same payload one stays a response, and the others are revisits that
refer to it.  Every archive is then read back into runs: sorted lists of
captures in Arrow files.  The runs are merged by loser trees, many in a task
while there are many of them, and at last range by range in parallel, which
gives the capture history of every address in one global order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.llm.common import read
from heatcube.sources.tables import keep, new_run_dir

#: Payloads shorter than this are stored each time.
LEAST_SHARED_BYTES = 1000
#: Captures that are sorted in memory, captures in a block of a run, and runs merged by one task.
RUN_CAPTURES, BLOCK_CAPTURES, FAN_IN = 100_000, 2_000, 64
#: Blocks of the runs that one task merges in the last pass, about.
RANGE_BLOCKS = 25
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = pa.schema(
    [
        ("url_key", pa.string()),
        ("captured_at", pa.int64()),
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
    ]
)
CAPTURE_DDL = (
    "url_key string, captured_at long, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, offset long"
)

RUN_DDL = "path string, url_key string, captured_at long, page_id long"


def url_key(url: str) -> str:
    """The address with its host name reversed, so that pages of one site sort together."""
    try:
        parts = urlsplit(url.strip())
    except ValueError:
        return url
    host = ",".join(reversed((parts.hostname or "").split(".")))
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id & (1 << 64) - 1)}>"


def _page_id(record_id: str) -> int:
    value = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    return value - (1 << 64) if value >> 63 else value


def warc_record(page_id: int, url: str, captured_at: int, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the HTTP header of its response but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": datetime.fromtimestamp(captured_at, UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _record_id(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def gzip_members(source) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each gzip member of an open file."""
    start, rest = 0, b""
    while True:
        member, parts, size = zlib.decompressobj(wbits=31), [], 0
        while not member.eof:
            rest = rest or source.read(1 << 20)
            if not rest:
                if size:
                    raise ValueError("the archive ends inside a record")
                return
            parts.append(member.decompress(rest))
            size += len(rest) - len(member.unused_data)
            rest = member.unused_data
        yield start, b"".join(parts)
        start += size


def parse_capture(archive: str, offset: int, record: bytes) -> tuple:
    """A ``CAPTURE`` row of a record; a response's payload must match its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if fields["WARC-Type"] == "response" and hashlib.sha1(rest).digest() != digest:
        raise ValueError(f"damaged record in {archive} at {offset}")
    refers_to = fields.get("WARC-Refers-To")
    return (
        url_key(fields["WARC-Target-URI"]),
        int(datetime.fromisoformat(fields["WARC-Date"]).timestamp()),
        _page_id(fields["WARC-Record-ID"]),
        int(re.search(rb"Content-Length: (\d+)", http)[1]),
        digest.hex(),
        fields["WARC-Type"],
        refers_to and _page_id(refers_to),
        archive,
        offset,
    )


class LoserTree:
    """Merges sorted iterators.

    Inner nodes keep the loser of each match, so the next smallest item costs
    one match per level, along the path of the last winner.
    """

    def __init__(self, sources: Iterable[Iterator[tuple]]):
        self.sources = list(sources)
        self.heads = [next(s, None) for s in self.sources]
        self.nodes = [-1] * max(1, len(self.sources))
        for i in range(len(self.sources)):
            self._replay(i)

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or x is not None and x <= y

    def _replay(self, winner: int) -> None:
        at = (winner + len(self.sources)) // 2
        while at > 0:
            other = self.nodes[at]
            if other < 0:  # the opponent is still to come
                self.nodes[at] = winner
                return
            if self._beats(other, winner):
                self.nodes[at], winner = winner, other
            at //= 2
        self.nodes[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.sources and self.heads[self.nodes[0]] is not None:
            winner = self.nodes[0]
            yield self.heads[winner]
            self.heads[winner] = next(self.sources[winner], None)
            self._replay(winner)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), CAPTURE.types, strict=True)], schema=CAPTURE)


def blocks(rows: Iterable[tuple], size: int = BLOCK_CAPTURES) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield _batch(part)
            part = []
    if part:
        yield _batch(part)


def write_run(folder: str, rows: Iterable[tuple]) -> pa.RecordBatch:
    """Write sorted captures as one run; returns its path and the first key of every block."""
    path = f"{folder}/{uuid.uuid4().hex}.arrow"
    files, name = FileSystem.from_uri(path)
    files.create_dir(os.path.dirname(name), recursive=True)
    firsts = []
    with files.open_output_stream(name) as sink, pa.ipc.new_file(sink, CAPTURE) as writer:
        for batch in blocks(rows):
            writer.write_batch(batch)
            firsts.append((batch["url_key"][0].as_py(), batch["captured_at"][0].as_py(), batch["page_id"][0].as_py()))
    keys = list(zip(*firsts, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_pydict(
        {"path": [path] * len(firsts), "url_key": list(keys[0]), "captured_at": list(keys[1]), "page_id": list(keys[2])},
        schema=pa.schema([("path", pa.string()), *[CAPTURE.field(i) for i in range(3)]]),
    )


def read_run(path: str, low: tuple | None, high: tuple | None) -> Iterator[tuple]:
    """The captures of a run with ``low <= key < high``; other blocks are not read, but for one."""
    files, name = FileSystem.from_uri(path)
    with files.open_input_file(name) as file:
        run = pa.ipc.open_file(file)

        def first(i: int) -> tuple:
            batch = run.get_batch(i)
            return tuple(batch[c][0].as_py() for c in range(3))

        start, end = 0, run.num_record_batches
        while low is not None and end - start > 1:  # the last block that begins at or before low
            middle = (start + end) // 2
            start, end = (middle, end) if first(middle) < low else (start, middle)
        for i in range(start, run.num_record_batches):
            for row in zip(*[c.to_pylist() for c in run.get_batch(i).columns], strict=True):
                if high is not None and row[:3] >= high:
                    return
                if low is None or row[:3] >= low:
                    yield row


def merged(paths: list[str], low: tuple | None = None, high: tuple | None = None) -> Iterator[tuple]:
    """The captures of all runs in order of address, time and page."""
    def keyed(number: int, path: str) -> Iterator[tuple]:
        for i, row in enumerate(read_run(path, low, high)):
            yield row[:3], number, i, row  # equal keys go by run and position, never by nullable fields

    return (item[-1] for item in LoserTree(keyed(i, p) for i, p in enumerate(paths)))


def write_archives(pages: DataFrame, folder: str, captured_at: Column) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files below ``folder``; returns their ``archive`` paths.

    Of equal payloads of at least ``LEAST_SHARED_BYTES`` the one with the
    largest ``page_id`` is the response.  Null html is an empty payload and a
    null url an empty address.  Rows without a ``page_id`` are left out.
    ``captured_at`` is in seconds since 1970.
    """
    pages = pages.filter("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
        captured_at.cast("long").alias("captured_at"),
    )
    payloads = pages.filter(F.octet_length("payload") >= LEAST_SHARED_BYTES).select("page_id", F.sha1("payload").alias("digest"))
    shared = payloads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = payloads.join(keep(shared, "warc-shared"), "digest").filter("page_id < refers_to").select("page_id", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, path = None, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for row in zip(*[batch[c] for c in ("page_id", "url", "captured_at", "payload", "refers_to")], strict=True):
                if sink is None:
                    files, name = FileSystem.from_uri(path)
                    files.create_dir(os.path.dirname(name), recursive=True)
                    sink = files.open_output_stream(name, compression=None)
                sink.write(gzip.compress(warc_record(*[x.as_py() for x in row]), 5, mtime=0))
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"archive": [path]})

    return keep(pages.join(revisits.hint("merge"), "page_id", "left").mapInArrow(write, "archive string"), "warc-archives")


def write_runs(archives: DataFrame, folder: str) -> DataFrame:
    """Read the archives back into sorted runs; returns the first key of each block."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                files, name = FileSystem.from_uri(archive)
                with files.open_input_stream(name, compression=None) as source:
                    captures = []
                    for offset, record in gzip_members(source):
                        captures.append(parse_capture(archive, offset, record))
                        if len(captures) == RUN_CAPTURES:
                            yield write_run(folder, sorted(captures, key=lambda c: c[:3]))
                            captures = []
                if captures:
                    yield write_run(folder, sorted(captures, key=lambda c: c[:3]))

    spread = archives.repartitionByRange(max(1, archives.count()), "archive")
    return keep(spread.mapInArrow(index, RUN_DDL), "warc-runs")


def capture_history(runs: DataFrame, folder: str) -> DataFrame:
    """All captures in one order of address, time and page."""
    while (count := runs.select("path").distinct().count()) > FAN_IN:
        groups = F.pmod(F.xxhash64("path"), F.lit(-(-count // FAN_IN)))

        def join_runs(table: pa.Table) -> pa.Table:
            return pa.Table.from_batches([write_run(folder, merged(table["path"].to_pylist()))])

        runs = keep(runs.select("path").distinct().groupBy(groups).applyInArrow(join_runs, RUN_DDL), "warc-runs")

    paths = sorted(r["path"] for r in runs.select("path").distinct().collect())
    key = F.struct("url_key", "captured_at", "page_id")
    parts = runs.repartitionByRange(max(1, runs.count() // RANGE_BLOCKS), "url_key", "captured_at", "page_id")
    lows = parts.groupBy(F.spark_partition_id()).agg(F.min(key).alias("low")).select("low.*").collect()
    lows = [None, *sorted(map(tuple, lows))[1:]]
    ranges = list(zip(lows, [*lows[1:], None], strict=True))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch["id"].to_pylist():
                yield from blocks(merged(paths, *ranges[i]))

    numbers = runs.sparkSession.range(len(ranges)).repartitionByRange(len(ranges), "id").sortWithinPartitions("id")
    return numbers.mapInArrow(merge, CAPTURE_DDL)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and return its captures as the merged index of the archives has them.

    The pages have no capture time, so their number stands in for it.
    """
    pages = read(spark, tables_dir, "pages")
    folder = new_run_dir(spark, "archives")
    archives = write_archives(pages, folder, F.pmod("page_id", F.lit(1 << 32)))
    history = capture_history(write_runs(archives, folder), folder)
    return history.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset"
    )
