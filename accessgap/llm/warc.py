"""Write crawled pages as WARC archives and merge the archives' indexes.

Pages with equal content are stored once: the page with the smallest id is a
``response`` record, the others are ``revisit`` records that name it.  Every
record is a gzip member of its own, so it can be read alone.

Reading an archive back gives its index, one line per capture, sorted by URL
key and time.  These sorted runs are cut into ranges of the URL order; each
range is merged from all runs at once with a loser tree, and the ranges in turn
make the capture history of the whole crawl.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.storage import new_folder, read_table, stored

#: Shorter pages are always stored in full.
MIN_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 20_000

INDEX = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long"
)

_GZIP_HEADER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff"
#: An empty gzip member without its last byte, a zero, which the writer adds as
#: its line end.  It follows every record and adds nothing to the content.
_EMPTY_MEMBER = _GZIP_HEADER + b"\x03\x00" + bytes(7)


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    return _GZIP_HEADER + body + zlib.crc32(data).to_bytes(4, "little") + (len(data) & 0xFFFFFFFF).to_bytes(4, "little")


def record(page_id: int | None, url: str | None, time: str, digest: str, html: str | None, size: int, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the HTTP header only, with the full length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + (html or "").encode("utf-8", "replace")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {time}",
        f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', url or '')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return ("\r\n".join([*lines, f"Content-Length: {len(block)}"]) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, captured_at: Column) -> None:
    """Write ``pages`` (page_id, url, html) as ``.warc.gz`` content under ``folder``.

    Only contents that occur more than once travel as a table, one row each,
    to find the page that the others refer to.
    """
    size = F.coalesce(F.octet_length("html"), F.lit(0)).cast("long")
    digest = F.sha2(F.encode(F.coalesce("html", F.lit("")), "UTF-8"), 256)
    in_utc = F.to_utc_timestamp(captured_at, F.current_timezone())
    facts = pages.select("page_id", "url", "html", size.alias("size"), digest.alias("digest"), F.date_format(in_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"))
    first = stored(
        facts.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1"),
        "repeated-pages",
    )
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))

    @F.pandas_udf("binary")
    def packed(id_: pd.Series, url: pd.Series, time: pd.Series, digest: pd.Series, html: pd.Series, size: pd.Series, ref: pd.Series) -> pd.Series:
        whole = lambda x: None if pd.isna(x) else int(x)
        rows = zip(id_, url, time, digest, html, size, ref)
        return pd.Series([gzip_member(record(whole(i), u, t, d, h, s, whole(r))) + _EMPTY_MEMBER for i, u, t, d, h, s, r in rows])

    (
        facts.join(first, F.col("digest") == F.col("same"), "left")
        .select(packed("page_id", "url", "time", "digest", "html", "size", refers_to).cast("string").alias("value"))
        .write.option("lineSep", "\x00")
        .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
        .text(folder)
    )


def members(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each gzip member that isn't empty."""
    at = 0
    while at < len(data):
        reader = zlib.decompressobj(31)
        content = reader.decompress(memoryview(data)[at : at + (1 << 16)])
        end = at + (1 << 16)
        parts = [content]
        while not reader.eof:
            if end >= len(data):
                raise ValueError(f"archive ends inside the record at {at}")
            parts.append(reader.decompress(memoryview(data)[end : end + (1 << 20)]))
            end += 1 << 20
        if content := b"".join(parts):
            yield at, content
        at = min(end, len(data)) - len(reader.unused_data)


def url_key(url: str) -> str:
    """Sort key of a URL: host parts reversed, then the path, without scheme, www and port."""
    host, slash, path = re.sub(r"^[a-z][a-z0-9+.\-]*://", "", url.strip().lower()).partition("/")
    host = re.sub(r"^www\d*\.", "", host.rpartition("@")[2].partition(":")[0])
    return f"{','.join(reversed(host.split('.')))}){slash}{path}"


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def index_line(archive: str, offset: int, content: bytes) -> tuple:
    """The index entry of a record; raises when its payload doesn't match its digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"{archive}: the record at {offset} is damaged")
    return (
        url_key(fields.get("WARC-Target-URI", "")),
        fields["WARC-Date"],
        _page(fields["WARC-Record-ID"]),
        fields["WARC-Type"],
        _page(fields.get("WARC-Refers-To")),
        size,
        digest,
        archive,
        offset,
    )


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], -1 if entry[2] is None else entry[2]


def _frame(entries: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(entries, columns=[c.split()[0] for c in INDEX.split(", ")])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The index of all archives under ``folder``, a sorted run for each."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                name = path.rpartition("/")[2]
                yield _frame(sorted((index_line(name, at, c) for at, c in members(content)), key=_order))

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content").mapInPandas(runs, INDEX)


class LoserTree:
    """Merge sorted runs: each inner node keeps the loser of its match, the winner moves up."""

    def __init__(self, runs: Iterable[list[tuple]]):
        self._runs = [iter(r) for r in runs]
        self._heads = [next(r, None) for r in self._runs]
        self._size = n = len(self._runs)
        self._losers = [0] * n
        winners = [0] * n + list(range(n))
        for node in range(n - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self._losers[node] = (a, b) if self._wins(a, b) else (b, a)
        self._winner = winners[1] if n > 1 else 0

    def _wins(self, a: int, b: int) -> bool:
        x, y = self._heads[a], self._heads[b]
        return y is None or (x is not None and (_order(x), a) < (_order(y), b))

    def __iter__(self) -> Iterator[tuple]:
        while self._size and (entry := self._heads[self._winner]) is not None:
            yield entry
            run = self._winner
            self._heads[run] = next(self._runs[run], None)
            node = (run + self._size) // 2
            while node:
                if self._wins(self._losers[node], run):
                    run, self._losers[node] = self._losers[node], run
                node //= 2
            self._winner = run


def sorted_runs(entries: Iterable[tuple]) -> list[list[tuple]]:
    """Cut a sequence wherever its order breaks."""
    runs: list[list[tuple]] = []
    last = None
    for e in entries:
        key = _order(e)
        if last is None or key < last:
            runs.append([])
        runs[-1].append(e)
        last = key
    return runs


def merge_indexes(runs: DataFrame) -> DataFrame:
    """All captures in global order of URL key, time and page id.

    Each task holds the index lines of one range.  Ranges are cut by the whole
    order, so the captures of one URL can spread over several.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A NULL number reaches pandas as NaN or <NA>.
        clean = lambda row: tuple(None if pd.isna(v) else v for v in row)
        entries = (clean(row) for b in batches for row in b.astype(object).itertuples(index=False, name=None))
        out = []
        for entry in LoserTree(sorted_runs(entries)):
            out.append(entry)
            if len(out) == 10_000:
                yield _frame(out)
                out = []
        yield _frame(out)

    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInPandas(merge, INDEX)


def capture_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return the merged index.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to,
    url_key, captured_at, archive, offset.  A NULL html is an empty payload and
    a NULL url an empty key; repeated rows give a record each.  The pages carry
    no fetch time; the second of their id after 1970 stands for it and keeps
    their order.
    """
    folder = new_folder(spark, "archives")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    write_archives(pages, folder, F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    history = merge_indexes(stored(read_archives(spark, folder), "runs"))
    return history.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset"
    )
