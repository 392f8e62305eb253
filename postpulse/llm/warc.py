"""Web archives with a two-level capture index.

Tasks write WARC files, one compressed record after another.  The index sorts
captures by reversed-host key into compressed blocks; a sparse directory keeps
the first key of each block.  A lookup searches the directory by bisection,
reads the blocks it names and then only the byte ranges of the records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from .files import RangeReader, storage
from .store import materialize

BLOCK_LINES = 1000
FILE_BYTES = 1_000_000_000
# Record bytes, as stored, that a task reads back.
TASK_BYTES = 16 * 1024 * 1024
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("page_id long, url string, key string, archive string, offset long, length long")


def url_key(url: str | None) -> str:
    """Host labels from the top domain down, then path and query."""
    url = quote(url or "", safe="%/:?#[]@!$&'()*+,;=~")
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").lower()
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def _record(page_id, url: str, payload: bytes, refers_to, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = refers_to is not None
    block = http.encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url, safe=chr(37) + '/:?#[]@!$&()*+,;=~')}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}", f"Page-ID: {'' if page_id is None else page_id}"]
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"Refers-To-Page-ID: {refers_to}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if ": " in line)


def read_record(data: bytes) -> dict:
    """Headers and payload of one compressed record, its digest checked."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    record = _headers(head)
    http, _, payload = rest[:int(record["Content-Length"])].partition(b"\r\n\r\n")
    digest = record["WARC-Payload-Digest"].removeprefix("sha1:")
    if record["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record of {record['WARC-Target-URI']} does not match its digest")
    number = lambda name: int(record[name]) if record.get(name) else None
    return {"page_id": number("Page-ID"), "payload_bytes": int(_headers(http)["Content-Length"]),
            "payload_digest": digest, "record_type": record["WARC-Type"],
            "refers_to": number("Refers-To-Page-ID"), "url": record["WARC-Target-URI"], "payload": payload}


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, refers_to): of pages with equal payloads of at
    least ``least_bytes``, the smallest page_id is stored and the others refer
    to it.  Of rows that repeat that page_id, one is stored."""
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    counts = (rows.where(F.octet_length("payload") >= least_bytes).where("page_id is not null")
              .groupBy("digest", "page_id").agg(F.count(F.lit(1)).alias("n")))
    firsts = materialize(counts.groupBy("digest").agg(
        F.min_by("n", "page_id").alias("tied"), F.min("page_id").alias("first"), F.sum("n").alias("n"))
        .where("n > 1").drop("n"), "warc-first-pages")
    known = rows.join(bounded_broadcast(firsts), "digest", "left")
    tied = F.coalesce((F.col("tied") > 1) & (F.col("page_id") == F.col("first")), F.lit(False))
    order = Window.partitionBy("digest").orderBy("url")
    refers = F.when(F.coalesce(F.col("page_id") != F.col("first"), F.lit(True)), F.col("first"))
    columns = ["page_id", "url", "payload", "refers_to"]
    out = known.where(~tied).withColumn("refers_to", refers).select(columns)
    if firsts.where("tied > 1").limit(1).count():
        again = F.when(F.row_number().over(order) > 1, F.col("first"))
        out = out.union(known.where(tied).withColumn("refers_to", again).select(columns))
    return out


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) as WARC files below ``folder``.

    Returns where each record lies.  A task that runs again writes new files;
    only those of the attempt that counted are named in the result."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        where, base = storage(folder)
        where.create_dir(base, recursive=True)
        out, offset = None, 0
        for batch in batches:
            captures = []
            for page_id, url, payload, refers_to in batch.itertuples(index=False, name=None):
                if out is None or offset > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = where.open_output_stream(f"{base}/{name}", compression=None)
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                data = _record(page_id, url, bytes(payload), refers_to, date)
                out.write(data)
                captures.append((page_id, url, url_key(url), f"{folder}/{name}", offset, len(data)))
                offset += len(data)
            yield pd.DataFrame(captures, columns=["page_id", "url", "key", "archive", "offset", "length"]).astype(
                {"page_id": "Int64"})
        if out is not None:
            out.close()
    return materialize(with_revisits(pages, least_bytes).mapInPandas(write, CAPTURE), "warc-captures")


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> list[tuple[str, str]]:
    """Write the sorted index; returns (first key, directory file) per part.

    A part holds compressed blocks of captures and, in a file of its own, the
    first key and the place of each block."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        where, base = storage(folder)
        where.create_dir(base, recursive=True)
        name, directory, held, offset, out = uuid.uuid4().hex, [], [], 0, None

        def flush(lines: list) -> None:
            nonlocal offset
            data = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            out.write(data)
            directory.append((lines[0][0], offset, len(data)))
            offset += len(data)

        for batch in batches:
            out = out or where.open_output_stream(f"{base}/{name}.blocks", compression=None)
            held += zip(*(batch[c].tolist() for c in ("key", "archive", "offset", "length")))
            while len(held) >= block_lines:
                flush(held[:block_lines])
                held = held[block_lines:]
        if held:
            flush(held)
        if out is not None:
            out.close()
            with where.open_output_stream(f"{base}/{name}.directory", compression=None) as file:
                file.write(zlib.compress(json.dumps(directory).encode()))
            yield pd.DataFrame({"first": [directory[0][0]], "part": [f"{folder}/{name}"]})
    parts = (captures.select("key", "archive", "offset", "length").repartitionByRange("key", "archive", "offset")
             .sortWithinPartitions("key", "archive", "offset").mapInPandas(write, "first string, part string"))
    return sorted((r["first"], r["part"]) for r in parts.collect())


def _whole(name: str) -> bytes:
    where, path = storage(name)
    with where.open_input_file(path) as file:
        return file.read()


def lookup(urls: DataFrame, parts: list[tuple[str, str]]) -> DataFrame:
    """(key, archive, offset, length) of all captures of the URLs in column ``url``."""
    firsts = [first for first, _ in parts]

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, directory, keys = None, [], []
        for batch in batches:
            found = []
            for key in sorted({url_key(u) for u in batch["url"]}):
                # A key can end one part or block and fill the following ones.
                for p in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                    if p != at:
                        at, directory = p, json.loads(zlib.decompress(_whole(f"{parts[p][1]}.directory")))
                        keys = [entry[0] for entry in directory]
                    for b in range(max(0, bisect_left(keys, key) - 1), bisect_right(keys, key)):
                        found.append((key, f"{parts[p][1]}.blocks", *directory[b][1:]))
            yield pd.DataFrame(found, columns=["key", "file", "begin", "size"])

    def captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, at, lines = RangeReader(), None, {}
        for batch in batches:
            found = []
            for key, name, begin, size in batch.itertuples(index=False, name=None):
                if (name, begin) != at:
                    at, lines = (name, begin), {}
                    for line in zlib.decompress(reader.read(name, begin, size)).decode().split("\n"):
                        entry = json.loads(line)
                        lines.setdefault(entry[0], []).append(entry)
                found += lines.get(key, [])
            yield pd.DataFrame(found, columns=["key", "archive", "offset", "length"])

    place = urls.select("url").distinct().mapInPandas(blocks, "key string, file string, begin long, size long").distinct()
    return (place.repartition("file", "begin").sortWithinPartitions("file", "begin")
            .mapInPandas(captures, "key string, archive string, offset long, length long"))


def read_records(places: DataFrame) -> DataFrame:
    """The records at (archive, offset, length), read in file order."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = RangeReader()
        for batch in batches:
            rows = [read_record(reader.read(*place)) for place in batch.itertuples(index=False, name=None)]
            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
    # Places are small whatever they lead to, so tasks are counted by the bytes of the records.
    places = materialize(places.select("archive", "offset", "length"), "record-places")
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return (places.repartitionByRange(tasks, "archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInPandas(
                read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                      "refers_to long, url string, payload binary"))
