"""Web archives (WARC) written by Spark tasks and read back through an index.

Each task streams its pages into an archive of its own, one gzip member per
record, and returns an index row per record: file, offset, length, URL and
payload digest. A repeated task attempt writes a new file, and only the index
rows of the attempt that succeeded are kept, so a lost executor leaves at most
an unused file behind. Readers pick index rows, sort them by file and offset,
and fetch neighbouring records in one byte-range read.

Pages with equal payloads are stored once, under the smallest page id; the
others become revisit records that refer to it. A null page counts as empty.
A null page id is kept as null. Line breaks in URLs are percent-encoded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamdex.plans.workspace import write_table

INDEX_SCHEMA = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
                "file string, offset long, length long")
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary")
READ_GAP = 64 << 10
READ_BYTES = 8 << 20
TASK_BYTES = 64 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it; Hadoop writes local folders as file:/folder."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def payload_digest(payload: Column) -> Column:
    """SHA-1 as upper-case base32: five hexadecimal digits make four base32 digits."""
    hexed = F.sha1(payload.cast("binary"))
    digits = F.concat(*[F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_first_copies(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """page_id, url, html (never null) and refers_to: the smallest page id with the same payload, if another page's.

    Only ids and digests are grouped; the pages themselves move once, to meet their reference.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digests = (
        pages.where(F.octet_length(payload) >= min_revisit_bytes)
        .select("page_id", payload_digest(payload).alias("payload_digest"), F.octet_length(payload).alias("size"))
    )
    first = digests.groupBy("payload_digest", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    revisits = (
        digests.join(first.where("n > 1"), ["payload_digest", "size"])
        .where("page_id <> refers_to")
        .select("page_id", "payload_digest", "size", "refers_to")
        .distinct()
    )
    # A page id may occur with several payloads, of which only some are copies.
    rows = pages.select("page_id", "url", payload.alias("html"), payload_digest(payload).alias("payload_digest"),
                        F.octet_length(payload).alias("size"))
    return rows.join(revisits, ["page_id", "payload_digest", "size"], "left").select("page_id", "url", "html", "refers_to")


def _record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> tuple[bytes, str, int]:
    """One WARC record, its payload digest and its payload length."""
    payload = html.encode("utf-8", "surrogatepass")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    head = "\r\n".join(fields).encode("utf-8", "surrogatepass")
    return b"%s\r\n\r\n%s\r\n\r\n" % (head, block), digest, len(payload)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, crawled_at: datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder`` and return the written index."""
    date = (crawled_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = f"{folder.rstrip('/')}/archives"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = None
        for batch in batches:
            if out is None:
                files, base = _open(archives)
                files.create_dir(base, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.gz"
                out, offset = files.open_output_stream(f"{base}/{name}", compression=None), 0
            rows = []
            for page_id, url, html, refers_to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                page_id = None if pd.isna(page_id) else int(page_id)
                refers_to = None if pd.isna(refers_to) else int(refers_to)
                record, digest, size = _record(page_id, url, html, refers_to, date)
                packed = gzip.compress(record, compresslevel=4, mtime=0)
                out.write(packed)
                rows.append((page_id, url, "response" if refers_to is None else "revisit", digest, size,
                             f"{archives}/{name}", offset, len(packed)))
                offset += len(packed)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX_SCHEMA.split(", ")], dtype=object)
        if out is not None:
            out.close()

    # Pandas would round large ids beside a null one, so they travel as text.
    ids = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}
    index = with_first_copies(pages, min_revisit_bytes).withColumns(ids).mapInPandas(write, INDEX_SCHEMA)
    return write_table(index, f"{folder.rstrip('/')}/index")


def _parse(record: bytes) -> tuple[int | None, str, str, int | None, str, int, bytes | None]:
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    if not version.startswith("WARC/1."):
        raise ValueError(f"No WARC record here: {version[:40]!r}")
    fields = dict(line.split(": ", 1) for line in lines)

    def page(name: str) -> int | None:
        digits = fields[name].removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        return page("WARC-Record-ID"), fields["WARC-Target-URI"], "revisit", page("WARC-Refers-To"), digest, size, None
    if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"Damaged payload in {fields['WARC-Record-ID']}")
    return page("WARC-Record-ID"), fields["WARC-Target-URI"], "response", None, digest, size, payload


def _reads(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Merge sorted (file, offset, length) rows into reads: file, start, end, and the records inside."""
    file, start, end, inside = None, 0, 0, []
    for name, offset, length in rows:
        if name != file or offset > end + READ_GAP or offset + length - start > READ_BYTES:
            if inside:
                yield file, start, end, inside
            file, start, inside = name, offset, []
        inside.append((offset, length))
        end = offset + length
    if inside:
        yield file, start, end, inside


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` rows point to, payloads checked against their digests.

    The payload of a revisit is null; it is that of the page it refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, source = None, None
        rows = (row for batch in batches for row in zip(batch["file"], batch["offset"], batch["length"]))
        for file, start, end, inside in _reads(rows):
            if file != name:
                files, path = _open(file)
                name, source = file, files.open_input_file(path)
            data = source.read_at(end - start, start)
            records = [_parse(gzip.decompress(data[o - start:o - start + n])) for o, n in inside]
            yield pd.DataFrame(records, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")], dtype=object)

    rows = index.select("file", "offset", "length", (F.col("offset") / TASK_BYTES).cast("long").alias("block"))
    # Index rows are tiny for the bytes they stand for, so the number of tasks is set by the blocks to read.
    tasks = rows.select("file", "block").distinct().count()
    return (
        rows.repartition(max(1, tasks), "file", "block")
        .sortWithinPartitions("file", "offset")
        .mapInPandas(read, RECORD_SCHEMA)
    )
