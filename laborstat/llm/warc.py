"""Web archives written with an index, and read by byte ranges from that index.

Every record is a gzip member of its own. Writing returns the index: where each
record lies, its URL and payload digest. Reading starts from rows of the index,
sorts them by file and offset, and fetches neighbours in one read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.llm.files import new_file, open_random
from laborstat.llm.staging import staged

INDEX = "page_id long, url string, payload_digest string, record_type string, path string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILE_BYTES = 1 << 30
_GAP, _READ = 1 << 16, 1 << 23


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str
) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header, which tells the payload's size, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if revisit:
        fields += [("WARC-Refers-To", _record_id(refers_to)), ("WARC-Profile", _PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC header, the HTTP header (names in lower case) and the payload of a record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = lambda raw: {n.lower(): v for n, _, v in (x.partition(": ") for x in raw.decode().split("\r\n")[1:])}
    warc = fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Writes one record per row of `pages` (page_id, url, html) and returns the index (see INDEX).

    Of rows with equal payloads of at least `least_bytes` bytes, those with the
    largest page_id hold the payload and the others refer to it. A null html is an
    empty payload; a null url leaves its field out; rows without a page_id refer to
    others but are referred to only where no equal row has one.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    holders = (
        rows.where(F.length("payload") >= least_bytes)
        .groupBy(F.col("digest").alias("shared"))
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    marked = rows.join(holders, F.col("digest") == F.col("shared"), "left").select(
        "page_id", "url", "payload", "digest", "holder",
        (F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))).alias("revisit"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        at = 0
        for batch in batches:
            places = []
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                if out is None or at >= _FILE_BYTES:
                    if out:
                        out.close()
                    (path, out), at = new_file(folder, ".warc.gz"), 0
                record = warc_record(
                    row["page_id"], row["url"], row["payload"], row["digest"], row["holder"], row["revisit"], date
                )
                out.write(record)
                kind = "revisit" if row["revisit"] else "response"
                places.append((row["page_id"], row["url"], row["digest"], kind, path, at, len(record)))
                at += len(record)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*places), kinds)], names)
        if out:
            out.close()

    names = [f.split()[0] for f in INDEX.split(", ")]
    kinds = [pa.int64() if f.endswith("long") else pa.string() for f in INDEX.split(", ")]
    return staged(marked.mapInArrow(run, INDEX), "warc-index")


def coalesced(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Joins sorted (path, offset, length) into ranges to read at once, each with the (offset, length) it serves."""
    path, start, end, inside = None, 0, 0, []
    for p, offset, length in places:
        if inside and p == path and offset - end <= _GAP and offset + length - start <= _READ:
            end = max(end, offset + length)
        else:
            if inside:
                yield path, start, end, inside
            path, start, end, inside = p, offset, offset + length, []
        inside.append((offset, length))
    if inside:
        yield path, start, end, inside


def read_records(index: DataFrame, bytes_per_task: int = 8 << 20) -> DataFrame:
    """The records that rows of the index name (see RECORDS), read from the archives.

    The index is small however large the archives are, so the number of tasks follows
    the bytes to read: about `bytes_per_task` each.
    Size and digest of a revisit are those of the payload that it refers to. A
    payload that does not match its digest raises an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        raw = opened = None
        for path, start, end, inside in coalesced(places):
            if path != opened:
                if raw:
                    raw.close()
                raw, opened = open_random(path), path
            held = raw.read_at(end - start, start)
            records = [_described(held[o - start : o - start + n]) for o, n in inside]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), kinds)], names)
        if raw:
            raw.close()

    names = [f.split()[0] for f in RECORDS.split(", ")]
    kinds = [pa.int64() if f.endswith("long") else pa.string() for f in RECORDS.split(", ")]
    order = ["path", "offset"]
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // bytes_per_task + 1
    ranged = index.select(*order, "length").repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return ranged.mapInArrow(run, RECORDS)


def _described(member: bytes) -> tuple:
    warc, http, payload = parse_record(member)
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    if warc["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {warc['warc-record-id']} does not match its digest")
    number = lambda name: int(m[1]) if (m := re.search(r"(-?\d+)>$", warc.get(name, ""))) else None
    return (
        number("warc-record-id"), warc.get("warc-target-uri"), warc["warc-type"], number("warc-refers-to"),
        int(http["content-length"]), digest,
    )
