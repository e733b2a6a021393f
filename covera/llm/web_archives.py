"""WARC files: writing with payload deduplication, and a reader that salvages.

Records are written as gzip members of their own.  Equal payloads are stored once; the
other captures become revisit records.  The reader accepts members and plain
records, and members may hold many records; after a failed check it looks for the next member or version line
that holds a valid record and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.llm.files import attempt_file, open_input, open_output
from covera.llm.tables import batch, text_slices, written
from covera.session import fresh_path
from covera.sources.tables import read_table

_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_STEP = 1 << 20
_HEADER = re.compile(rb"WARC/1\.\d\r\n((?:[^\r\n]+\r\n)+)\r\n")
_FILES = pa.schema([("path", pa.string()), ("n_records", pa.int64())])
_RECORDS = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("error", pa.string()),
                      ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                      ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
RECORD_DDL = ("path string, offset long, length long, error string, record_type string, record_id string, "
              "refers_to string, target_uri string, payload_digest string, payload_bytes long")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, record_id: str, url: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One uncompressed WARC record of an HTTP response; a revisit omits the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if kind == "response" else b"")
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"),
            ("WARC-Target-URI", re.sub(r"\s", "%20", url)), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
            ("WARC-Block-Digest", f"sha1:{digest(block)}"), ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", len(block))]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes, start: int = 0) -> dict:
    """Fields of the record at ``start`` of ``data``; raises ValueError if a check fails."""
    found = _HEADER.match(data, start)
    if not found:
        raise ValueError("no version line and header")
    head = {}
    for line in found[1].decode("utf-8", "replace").splitlines():
        name, _, value = line.partition(":")
        head[name.strip().lower()] = value.strip()
    if not head.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = found.end() + int(head["content-length"])
    block = data[found.end():end]
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    if head.get("warc-block-digest") not in (None, f"sha1:{digest(block)}"):
        raise ValueError("block digest differs")
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    whole = head.get("warc-type") == "response"
    bare = lambda name: head[name].strip("<>") if name in head else None
    return {"size": end + 4 - start, "record_type": head.get("warc-type"), "record_id": bare("warc-record-id"),
            "refers_to": bare("warc-refers-to"), "target_uri": head.get("warc-target-uri"),
            "payload_digest": digest(payload) if whole else head.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload_bytes": len(payload) if whole else int(stated[1]) if stated else None}


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int]:
    """Content and compressed size of the gzip member at ``at``."""
    inflate, out, start = zlib.decompressobj(31), [], at
    while not inflate.eof:
        data = file.read_at(_STEP, at)
        if not data:
            raise ValueError("member is cut off")
        at += len(data)
        out.append(inflate.decompress(data))
    return b"".join(out), at - len(inflate.unused_data) - start


def _records(data: bytes):
    """Yield (record, None) or (None, error) over a member's content, in order.

    Bytes without a valid record are one error each time; raises ValueError if
    there is no valid record at all.
    """
    at, lost, why, some = 0, None, "", False
    while at < len(data):
        try:
            found = parse(data, at)
        except ValueError as e:
            if lost is None:
                lost, why = at, str(e)
            at = data.find(_VERSION, at + 1)
            if at < 0:
                break
            continue
        if lost is not None:
            yield None, f"bytes {lost} to {at} of the member's content: {why}"
            lost = None
        yield found, None
        at, some = at + found["size"], True
    if not some:
        raise ValueError(why or "member is empty")
    if lost is not None:
        yield None, f"bytes {lost} to {len(data)} of the member's content: {why}"


def _plain(file: pa.NativeFile, at: int) -> dict:
    """The uncompressed record at ``at``; reads on only as far as its stated length."""
    data = file.read_at(1 << 16, at)
    found = _HEADER.match(data)
    length = found and re.search(rb"(?im)^content-length:\s*(\d+)", found[1])
    if length and (need := found.end() + int(length[1]) + 4) > len(data):
        data = file.read_at(need, at)
    return parse(data)


def _next_start(file: pa.NativeFile, at: int, size: int) -> int:
    """Offset of the next gzip magic or version line at or after ``at``."""
    while at < size:
        data = file.read_at(_STEP + 8, at)
        places = [p for p in (data.find(_MEMBER), data.find(_VERSION)) if p >= 0]
        if places:
            return at + min(places)
        at += _STEP
    return size


def salvage(file: pa.NativeFile):
    """Yield (offset, length, record or None, error) over a whole archive, in order.

    What a gzip member holds has the offset of the member; the first entry has
    its length and the others 0, so lengths add up to the archive's size.
    """
    size, at, lost, why = file.size(), 0, None, ""
    while at < size:
        try:
            head = file.read_at(8, at)
            if head.startswith(_MEMBER):
                data, length = _member(file, at)
                entries = _records(data)
                first = next(entries)
            else:
                first, entries = (_plain(file, at), None), iter(())
                length = first[0]["size"]
        except (ValueError, zlib.error) as e:
            if lost is None:
                lost, why = at, str(e)
            at = _next_start(file, at + 1, size)
            continue
        if lost is not None:
            yield lost, at - lost, None, why
            lost = None
        yield at, length, *first
        for entry in entries:
            yield at, 0, *entry
        at += length
    if lost is not None:
        yield lost, size - lost, None, why


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); returns path and n_records per file.

    Of rows with equal payloads the largest page_id is the response and the
    others revisit it.  A null html is an empty payload, a null url an empty
    one.  Exact repeats of a response row are responses too; a null page_id
    is always a response.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("sha", F.sha1("html"))
    # Only ids and digests meet in groups of copies; the payloads move once, by page_id.
    ids = rows.where("page_id is not null").select("page_id", "sha")
    last = ids.groupBy("sha").agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
    revisits = ids.join(last.where("first < original"), "sha").where("page_id < original")
    revisits = revisits.select("page_id", "sha", "original").distinct()
    folder = fresh_path(pages.sparkSession, "archives")

    def run(batches):
        out, n, path = None, 0, ""
        for b in batches:
            for part in text_slices(b, "html"):
                if out is None:
                    path = attempt_file(folder, f"pages-{TaskContext.get().partitionId():06d}", ".warc.gz")
                    out = open_output(path)
                for page, url, html, original in zip(*(part.column(c).to_pylist()
                                                       for c in ("page_id", "url", "html", "original"))):
                    name = "" if page is None else page
                    data = (record("response", f"urn:page:{name}", url, html.encode()) if original is None else
                            record("revisit", f"urn:page:{name}", url, html.encode(), f"urn:page:{original}"))
                    squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
                    out.write(squeeze.compress(data) + squeeze.flush())
                    n += 1
        if out is not None:
            out.close()
            yield batch({"path": [path], "n_records": [n]}, _FILES)

    return written(rows.join(revisits, ["page_id", "sha"], "left").select("page_id", "url", "html", "original")
                   .mapInArrow(run, "path string, n_records long"), "archive-files")


def read_archives(files: DataFrame) -> DataFrame:
    """Every record and every gap of the archives in column ``path``.

    Gaps have an error and no record fields; their offset and length say which
    bytes were set aside.
    """
    def run(batches):
        for b in batches:
            for path in b.column("path").to_pylist():
                held = []
                for offset, length, found, error in salvage(open_input(path)):
                    held.append({"path": path, "offset": offset, "length": length, "error": error} | (found or {}))
                    if len(held) == 5000:
                        yield pa.RecordBatch.from_pylist(held, _RECORDS)
                        held = []
                yield pa.RecordBatch.from_pylist(held, _RECORDS)

    spread = files.sparkSession.sparkContext.defaultParallelism * 4
    return files.select("path").repartition(spread, "path").mapInArrow(run, RECORD_DDL)


def archive_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list their records as read back."""
    records = read_archives(write_archives(read_table(spark, base_dir, "pages"))).where("error is null")
    page = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as long)")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))
