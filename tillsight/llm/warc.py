"""Web archives: pages written as WARC records, and a reader that recovers what a damaged file still holds.

Each record is a gzip member of its own.  Where a record fails a check, the reader looks for the next
member or version line, goes on from there, and reports the bytes it had to leave out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.groups import written
from tillsight.workspace import run_folder, ship_package

RECORD_FIELDS = "record_type string, record_id string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
#: How much of a file is read at a time; a record larger than that is read with ever larger steps.
STEP = 4 << 20
#: Parts that the copies of one page are handled in.
SLICES = 1024
GZIP_START, VERSION_LINE = b"\x1f\x8b\x08", b"WARC/1."


class Damaged(Exception):
    """The bytes at this place are no whole, valid record."""


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def record(kind: str, record_id: str, uri: str | None, refers_to: str | None, digest: str, payload: bytes) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP header, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": uri and re.sub(r"[\r\n]+", " ", uri), "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else None,
        "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    made = zlib.compressobj(6, zlib.DEFLATED, 31)
    return made.compress(b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n") + made.flush()


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parsed(data: bytes, start: int) -> tuple[dict, int] | None:
    """The record whose version line is at ``start`` and the place after it; None if ``data`` ends too early."""
    split = data.find(b"\r\n\r\n", start)
    if split < 0:
        if len(data) - start > 1 << 20:
            raise Damaged("header without end")
        return None
    fields = _headers(data[start:split])
    if not fields.get("content-length", "").isdigit():
        raise Damaged("no content length")
    block_start = split + 4
    end = block_start + int(fields["content-length"])
    if len(data) < end + 4:
        return None
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("wrong content length")
    block, http = data[block_start:end], {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = _headers(head)
    digest, kind = fields.get("warc-payload-digest", ""), fields.get("warc-type")
    stated = digest.partition(":")[2]
    if kind != "revisit":
        sums = {"sha256": lambda: hashlib.sha256(block).hexdigest(), "sha1": lambda: base64.b32encode(hashlib.sha1(block).digest()).decode()}
        check = sums.get(digest.partition(":")[0].lower())
        if check and check().lower() != stated.lower():
            raise Damaged("wrong payload digest")
    size = int(http["content-length"]) if kind == "revisit" and http.get("content-length", "").isdigit() else len(block)
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {
        "record_type": kind, "record_id": bare("warc-record-id"), "target_uri": fields.get("warc-target-uri"), "refers_to": bare("warc-refers-to"),
        "payload_bytes": size, "payload_digest": stated or None, "payload": block,
    }, end + 4


def _member(data: bytes, start: int) -> tuple[dict, int] | None:
    unpack, parts, at = zlib.decompressobj(31), [], start
    try:
        while not unpack.eof:
            if at >= len(data):
                return None
            parts.append(unpack.decompress(data[at : at + 65536]))
            at += 65536
    except zlib.error as error:
        raise Damaged("broken gzip member") from error
    plain = b"".join(parts)
    found = _parsed(plain, 0) if plain.startswith(VERSION_LINE) else None
    if not found or found[1] != len(plain):
        raise Damaged("member is not one record")
    return found[0], min(at, len(data)) - len(unpack.unused_data)


def salvage(file) -> Iterator[dict]:
    """All whole records of an open archive with their offset and length, and a row with a problem for each gap."""
    data, base, at, ended, gap, reason = b"", 0, 0, False, None, ""
    step = STEP
    while True:
        found, problem = None, ""
        if at < len(data) or ended:
            if at >= len(data):
                break
            try:
                if data.startswith(GZIP_START, at):
                    found = _member(data, at)
                elif data.startswith(VERSION_LINE, at):
                    found = _parsed(data, at)
                elif len(data) - at >= len(VERSION_LINE) or ended:
                    problem = "no record starts here"
                if not found and not problem and ended:
                    problem = "cut off"
            except Damaged as error:
                problem = str(error)
        if found:
            if gap is not None:
                yield {"offset": gap, "length": base + at - gap, "problem": reason}
                gap = None
            yield {"offset": base + at, "length": found[1] - at, **found[0]}
            at, step = found[1], STEP
        elif problem:
            if gap is None:
                gap, reason = base + at, problem
            starts = [place for mark in (GZIP_START, VERSION_LINE) if (place := data.find(mark, at + 1)) >= 0]
            at = min(starts) if starts else len(data) if ended else max(at + 1, len(data) - len(VERSION_LINE))
        else:
            more = file.read(step)
            ended = not more
            data, base, at, step = data[at:] + more, base + at, 0, step * 2
    if gap is not None:
        yield {"offset": gap, "length": base + len(data) - gap, "problem": reason}


def read_archives(paths: DataFrame) -> DataFrame:
    """Records and gaps of the archives in column ``path``: problem is null for records, and says why for gaps.

    Files may be gzip members, plain text or a mixture.  offset and length locate each row in its file.
    """
    ship_package(paths.sparkSession)
    names = ["path", "offset", "length", "problem", *(field.split()[0] for field in RECORD_FIELDS.split(", "))]

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for frame in frames for path in frame["path"]):
            system, name = open_folder(path)
            rows, held = [], 0
            with system.open_input_stream(name) as file:
                for row in salvage(file):
                    rows.append({"path": path, **row})
                    held += len(row.get("payload", b""))
                    if held > STEP or len(rows) >= 5000:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=names, dtype=object)

    return paths.select("path").mapInPandas(run, f"path string, offset long, length long, problem string, {RECORD_FIELDS}")


def write_archives(pages: DataFrame) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to the shared folder; returns (path, records).

    Of pages with equal payloads of at least 100 bytes, the one with the smallest page_id is written as a
    response and the others as revisits of it; shorter payloads, and pages without an id, are always responses.
    A null html is an empty payload.  Each task writes a file under a new name and only files of finished tasks
    are returned, so a repeated task does no harm.
    """
    ship_package(pages.sparkSession)
    folder = run_folder(pages.sparkSession, "web-archives")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Copies of one page, such as an error page, may be a third of all rows: they are counted and joined in slices.
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("page_id", "url"), F.lit(SLICES)))
    slices = rows.where(F.length("payload") >= 100).groupBy("digest", "slice").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    same = Window.partitionBy("digest")
    seen = slices.withColumns({"first": F.min("first").over(same), "copies": F.sum("copies").over(same)}).where("copies > 1").drop("copies")
    rows = rows.join(seen, ["digest", "slice"], "left").withColumn("first", F.expr("if(page_id > first, first, null)"))

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, top = open_folder(folder)
        system.create_dir(top)
        name, count, file = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for frame in frames:
            file = file or system.open_output_stream(f"{top}/{name}", compression=None)
            for page_id, url, body, digest, first in frame[["page_id", "url", "payload", "digest", "first"]].itertuples(index=False):
                known = not pd.isna(first)
                ids = [f"urn:page:{'' if pd.isna(x) else int(x)}" for x in (page_id, first)]
                file.write(record("revisit" if known else "response", ids[0], url, ids[1] if known else None, digest, bytes(body)))
                count += 1
        if file:
            file.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count]})

    exact = rows.select(*(F.col(c).cast("decimal(20,0)") if c in ("page_id", "first") else F.col(c) for c in ("page_id", "url", "payload", "digest", "first")))
    return written(exact.mapInPandas(run, "path string, records long"), "web-archive-files")


def archived_pages(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of the page records read back."""
    number = lambda name: F.regexp_extract(name, r"^urn:page:(\d+|-\d+)$", 1).try_cast("long").alias("page_id" if name == "record_id" else name)
    return records.where("problem is null and record_id like 'urn:page:%'").select(number("record_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))
