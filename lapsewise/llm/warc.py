"""Web pages as WARC files, and a reader that carries on behind damaged parts.

Files hold one gzip member per record, so any record can be read by itself.  Pages
with equal bodies are kept once; the others become revisit records that name it.
Where a record fails its checks, the reader looks for the next gzip member or
version line that passes them, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.session import scratch_path

GZIP = 31  # zlib's window setting for gzip members
#: A member without content; it ends in a zero byte, as all members of less than 16 MB do.
_EMPTY = zlib.compress(b"", wbits=GZIP)
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes read at a time, the longest record header, and the bytes of results passed on at a time.
PIECE, HEADER_LIMIT, PASSED = 1 << 14, 1 << 20, 8 << 20
_START = re.compile(rb"\x1f\x8b\x08|WARC/\d")
_URN = "urn:page:"


def record(page_id: str, url: str, body: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its body or, if ``refers_to`` names a page, a revisit without it.

    Both hold the HTTP header, whose Content-Length is that of the body.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + body
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_URN}{quote(page_id, safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": digest(body),
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{_URN}{quote(refers_to, safe='')}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    body_col: str = "html",
    revisit_bytes: int = 1000,
    records_per_file: int = 2000,
    date: str | None = None,
) -> None:
    """Writes a record for every page to WARC files under ``path``.

    Of pages with equal bodies of at least ``revisit_bytes`` bytes, the one with
    the largest id is written in full and the others refer to it.  NULL bodies,
    urls and ids count as empty; rows that repeat the id of a full record are
    written in full too.  Files are read whole later, so ``records_per_file``
    bounds the memory of a reading task.  ``date`` is when the pages were fetched
    (now, unless given).

    Spark's text writer makes the files, so that retried tasks leave no traces and
    any store that Spark knows will do.  It puts a separator behind each value:
    here that is the zero byte in which every gzip member ends.
    """
    spark = pages.sparkSession
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    plain = pages.select(
        pages[id_col].alias("page_id"),
        F.coalesce(pages[url_col], F.lit("")).alias("url"),
        F.coalesce(pages[body_col].cast("binary"), F.lit("").cast("binary")).alias("body"),
    ).withColumn("digest", F.sha1("body"))
    copies = (
        plain.filter(F.octet_length("body") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("full_id"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    # Kept as a table, so that its size is known before the join that carries the bodies is planned.
    kept = scratch_path(spark, "page-copies")
    copies.select("digest", "full_id").write.parquet(kept)
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("full_id")), F.col("full_id").cast("string"))

    @F.arrow_udf("binary")
    def members(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for ids, urls, bodies, full in batches:
            out = []
            for page_id, url, body, other in zip(ids, urls, bodies, full):
                member = zlib.compress(record(page_id.as_py() or "", url.as_py(), body.as_py(), other.as_py(), date), wbits=GZIP)
                out.append((member + _EMPTY if member[-1] else member)[:-1])
            yield pa.array(out, pa.binary())

    written = plain.join(spark.read.parquet(kept), "digest", "left").select(members(F.col("page_id").cast("string"), "url", "body", refers_to).cast("string"))
    written.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


class Damaged(Exception):
    """Bytes that are not a whole and valid record."""


class Found(NamedTuple):
    """A record, or a gap if ``problem`` says why its bytes could not be read."""

    start: int
    end: int
    problem: str | None = None
    fields: dict[str, str] = {}
    block: bytes = b""


def _inflate(data: memoryview, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start``, and where it ends."""
    member, parts, at = zlib.decompressobj(GZIP), [], start
    while not member.eof:
        if at >= len(data):
            raise Damaged("gzip member cut short")
        try:
            parts.append(member.decompress(data[at : at + PIECE]))
        except zlib.error as error:
            raise Damaged("gzip member damaged") from error
        at = min(at + PIECE, len(data))
    return b"".join(parts), at - len(member.unused_data)


def _plain_record(data: bytes, start: int) -> Found:
    """The uncompressed record at ``start``, its length and block digest checked."""
    head_end = data.find(b"\r\n\r\n", start, start + HEADER_LIMIT)
    if head_end < 0:
        raise Damaged("no end of header")
    lines = re.sub(rb"\r\n[ \t]+", b" ", data[start:head_end]).decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    size = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", size):
        raise Damaged("no content length")
    end = head_end + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("wrong content length")
    block = data[head_end + 4 : end]
    digest = _sha1(fields.get("warc-block-digest"))
    if digest and digest != hashlib.sha1(block).hexdigest():
        raise Damaged("wrong block digest")
    return Found(start, end + 4, None, fields, block)


def _sha1(field: str | None) -> str | None:
    """A SHA-1 digest field, in base 32 or hexadecimal, as lower-case hexadecimal; None for any other."""
    kind, _, value = (field or "").partition(":")
    if kind.lower() != "sha1":
        return None
    if len(value) == 40:
        return value.lower()
    try:
        return base64.b32decode(value.upper()).hex()
    except ValueError:
        return None


def salvage(data: bytes) -> Iterator[Found]:
    """All valid records of a file in order, and the gaps between them.

    Takes gzip members and plain records, also mixed.  Records and gaps cover every
    byte; what a member holds has the place of the member.
    """
    view = memoryview(data)
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b\x08", at):
                content, end = _inflate(view, at)
                found = [f._replace(start=at, end=end) for f in salvage(content)]
            elif data.startswith(b"WARC/", at):
                found = [_plain_record(data, at)]
                end = found[0].end
            else:
                raise Damaged("no record")
        except Damaged as damage:
            if gap is None:
                gap, problem = at, str(damage)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield Found(gap, at, problem)
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield Found(gap, len(data), problem)


def _payload(found: Found) -> tuple[bytes | None, int | None, str | None]:
    """A record's payload, the length of the full payload and its digest; a revisit has no payload of its own."""
    http, body = {}, found.block
    if found.fields.get("content-type", "").startswith("application/http"):
        head, _, body = found.block.partition(b"\r\n\r\n")
        http = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])}
    if found.fields.get("warc-type") != "revisit":
        return body, len(body), hashlib.sha1(body).hexdigest()
    size = http.get("content-length", "")
    return None, int(size) if re.fullmatch("[0-9]{1,18}", size) else None, _sha1(found.fields.get("warc-payload-digest"))


_SCHEMA = pa.schema([
    ("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string()), ("record_type", pa.string()),
    ("record_id", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary()),
])


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files under ``path``, compressed or not, and the gaps in them.

    Gaps have a ``problem`` and no ``record_type``; ``start`` and ``end`` say which
    bytes of ``file`` they are.  ``payload_bytes`` and ``payload_digest`` (SHA-1) are
    those of the full payload, for revisits as their headers state them.  ``payloads``
    False leaves the column ``payload`` NULL.  Empty files have no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for found in salvage(content.as_py()):
                    row = {"file": name.as_py(), "start": found.start, "end": found.end, "problem": found.problem}
                    if not found.problem:
                        body, size, digest = _payload(found)
                        get = found.fields.get
                        row |= {"record_type": get("warc-type"), "record_id": get("warc-record-id"), "uri": get("warc-target-uri"), "refers_to": get("warc-refers-to")}
                        row |= {"payload_bytes": size, "payload_digest": digest, "payload": body if payloads else None}
                        held += 500 + len(body or b"") * payloads
                    rows.append(row)
                    if held > PASSED:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, ", ".join(f"{f.name} {kinds[f.type]}" for f in _SCHEMA))


def page_id(record_id: str) -> Column:
    """The page id in a column of record ids that ``write_archives`` made; NULL for an empty one and for other records."""
    found = F.regexp_extract(record_id, f"^<{_URN}(.+)>$", 1)
    return F.when(found != "", F.url_decode(found))
