"""Web archives: pages written as WARC records, and records read back whole.

A page becomes an HTTP response in chunked transfer framing.  If that is longer
than ``max_block`` bytes, it is cut into segments: a first record and
``continuation`` records that name it as their origin.  Of long pages with equal
content one is stored; the others are ``revisit`` records that refer to it.

Reading works for any archive, plain or gzipped: continuation records are grouped
by their origin, put in order of their segment numbers and checked against the
total length, and the transfer framing is taken off.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.text_arrays import small_slices
from wxframe.session import materialize

MAX_BLOCK = 8 << 10
CHUNK = 4 << 10
# shorter pages are always stored
MIN_REVISIT_BYTES = 1000
# with blocks of at most MAX_BLOCK, a file holds no more than 32 MB
RECORDS_PER_FILE = 4096

_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, page_id long, refers_to string, digest string, "
    "origin string, segment int, total_length long, whole boolean, block binary"
)
_BATCH_BYTES = 8 << 20


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A WARC record without its last byte, the line feed that the text sink adds."""
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _http_response(payload: bytes) -> bytes:
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = (payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK))
    return b"".join([head, *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"])


def http_payload(block: bytes | None) -> bytes | None:
    """The body of a stored HTTP response without transfer framing; None if it is damaged."""
    head, found, body = (block or b"").partition(b"\r\n\r\n")
    if not found:
        return None
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\s*$", head):
        return body
    parts, at = [], 0
    while match := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        at = match.end() + int(match[1], 16)
        if at == match.end():
            return b"".join(parts)
        parts.append(body[match.end() : at])
        if body[at : at + 2] != b"\r\n":
            return None
        at += 2
    return None


def _page_records(row: dict, date: str, max_block: int) -> Iterator[bytes]:
    # a line break or another control character would end the header line
    url = None if row["url"] is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"])
    name = _record_id(row["page_id"], row["digest"])
    about = {"WARC-Target-URI": url, "WARC-Date": date, "Page-Id": row["page_id"]}
    payload_digest = "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()
    if row["keeper"] is not None and row["keeper"] != row["page_id"]:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        refers = _record_id(row["keeper"], row["digest"])
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": name, **about, "WARC-Payload-Digest": payload_digest, "WARC-Refers-To": refers, "WARC-Profile": profile}, b"")
        return
    block = _http_response(row["payload"])
    pieces = [block[i : i + max_block] for i in range(0, len(block), max_block)]
    for number, piece in enumerate(pieces, 1):
        fields: dict[str, object] = {"WARC-Type": "response", "WARC-Record-ID": name, **about, "Content-Type": "application/http; msgtype=response"}
        if number == 1:
            fields["WARC-Payload-Digest"] = payload_digest
        else:
            fields |= {"WARC-Type": "continuation", "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}/{number}').urn}>", "WARC-Segment-Origin-ID": name}
        if len(pieces) > 1:
            fields["WARC-Segment-Number"] = number
        if number == len(pieces) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        yield _record(fields, piece)


def write_pages(pages: DataFrame, path: str, captured: dt.datetime, max_block: int = MAX_BLOCK) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files into the new folder ``path``.

    A null html is an empty page, a null url is left out.  Of pages with equal html
    of at least ``MIN_REVISIT_BYTES`` bytes the one with the largest page_id is stored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    copies = pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n"))
    # written first, so that a short list is broadcast and no page has to move
    copies = materialize(copies.where("n > 1").drop("n"), pages.sparkSession, "page-copies")
    date = captured.strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "payload"):
            found = [r for row in batch.to_pylist() for r in _page_records(row, date, max_block)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    stored = pages.join(copies, "digest", "left").mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    stored.write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive file, as far as it can be read.

    A block that ends before its stated length has ``whole`` false.
    """
    stream = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    try:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields: dict[str, str] = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            length = _number(fields.get("content-length")) or 0
            block = stream.read(length)
            yield {
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "page_id": _number(fields.get("page-id")),
                "refers_to": fields.get("warc-refers-to"),
                "digest": _sha1_hex(fields.get("warc-payload-digest")),
                "origin": fields.get("warc-segment-origin-id"),
                "segment": _number(fields.get("warc-segment-number")),
                "total_length": _number(fields.get("warc-segment-total-length")),
                "whole": len(block) == length,
                "block": block,
            }
    except (EOFError, zlib.error, gzip.BadGzipFile):
        return  # the rest of a damaged file can't be unpacked


def _number(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch("-?[0-9]{1,18}", value) else None


def _sha1_hex(value: str | None) -> str | None:
    """The digest of a ``sha1:`` field, written in base 32 or hexadecimal."""
    digest = (value or "").removeprefix("sha1:")
    if re.fullmatch("[A-Z2-7]{32}", digest):
        return base64.b32decode(digest).hex()
    return digest.lower() if re.fullmatch("[0-9A-Fa-f]{40}", digest) else None


def _parsed(segmented: bool):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow_schema()
        for batch in batches:
            for content in batch["content"]:
                found, size = [], 0
                for record in parse_archive(content.as_py()):
                    if (record["segment"] is not None) == segmented:
                        found.append(record)
                        size += len(record["block"])
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

    return parse


def _arrow_schema() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in _RECORD_SCHEMA.split(", "))])


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches, "block"):
        payloads = [http_payload(block) if kind == "response" else None for block, kind in zip(batch["block"].to_pylist(), batch["record_type"].to_pylist())]
        whole = [kind != "response" or (complete and payload is not None and digest in (None, hashlib.sha1(payload).hexdigest()))
                 for kind, complete, payload, digest in zip(*(batch[c].to_pylist() for c in ("record_type", "whole")), payloads, batch["digest"].to_pylist())]
        columns = [batch[c] for c in ("record_id", "record_type", "url", "page_id", "refers_to", "digest")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(whole, pa.bool_()), pa.array(payloads, pa.binary())], ["record_id", "record_type", "url", "page_id", "refers_to", "digest", "whole", "payload"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``: record_id, record_type, url, page_id, refers_to, digest, whole, payload.

    ``whole`` is false where segments are missing, lengths or the digest don't
    agree, or the framing is damaged.  ``payload`` is the body of a response.
    Segments that are stored twice count once.  Continuations without their first
    record have neither type nor url.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    single = files.mapInArrow(_parsed(False), _RECORD_SCHEMA)
    parts = files.mapInArrow(_parsed(True), _RECORD_SCHEMA).withColumn("origin", F.coalesce("origin", "record_id"))
    about = ["record_type", "url", "page_id", "refers_to", "digest"]
    pieces = F.array_sort(F.collect_set(F.struct("segment", "block")))
    joined = parts.groupBy("origin").agg(
        F.max(F.when(F.col("segment") == 1, F.struct(*about))).alias("first"),
        F.max("total_length").alias("total_length"),
        F.min("whole").alias("whole"),
        pieces.alias("pieces"),
    )
    # strings are joined as they are, also where a character is cut in two
    block = F.array_join(F.transform("pieces", lambda p: p["block"].cast("string")), "").cast("binary")
    joined = joined.select("origin", "first", "total_length", "whole", block.alias("block"), F.transform("pieces", lambda p: p["segment"]).alias("numbers"))
    complete = F.col("whole") & F.coalesce(F.octet_length("block") == F.col("total_length"), F.lit(False)) & (F.col("numbers") == F.sequence(F.lit(1), F.size("numbers")))
    joined = joined.select(F.col("origin").alias("record_id"), *[F.col(f"first.{c}") for c in about], complete.alias("whole"), "block")
    schema = "record_id string, record_type string, url string, page_id long, refers_to string, digest string, whole boolean, payload binary"
    return single.select(joined.columns).union(joined).mapInArrow(_decoded, schema)


def page_index(records: DataFrame) -> DataFrame:
    """One row per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to, whole.

    A revisit has the size and the digest of the page it refers to, whose page_id
    is ``refers_to``; if that page is not in the archives, both are null and
    ``whole`` is false.
    """
    known = records.select("record_id", "record_type", "page_id", "refers_to", "whole", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    known = materialize(known, records.sparkSession, "archived-pages")
    revisits = known.where("record_type = 'revisit'").select("page_id", "record_type", F.col("refers_to").alias("record_id"))
    responses = known.where("record_type = 'response'")
    stored = responses.select("record_id", F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest", "whole").dropDuplicates(["record_id"])
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "whole"]
    found = revisits.join(stored, "record_id", "left").withColumn("whole", F.coalesce("whole", F.lit(False)))
    return responses.withColumn("refers_to", F.lit(None).cast("long")).select(columns).union(found.select(columns))
