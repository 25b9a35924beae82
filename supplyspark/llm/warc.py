"""Web archives (WARC): write records, make them seekable, read them back.

Archives are first written as one gzip stream per file, which Spark's text
writer does by itself because a WARC record ends with two line breaks.  Such a
monolithic file can only be read from its start.  The normaliser inflates each
stream once, from front to back, writes every record as a gzip member of its
own and records where it lies in an index beside the archive.

Members are written through the text writer too, with an empty gzip member as
the separator, so the files are plain multi-member gzip for any reader and can
be split between tasks here.  A member's header states its own place in the file.  All files go through Spark's own writers and readers and can
be in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.llm.bloom import look_up

RECORD_END = "\r\n\r\n"
# Header of a gzip member with an extra field: magic, deflate, flag, no time, unknown system.
MEMBER_HEAD = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff"
BATCH_BYTES = 1 << 22
# A gzip member without content.
EMPTY_MEMBER = b"\x1f\x8b\x08\0\0\0\0\0\0\xff\x03\0" + b"\0" * 8
# The extra field: its length, name, own length, then offset and length of the member in its file.
PLACE = struct.Struct("<H2sHQQ")


def plan_records(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """Decide for each row of `pages` (page_id, url, html) whether it is stored or refers to an equal page.

    Returns page_id, url, html (NULL: empty) and refers_to: of equal payloads
    of at least `smallest` bytes, the largest page_id is stored and the others
    refer to it.
    """
    whole = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digested = whole.withColumn("same", F.when(F.octet_length("html") >= smallest, F.sha2("html", 256)))
    stored = (digested.where("same is not null").groupBy("same")
              .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return look_up(digested, "same", stored).select(
        "page_id", "url", "html", F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to"))


def _record(date: str) -> Column:
    """The text of a WARC record without its end; revisits carry the digest and length of the payload, not the payload."""
    revisit = F.col("refers_to").isNotNull()
    payload = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(name + ": "), value, F.lit("\r\n")), F.lit(""))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]+", "")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        line("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%d>", "refers_to"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Target-URI", uri), line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.sha1("html")))),
        line("WARC-Payload-Length", F.octet_length("html").cast("string")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.octet_length(payload).cast("string")),
        F.lit("\r\n"), payload)


def base32(digest: Column) -> Column:
    """Base 32 of a 20-byte digest given in hexadecimal: every ten of its digits make eight characters."""
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", smallest: int = 0) -> None:
    """Write a record for each row of `pages` to monolithic gzip archives in `folder`.

    NULL html is an empty payload, a NULL url leaves the address out, and
    rows without a page_id are not written.  Repeated rows become records of their own.
    """
    (plan_records(pages, smallest).select(_record(date).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder))


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the monolithic archives in `source` record by record, with an index.

    `target`/archives gets one file per partition read, `target`/index a row
    per record: archive (file name), offset, length and record_id.  Memory holds a few
    records, however long the archive.
    """
    pieces = spark.read.option("lineSep", RECORD_END).text(source).select(F.col("value").cast("binary").alias("piece"))
    members = pieces.mapInArrow(_rewrite, "member binary").select(F.col("member").cast("string").alias("value"))
    _member_options(members.write).text(f"{target}/archives")
    _members(spark, target).mapInArrow(_locate, "archive string, offset long, length long, record_id string").write.parquet(f"{target}/index")


def read_archives(spark: SparkSession, target: str) -> DataFrame:
    """The records of normalised archives: page_id, record_type, refers_to, url, payload,
    payload_bytes and payload_digest (SHA-1 in base 32).

    Length and digest of a response come from its payload; a revisit states those of the page it refers to.
    """
    return _members(spark, target).mapInArrow(
        _read, "page_id long, record_type string, refers_to long, url string, payload binary, payload_bytes long, payload_digest string")


def _member_options(files):
    return files.option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1")


def _members(spark: SparkSession, target: str) -> DataFrame:
    return _member_options(spark.read).text(f"{target}/archives").select(
        F.col("value").cast("binary").alias("member"), F.col("_metadata.file_name").alias("archive"))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """Whole records from pieces that were split at every double line break, also inside payloads."""
    end, held = RECORD_END.encode(), bytearray()
    for batch in batches:
        for piece in batch.column(0).to_pylist():
            held += piece + end
            while True:
                begin = len(held) - len(held.lstrip(b"\r\n")) if held[:1] in (b"\r", b"\n") else 0
                head = held.find(end, begin)
                if head < 0:
                    break
                size = head + len(end) + int(_fields(bytes(held[begin:head]))["content-length"])
                if len(held) < size + len(end):
                    break
                yield bytes(held[begin:size])
                del held[:size + len(end)]


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member that knows its offset and length."""
    offset, done, size = 0, [], 0
    for record in _records(batches):
        deflate = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
        body = deflate.compress(record + RECORD_END.encode()) + deflate.flush()
        length = len(MEMBER_HEAD) + PLACE.size + len(body) + 8
        place = PLACE.pack(PLACE.size - 2, b"WO", PLACE.size - 6, offset, length)
        member = MEMBER_HEAD + place + body + struct.pack("<II", zlib.crc32(record + RECORD_END.encode()), (len(record) + 4) % 2**32)
        offset += length + len(EMPTY_MEMBER)
        done.append(member)
        size += length
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["member"])
            done, size = [], 0
    yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["member"])


def _open(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record."""
    record = zlib.decompress(member, wbits=16 + zlib.MAX_WBITS)
    head, _, payload = record[:-len(RECORD_END)].partition(RECORD_END.encode())
    return _fields(head), payload


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("member").to_pylist()
        places = [PLACE.unpack_from(m, len(MEMBER_HEAD))[3:] for m in members]
        yield pa.RecordBatch.from_arrays(
            [batch.column("archive"), pa.array([p[0] for p in places], pa.int64()), pa.array([p[1] for p in places], pa.int64()),
             pa.array([_open(m)[0]["warc-record-id"] for m in members], pa.string())],
            ["archive", "offset", "length", "record_id"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda urn: int(urn.rpartition(":")[2].rstrip(">")) if urn else None
    kinds = {"page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "url": pa.string(),
             "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    for batch in batches:
        rows = []
        for fields, payload in map(_open, batch.column("member").to_pylist()):
            digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
            if fields["warc-type"] == "revisit":
                digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), int(fields["warc-payload-length"])
            rows.append((number(fields["warc-record-id"]), fields["warc-type"], number(fields.get("warc-refers-to")),
                         fields.get("warc-target-uri"), payload, size, digest))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))
