"""Web archives: pages written as WARC records and read back as a table of chunks.

A payload larger than SEGMENT_BYTES is written in segments, as the WARC format has
them: a `response` record followed by `continuation` records. A reader takes one
segment at a time and gives one row for each, with the digest of the payload so far, so
neither side ever copies a whole large record. Payloads that several pages share are
stored once; the other pages `revisit` that record.

The archives are gzip files of a folder, written and read by Spark itself, so any file
system that Spark knows can hold them.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagroll.session import stored, work_dir
from tagroll.sources.tables import read_table

SEGMENT_BYTES = 1 << 20
# Rows go back to Spark in batches of about this many bytes.
BATCH_BYTES = 4 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = pa.schema([("page_id", pa.int64()), ("chunk", pa.int64()), ("start", pa.int64()), ("data", pa.binary()), ("digest", pa.string()),
                    ("last", pa.bool_()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64())])
_CHUNK_COLUMNS = ("page_id long, chunk long, start long, data binary, digest string, last boolean, record_type string, "
                  "refers_to long, payload_bytes long")


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*lines) -> Column:
    """Header lines, without those that are null, and the empty line after them."""
    return F.concat(F.concat_ws("\r\n", *[F.concat(*map(_text, x)) if isinstance(x, tuple) else _text(x) for x in lines]), F.lit("\r\n\r\n"))


def _text(value: str | Column) -> Column:
    return F.lit(value) if isinstance(value, str) else value.cast("string")


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               least_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for every page to a new folder of archives.

    Of pages with equal payloads of at least `least_revisit_bytes` bytes, the one with
    the largest id is a `response` and the others are `revisit` records that refer to
    it; smaller payloads are all stored. Rows that repeat the largest id are responses
    too. A null payload is empty. A null id is smaller than all others. White space and
    control characters in a url become `%20`; without a url the record's own name
    stands there. An empty table gives an empty archive.
    """
    payload = F.coalesce(F.col(f"`{payload_col}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("bytes", F.octet_length("payload").cast("long")).withColumn("digest", sha1_base32(F.col("payload")))
    names = stored(rows.where(F.col("bytes") >= least_revisit_bytes).select("id", "digest"), "payload-digests")
    shared = names.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    # Only ids and digests of the copies are compared; the payloads stay where they are or move by id.
    revisits = stored(names.join(shared, "digest").where("id is null or id < refers_to").where("refers_to is not null").distinct().toDF(
        "of_digest", "of_id", "refers_to"), "revisits")
    rows = rows.join(revisits, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of_digest")), "left")

    again = F.col("refers_to").isNotNull()
    last = F.when(again, 0).otherwise(F.greatest(F.ceil(F.col("bytes") / segment_bytes) - 1, F.lit(0))).cast("int")
    rows = rows.withColumn("last", last).select("*", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("segment"))
    first = F.col("segment") == 0
    http = F.when(first, _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", ("Content-Length: ", F.col("bytes")))).otherwise("")
    part = F.when(again, F.lit("")).otherwise(
        F.substring("payload", F.col("segment") * segment_bytes + 1, F.lit(segment_bytes)).cast("string"))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    segmented, ends = F.col("last") > 0, F.col("segment") == F.col("last")
    header = _lines(
        "WARC/1.1", ("WARC-Type: ", F.when(again, "revisit").when(first, "response").otherwise("continuation")),
        ("WARC-Record-ID: <", name, F.when(first, "").otherwise(F.concat(F.lit(":"), F.col("segment").cast("string"))), ">"),
        ("WARC-Date: ", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI: ", F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), name)),
        F.when(first, F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.when(segmented, F.concat(F.lit("WARC-Segment-Number: "), (F.col("segment") + 1).cast("string"))),
        F.when(~first, F.concat(F.lit("WARC-Segment-Origin-ID: <"), name, F.lit(">"))),
        F.when(segmented & ends, F.concat(F.lit("WARC-Segment-Total-Length: "), (F.col("bytes") + F.octet_length(http)).cast("string"))),
        F.when(first, "Content-Type: application/http;msgtype=response"),
        ("Content-Length: ", F.octet_length("http") + F.octet_length("part")))
    parts = rows.withColumns({"http": http, "part": part})
    # The writer ends each row with a line feed, the last byte of a record.
    parts.select(F.concat(header, "http", "part", F.lit("\r\n\r")).alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
    """The header fields and block of each segment, from the lines of whole archives."""
    held = bytearray()
    for batch in batches:
        held += b"\n".join(batch.column(0).to_pylist()) + b"\n"
        at = 0
        while (end := held.find(b"\r\n\r\n", at)) >= 0:
            size = int(_LENGTH.search(held, at, end)[1])
            if end + 4 + size + 4 > len(held):
                break
            fields = dict(line.split(": ", 1) for line in held[at:end].decode().split("\r\n")[1:])
            yield fields, bytes(held[end + 4:end + 4 + size])
            at = end + 4 + size + 4
        del held[:at]
    if held:
        raise ValueError(f"an archive ends within a record: {bytes(held[:80])!r}")


def _page_id(name: str) -> int | None:
    number = name.strip("<>").split(":")[2]
    return int(number) if number else None


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    sha, page, kind, start = hashlib.sha1(), None, "", 0
    for fields, block in _segments(batches):
        total, refers_to, chunk = None, None, int(fields.get("WARC-Segment-Number", 1)) - 1
        if chunk == 0:
            http, _, block = block.partition(b"\r\n\r\n")
            page, kind, start, sha = _page_id(fields["WARC-Record-ID"]), fields["WARC-Type"], 0, hashlib.sha1()
            total = int(_LENGTH.search(http)[1])
        sha.update(block)
        digest = b32encode(sha.copy().digest()).decode()
        if kind == "revisit":
            refers_to, digest = _page_id(fields["WARC-Refers-To"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
        last = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
        rows.append((page, chunk, start, block, digest, last, kind, refers_to, total if chunk == 0 else None))
        start, size = start + len(block), size + len(block) + 200
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _CHUNK.types)], schema=_CHUNK)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _CHUNK.types)], schema=_CHUNK)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The archives of a folder as one row for each segment of a payload.

    Columns: `page_id`, `chunk` (from 0), `start` (bytes of the payload before it),
    `data`, `digest` (SHA-1 of the payload up to the end of this chunk, so that of the
    `last` chunk is the payload's), `record_type`, and for revisits, which hold no data,
    `refers_to` and the digest that they state. `payload_bytes`, in the first chunk, is
    the size that the record states.
    """
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").cast("binary"))
    return lines.mapInArrow(_chunks, _CHUNK_COLUMNS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all `pages` to archives, read these back, and tell for each page how its
    payload is stored, with the size and digest that were read."""
    path = work_dir(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), path)
    size = F.when(F.col("record_type") == "revisit", F.col("payload_bytes")).otherwise(F.col("start") + F.octet_length("data"))
    return read_warc(spark, path).where("last").select(
        "page_id", size.alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
