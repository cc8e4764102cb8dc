"""Writes web captures to WARC archives and puts their records together again.

A capture has a response record (or a revisit record, where another capture has
the same payload), a request and a metadata record; the last two name the first
one in WARC-Concurrent-To. Archives are written and read through Spark, so they
may lie in any store the cluster knows.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Captures in one archive file, which is read back by a single task.
CAPTURES_PER_FILE = 10_000
BATCH_BYTES = 8 << 20
_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = (
    "record_id string, record_type string, concurrent_to string, refers_to string, url string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32; each 20 bits of it are four digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _record(kind: str | Column, name: Column, more: list[tuple[str, Column]], content: str, block: list[Column]) -> Column:
    """A whole record but for its last line feed, which the text writer adds."""
    size = sum((F.octet_length(part) for part in block[1:]), F.octet_length(block[0]))
    fields = [("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind), ("WARC-Record-ID", name), *more]
    fields += [("Content-Type", F.lit(content)), ("Content-Length", size.cast("string"))]
    lines = [F.coalesce(F.concat(F.lit(f"{key}: "), value, F.lit("\r\n")), F.lit("")) for key, value in fields]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), *block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, smallest: int = 0) -> None:
    """Writes the captures in `pages` (`page_id`, `url`, `html`) to a new folder of gzipped archives.

    Of captures with the same payload of at least `smallest` bytes, the one with
    the highest page_id is the response; the others are written as revisits of
    it, without the payload. A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", "[\r\n]", " ").alias("url"), payload.alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.col("html")))
    latest = rows.groupBy("digest").agg(F.max("page_id").alias("latest"))
    rows = rows.join(latest, "digest").withColumn("size", F.octet_length("html"))
    rows = rows.withColumn("same", F.when(F.expr(f"size >= {int(smallest)} AND NOT page_id <=> latest"), F.col("latest")))

    unnamed = F.concat(F.lit("none-"), F.sha1(F.concat_ws(" ", "url", "html")))
    name = lambda key, end="": F.concat(F.lit("<urn:x-page:"), key, F.lit(f"{end}>"))
    key = F.coalesce(F.col("page_id").cast("string"), unnamed)
    date = ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    about, same = [date, ("WARC-Target-URI", F.col("url"))], F.col("same").isNotNull()
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    response = _record(
        F.when(same, "revisit").otherwise("response"),
        name(key),
        about
        + [("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))]
        + [("WARC-Refers-To", name(F.col("same").cast("string"))), ("WARC-Profile", F.when(same, _PROFILE))],
        "application/http;msgtype=response",
        [head, F.when(same, "").otherwise(F.col("html"))],
    )
    joined = [("WARC-Concurrent-To", name(key))]
    ask = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))
    request = _record("request", name(key, ":request"), about + joined, "application/http;msgtype=request", [ask])
    note = F.concat(F.lit("payload-bytes: "), F.col("size"), F.lit("\r\n"))
    metadata = _record("metadata", name(key, ":metadata"), about + joined, "application/warc-fields", [note])
    rows = rows.select(F.concat_ws("\n", request, response, metadata).alias("value"))
    rows.write.option("compression", "gzip").option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path)


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one archive, gzipped or not, one at a time."""
    file = gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while line := file.readline().strip():
            key, _, value = line.decode(errors="replace").partition(":")
            fields[key.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        kind, size, digest = fields["warc-type"], len(block), fields.get("warc-payload-digest", "").removeprefix("sha1:")
        if fields.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            stated = [x.split(b":")[1] for x in head.lower().split(b"\r\n") if x.startswith(b"content-length:")]
            size = int(stated[0]) if kind == "revisit" and stated else len(block)
        if kind != "revisit":
            digest = b32encode(hashlib.sha1(block).digest()).decode()
        names = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri")
        yield dict(zip(_NAMES, [*map(fields.get, names), digest, size, block]))


_NAMES = [field.split()[0] for field in _RECORD.split(", ")]
_TYPES = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string()) for n in _NAMES])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for data in batch.column(0):
            for record in parse_archive(data.as_py()):
                rows.append(record)
                size += len(record["payload"])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _TYPES)
                    rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _TYPES)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives in a folder."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_records, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Puts each response or revisit together with the records made concurrently with it.

    Returns `capture_id` and the structs `response`, `request` and `metadata`, null
    where there is no such record. A record found twice counts once. Columns
    missing from `records`, such as payloads that are not wanted, are missing
    from the structs.
    """
    names = [name for name in _NAMES if name in records.columns]
    roles = {"response": ("response", "revisit"), "request": ("request",), "metadata": ("metadata",)}
    one = lambda kinds, name: F.first(F.when(F.col("record_type").isin(*kinds), F.col(name)), ignorenulls=True)
    parts = [one(kinds, name).alias(f"{role}_{name}") for role, kinds in roles.items() for name in names]
    rows = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(*parts)
    nested = [
        F.when(F.col(f"{role}_record_id").isNotNull(), F.struct(*(F.col(f"{role}_{n}").alias(n) for n in names))).alias(role)
        for role in roles
    ]
    return rows.select("capture_id", *nested)


def page_number(record_id: Column) -> Column:
    """The page_id in the name of a record written by `write_archives`."""
    return F.regexp_extract(record_id, "^<urn:x-page:(-?[0-9]+)>$", 1).try_cast("long")
