"""Writing web captures as WARC archives and assembling them from their records.

A capture is three records: the request, the response and metadata about both.  Request
and metadata name the response in ``WARC-Concurrent-To``.  Reading joins the three
through that identifier into one nested row, whatever files they lie in.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
#: Aim for the size of an archive before compression.
ARCHIVE_BYTES = 256 * 1024 * 1024
#: Shorter payloads are stored again: a reference would hardly be smaller.
MIN_REVISIT_BYTES = 1000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "type string, record_id string, concurrent_to string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, fields map<string,string>, payload binary"
)


def _record(kind: str, headers: dict[str, Column], block: Column) -> Column:
    """A record without its closing blank lines; null headers are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(LINE)) for name, value in headers.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(LINE)))
    head = F.concat(F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind, F.lit(LINE))
    return F.concat(head, *[F.coalesce(x, F.lit("")) for x in lines], F.lit(LINE), block)


def _record_id(kind: str, capture_id: str, url: str, digest: str) -> Column:
    """A record id that follows from the capture, so work that is repeated gives it again."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (capture_id, url, digest)]
    name = F.md5(F.concat_ws(" ", F.lit(kind), *parts))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def find_revisits(captures: DataFrame) -> DataFrame:
    """``captures`` with ``digest`` (SHA-1, hex), ``original`` and ``original_url``: the largest
    ``capture_id`` with the same payload, where it is another one and the payload has at
    least ``MIN_REVISIT_BYTES`` bytes."""
    known = captures.withColumn("payload", F.coalesce("payload", F.lit(""))).withColumn("digest", F.sha1("payload"))
    long_ones = known.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    latest = long_ones.groupBy("digest").agg(F.max(F.struct("capture_id", "url")).alias("last"), F.count(F.lit(1)).alias("n"))
    latest = latest.where("n > 1").select("digest", F.col("last.capture_id").alias("original"), F.col("last.url").alias("original_url"))
    other = F.when(~F.col("capture_id").eqNullSafe(F.col("original")), F.col("original"))
    return known.join(latest, "digest", "left").withColumn("original", other)


def write_archives(captures: DataFrame, path: str) -> None:
    """Write ``captures`` (``capture_id, url, payload``) as gzipped WARC files under ``path``.

    A null payload is empty, a null url is left out.  Rows with the same id are separate
    captures; where url and payload are equal too, their records have the same ids.
    Spark's text writer ends each row with the two blank lines that end a record, so the
    files are committed, retried and stored like any other table.  A full archive is
    followed by the next.
    """
    mean = captures.agg(F.avg(F.octet_length("payload"))).first()[0] or 0
    records_per_file = max(3, int(3 * ARCHIVE_BYTES / (mean + 1500)))
    rows = find_revisits(captures).withColumn("_response", _record_id("response", "capture_id", "url", "digest"))
    url, digest = F.regexp_replace("url", r"[\r\n]", ""), F.concat(F.lit("sha1:"), F.col("digest"))
    now, revisit = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.col("original").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(LINE + LINE), F.when(revisit, "").otherwise(F.col("payload")),
    )
    response = _record(F.when(revisit, "revisit").otherwise("response"), {
        "WARC-Record-ID": F.col("_response"), "WARC-Target-URI": url, "WARC-Date": now, "WARC-Payload-Digest": digest,
        "WARC-Profile": F.when(revisit, F.lit(IDENTICAL)),
        "WARC-Refers-To": F.when(revisit, _record_id("response", "original", "original_url", "digest")),
        "Content-Type": F.lit("application/http;msgtype=response"),
    }, http)

    def beside(kind: str, content: str, block: Column) -> Column:
        return _record(kind, {
            "WARC-Record-ID": _record_id(kind, "capture_id", "url", "digest"), "WARC-Target-URI": url, "WARC-Date": now,
            "WARC-Concurrent-To": F.col("_response"), "Content-Type": F.lit(content),
        }, block)

    request = F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(f" HTTP/1.1{LINE}{LINE}"))
    about = F.coalesce(F.concat(F.lit("capture-id: "), F.col("capture_id").cast("string"), F.lit(LINE)), F.lit(""))
    records = F.array(
        beside("request", "application/http;msgtype=request", request), response,
        beside("metadata", "application/warc-fields", about),
    )
    writer = rows.select(F.explode(records).alias("value")).write.option("maxRecordsPerFile", records_per_file)
    writer.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


def parse_records(archive: BinaryIO, with_payload: bool = True) -> Iterator[tuple]:
    """The records of an unpacked archive as rows of ``RECORD``, read one at a time.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also where a
    revisit does not repeat it.
    """
    while version := archive.readline():
        if not version.strip():  # the blank lines after a record
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {version[:40]!r}")
        head = _fields(b"".join(iter(archive.readline, b"\r\n")))
        block = archive.read(int(head["content-length"]))
        if len(block) < int(head["content-length"]):
            raise ValueError(f"record {head.get('warc-record-id')} is cut off")
        kind, fields, payload, digest, size = head["warc-type"], {}, None, None, None
        if kind in ("response", "revisit"):
            http, _, body = block.partition(b"\r\n\r\n")
            fields = _fields(http.partition(b"\r\n")[2])
            digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
            if kind == "response":
                payload = body
                digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
            elif fields.get("content-length", "").isdigit():
                size = int(fields["content-length"])
        elif kind == "metadata":
            fields = _fields(block)
        yield (
            kind, head.get("warc-record-id"), head.get("warc-concurrent-to"), head.get("warc-target-uri"),
            head.get("warc-refers-to"), digest, size, list(fields.items()), payload if with_payload else None,
        )


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the gzipped archives under ``path``, one file at a time in a task.

    Without ``with_payload`` digests and sizes are still those of the payloads.  A file
    that is no archive is an error.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    empty = spark.createDataFrame([], RECORD)
    schema = to_arrow_schema(empty.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for row in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())), with_payload):
                    rows.append(row)
                    size += len(row[-1] or b"") + 500
                    if size > 16_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema.names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema.names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: ``capture_id`` (its record id), ``response``,
    ``requests`` and ``metadata`` (arrays of records, empty where there is none).

    Requests and metadata whose response is missing belong to no capture and are left out.
    """
    def beside(kind: str, name: str) -> DataFrame:
        found = records.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
        row = F.struct("record_id", "target_uri", "fields")
        return found.groupBy(F.col("concurrent_to").alias("capture_id")).agg(F.collect_list(row).alias(name))

    responses = records.where(F.col("type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), F.struct(*[c for c in records.columns if c != "concurrent_to"]).alias("response")
    )
    joined = responses.join(beside("request", "requests"), "capture_id", "left").join(
        beside("metadata", "metadata"), "capture_id", "left"
    )
    return joined.select("capture_id", "response", *[F.coalesce(c, F.array()).alias(c) for c in ("requests", "metadata")])
