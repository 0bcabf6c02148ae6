"""Convert legacy ARC archives to WARC and read WARC archives.

An ARC file opens with a version block that names the fields of its record
headers: version 1 has five, version 2 adds result code, checksum, location,
offset and file name.  Records are cut by their declared lengths.  The matching
WARC records get identifiers, timestamps, types and digests, and of equal
payloads only the newest capture is stored; the others refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records per WARC file; files are read whole, so this bounds a task's memory.
FILE_RECORDS = 1_000
#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED = 1_000
BATCH_BYTES = 4 << 20
#: Fields behind the URL in the header lines of each version.
ARC_FIELDS = {b"1": 4, b"2": 9}

_URI = re.compile(rb"[A-Za-z][A-Za-z0-9+.-]*:\S")

_CAPTURES = ("record_id string, uri string, ip string, captured_at timestamp, content_type string,"
             " http_head binary, payload binary, payload_bytes long, payload_digest string,"
             " skipped_bytes long")
_RECORDS = ("record_type string, record_id string, uri string, captured_at timestamp,"
            " payload binary, payload_bytes long, payload_digest string, refers_to string,"
            " refers_to_uri string, refers_to_at timestamp")


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "content"))


def _in_batches(records: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Hand records on in batches of bounded size."""
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record["payload"] or b"") + 500
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_time(digits: bytes) -> datetime | None:
    """A time of 8 to 14 digits; what is missing counts as midnight, a wrong one as null."""
    try:
        return datetime.strptime(digits.decode("ascii").ljust(14, "0"), "%Y%m%d%H%M%S").replace(
            tzinfo=timezone.utc)
    except ValueError:
        return None


def arc_captures(content: bytes, name: str) -> Iterator[dict]:
    """The records of one ARC file.

    Where a header can't be right, reading goes on at the next line that looks
    like one; the record there tells the bytes between as ``skipped_bytes``.
    """
    at, fields, skipped = 0, ARC_FIELDS[b"1"], 0
    while at < len(content):
        if content[at:at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        line_end = content.find(b"\n", at)
        header = content[at:line_end].rstrip(b"\r").rsplit(b" ", fields)
        if header[0].startswith(b"filedesc://"):
            # The version block's own header has the fields of version 1.
            header = content[at:line_end].rstrip(b"\r").split(b" ")
        if line_end < 0:
            return
        damaged = len(header) < 5 or not header[-1].isdigit()
        if damaged or skipped and not _URI.match(header[0]):
            skipped += line_end + 1 - at
            at = line_end + 1
            continue
        body = content[line_end + 1:line_end + 1 + int(header[-1])]
        if header[0].startswith(b"filedesc://"):
            fields = ARC_FIELDS.get(body[:1], fields)
        else:
            yield _capture(header, body, f"{name}:{at}") | {"skipped_bytes": skipped}
            skipped = 0
        at = line_end + 1 + int(header[-1])


def _capture(header: list[bytes], body: bytes, origin: str) -> dict:
    uri, ip, time, kind = (f.decode("utf-8", "replace") for f in header[:4])
    head, payload = b"", body
    if body.startswith(b"HTTP/") and b"\r\n\r\n" in body:
        cut = body.index(b"\r\n\r\n") + 4
        head, payload = body[:cut], body[cut:]
    return {"record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin} {uri} {time}')}>",
            "uri": uri, "ip": ip, "captured_at": arc_time(header[2]), "content_type": kind,
            "http_head": head, "payload": payload, "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest()}


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the ARC files (plain or gzipped) below a folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[dict]:
            for batch in batches:
                for path, content in zip(batch.column("path"), batch.column("content")):
                    yield from arc_captures(_unpacked(content.as_py()), path.as_py())
        return _in_batches(records(), pa.schema([
            ("record_id", pa.string()), ("uri", pa.string()), ("ip", pa.string()),
            ("captured_at", pa.timestamp("us", "UTC")), ("content_type", pa.string()),
            ("http_head", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("skipped_bytes", pa.int64())]))

    return _read_files(spark, folder).mapInArrow(run, _CAPTURES)


def mark_revisits(captures: DataFrame, least: int = LEAST_SHARED,
                  order: Column | None = None) -> DataFrame:
    """Tell captures whose payload a newer one has too to which one they refer.

    Adds ``refers_to``, ``refers_to_uri`` and ``refers_to_at``.  Payloads of fewer
    than ``least`` bytes never refer to others.  The newest is the last by
    ``order``, usually the time of capture; ties are decided by the record id.
    """
    order = F.col("captured_at") if order is None else order
    brief = captures.where(F.col("payload_bytes") >= least).select(
        "record_id", "uri", "captured_at", "payload_digest", order.alias("order"))
    shared = (brief.groupBy("payload_digest")
              .agg(F.max(F.struct("order", "record_id", "uri", "captured_at")).alias("newest"),
                   F.count("*").alias("n")).where("n > 1"))
    older = (brief.select("record_id", "payload_digest").join(shared, "payload_digest")
             .where("record_id != newest.record_id")
             .select("record_id", F.col("newest.record_id").alias("refers_to"),
                     F.col("newest.uri").alias("refers_to_uri"),
                     F.col("newest.captured_at").alias("refers_to_at")))
    return captures.join(older, "record_id", "left")


def write_warc(captures: DataFrame, folder: str, file_records: int = FILE_RECORDS) -> None:
    """Write captures as gzipped WARC files of up to ``file_records`` records.

    Captures with ``refers_to`` become revisit records without their payload.
    ``Payload-Length`` is an extension field that keeps its size.
    """
    revisit = F.col("refers_to").isNotNull()
    payload = F.when(revisit, F.lit(b"")).otherwise(F.coalesce("payload", F.lit(b"")))
    body = F.concat(F.coalesce("http_head", F.lit(b"")), payload)

    def time(column: str):
        return F.date_format(F.to_utc_timestamp(column, F.current_timezone()),
                             "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def line(name: str, value):
        # A null value leaves its field out.
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http = F.length("http_head") > 0
    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Target-URI", F.col("uri")),
        line("WARC-IP-Address", F.col("ip")), line("WARC-Date", time("captured_at")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("Payload-Length", F.col("payload_bytes").cast("string")),
        line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        line("WARC-Refers-To-Date", time("refers_to_at")),
        line("WARC-Profile", F.when(
            revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        line("Content-Type", F.when(http, "application/http; msgtype=response")
             .otherwise(F.col("content_type"))),
        line("Content-Length", F.length(body).cast("string")), F.lit("\r\n"))
    (captures.select(F.concat(head.cast("binary"), body).cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", file_records).text(folder))


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, cut by their declared lengths."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        head_end = content.find(b"\r\n\r\n", at)
        fields = {}
        for line in content[at:head_end].split(b"\r\n")[1:]:
            name, _, value = line.partition(b":")
            fields[name.strip().lower().decode()] = value.strip().decode("utf-8", "replace")
        start = head_end + 4
        at = start + int(fields["content-length"])
        body = content[start:at]
        if fields.get("content-type", "").startswith("application/http"):
            body = body[body.index(b"\r\n\r\n") + 4:]
        revisit = fields["warc-type"] == "revisit"
        yield {"record_type": fields["warc-type"], "record_id": fields.get("warc-record-id"),
               "uri": fields.get("warc-target-uri"), "captured_at": _warc_time(fields, "warc-date"),
               "payload": None if revisit else body,
               "payload_bytes": int(fields.get("payload-length", 0)) if revisit else len(body),
               "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")
               if revisit else hashlib.sha1(body).hexdigest(),
               "refers_to": fields.get("warc-refers-to"),
               "refers_to_uri": fields.get("warc-refers-to-target-uri"),
               "refers_to_at": _warc_time(fields, "warc-refers-to-date")}


def _warc_time(fields: dict[str, str], name: str) -> datetime | None:
    return datetime.fromisoformat(fields[name]) if name in fields else None


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the WARC files below a folder, one row each.

    ``payload_bytes`` and ``payload_digest`` are taken from the payload itself;
    a revisit record, which has none, tells those of the payload it refers to.
    ``payloads=False`` leaves the payloads themselves out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[dict]:
            for batch in batches:
                for content in batch.column("content"):
                    for record in warc_records(_unpacked(content.as_py())):
                        yield record if payloads else record | {"payload": None}
        time = pa.timestamp("us", "UTC")
        return _in_batches(records(), pa.schema([
            ("record_type", pa.string()), ("record_id", pa.string()), ("uri", pa.string()),
            ("captured_at", time), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("refers_to", pa.string()),
            ("refers_to_uri", pa.string()), ("refers_to_at", time)]))

    return _read_files(spark, folder).select("content").mapInArrow(run, _RECORDS)


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str,
                least: int = LEAST_SHARED, order: Column | None = None) -> DataFrame:
    """Convert a folder of ARC files to WARC files and return what was written, read back."""
    write_warc(mark_revisits(read_arc(spark, arc_folder), least, order), warc_folder)
    return read_warc(spark, warc_folder, payloads=False)
