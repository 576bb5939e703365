"""Converting legacy ARC web archives to WARC, and reading WARC back.

An ARC file starts with a version block that names the fields of its record lines; version 1 has five
and version 2 ten. Each record is such a line and as many bytes as its last field declares. Every record
becomes a WARC record with an identifier, timestamp, type and digests derived from it, so converting
twice gives the same records. Where several records have the same payload, the one named first
by ``order`` stays a response and the others become revisits that refer to it without repeating the payload.

WARC files are written by Spark's text writer: a record ends with two line breaks, which is the separator
the writer puts between rows.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtab.session import run_path
from fieldtab.sources.sinks import write_table

#: Smaller payloads are always stored in full.
LEAST_SHARED_BYTES = 100
RECORDS_PER_FILE = 1000
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"],
}
RECORDS = ("record_id string, url string, ip string, date string, payload_digest string, payload_bytes long, "
           "http_headers string, payload string, ord long")
READ_BACK = ("record_id string, record_type string, refers_to_id string, url string, payload_digest string, "
             "payload_bytes long, http_headers string, payload string")


def unpacked(content: bytes) -> bytes:
    """A file's content, decompressed if it is gzip."""
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and body of every record of an ARC file after its version block."""
    line_end = content.index(b"\n")
    version_length = int(content[:line_end].rsplit(b" ", 1)[1])
    block = content[line_end + 1:line_end + 1 + version_length]
    fields = ARC_FIELDS[block[:1].decode("ascii")]
    at = line_end + 1 + version_length
    while at < len(content):
        line_end = content.find(b"\n", at)
        line = content[at:line_end if line_end >= 0 else len(content)]
        at += len(line) + 1
        if not line.strip():  # records are set apart by a line break
            continue
        # A URL may hold spaces, the other fields cannot.
        values = line.decode("utf-8").rsplit(" ", len(fields) - 1)
        record = dict(zip(fields, values, strict=True))
        yield record, content[at:at + int(record["length"])]
        at += int(record["length"])


def http_parts(body: bytes) -> tuple[str, bytes]:
    """HTTP header block and payload of a record body; without headers it is all payload."""
    if not body.startswith(b"HTTP/"):
        return "", body
    head, _, payload = body.partition(b"\r\n\r\n")
    return head.decode("latin-1"), payload


def header_value(headers: str, name: str) -> str | None:
    for line in headers.split("\r\n")[1:]:
        key, _, value = line.partition(":")
        if key.strip().lower() == name.lower():
            return value.strip()
    return None


def read_arcs(archives: DataFrame, order: str) -> DataFrame:
    """Records of ARC files given as ``path`` and ``content``, as Spark's ``binaryFile`` source reads them.

    ``order`` names the HTTP header whose number decides which of several equal payloads comes first.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record, body in arc_records(unpacked(content)):
                    headers, payload = http_parts(body)
                    digest = hashlib.sha256(payload).hexdigest()
                    rank = header_value(headers, order)
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{record['url']} {record['date']} {rank} {digest}")
                    stamp = record["date"].ljust(14, "0")
                    rows.append((f"urn:uuid:{name}", record["url"], record["ip"],
                                 f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z",
                                 digest, len(payload), headers, payload.decode("utf-8"), int(rank) if rank else None))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])

    return archives.select("content").mapInPandas(parse, RECORDS)


def with_types(records: DataFrame) -> DataFrame:
    """Records with the first record of their payload: ``first_id``, null where they are stored in full."""
    shared = records.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES)
    # The archives are parsed once for this and once for writing, which is cheaper than storing the payloads.
    first = (shared.groupBy("payload_digest").agg(F.min(F.struct("ord", "record_id")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("payload_digest", F.col("first.record_id").alias("first_id"), F.col("first.ord").alias("first_ord")))
    same = (F.col("payload_bytes") < LEAST_SHARED_BYTES) | (F.col("first_id") == F.col("record_id"))
    return (records.join(first, "payload_digest", "left")
            .withColumn("first_id", F.when(~same, F.col("first_id"))))


def write_warcs(records: DataFrame, path: str) -> None:
    """Write records as compressed WARC files of bounded length under ``path``."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = F.col("first_id").isNotNull()
    http = F.when(F.col("http_headers") == "", F.lit("")).otherwise(F.concat("http_headers", F.lit("\r\n\r\n")))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    text = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<"), "first_id", F.lit(">"))))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    (records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).mode("errorifexists").text(path))


def warc_records(content: bytes) -> Iterator[tuple[str, bytes]]:
    """Header block and content block of every record, by declared length."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        headers = content[at:end].decode("utf-8")
        size = int(header_value(headers, "Content-Length") or 0)
        yield headers, content[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def read_warcs(archives: DataFrame) -> DataFrame:
    """Records of WARC files given as ``content``. A revisit's payload is null, its size that of the original."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in warc_records(unpacked(content)):
                    value = lambda name: (header_value(headers, name) or "").strip("<>") or None
                    http, payload = http_parts(block)
                    kind = value("WARC-Type")
                    stored = kind != "revisit"
                    size = len(payload) if stored else int(header_value(http, "Content-Length") or 0)
                    digest = hashlib.sha256(payload).hexdigest() if stored else value("WARC-Payload-Digest").partition(":")[2]
                    rows.append((value("WARC-Record-ID"), kind, value("WARC-Refers-To"), value("WARC-Target-URI"), digest,
                                 size, http, payload.decode("utf-8") if stored else None))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in READ_BACK.split(", ")])

    return archives.select("content").mapInPandas(parse, READ_BACK)


def convert_archives(archives: DataFrame, order: str) -> DataFrame:
    """Convert ARC files to WARC files under the work folder, and return the records read from these."""
    spark = archives.sparkSession
    path = run_path(spark, "warc")
    write_warcs(with_types(read_arcs(archives, order)), path)
    return read_warcs(spark.read.format("binaryFile").load(path))


def http_field(name: str):
    """A header of a record's HTTP block as a column."""
    return F.regexp_extract("http_headers", rf"(?i)\r\n{name}: *([^\r\n]*)", 1)


def archive_summary(archives: DataFrame, order: str) -> DataFrame:
    """Per converted record: its number (HTTP header ``order``), payload size and digest, type and origin."""
    found = write_table(convert_archives(archives, order).drop("payload").withColumn("page_id", http_field(order).cast("long")),
                        run_path(archives.sparkSession, "warc-records"))
    originals = (found.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_id"))
                 .agg(F.min("page_id").alias("refers_to")))
    return found.join(originals, "refers_to_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
