"""Conversion of legacy ARC archives to WARC, with repeated payloads stored once.

An ARC file begins with a version block, whose last line names the fields of all later header lines; each record is
a header line, as many bytes as it declares, and a line feed. From these the matching WARC identifiers, times, types
and digests are made. Payloads travel through Spark twice, once for their digests and once on their way to the files.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.llm.frames import stored

#: Header fields of ARC version 1 and 2, as their version blocks name them.
FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
END_OF_RECORD = "\r\n\r\n"
FILE_BYTES = 32 << 20
ROWS_AT_ONCE = 256


@dataclass(frozen=True)
class ArcRecord:
    """One record: header fields in lower case, where its header line begins, and its bytes."""

    fields: dict[str, str]
    offset: int
    block: bytes


def _plain(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def parse_arc(content: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC file of version 1 or 2, plain or gzipped, without its version block.

    A line that is no header, as after a wrong length, is skipped until a header line follows. A record that is cut
    off at the end of the file gives the bytes that are there.
    """
    content = _plain(content)
    names = FIELDS[1].lower().split()
    at = 0
    while at < len(content):
        end = content.find(b"\n", at)
        if end < 0:
            return
        values = content[at:end].rstrip(b"\r").decode("utf-8", "replace").split(" ")
        if values[0].startswith("filedesc:") and values[-1].isdigit():
            block = content[end + 1 : end + 1 + int(values[-1])]
            lines = block.decode("utf-8", "replace").split("\n")
            names = (lines[1] if len(lines) > 1 and lines[1].startswith("URL ") else FIELDS[1]).lower().split()
            at = end + 1 + len(block)
        elif len(values) == len(names) and values[-1].isdigit() and re.fullmatch(r"\d{8,14}", values[2]):
            size = int(values[-1])
            yield ArcRecord(dict(zip(names, values, strict=True)), at, content[end + 1 : end + 1 + size])
            at = end + 1 + size
        else:
            at = end
        at += content[at : at + 1] == b"\n"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head of a record, with its blank line, and the payload; no head when there is none."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def converted(archives: DataFrame) -> DataFrame:
    """The records of ARC files as WARC fields; ``archives`` has ``path`` and ``content``, as Spark reads binary files.

    ``record_id`` is a UUID made from the file's path and the record's place in it, so a rerun gives the same.
    ``date`` is the archive date in ISO form, ``head`` the HTTP head and ``payload`` what follows it. Files with null
    content are skipped.
    """
    schema = "record_id string, uri string, ip string, date string, mime string, head binary, payload binary"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows: list[tuple] = []
                for record in parse_arc(content.as_py()):
                    digest = hashlib.sha1(f"{path}#{record.offset}".encode()).hexdigest()
                    when = record.fields["archive-date"].ljust(14, "0")
                    rows.append((
                        f"urn:uuid:{digest[:8]}-{digest[8:12]}-5{digest[13:16]}-a{digest[17:20]}-{digest[20:32]}",
                        record.fields["url"], record.fields["ip-address"],
                        f"{when[:4]}-{when[4:6]}-{when[6:8]}T{when[8:10]}:{when[10:12]}:{when[12:14]}Z",
                        record.fields["content-type"], *split_http(record.block)))
                    if len(rows) == ROWS_AT_ONCE:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), names)

    return archives.where("content is not null").select("path", "content").mapInArrow(run, schema)


def _header(*lines: tuple[str, Column]) -> Column:
    """WARC header lines; those with a null value are left out."""
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.0"), *[F.concat(F.lit(f"{name}: "), value) for name, value in lines]),
                    F.lit("\r\n\r\n"))


def write_warc(records: DataFrame, path: str, priority: Column, revisit_bytes: int = 1000,
               compression: str = "gzip") -> None:
    """Write ``converted`` records as WARC files under ``path``, each payload of ``revisit_bytes`` or more once.

    Of records with equal payloads the one with the highest ``priority`` is the response, ties going to the higher
    record id; the others become revisits that refer to it and keep their HTTP head, but no payload. Records
    without an HTTP head that are no revisits have the type resource. A revisit's head must declare its payload's
    length, or the length is null when read back.
    """
    digests = stored(records.select("record_id", "uri", "date", F.sha1("payload").alias("digest"),
                                    F.octet_length("payload").alias("size"), priority.alias("priority")), "payloads")
    long = digests.where(F.col("size") >= revisit_bytes)
    first = long.groupBy("digest").agg(F.max(F.struct("priority", "record_id", "uri", "date")).alias("first"))
    repeats = (long.join(first, "digest").where(F.col("record_id") != F.col("first.record_id"))
               .select("record_id", F.col("first.record_id").alias("refers_to"), F.col("first.uri").alias("refers_uri"),
                       F.col("first.date").alias("refers_date")))
    repeats = stored(repeats, "revisits")
    size = digests.agg(F.sum("size")).first()[0] or 0
    files = 1 + size // FILE_BYTES
    repeated = F.col("refers_to").isNotNull()
    block = F.when(repeated, F.col("head")).otherwise(F.concat("head", "payload"))
    header = _header(
        ("WARC-Type", F.when(repeated, "revisit").when(F.octet_length("head") > 0, "response").otherwise("resource")),
        ("WARC-Record-ID", F.format_string("<%s>", "record_id")),
        ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.col("uri")),
        ("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        ("WARC-Profile", F.when(repeated, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(repeated, F.format_string("<%s>", "refers_to"))),
        ("WARC-Refers-To-Target-URI", F.col("refers_uri")),
        ("WARC-Refers-To-Date", F.col("refers_date")),
        ("Content-Type", F.when(F.octet_length("head") > 0, "application/http; msgtype=response").otherwise(F.col("mime"))),
        ("Content-Length", F.octet_length(block).cast("string")),
    )
    placed = records.repartition(files, "record_id").join(repeats, "record_id", "left")
    (placed.select(F.concat(header.cast("binary"), block).cast("string"))
     .write.option("lineSep", END_OF_RECORD).option("compression", compression).text(path))


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and block of each record of a WARC file, plain or gzipped."""
    content, at = _plain(content), 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, content[end + 4 : at]
        at += 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Per record of the WARC files under ``path``: type, ids, target, and size and digest of the full payload.

    Both are computed from the payload; for a revisit they come from its headers.
    """
    schema = ("record_id string, record_type string, uri string, date string, refers_to string, refers_to_uri string, "
              "payload_bytes long, payload_digest string")
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_warc(content.as_py()):
                    head, payload = split_http(block)
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    if fields["warc-type"] == "revisit":
                        declared = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
                        size = int(declared[1]) if declared else None
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    rows.append((fields["warc-record-id"].strip("<>"), fields["warc-type"], fields["warc-target-uri"],
                                 fields["warc-date"], fields.get("warc-refers-to", "").strip("<>") or None,
                                 fields.get("warc-refers-to-target-uri"), size, digest))
                kinds = [pa.string()] * 6 + [pa.int64(), pa.string()]
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(run, schema)
