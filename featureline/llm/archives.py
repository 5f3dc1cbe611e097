"""Crawl archives in the legacy ARC format, rewritten as WARC files.

An ARC file is a row of documents, each after one line that states its address, date
and length. The first line and the version that follows it say which fields such lines
have. Lengths decide where a document ends, whatever its bytes. Every document becomes a
WARC record with an identifier derived from its place, so that a repeated task writes the
same record. Payloads that occur again are stored once; the other captures refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from featureline.session import shared_path
from featureline.sources.tables import load_table

# Fields of a document's line, by the version of the archive.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "content_type", "length"],
    b"2": ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}
ARC_RECORD = ("record_id string, type string, date string, url string, ip string, content_type string, head binary, "
              "payload binary, payload_bytes long, payload_digest string, block_digest string, head_digest string")
WARC_RECORD = ("record_id string, type string, date string, url string, refers_to string, http_headers map<string,string>, "
               "payload binary, payload_bytes long, payload_sha1 string, intact boolean")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def unpacked(data: bytes) -> bytes:
    """The content of an archive, whether or not its records are compressed."""
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def warc_date(digits: str) -> str:
    """An ARC date (YYYYMMDDhhmmss, sometimes cut short) as WARC writes it."""
    d = digits + "19700101000000"[len(digits):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """A response's status and header lines, with the empty line after them, and its body."""
    end = block.find(b"\r\n\r\n")
    return (block[:end + 4], block[end + 4:]) if end >= 0 else (block, b"")


def arc_records(path: str, data: bytes) -> Iterator[tuple]:
    """The documents of one ARC file as rows of ``ARC_RECORD``."""
    data = unpacked(data)
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].strip()
        if not line:  # documents are followed by an empty line
            at = end + 1 if end >= 0 else len(data)
            continue
        if line.startswith(b"filedesc:"):
            version = data[end + 1:end + 2]
            if version not in ARC_FIELDS:
                raise ValueError(f"{path}: unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
        values = dict(zip(fields, line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)))
        if len(values) < len(fields) or not values["length"].isdigit() or end + 1 + int(values["length"]) > len(data):
            raise ValueError(f"{path}: no document line of the archive's version at byte {at}")
        block = data[end + 1:end + 1 + int(values["length"])]
        head, payload, kind, content = b"", block, "resource", values["content_type"]
        if line.startswith(b"filedesc:"):
            kind = "warcinfo"
        elif block.startswith(b"HTTP/"):
            (head, payload), kind, content = split_http(block), "response", "application/http;msgtype=response"
        yield (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}>", kind, warc_date(values["date"]), values["url"],
               values["ip"], content, head, payload, len(payload), digest(payload), digest(block), digest(head))
        at = end + 1 + len(block)


def read_archives(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    """Rows that ``parse`` finds in each file at ``path``. An archive is read as a whole,
    so it must be smaller than 2 GB; crawlers close theirs far below that."""
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                for row in parse(name, data.as_py()):
                    rows.append(dict(zip(arrow.names, row)))
                    held += row[arrow.names.index("payload_bytes")]
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, schema)


def header_lines(fields: dict[str, Column]) -> Column:
    """WARC header lines of the fields that aren't null."""
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields.items()])


def convert_arcs(spark: SparkSession, arcs: str, out: str, newest: Column | None = None, shared_bytes: int = 1000) -> str:
    """Writes the ARC files at ``arcs`` as WARC files into the folder ``out``.

    Responses of at least ``shared_bytes`` with equal payloads keep it once: in the capture
    with the greatest ``newest``, a column of ``ARC_RECORD`` (by default the date; ties go to
    the greatest record id). The others become revisits that keep their own HTTP headers, and
    state the length of the payload that they refer to. A file that breaks the format raises an
    error with the place.
    """
    records = read_archives(spark, arcs, arc_records, ARC_RECORD)
    payload = ["payload_digest", "payload_bytes"]
    keeper = F.max(F.struct((F.col("date") if newest is None else newest).alias("newest"), "record_id", "date", "url"))
    repeated = load_table(
        records.where((F.col("type") == "response") & (F.col("payload_bytes") >= shared_bytes)).groupBy(*payload).agg(
            keeper.alias("kept"), F.count(F.lit(1)).alias("captures")).where("captures > 1").select(*payload, "kept"),
        shared_path(spark, "archives", "repeated"))
    marked = records.join(repeated, payload, "left")
    again = (F.col("type") == "response") & (F.col("record_id") != F.col("kept.record_id"))
    kept_only = {c: F.when(again, F.col(f"kept.{c}")) for c in ("record_id", "url", "date")}
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    fields = {
        "WARC-Type": F.when(again, F.lit("revisit")).otherwise(F.col("type")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(F.col("type") != "warcinfo", F.col("url")),
        "WARC-IP-Address": F.when((F.col("type") != "warcinfo") & (F.col("ip") != "0.0.0.0"), F.col("ip")),
        "WARC-Refers-To": kept_only["record_id"],
        "WARC-Refers-To-Target-URI": kept_only["url"],
        "WARC-Refers-To-Date": kept_only["date"],
        "WARC-Profile": F.when(again, F.lit(SAME_PAYLOAD)),
        "WARC-Payload-Digest": F.when(F.col("type") != "warcinfo", F.col("payload_digest")),
        "Payload-Length": F.when(again, F.col("payload_bytes")),
        "WARC-Block-Digest": F.when(again, F.col("head_digest")).otherwise(F.col("block_digest")),
        "Content-Type": F.col("content_type"),
        "Content-Length": F.length(block),
    }
    record = F.concat(header_lines(fields).cast("binary"), F.lit("\r\n\r\n").cast("binary"), block)
    # Two line ends close a record, which makes them the separator of the text files.
    marked.select(record.cast("string")).write.mode("overwrite").option("lineSep", "\r\n\r\n").text(out)
    return out


def named_fields(lines: bytes) -> dict[str, str]:
    """Header lines as a map with lower-case names. Of a repeated name the last counts."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def warc_records(path: str, data: bytes) -> Iterator[tuple]:
    """The records of one WARC file as rows of ``WARC_RECORD``."""
    data = unpacked(data)
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if not data.startswith(b"WARC/", at) or end < 0:
            raise ValueError(f"{path}: no WARC record at byte {at}")
        fields = named_fields(data[at:end])
        block = data[end + 4:end + 4 + int(fields["content-length"])]
        head, payload = split_http(block) if block.startswith(b"HTTP/") else (b"", block)
        stated, revisit = fields.get("warc-payload-digest"), fields["warc-type"] == "revisit"
        yield (fields["warc-record-id"], fields["warc-type"], fields["warc-date"], fields.get("warc-target-uri"),
               fields.get("warc-refers-to"), named_fields(head), None if revisit else payload,
               int(fields["payload-length"]) if revisit else len(payload),
               base64.b32decode(stated.removeprefix("sha1:")).hex() if stated else None,
               digest(block) == fields["warc-block-digest"] and (revisit or stated in (None, digest(payload))))
        at = end + 4 + len(block) + 4


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files at ``path``, as in ``WARC_RECORD``. A revisit has no
    payload, but the length and digest of the one that it refers to. ``intact`` says whether the
    bytes still have the stated digests."""
    return read_archives(spark, path, warc_records, WARC_RECORD)
