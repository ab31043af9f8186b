"""Convert legacy ARC web archives to WARC, and read WARC archives back.

An ARC file opens with a version block that names the fields of its record lines; each
record follows its line with as many bytes as the line declares.  The converter parses both
versions and gives every record what WARC asks for and ARC lacks: an identifier, an ISO
timestamp, a record type and a payload digest.  Records whose payload another record also
has become revisits of the latest one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from faultline.session import scratch_path

#: Fields after the URL on a record line, by the version in the file's first block.
ARC_FIELDS = {
    b"1": ("ip", "date", "mime", "length"),
    b"2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
#: Bytes of records handed on at once.
BATCH_BYTES = 4_000_000
#: Such portions in one WARC file; a reader's task holds a whole compressed file.
PORTIONS_PER_FILE = 64
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PARSED = (
    "record_id string, record_type string, target_uri string, ip string, date string, "
    "content_type string, head binary, payload binary, payload_digest string, truncated boolean"
)
READ = (
    "record_id string, record_type string, target_uri string, date string, head binary, "
    "payload_bytes bigint, payload_digest string, refers_to string"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC writes it, without the algorithm's name."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_date(arc_date: str) -> str:
    """``YYYYMMDDhhmmss`` as an ISO instant; shorter dates are filled up, others are 1970."""
    digits = arc_date if re.fullmatch(r"[0-9]{4,14}", arc_date) else "1970"
    digits += "00000101000000"[len(digits) :]
    return "{}-{}-{}T{}:{}:{}Z".format(digits[:4], *(digits[i : i + 2] for i in range(4, 14, 2)))


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, its blank line included, and payload; no head if it isn't a response."""
    if block.startswith(b"HTTP/"):
        end = re.search(rb"\r?\n\r?\n", block)
        return (block[: end.end()], block[end.end() :]) if end else (block, b"")
    return b"", block


def parse_arc(path: str, content: bytes) -> Iterator[tuple]:
    """All records of an ARC file, plain or gzipped, in the order of ``PARSED``.

    A URL may contain spaces: the other fields are counted from the line's end.  A record
    cut off by the end of the file keeps what is there and is marked as truncated.
    """
    if content[:2] == b"\x1f\x8b":
        content = b"".join(_inflate(content))
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        if content.startswith(b"filedesc://", at):
            fields = ARC_FIELDS.get(content[end + 1 : end + 2], fields)
        url, *values = content[at:end].decode("utf-8", "replace").strip().rsplit(" ", len(fields))
        line = dict(zip(fields, values, strict=False))
        if not line.get("length", "").isascii() or not line.get("length", "").isdigit():
            raise ValueError(f"{path}: no ARC record line at byte {at}")
        size = int(line["length"])
        block = content[end + 1 : end + 1 + size]
        head, payload = split_http(block)
        kind = "response" if head else "warcinfo" if url.startswith("filedesc://") else "resource"
        yield (
            f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}",
            kind,
            url,
            line["ip"],
            iso_date(line["date"]),
            "application/http; msgtype=response" if head else line["mime"],
            head,
            payload,
            payload_digest(payload),
            len(block) < size,
        )
        at = end + 1 + size


def _gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def _inflate(content: bytes) -> Iterator[bytes]:
    """The text of all gzip members, piece by piece; zeros may pad the end of a member."""
    at, whole = 0, memoryview(content)
    while at < len(whole):
        if not whole[at]:
            at += 1
            continue
        member = zlib.decompressobj(31)
        while at < len(whole) and not member.eof:
            piece = whole[at : at + 16_384]
            yield member.decompress(piece)
            at += len(piece) - len(member.unused_data)


def _batched(rows: Iterator[tuple], schema: pa.Schema, sizes: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``BATCH_BYTES``, counted over the columns ``sizes``."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
        )

    for row in rows:
        held.append(row)
        size += sum(len(row[i] or b"") for i in sizes) + 200
        if size > BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _map_files(files: DataFrame, schema: str, read, sizes: tuple[int, ...]) -> DataFrame:
    """Read each file's bytes with ``read(path, content)``, which yields rows of ``schema``."""
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for path, content in zip(*batch.columns, strict=True)
            if content.is_valid
            for row in read(path.as_py() or "", content.as_py())
        )
        return _batched(rows, arrow, sizes)

    return files.select("path", "content").mapInArrow(run, schema)


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as ``path, content``, as Spark's binary source has them.

    Files without content have no records; a damaged record line is an error.
    """
    return _map_files(archives, PARSED, parse_arc, (6, 7))


def payload_digests(archives: DataFrame, order_header: str | None = None) -> DataFrame:
    """What tells equal payloads apart and puts them in order, without the payloads themselves."""
    number = re.compile(rb"(?im)^%s:\s*(-?[0-9]+)" % re.escape((order_header or "").encode()))

    def read(path: str, content: bytes) -> Iterator[tuple]:
        for record_id, kind, _, _, date, _, head, _, digest, _ in parse_arc(path, content):
            place = number.search(head) if order_header else None
            yield record_id, kind, int(place[1]) if place else None, date, digest

    schema = "record_id string, record_type string, place bigint, date string, digest string"
    return _map_files(archives, schema, read, ())


def warc_record(row: dict) -> bytes:
    """One WARC/1.1 record without the two line ends that close it."""
    revisit = row["refers_to"] is not None
    block = row["head"] if revisit else row["head"] + row["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "WARC-Truncated": "length" if row["truncated"] else None,
        "Content-Type": row["content_type"],
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value]
    return ("WARC/1.1\r\n" + "".join(lines) + "\r\n").encode() + block


def write_warc(archives: DataFrame, path: str, order_header: str | None = None) -> None:
    """Convert ARC files to gzipped WARC files in the new folder ``path``.

    Every record is a gzip member of its own, as WARC readers expect: a record can be read
    from its offset alone.  Files end after about 256 MB of records, not after a number.

    Of responses with equal payloads the latest stays whole; the others keep their HTTP head
    and refer to it.  The latest has the highest number in the HTTP header ``order_header``, if
    one is named, then the last date.  The table of repeated payloads is written first, so that the planner
    knows its size when it chooses how to join it.
    """
    records = arc_records(archives)
    latest = F.max(F.struct("place", "date", "record_id"))
    repeated = scratch_path(archives.sparkSession, "payloads")
    (
        payload_digests(archives, order_header)
        .where("record_type = 'response'")
        .groupBy("digest")
        .agg(latest.alias("latest"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", F.col("latest.record_id").alias("latest_id"))
        .write.parquet(repeated)
    )
    known = archives.sparkSession.read.parquet(repeated)
    same = (records["payload_digest"] == known["digest"]) & (records["record_type"] == "response")
    refers = F.when(F.col("latest_id") != F.col("record_id"), F.col("latest_id"))
    joined = records.join(known, same, "left").withColumn("refers_to", refers).drop("digest", "latest_id")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, held, size = pa.schema([("value", pa.binary())]), [], 0

        def portion() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], schema=schema)

        for batch in batches:
            for at in range(batch.num_rows):
                record = warc_record(batch.slice(at, 1).to_pylist()[0])
                held.append(_gzip_member(record + b"\r\n\r\n"))
                size += len(record)
                if size > BATCH_BYTES:
                    yield portion()
                    held, size = [], 0
        if held:
            yield portion()

    # The text writer puts bytes as they are and ends each row with a separator: an empty member.
    (
        joined.mapInArrow(render, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", _gzip_member(b"").decode("latin-1"))
        .option("maxRecordsPerFile", PORTIONS_PER_FILE)
        .text(path)
    )


def parse_warc(path: str, content: bytes) -> Iterator[tuple]:
    """All records of a WARC file, plain or gzipped, in the order of ``READ``.

    A revisit has no payload; its length is what its HTTP head declares.
    """
    pieces = _inflate(content) if content[:2] == b"\x1f\x8b" else iter([content])
    held = b""
    while True:
        while (end := held.find(b"\r\n\r\n")) < 0 or not held[:end].strip():
            held = held.lstrip(b"\r\n")
            if b"\r\n\r\n" in held:
                continue
            # A member may be empty, and a piece may end in its head: neither is the end of the file.
            if (more := next(pieces, None)) is None:
                return
            held += more
        lines = held[:end].decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size, parts = end + 4 + int(fields["content-length"]), [held]
        have = len(held)
        while have < size:
            parts.append(next(pieces))
            have += len(parts[-1])
        held = b"".join(parts)
        head, payload = split_http(held[end + 4 : size])
        held = held[size:].lstrip(b"\r\n")
        length = len(payload)
        if fields["warc-type"] == "revisit":
            declared = re.search(rb"(?im)^content-length:\s*([0-9]+)", head)
            length = int(declared[1]) if declared else None
        yield (
            fields["warc-record-id"].strip("<>"),
            fields["warc-type"],
            fields.get("warc-target-uri"),
            fields.get("warc-date"),
            head,
            length,
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder, without their payloads."""
    files = spark.read.format("binaryFile").load(path)
    return _map_files(files, READ, parse_warc, (4,))
