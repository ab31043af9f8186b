"""ARC files of both versions, written by hand, through conversion and back; all pages are made up."""

import gzip
import random
import zlib

import pytest

from faultline.llm.arc_to_warc import arc_records, iso_date, parse_warc, payload_digest, read_warc, write_warc
from faultline.session import scratch_path

V1 = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version, records):
    about, middle = (V1, b"") if version == 1 else (V2, b"200 - - 0 f.arc ")
    parts = [b"filedesc://f.arc 0.0.0.0 20010203040506 text/plain " + middle + b"%d\n" % len(about) + about]
    for url, date, block in records:
        parts.append(b"%s 192.0.2.7 %s text/html %s%d\n%s" % (url, date, middle, len(block), block))
    return b"\n".join(parts) + b"\n"


def http(payload):
    return b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n%s" % (len(payload), payload)


def test_conversion_keeps_every_record_and_refers_copies_to_the_latest(spark):
    odd = "WARC/1.1\r\n\r\n\r\n\r\né\0".encode() + b"\xff\xfe"
    files = [
        ("a.arc", arc(1, [(b"http://x/a b", b"20010101000000", http(odd)), (b"dns:x", b"2001", b"x 1 A\r\n")])),
        ("b.arc.gz", gzip.compress(arc(2, [(b"http://x/1", b"20020101000000", http(odd)), (b"http://x/2", b"20020101000001", http(b""))]))),
        ("empty.arc", None),
    ]
    folder = scratch_path(spark, "warc-test")
    write_warc(spark.createDataFrame(files, "path string, content binary"), folder)
    rows = {r.target_uri: r for r in read_warc(spark, folder).where("record_type <> 'warcinfo'").collect()}
    assert {u: (r.record_type, r.payload_bytes, r.payload_digest) for u, r in rows.items()} == {
        "http://x/a b": ("revisit", len(odd), payload_digest(odd)),
        "dns:x": ("resource", 7, payload_digest(b"x 1 A\r\n")),
        "http://x/1": ("response", len(odd), payload_digest(odd)),
        "http://x/2": ("response", 0, payload_digest(b"")),
    }
    assert rows["http://x/a b"].refers_to == rows["http://x/1"].record_id
    assert rows["http://x/a b"].date == "2001-01-01T00:00:00Z"


def test_each_record_is_a_gzip_member_of_its_own(spark):
    pages = [(b"http://x/%d" % i, b"20010101000000", http(b"page %d" % i * 900)) for i in range(40)]
    folder = scratch_path(spark, "warc-members")
    write_warc(spark.createDataFrame([("a.arc", arc(1, pages))], "path string, content binary"), folder)
    found = []
    for file in spark.read.format("binaryFile").load(folder).collect():
        rest = bytes(file.content)
        assert gzip.decompress(rest).count(b"WARC/1.1\r\n") == 41
        while rest:
            member = zlib.decompressobj(31)
            record, rest = member.decompress(rest), member.unused_data
            if record:
                assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
                found += [row[2] for row in parse_warc("alone", record)]
    assert sorted(found) == sorted(["filedesc://f.arc", *(f"http://x/{i}" for i in range(40))])


def test_records_after_an_empty_member_are_read(spark):
    # Pages that do not repeat inside, so that one task writes several portions.
    pages = [(b"http://x/%d" % i, b"20010101000000", http(random.Random(i).randbytes(1_000_000))) for i in range(10)]
    folder = scratch_path(spark, "warc-portions")
    write_warc(spark.createDataFrame([("a.arc", arc(1, pages))], "path string, content binary").coalesce(1), folder)
    read = read_warc(spark, folder).where("record_type = 'response'").select("target_uri", "payload_bytes").collect()
    assert sorted(map(tuple, read)) == [(f"http://x/{i}", 1_000_000) for i in range(10)]


def test_a_cut_record_is_kept_and_a_damaged_line_is_an_error(spark):
    whole = arc(1, [(b"http://x/", b"20010101000000", http(b"payload"))])
    cut = spark.createDataFrame([("c.arc", whole[:-4])], "path string, content binary")
    assert [(r.payload, r.truncated) for r in arc_records(cut).where("record_type = 'response'").collect()] == [(b"payl", True)]
    bad = spark.createDataFrame([("d.arc", whole + b"no record\n")], "path string, content binary")
    with pytest.raises(Exception, match="no ARC record line"):
        arc_records(bad).count()


def test_dates_and_empty_files():
    assert iso_date("20010203040506") == "2001-02-03T04:05:06Z"
    assert iso_date("2001") == "2001-01-01T00:00:00Z"
    assert iso_date("-") == "1970-01-01T00:00:00Z"
    assert list(parse_warc("x", b"")) == []
