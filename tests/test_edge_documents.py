"""Hand-written documents covering the awkward cases of real exports.

All documents here are made up for the test.
"""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faultline.functions.json import text_map
from faultline.functions.timestamps import instant_micros, is_valid_instant, local_date, utc_instant
from faultline.functions.text import message_template
from faultline.operators import incidents as I
from faultline.operators.documents import classify_files, document_texts, documents, quarantined
from faultline.operators.ordinals import with_ordinal
from faultline.operators.schema_discovery import discover_schema
from faultline.plans.error_reports import field_null_rates
from faultline.schemas import ERROR_DOCUMENT, prune
from faultline.session import scratch_path

FILES = [
    ("a.json", '{"Request": {"IpAddress": "10.0.0.1", "QueryString": {"lac": "ACC-1"}}, "OccurredOn": "2024-03-10T23:30:00-05:00", "UserCustomData": {"tableName": "orders"}}'),
    ("b.json", '{"Request": {"IpAddress": "10.0.0.2", "QueryString": {"lac": 5}}, "OccurredOn": "2024-03-10T01:00:00.1234567Z"}'),
    ("c.json", '{"Request": null, "OccurredOn": "2024-02-30T00:00:00Z"}'),
    ("d.json", '{"Request": {"QueryString": []}, "OccurredOn": ""}'),
    ("e.json", '{"Request": {"QueryString": {}}, "OccurredOn": "2024-03-10Tjunk"}'),
    ("f.json", '{"Error": {"StackTrace": null}, "OccurredOn": "2024"}'),
    ("g.json", '{"a": 1'),
    ("h.json", '{"a": 1} trailing'),
    ("i.json", '[{"Request": {"IpAddress": "10.0.0.3"}}, 7, "x", {"Request": {"IpAddress": "10.0.0.4"}}]'),
    ("j.json", "   \n"),
    ("k.json", '"just text"'),
    ("l.json", '{"Request": {"IpAddress": " 10.0.0.1 ", "Headers": {"Accept": "a", "accept": "b"}}, "OccurredOn": "20240310T140300Z"}'),
    ("m.json", '{"Error": {"StackTrace": [{"LineNumber": 3}, {"LineNumber": null}]}, "Request": {"IpAddress": "10.0.0.1"}}'),
    ("n.json", '{"a": 1}{"b": 2}'),
    ("notes.txt", "not json"),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "file_path string, content string")


def test_documents_and_indexes(files):
    docs = documents(files, prune(ERROR_DOCUMENT, ["Request.IpAddress"]))
    got = sorted((r["source_file"], r["doc_index"], r["doc"]["Request"]["IpAddress"] if r["doc"]["Request"] else None) for r in docs.collect())
    assert got == [
        ("a.json", 1, "10.0.0.1"),
        ("b.json", 1, "10.0.0.2"),
        ("c.json", 1, None),
        ("d.json", 1, None),
        ("e.json", 1, None),
        ("f.json", 1, None),
        ("i.json", 1, "10.0.0.3"),
        ("i.json", 2, "10.0.0.4"),
        ("l.json", 1, " 10.0.0.1 "),
        ("m.json", 1, "10.0.0.1"),
    ]


def test_quarantine_reasons(files):
    got = dict(quarantined(classify_files(files, prune(ERROR_DOCUMENT, ["Request.IpAddress"]))).collect())
    assert got == {
        "c.json": "bad_timestamp",
        "e.json": "bad_timestamp",
        "f.json": "bad_timestamp",
        "g.json": "malformed_json",
        "h.json": "malformed_json",
        "i.json": "not_an_object",
        "j.json": "empty",
        "k.json": "not_an_object",
        "l.json": "bad_timestamp",
        "n.json": "malformed_json",
    }


def test_incidents_use_text_day_and_text_lac(files):
    fields = {r["source_file"]: r for r in I.incident_fields(files).collect()}
    assert fields["a.json"]["date"] == dt.date(2024, 3, 10)
    assert fields["a.json"]["table_name"] == "orders"
    assert fields["b.json"]["lac"] == "5"
    assert fields["d.json"]["lac"] is None and fields["e.json"]["lac"] is None
    assert [r["source_file"] for r in I.incidents(I.incident_fields(files), "5").collect()] == ["b.json"]
    assert I.incidents(I.incident_fields(files), "ACC-2").count() == 0


def test_timestamps(spark):
    values = [
        ("2024-03-10T23:30:00-05:00", True, dt.date(2024, 3, 10), dt.datetime(2024, 3, 11, 4, 30)),
        ("2024-03-10T01:00:00.1234567Z", True, dt.date(2024, 3, 10), dt.datetime(2024, 3, 10, 1, 0, 0, 123456)),
        ("2024-05-10T12:00:00+05:30", True, dt.date(2024, 5, 10), dt.datetime(2024, 5, 10, 6, 30)),
        ("2024-02-29T00:00:00Z", True, dt.date(2024, 2, 29), dt.datetime(2024, 2, 29)),
        ("2023-02-29T00:00:00Z", False, None, None),
        ("2024-06-31T12:00:00Z", False, None, None),
        ("2024-05-10T24:00:00Z", False, None, None),
        ("2024-05-10T12:00:00", False, None, None),
        ("10/05/2024 14:03", False, None, None),
        ("2024-05-10T12:00:00.Z", False, None, None),
        (None, False, None, None),
    ]
    df = spark.createDataFrame([(v[0],) for v in values], "o string")
    got = df.select(is_valid_instant(F.col("o")), local_date(F.col("o")), utc_instant(F.col("o"))).collect()
    for (text, ok, day, inst), row in zip(values, got):
        assert (row[0], row[1], row[2]) == (ok, day, inst), text


def test_text_that_looks_like_json_stays_as_written(spark):
    text = json.dumps({"note": '{"a": "\\ud83d\\ude00"}', "list": "[1.50]", "object": {"a": "🙂"}})
    row = spark.createDataFrame([(text,)], "t string").select(text_map(F.col("t"))).first()[0]
    assert row == {"note": '{"a": "\\ud83d\\ude00"}', "list": "[1.50]", "object": '{"a":"🙂"}'}


def test_empty_values_are_told_from_texts_that_look_empty(spark):
    texts = ['{"MachineName": "[]"}', '{"MachineName": []}', '{"MachineName": ""}', '{"MachineName": null}', "{}"]
    folder = scratch_path(spark, "profile")
    files = spark.createDataFrame([(f"{i}.json", t) for i, t in enumerate(texts)], "file_path string, content string")
    files.write.parquet(f"{folder}/error_files.parquet")
    rates = {r.field: (r.documents, r.missing, r.empty) for r in field_null_rates(spark, folder).collect()}
    assert rates["MachineName"] == (5, 2, 2)


def test_message_template(spark):
    df = spark.createDataFrame(
        [("Order 12345 failed for user deadbeef01 at 0x1f",), ("cafebabe cafe 1234abcd9 x",), (None,)], "m string"
    )
    got = [r[0] for r in df.select(message_template(F.col("m"))).collect()]
    assert got == ["Order <n> failed for user <id> at <n>x<n>f", "cafebabe cafe <id> x", None]


def test_ordinals_are_gapless_with_many_ranges(spark):
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 37) % 5000).alias("k"))
    got = with_ordinal(df, "k", num_partitions=13).collect()
    assert sorted(r["ordinal"] for r in got) == list(range(1, 5001))
    assert all(int(r["k"][1:]) + 1 == r["ordinal"] for r in got)


def test_instant_micros_matches_epoch(spark):
    df = spark.createDataFrame([("1970-01-01T00:00:01.5+00:00",)], "o string")
    assert df.select(instant_micros(F.col("o"))).first()[0] == 1_500_000


def nested_error(depth: int, last_inner) -> dict:
    err = {"ClassName": f"C{depth}", "InnerError": last_inner}
    for level in range(depth - 1, -1, -1):
        err = {"ClassName": f"C{level}", "InnerError": err}
    return err


def test_root_cause_chains_deeper_than_the_first_unroll(spark):
    import json

    from faultline.plans.error_reports import root_causes

    rows = [
        ("deep.json", json.dumps({"Error": nested_error(10, None)})),
        ("text.json", json.dumps({"Error": nested_error(1, "not an object")})),
        ("flat.json", json.dumps({"Error": {"ClassName": "Solo"}})),
        ("none.json", json.dumps({"Error": None})),
    ]
    files = spark.createDataFrame(rows, "file_path string, content string")
    got = {(r["outer_class"], r["root_class"], r["depth"]) for r in root_causes(files, levels=2).collect()}
    assert got == {("C0", "C10", 10), ("C0", "C1", 1), ("Solo", "Solo", 0)}


def test_only_standard_json_and_real_objects_are_documents(spark):
    """Corrupted texts made up for the test."""
    good = '{"MachineName": "m", "OccurredOn": "2024-05-01T00:00:00Z"}'
    texts = {
        "quotes": ("{'MachineName': 'm'}", "malformed_json", 0),
        "nan": ('{"MachineName": NaN}', "malformed_json", 0),
        "control": ('{"MachineName": "a\nb"}', "malformed_json", 0),
        "elements": (f'[{good}, {json.dumps(good)}, 5, null, {good}]', "not_an_object", 2),
        "newline": ('{"OccurredOn": "2024-05-01T00:00:00Z\\n"}', "bad_timestamp", 1),
        "good": (good, None, 1),
    }
    rows = [(f"{name}.json", text) for name, (text, *_) in texts.items()]
    files = spark.createDataFrame(rows, "file_path string, content string")
    schema = prune(ERROR_DOCUMENT, ["MachineName", "OccurredOn"])
    reasons = {r.file_path: r.reason for r in classify_files(files, schema).collect()}
    assert reasons == {f"{name}.json": reason for name, (_, reason, _) in texts.items()}
    for frame in (documents(files, schema), document_texts(files)):
        found = Counter(r.source_file for r in frame.collect())
        assert found == Counter({f"{name}.json": n for name, (_, _, n) in texts.items() if n})
    paths = {r.path: r.documents for r in discover_schema(document_texts(files)).collect()}
    assert paths == {"MachineName": 3, "OccurredOn": 4}
