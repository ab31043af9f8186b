"""Laws of the entity table writers on hand-built fetches (all made up for the test)."""

import datetime as dt

from faultline.operators.entities import merge_latest, with_document
from faultline.session import scratch_path
from faultline.sinks.tables import append_merging_schema, ensure_database, replace_table

SCHEMA = "url string, collection string, fetched_at timestamp, http_status int, body string"


def fetch(url, hour, status, body):
    return (url, "creature", dt.datetime(2024, 7, 1, hour), status, body)


FETCHES = [
    fetch("u1", 1, 200, '{"name": "a"}'),
    fetch("u1", 3, 500, None),
    fetch("u1", 2, 200, '{"name": "b"}'),
    fetch("u2", 1, 404, '{"error": "gone"}'),
    fetch("u3", 5, 200, '{"name": "c"'),
    fetch("u3", 4, 200, '{"name": "d"}'),
    fetch("u3", 4, 200, '{"name": "d"}'),
]


def latest(df):
    return sorted((r["url"], r["fetched_at"], r["body"]) for r in with_document(df).collect())


def test_merging_in_any_order_or_batches_gives_the_same_table(spark):
    once = merge_latest(None, spark.createDataFrame(FETCHES, SCHEMA))
    assert latest(once) == [
        ("u1", dt.datetime(2024, 7, 1, 2), '{"name": "b"}'),
        ("u3", dt.datetime(2024, 7, 1, 4), '{"name": "d"}'),
    ]
    assert {r["url"]: r["fetch_count"] for r in with_document(once).collect()} == {"u1": 3, "u3": 3}
    late_first = merge_latest(None, spark.createDataFrame(FETCHES[2:], SCHEMA))
    both = merge_latest(late_first, spark.createDataFrame(FETCHES[:2], SCHEMA))
    assert latest(both) == latest(once)
    again = merge_latest(once, spark.createDataFrame(FETCHES, SCHEMA))
    assert latest(again) == latest(once)


def test_schema_merging_append_keeps_earlier_rows(spark):
    location = scratch_path(spark, "merge-law")
    ensure_database(spark, "bronze", f"{location}_db")
    table = "bronze.merge_law"
    replace_table(spark.createDataFrame([("u1", "a")], "url string, name string"), table, location)
    append_merging_schema(spark.createDataFrame([("u2", "b", "cave")], "url string, name string, habitat string"), table)
    rows = sorted(tuple(r) for r in spark.table(table).select("url", "name", "habitat").collect())
    assert rows == [("u1", "a", None), ("u2", "b", "cave")]
