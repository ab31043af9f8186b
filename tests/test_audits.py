"""Audits against plain Python over every row, on the test lake and its odd copy."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

from faultline.plans import audits
from faultline.sinks.files import read_staged
from faultline.session import scratch_path

from tests import model as M


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def bag(rows):
    return Counter(tuple(r) for r in rows)


def day(text):
    return dt.date.fromisoformat(text[:10]) if M.valid_instant(text) else None


def test_export_days(spark, root):
    documents, files, paths = Counter(), defaultdict(set), defaultdict(list)
    for source, _, doc in M.documents(root):
        paths[source].append(day(M.as_text(M.get(doc, "OccurredOn"))))
    for file in M.json_files(root):
        folder = dt.date.fromisoformat(file["file_path"].split("/")[-2])
        for occurred in paths.get(file["file_path"], []):
            documents[folder, occurred] += 1
        for occurred in set(paths.get(file["file_path"], [None])):
            files[folder, occurred].add(file["file_path"])
    expected = Counter((*k, len(v), documents[k], (k[0] - k[1]).days if k[1] else None) for k, v in files.items())
    assert bag(audits.error_export_day_counts(spark, root).collect()) == expected


def test_staging_audit(spark, root):
    expected, staged = defaultdict(Counter), defaultdict(Counter)
    for source, _, doc in M.documents(root):
        expected[source][M.as_text(M.get(doc, "Request.IpAddress"))] += 1
    for row in M.rows(root, "staged_errors"):
        staged[row["source_file"]][row["RequestIpAddress"]] += 1
    listed = {f["file_path"] for f in M.json_files(root)}
    rows = Counter()
    for source in expected.keys() | staged.keys():
        e, s = expected[source], staged[source]
        if e != s:
            rows[source, source in listed, e.total(), s.total(), (e - s).total(), (s - e).total()] += 1
    assert bag(audits.staging_audit(spark, root).collect()) == rows


@pytest.mark.parametrize("quiet", [0, 7, 30])
def test_bursts_equal_a_walk_in_time_order(spark, quiet):
    generator = random.Random(5)
    events = [(ip, generator.randrange(4 * 86_400) * 1_000_000, generator.choice(["E", "F", None])) for ip in "ab" for _ in range(300)]
    events += [("c", t * 86_400_000_000, "E") for t in (-1, 0, 5, 5)]
    expected = Counter()
    for ip in "abc":
        runs = []
        for _, at, kind in sorted((e for e in events if e[0] == ip), key=lambda e: e[1]):
            if not runs or at - runs[-1][-1][0] > quiet * 60_000_000:
                runs.append([])
            runs[-1].append((at, kind))
        expected.update((ip, r[0][0], r[-1][0], len(r), len({k for _, k in r if k})) for r in runs)
    got = audits.bursts(spark.createDataFrame(events, "ip string, at long, class string"), quiet)
    assert bag(got.collect()) == expected


def test_whole_documents_survive_staging(spark, root):
    staging = scratch_path(spark, "whole")
    rows = audits.error_documents_staged(spark, root, batch_size=200, staging=staging).collect()
    expected = {(source, at): doc for source, at, doc in M.documents(root)}
    assert {(r.source_file, r.doc_index): json.loads(r.document) for r in rows} == expected and len(rows) == len(expected)
    order = {p: i for i, p in enumerate(sorted(f["file_path"] for f in M.json_files(root)))}
    assert all(r.batch == order[r.source_file] // 200 + 1 for r in rows)
    assert read_staged(spark, staging).select("staged_at").distinct().count() == 1


def test_silver_rows(spark, root):
    first = {}
    for file in sorted(M.json_files(root), key=lambda f: f["file_path"]):
        first.setdefault(file["content"], file["file_path"])
    kept = set(first.values())

    def clean(doc, path):
        value = M.get(doc, path)
        value = str(value) if isinstance(value, (str, int)) and not isinstance(value, bool) else ""
        return value.strip(" ") or None

    expected = {}
    for source, at, doc in M.documents(root):
        if source in kept:
            ip = (clean(doc, "Request.IpAddress") or "").split(",")[0].strip(" ")
            code, name = clean(doc, "Request.QueryString.lac"), clean(doc, "UserCustomData.tableName")
            expected[source, at] = (
                day(M.as_text(M.get(doc, "OccurredOn"))), clean(doc, "Error.ClassName"), clean(doc, "Error.Message"),
                ip if ip not in ("", "unknown") else None, code and code.upper(), name and name.lower(),
            )
    rows = audits.error_silver_table(spark, root, table="silver.errors_test").collect()
    got = {(r.source_file, r.doc_index): (r.incident_date, r.error_class, r.error_message, r.ip_address, r.account_code, r.table_name) for r in rows}
    assert got == expected and len(rows) == len(expected)


def test_elements_reached_by_techniques(spark):
    def fetch(url, collection, **body):
        return url, collection, dt.datetime(2024, 1, 1), 200, json.dumps(body)

    moves = [{"url": u} for u in ("t1", "t1", "t2", "gone")]
    rows = [
        fetch("c1", "creature", name="ant", moves=moves),
        fetch("t1", "technique", power=5, element={"url": "e1"}),
        fetch("t2", "technique", power=None, element={"url": "e1"}),
        fetch("e1", "element", strong_against=["wood", "ice"]),
    ]
    folder = scratch_path(spark, "crawl")
    spark.createDataFrame(rows, "url string, collection string, fetched_at timestamp, http_status int, body string").write.parquet(f"{folder}/entity_docs.parquet")
    got = bag(audits.creature_element_coverage(spark, folder).collect())
    assert got == Counter([("c1", "ant", "wood", 2, 5), ("c1", "ant", "ice", 2, 5)])
