"""Error-document reports against the plain-Python model, on the test lake and the odd rows."""

import datetime as dt

import pytest

from faultline.plans import account_report as accounts
from faultline.plans import error_reports, lake

from tests import model as M
from tests.compare import normalise, sort_key

ROOTS = ["sf001", "odd"]


def same(df, expected, columns=None):
    got = normalise(df.select(*(columns or df.columns)).collect())
    exp = normalise(expected)
    assert sorted(got, key=sort_key) == sorted(exp, key=sort_key)


@pytest.fixture(params=ROOTS)
def root(request):
    return request.getfixturevalue(request.param)


def test_quarantine_reasons(spark, root):
    expected = M.quarantine(root)
    same(lake.error_quarantine(spark, root), list(expected.items()))


def test_incident_fields(spark, root):
    expected = []
    for f in M.json_files(root):
        kind, docs = M.classify(f["content"])
        if kind != "object":
            continue
        d = docs[0]
        o = d.get("OccurredOn")
        o_text = M.as_text(o)
        expected.append(
            (
                f["file_path"],
                o_text,
                M.local_date(o_text),
                M.as_text(M.get(d, "UserCustomData.tableName")),
                M.as_text(M.get(d, "Request.QueryString.lac")),
            )
        )
    same(accounts.incident_fields(spark, root), expected)


def test_extraction_counters(spark, root):
    quarantined = M.quarantine(root)
    files = M.json_files(root)
    extracted = 0
    for f in files:
        kind, docs = M.classify(f["content"])
        if kind == "object":
            d = docs[0]
            if M.as_text(M.get(d, "Request.QueryString.lac")) == "ACC-1007" and M.valid_instant(d.get("OccurredOn")):
                extracted += 1
    same(accounts.account_extraction_counters(spark, root), [(len(files), len(quarantined), extracted)])


def test_stack_location_counts(spark, root):
    frames, docs = {}, {}
    for n, (src, idx, d) in enumerate(M.documents(root)):
        trace = M.get(d, "Error.StackTrace")
        seen = set()
        for fr in trace if isinstance(trace, list) else []:
            key = (fr.get("ClassName"), fr.get("MethodName"), fr.get("FileName"))
            frames[key] = frames.get(key, 0) + 1
            seen.add(key)
        for key in seen:
            docs[key] = docs.get(key, 0) + 1
    same(error_reports.stack_location_counts(spark, root), [(*k, frames[k], docs[k]) for k in frames])


def test_url_path_counts(spark, root):
    groups = {}
    for _, _, d in M.documents(root):
        url = M.get(d, "Request.Url")
        key = (M.get(d, "Request.HostName"), url.split("?", 1)[0] if url is not None else None)
        g = groups.setdefault(key, [0, set()])
        g[0] += 1
        method = M.get(d, "Request.HttpMethod")
        if method is not None:
            g[1].add(method)
    same(error_reports.url_path_counts(spark, root), [(*k, n, sorted(m)) for k, (n, m) in groups.items()])


def test_message_templates(spark, root):
    groups = {}
    for src, _, d in M.documents(root):
        t = M.template(M.get(d, "Error.Message"))
        g = groups.setdefault(t, [0, src])
        g[0] += 1
        g[1] = min(g[1], src)
    same(error_reports.message_template_counts(spark, root), [(t, n, ex) for t, (n, ex) in groups.items()])


def test_root_cause_classes(spark, root):
    groups = {}
    for _, _, d in M.documents(root):
        err = d.get("Error")
        if not isinstance(err, dict):
            continue
        cur, depth = err, 0
        while isinstance(cur.get("InnerError"), dict):
            cur, depth = cur["InnerError"], depth + 1
        g = groups.setdefault(cur.get("ClassName"), [0, 0, set()])
        g[0] += 1
        g[1] = max(g[1], depth)
        if err.get("ClassName") is not None:
            g[2].add(err.get("ClassName"))
    same(error_reports.root_cause_classes(spark, root), [(k, n, md, len(c)) for k, (n, md, c) in groups.items()])


def test_hourly_and_first_last(spark, root):
    hours, ips = {}, {}
    for _, _, d in M.documents(root):
        o = d.get("OccurredOn")
        inst = M.utc_instant(o) if isinstance(o, str) else None
        if inst is None:
            continue
        ip = M.get(d, "Request.IpAddress")
        h = inst.replace(minute=0, second=0, microsecond=0)
        g = hours.setdefault(h, [0, set()])
        g[0] += 1
        if ip is not None:
            g[1].add(ip)
        s = ips.setdefault(ip, [inst, inst, 0, set()])
        s[0], s[1] = min(s[0], inst), max(s[1], inst)
        s[2] += 1
        s[3].add(o[:10])
    same(error_reports.hourly_error_counts(spark, root), [(h, n, len(i)) for h, (n, i) in hours.items()])
    same(error_reports.ip_first_last_seen(spark, root), [(k, a, b, n, len(days)) for k, (a, b, n, days) in ips.items()])


def test_late_arriving_files(spark, root):
    expected = []
    for f in M.json_files(root):
        kind, docs = M.classify(f["content"])
        if kind != "object":
            continue
        o = docs[0].get("OccurredOn")
        inst = M.utc_instant(o) if isinstance(o, str) else None
        if inst is None:
            continue
        modified = f["modified_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        lag = (modified - inst) / dt.timedelta(hours=1)
        if lag > 24 or lag < 0:
            expected.append((f["file_path"], inst, modified, lag, "late" if lag > 24 else "early"))
    same(error_reports.late_arriving_files(spark, root), expected)


def test_field_null_rates(spark, root):
    docs = [d for _, _, d in M.documents(root)]
    expected = []
    for field in error_reports.NULL_RATE_FIELDS:
        values = [M.get(d, field) for d in docs]
        missing = sum(v is None for v in values)
        empty = sum(v in ("", [], {}) and v is not None for v in values if not isinstance(v, bool))
        expected.append((field, len(docs), missing, empty))
    same(error_reports.field_null_rates(spark, root), expected)


def test_schema_discovery(spark, root):
    paths = {}
    for _, _, d in M.documents(root):
        for path, mask in lake_paths(d).items():
            g = paths.setdefault(path, [0, set()])
            g[0] += 1
            g[1] |= mask
    same(lake.document_schema_discovery(spark, root), [(p, sorted(k), n) for p, (n, k) in paths.items()])


def lake_paths(doc):
    from faultline.operators.schema_discovery import json_kind

    seen = {}

    def walk(v, path):
        if isinstance(v, dict):
            for k, c in v.items():
                p = f"{path}.{k}" if path else k
                seen.setdefault(p, set()).add(json_kind(c))
                walk(c, p)
        elif isinstance(v, list):
            for c in v:
                seen.setdefault(path + "[]", set()).add(json_kind(c))
                walk(c, path + "[]")

    walk(doc, "")
    return seen
