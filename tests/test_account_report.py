"""The account report: summary row, side outputs and empty results."""

import math
import statistics

import pytest

from faultline.plans import account_report as accounts
from faultline.session import scratch_path

from tests import model as M


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def daily(root, code):
    out = {}
    for f in M.json_files(root):
        kind, docs = M.classify(f["content"])
        if kind != "object":
            continue
        d = docs[0]
        o = d.get("OccurredOn")
        if M.as_text(M.get(d, "Request.QueryString.lac")) == code and M.valid_instant(o):
            out[o[:10]] = out.get(o[:10], 0) + 1
    return out


def quantile(values, q):
    values = sorted(values)
    pos = q * (len(values) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return values[lo] + (values[hi] - values[lo]) * (pos - lo)


def test_report_summary(spark, root):
    counts = daily(root, "ACC-1007")
    output = scratch_path(spark, "report-test")
    row = accounts.account_report(spark, root, output=output).first()
    values = list(counts.values())
    assert row["incidents"] == sum(values)
    assert row["days"] == len(values)
    assert row["files_processed"] == len(M.json_files(root))
    assert row["quarantined_files"] == len(M.quarantine(root))
    if values:
        assert row["mean"] == pytest.approx(statistics.mean(values))
        assert row["q25"] == pytest.approx(quantile(values, 0.25))
        assert row["q75"] == pytest.approx(quantile(values, 0.75))
        if len(values) > 1:
            assert row["std"] == pytest.approx(statistics.stdev(values))
    side = spark.read.parquet(f"{output}/daily").collect()
    assert [str(r["date"]) for r in side] == sorted(counts, reverse=True)


def test_report_never_fails_without_matches(spark, root):
    row = accounts.account_report(spark, root, account_code="NO-SUCH-ACCOUNT").first()
    assert row["incidents"] == 0 and row["days"] == 0
    assert row["first_date"] is None and row["mean"] is None and row["std"] is None
    stats = accounts.account_daily_stats(spark, root, account_code="NO-SUCH-ACCOUNT").first()
    assert stats["count"] == 0 and stats["q50"] is None
    total = accounts.account_total_incidents(spark, root, account_code="NO-SUCH-ACCOUNT").first()
    assert total["total_errors"] == 0


def test_null_account_selects_documents_without_lac(spark, root):
    got = accounts.account_incidents(spark, root, account_code=None).count()
    expected = 0
    for f in M.json_files(root):
        kind, docs = M.classify(f["content"])
        if kind == "object" and M.get(docs[0], "Request.QueryString.lac") is None and M.valid_instant(docs[0].get("OccurredOn")):
            expected += 1
    assert got == expected


def test_daily_counts_sum_to_total(spark, root):
    total = accounts.account_total_incidents(spark, root).first()["total_errors"]
    assert total == sum(r["error_count"] for r in accounts.account_daily_counts(spark, root).collect())


def test_daily_stats_equal_pandas_describe(spark, root):
    import pandas as pd

    counts = [r["error_count"] for r in accounts.account_daily_counts(spark, root).collect()]
    row = accounts.account_daily_stats(spark, root).first()
    if not counts:
        assert row["count"] == 0
        return
    described = pd.Series(counts, dtype="float64").describe()
    assert row["count"] == described["count"]
    assert row["mean"] == pytest.approx(described["mean"])
    assert row["min"] == described["min"] and row["max"] == described["max"]
    for col, key in (("q25", "25%"), ("q50", "50%"), ("q75", "75%")):
        assert row[col] == pytest.approx(described[key])
    if len(counts) > 1:
        assert row["std"] == pytest.approx(described["std"])
    else:
        assert row["std"] is None


def test_table_daily_counts_match_the_model(spark, root):
    from collections import Counter

    expected = Counter()
    for f in M.json_files(root):
        kind, docs = M.classify(f["content"])
        if kind != "object":
            continue
        d = docs[0]
        lac, table, o = M.as_text(M.get(d, "Request.QueryString.lac")), M.as_text(M.get(d, "UserCustomData.tableName")), d.get("OccurredOn")
        if lac is not None and table is not None and M.valid_instant(o):
            expected[(lac, table, o[:10])] += 1
    got = {(r["account_code"], r["table_name"], str(r["date"])): r["error_count"] for r in accounts.account_table_daily_counts(spark, root).collect()}
    assert got == dict(expected)
