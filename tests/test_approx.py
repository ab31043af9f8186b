"""Approximate reports stay inside their promised error bounds."""

from collections import Counter

import pytest

from faultline.plans import error_reports

from tests import model as M


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_distinct_ips_per_day_within_five_percent(spark, root):
    days = {}
    for _, _, d in M.documents(root):
        o = d.get("OccurredOn")
        if not M.valid_instant(o):
            continue
        g = days.setdefault(o[:10], [0, set()])
        g[0] += 1
        ip = M.get(d, "Request.IpAddress")
        if ip is not None:
            g[1].add(ip)
    got = {str(r["date"]): r for r in error_reports.approx_distinct_ips_per_day(spark, root).collect()}
    assert set(got) == set(days)
    for day, (n, ips) in days.items():
        assert got[day]["documents"] == n
        assert abs(got[day]["est_distinct_ips"] - len(ips)) <= 0.05 * len(ips)


def test_file_size_quantiles_rank_error(spark, root):
    import datetime as dt

    days = {}
    for f in M.json_files(root):
        day = f["modified_at"].astimezone(dt.timezone.utc).date()
        days.setdefault(day, []).append(f["size_bytes"])
    got = {r["day"]: r for r in error_reports.approx_file_size_quantiles(spark, root).collect()}
    assert set(got) == set(days)
    for day, sizes in days.items():
        n = len(sizes)
        row = got[day]
        assert row["files"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert sum(s <= v for s in sizes) >= q * n - 0.01 * n
            assert sum(s < v for s in sizes) <= q * n + 0.01 * n


def test_heavy_hitters(spark, root):
    ips = [M.get(d, "Request.IpAddress") for _, _, d in M.documents(root)]
    n = len(ips)
    counts = Counter(ip for ip in ips if ip is not None)
    got = {r["RequestIpAddress"]: r["est_count"] for r in error_reports.approx_ip_counts(spark, root).collect()}
    for ip, c in counts.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.005 * n:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - counts[ip]) <= 0.01 * counts[ip]
