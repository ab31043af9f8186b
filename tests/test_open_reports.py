"""Spikes, forecasts and trace clusters on small series and traces made up for the test."""

import datetime as dt
import random
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from faultline.plans.open_reports import forecast, spike_days, trace_clusters

DAILY = "account_code string, date date, error_count long"
START = dt.date(2024, 5, 1)


def series(code, counts):
    return [(code, START + dt.timedelta(days=i), n) for i, n in enumerate(counts) if n]


def test_spikes_equal_a_plain_z_score_over_all_days(spark):
    generator = random.Random(4)
    counts = [generator.choice([0, 0, 1, 2, 3, 30]) for _ in range(60)]
    rows = series("ACC-1", counts) + [("ACC-1", dt.date(9999, 12, 31), 6)]
    got = {r.date: r.z_score for r in spike_days(spark.createDataFrame(rows, DAILY)).collect()}
    first = next(i for i, n in enumerate(counts) if n)
    expected = {dt.date(9999, 12, 31): 6.0}
    for i, n in enumerate(counts):
        past = counts[max(first, i - 28) : i]
        if len(past) >= 7 and n >= 5 and (z := (n - mean(past)) / max(stdev(past), 1)) >= 3:
            expected[START + dt.timedelta(days=i)] = z
    assert got == pytest.approx(expected) and len(expected) > 1


def test_forecast_follows_level_and_weekday(spark):
    counts = [7 if (START + dt.timedelta(days=i)).weekday() == 0 else 0 for i in range(70)]
    rows = series("A", counts) + series("B", [3] * 70) + [("B", dt.date(9999, 1, 1), 1000)]
    today = spark.createDataFrame([(START + dt.timedelta(days=69),)], "today date")
    got = {(r.account_code, r.date): r.forecast for r in forecast(spark.createDataFrame(rows, DAILY), today).collect()}
    assert len(got) == 14
    for (code, day), value in got.items():
        if code == "B":
            assert value == pytest.approx(3)
        else:
            assert (value > 3.5) == (day.weekday() == 0) and value < 4.5


def test_clusters_equal_all_pairs_comparison(spark):
    generator = random.Random(7)
    docs = []
    for i in range(120):
        base = [f"f{generator.randrange(3)}_{k}" for k in range(generator.choice([0, 1, 4, 9, 10]))]
        frames = [m for m in base if generator.random() > 0.05]
        docs.append((f"file{i:03d}", 1, generator.choice(["E", None]), [(None if m.endswith("_3") else "c", m) for m in frames]))
    schema = "source_file string, doc_index int, class string, trace array<struct<ClassName string, MethodName string>>"
    doc = F.struct(F.struct(F.col("class").alias("ClassName"), F.col("trace").alias("StackTrace")).alias("Error"))
    frame = spark.createDataFrame(docs, schema).select("source_file", "doc_index", doc.alias("doc"))
    parent = {d[0]: d[0] for d in docs}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a in docs:
        for b in docs:
            one, two = set(a[3]), set(b[3])
            if a[2] == b[2] and (not one | two or len(one & two) / len(one | two) >= 0.8):
                low, high = sorted((root(a[0]), root(b[0])))
                parent[high] = low
    expected = {}
    for d in docs:
        members = expected.setdefault(root(d[0]), [d[2], 0, set()])
        members[1] += 1
        members[2].add(frozenset(d[3]))
    got = {r.first_file: [r.ErrorClassName, r.documents, r.variants] for r in trace_clusters(frame).collect()}
    assert got == {k: [c, n, len(v)] for k, (c, n, v) in expected.items()}
