"""Version histories against a plain walk through each entity's fetches."""

import datetime as dt
import json
import random
from itertools import groupby

import pytest

from faultline.plans.history import entity_version_history, merge_versions
from faultline.sinks.tables import ensure_database
from tests import model

SCHEMA = "url string, collection string, fetched_at timestamp, http_status int, body string"


def is_good(row):
    try:
        return row["http_status"] == 200 and isinstance(json.loads(row["body"] or ""), dict)
    except ValueError:
        return False


def history(rows):
    fetches = {(r["url"], r["fetched_at"]): r for r in rows if is_good(r)}
    result = []
    for url, group in groupby(sorted(fetches), key=lambda k: k[0]):
        spans = []
        for key in group:
            row = fetches[key]
            if spans and spans[-1][3] == row["body"]:
                spans[-1][6] += 1
                continue
            if spans:
                spans[-1][5] = row["fetched_at"]
            spans.append([url, len(spans) + 1, row["collection"], row["body"], row["fetched_at"], None, 1])
        result += map(tuple, spans)
    return result


def plain(rows):
    return sorted((tuple(r)[:7] for r in rows), key=lambda r: r[:2])


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_history_of_the_crawl(spark, request, table):
    root = request.getfixturevalue(table)
    found = [[v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r] for r in entity_version_history(spark, root).collect()]
    expected = [[v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r] for r in history(model.rows(root, "entity_docs"))]
    assert plain(found) == plain(expected)


def test_any_order_and_repetition_of_batches_gives_the_same_history(spark, tmp_path):
    pick = random.Random(2)
    start = dt.datetime(2024, 5, 1)
    rows = []
    for n in range(60):
        url, hour = f"u{n % 3}", pick.randrange(25)
        # Equal times of a url are copies of one fetch.
        body = f'{{"n": {(hour // 3 + n % 3) % 2}}}' if hour % 7 else None
        rows.append((url, "creature", start + dt.timedelta(hours=hour), 200 if hour % 5 else 500, body))
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    expected = plain(history([dict(zip(names, r, strict=True)) for r in rows]))
    assert len(expected) > 9
    ensure_database(spark, "late_fetches", str(tmp_path))
    for attempt in range(2):
        pick.shuffle(rows)
        tables = f"late_fetches.versions_{attempt}", f"late_fetches.log_{attempt}"
        for batch in (rows[:25], rows[20:50], rows[50:], rows[:10]):
            merge_versions(spark.createDataFrame(batch, SCHEMA), *tables)
        found = spark.table(tables[0]).select("url", "version", "collection", "body", "valid_from", "valid_to", "fetches")
        assert plain(found.collect()) == expected
