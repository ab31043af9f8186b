"""References without a document, against a walk through every decoded body."""

import datetime as dt
import json
from collections import Counter

import pytest

from faultline.operators.entities import dangling_references
from tests import model


def urls(value):
    if isinstance(value, dict):
        for key, child in value.items():
            if key == "url" and isinstance(child, str):
                yield child
            yield from urls(child)
    elif isinstance(value, list):
        for child in value:
            yield from urls(child)


def dangling(index, docs):
    latest = {}
    for row in sorted(docs, key=lambda r: r["fetched_at"]):
        kind, found = model.classify(row["body"] or "")
        if row["http_status"] == 200 and kind == "object":
            latest[row["url"]] = found[0]
    referrers = Counter(u for doc in latest.values() for u in set(urls(doc)))
    listed = {e["url"] for page in index for e in page["results"] or [] if e}
    fetches = Counter(url for url, _ in {(r["url"], r["fetched_at"]) for r in docs})
    return {u: (n, u in listed, fetches[u]) for u, n in referrers.items() if u not in latest}


def result(df):
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_only_keys_named_url_count(spark):
    # Made-up documents with keys and texts that look like references.
    bodies = [
        r'{"a": [{"url" : "x/\"1\""}], "url2": "no", "text": "\"url\": \"no\"", "url": 5}',
        r'{"url": "escaped", "say \"url": "no", "URL": "no", "b": {"url": null}, "c\\": {"url": "u1"}}',
        '{"deep": [[{"url": "u0"}, {"url": "u0"}, {"url": "two\\nlines"}]], "url": "", "d": ["url", ":", "no"]}',
    ]
    start = dt.datetime(2024, 5, 1)
    docs = [{"url": f"u{n}", "fetched_at": start, "http_status": 200, "body": b} for n, b in enumerate(bodies)]
    docs.append(docs[0] | {"url": "escaped", "http_status": 500})
    assert all(json.loads(b) for b in bodies)
    frame = spark.createDataFrame(docs, "url string, fetched_at timestamp, http_status int, body string")
    index = spark.createDataFrame([("c", [("n", "")])], "collection string, results array<struct<name string, url string>>")
    found = result(dangling_references(index, frame))
    assert found == dangling([{"results": [{"url": ""}]}], docs)
    assert set(found) == {'x/"1"', "escaped", "two\nlines", ""}
