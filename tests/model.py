"""A plain-Python model of the error documents, used as a brute-force reference.

It reads the Parquet rows with pyarrow and decodes each file with Python's own
``json`` and ``datetime`` modules - an implementation independent of Spark's.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

WHITESPACE = " \t\n\x0b\f\r"
INSTANT = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})", re.ASCII)


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def json_files(root: str) -> list[dict]:
    return [r for r in rows(root, "error_files") if r["file_path"].endswith(".json")]


def classify(content: str):
    """(kind, documents) of one file's text."""
    if content.strip(WHITESPACE) == "":
        return "empty", []
    try:
        value = json.loads(content)
    except ValueError:
        return "malformed_json", []
    if isinstance(value, dict):
        return "object", [value]
    if isinstance(value, list):
        return "array", [v for v in value if isinstance(v, dict)]
    return "scalar", []


def documents(root: str):
    """(source_file, doc_index, doc) for every document."""
    out = []
    for f in json_files(root):
        _, docs = classify(f["content"])
        for i, d in enumerate(docs, 1):
            out.append((f["file_path"], i, d))
    return out


def get(doc, path: str):
    """Value at a dotted path; None when absent, null or a step is not an object."""
    cur = doc
    for part in path.split("."):
        if not isinstance(cur, dict):
            return None
        cur = cur.get(part)
    return cur


def as_text(value):
    """A JSON value the way a text column holds it: strings as-is, others as compact JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def valid_instant(text) -> bool:
    if not isinstance(text, str) or not INSTANT.fullmatch(text):
        return False
    try:
        dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return False
    return True


def local_date(text) -> dt.date | None:
    return dt.date.fromisoformat(text[:10]) if valid_instant(text) else None


def utc_instant(text) -> dt.datetime | None:
    if not valid_instant(text):
        return None
    fixed = re.sub(r"\.(\d{6})\d+", r".\1", text.replace("Z", "+00:00"))
    return dt.datetime.fromisoformat(fixed).astimezone(dt.timezone.utc).replace(tzinfo=None)


def quarantine(root: str, check_timestamp: bool = True) -> dict[str, str]:
    out = {}
    for f in json_files(root):
        kind, docs = classify(f["content"])
        if kind == "empty":
            out[f["file_path"]] = "empty"
        elif kind == "malformed_json":
            out[f["file_path"]] = "malformed_json"
        elif kind != "object":
            out[f["file_path"]] = "not_an_object"
        elif check_timestamp:
            o = docs[0].get("OccurredOn")
            if o is not None and o != "" and not valid_instant(o if isinstance(o, str) else as_text(o)):
                out[f["file_path"]] = "bad_timestamp"
    return out


def template(message):
    if message is None:
        return None
    hexid = re.compile(r"(?<![0-9a-fA-F])(?=[0-9a-fA-F]*[0-9])[0-9a-fA-F]{8,}(?![0-9a-fA-F])")
    return re.sub(r"[0-9]+", "<n>", hexid.sub("<id>", message))


def counter_rows(counter: Counter) -> list[tuple]:
    return [(*k, v) if isinstance(k, tuple) else (k, v) for k, v in counter.items()]


def grouped(items, key, agg):
    groups = defaultdict(list)
    for it in items:
        groups[key(it)].append(it)
    return [agg(k, v) for k, v in groups.items()]
