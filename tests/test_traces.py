"""The call tree and the releases of faults, against plain Python over the same documents."""

import json
import re
from collections import Counter, defaultdict

import pytest

from faultline.operators.documents import documents
from faultline.plans.traces import call_tree, cluster_releases, error_first_release, stack_call_tree
from faultline.schemas import ERROR_DOCUMENT, prune
from tests import model


def group_documents(root):
    for row in model.rows(root, "group_exports"):
        if row["file_path"].endswith(".json"):
            for index, doc in enumerate(model.classify(row["content"])[1], 1):
                yield (row["file_path"], index), doc


def frames(doc):
    trace = model.get(doc, "Error.StackTrace")
    return [f if isinstance(f, dict) else {} for f in trace] if isinstance(trace, list) else []


def pair(frame):
    return tuple(model.as_text(frame.get(c)) for c in ("ClassName", "MethodName"))


def tree(docs):
    begun, raised = Counter(), Counter()
    for doc in docs:
        calls = tuple(pair(f) for f in reversed(frames(doc)))
        begun.update(calls[:n] for n in range(1, len(calls) + 1))
        raised.update([calls] if calls else [])
    return {path: (len(path), count, raised[path]) for path, count in begun.items()}


def nodes(df):
    rows = [(tuple(map(tuple, r["path"])), (r["depth"], r["documents"], r["raised"])) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_call_tree_of_the_exports(spark, request, table):
    root = request.getfixturevalue(table)
    assert nodes(stack_call_tree(spark, root)) == tree(doc for _, doc in group_documents(root))


def test_call_tree_keeps_repeats_and_missing_names(spark):
    traces = [[("A", "f"), ("B", "g"), ("B", "g")], [("B", "g"), ("B", "g")], [(None, "g")], [("g", None)], [], None]
    made_up = [
        {"Error": {"StackTrace": t and [{"ClassName": c, "MethodName": m} for c, m in t]}} for t in traces
    ]
    made_up.append({"Error": {"StackTrace": [{"MethodName": "g"}, {"ClassName": 1.50, "MethodName": '"}{'}]}})
    files = spark.createDataFrame([("a.json", json.dumps(made_up))], "file_path string, content string")
    found = nodes(call_tree(documents(files, prune(ERROR_DOCUMENT, ["Error.StackTrace"]), exact_numbers=True)))
    assert found == tree(made_up)
    assert found[(("B", "g"), ("B", "g"))] == (2, 2, 1)


def clusters(root):
    """Compares all pairs of distinct (class, pairs) and joins their chains."""
    prints = defaultdict(list)
    for place, doc in group_documents(root):
        kind = model.as_text(model.get(doc, "Error.ClassName"))
        prints[kind, frozenset(map(pair, frames(doc)))].append((place, doc))
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    keys = list(prints)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if a[0] == b[0] and 10 * len(a[1] & b[1]) >= 8 * len(a[1] | b[1]):
                group[top(a)] = top(b)
    joined = defaultdict(list)
    for p, docs in prints.items():
        joined[top(p)] += docs
    for docs in joined.values():
        names = [f.get("FileName") or "" for _, doc in docs for f in frames(doc)]
        releases = [int(n) for name in names for n in re.findall("/releases/r([0-9]+)(?=/)", name)]
        yield (*min(place for place, _ in docs), min(releases, default=None), max(releases, default=None), len(docs))


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_releases_of_clusters(spark, request, table):
    root = request.getfixturevalue(table)
    found = sorted(map(tuple, error_first_release(spark, root).collect()), key=repr)
    assert found == sorted(clusters(root), key=repr)
    assert any(row[2] is not None for row in found)


def test_chains_that_no_representative_joins(spark):
    """Sliding windows over made-up calls: each trace is similar to its neighbours only."""
    windows = [list(range(n, n + 20)) for n in range(0, 40, 2)] + [list(range(200, 210)), list(range(204, 214))]
    made_up = [
        {"Error": {"ClassName": "E", "StackTrace": [{"ClassName": "C", "MethodName": str(m), "FileName": f"/releases/r{n}/x"} for m in w]}}
        for n, w in enumerate(windows)
    ]
    files = spark.createDataFrame([("a.json", json.dumps(made_up))], "file_path string, content string")
    docs = documents(files, prune(ERROR_DOCUMENT, ["Error.ClassName", "Error.StackTrace"]))
    found = sorted(map(tuple, cluster_releases(docs).collect()))
    assert found == [("a.json", 1, 0, 19, 20), ("a.json", 21, 20, 20, 1), ("a.json", 22, 21, 21, 1)]
