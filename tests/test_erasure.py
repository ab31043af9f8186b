"""Erasing an account, against a plain reading of every file."""

import json
from collections import Counter

import pytest

from faultline.plans.erasure import account_erasure, erase_account
from tests import model

CODE = "ACC-1007"


def is_of_account(doc):
    query = model.get(doc, "Request.QueryString")
    return isinstance(query, dict) and model.as_text(query.get("lac")) == CODE


def expected(root, files, staged):
    rows = {}
    for file in files:
        if not file["file_path"].endswith(".json"):
            continue
        try:
            value = json.loads(file["content"])
        except ValueError:
            if CODE in file["content"]:
                rows[file["file_path"]] = ("review", 0, 0)
            continue
        docs = [d for d in (value if isinstance(value, list) else [value]) if isinstance(d, dict)]
        gone = sum(map(is_of_account, docs))
        if gone:
            left = len(docs) - gone
            rows[file["file_path"]] = ("rewrite" if left else "delete", gone, left)
    return {path: (*row, staged[path]) for path, row in rows.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return request.getfixturevalue("sf001" if request.param == "sf0.01" else "odd")


def test_erasure_reports_and_rewrites_only_touched_files(spark, root):
    database = f"erasure_{root.rsplit('/', 1)[-1].replace('.', '_')}"
    found = account_erasure(spark, root, CODE, database).collect()
    files, before = model.rows(root, "error_files"), model.rows(root, "staged_errors")
    staged = Counter(r["source_file"] for r in before)
    report = {r["source_file"]: tuple(r)[1:] for r in found}
    assert report == expected(root, files, staged)

    changed = {path: row for path, row in report.items() if row[0] != "review"}
    after = {r["file_path"]: r["content"] for r in spark.table(f"{database}.raw_files").collect()}
    for file in files:
        path = file["file_path"]
        action, _, left, _ = changed.get(path, (None,) * 4)
        if action is None:
            assert after[path] == file["content"]
        elif action == "delete":
            assert path not in after
        else:
            kept = [d for d in json.loads(file["content"]) if isinstance(d, dict) and not is_of_account(d)]
            assert json.loads(after[path]) == kept and len(kept) == left

    rows = spark.table(f"{database}.staged_rows").collect()
    untouched = Counter((r["source_file"], r["RequestIpAddress"], r["batch_no"]) for r in rows if r["source_file"] not in changed)
    assert untouched == Counter(
        (r["source_file"], r["RequestIpAddress"], r["batch_no"]) for r in before if r["source_file"] not in changed
    )
    again = Counter(r["source_file"] for r in rows if r["source_file"] in changed)
    assert again == Counter({p: left for p, (_, _, left, n) in changed.items() if left and n})

    second = erase_account(spark, f"{database}.raw_files", f"{database}.staged_rows", CODE).collect()
    assert {r["source_file"]: r["action"] for r in second} == {p: "review" for p, r in report.items() if r[0] == "review"}
