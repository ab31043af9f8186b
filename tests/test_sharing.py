"""Shared copies hide people and addresses, and give the originals back.  All people are made up."""

import json
import re

import pytest

from faultline.plans.sharing import alias_of, error_share_copy, personal_values, with_aliases
from tests import model


def hide(document, **options):
    text, count = with_aliases(json.dumps(document, **options), lambda v: f"<{v.upper()}>")
    return json.loads(text), count


def test_values_are_replaced_in_texts_only():
    user = {"FirstName": "Ann", "FullName": "Ann Lee", "Email": " ann@x.org ", "Identifier": "", "IsAnonymous": False}
    document = {
        "User": user,
        "Request": {"IpAddress": "10.0.0.1, 10.0.0.12", "Ann": 1},
        "Message": 'Ann Lee (Ann), Anna, _Ann_ "Ann"\n10.0.0.12:80 110.0.0.1',
        "Context": None,
    }
    shared, count = hide(document)
    assert shared["Message"] == '<ANN LEE> (<ANN>), Anna, _<ANN>_ "<ANN>"\n<10.0.0.12>:80 110.0.0.1'
    assert shared["Request"] == {"IpAddress": "<10.0.0.1>, <10.0.0.12>", "Ann": 1}
    assert shared["User"] == user | {"FirstName": "<ANN>", "FullName": "<ANN LEE>", "Email": " <ANN@X.ORG> "}
    assert count == 10
    assert hide(document, indent=2, ensure_ascii=False) == (shared, count)


def test_all_else_stays_as_written():
    text = '{"User" : {"FullName": "J\\u00f6rg", "Email": 5}, "n": [1.50, 1e2, 12345678901234567890.10], "t": "J\\u00f6rg\\ud83d"}'
    shared, count = with_aliases(text, lambda v: "X")
    assert count == 2
    assert shared == '{"User" : {"FullName": "X", "Email": 5}, "n": [1.50, 1e2, 12345678901234567890.10], "t": "X\\ud83d"}'
    assert with_aliases('{"a": "b"}', str) == ('{"a": "b"}', 0)


def test_aliases_depend_on_the_secret():
    assert alias_of("a", "one") == alias_of("a", "one") != alias_of("a", "two")
    assert alias_of("a", "one") != alias_of("A", "one")


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_values_can_be_put_back(spark, request, table):
    root = request.getfixturevalue(table)
    originals = {(file, index): doc for file, index, doc in model.documents(root)}
    values = {alias_of(v, "made up"): v for doc in originals.values() for v in personal_values(doc)}
    rows = error_share_copy(spark, root, secret="made up").collect()
    assert len(rows) == len(originals)
    for row in rows:
        aliases = re.findall("alias[0-9a-f]{32}", row["document"])
        assert len(aliases) == row["replaced"]
        text = re.sub("alias[0-9a-f]{32}", lambda m: json.dumps(values[m[0]])[1:-1], row["document"])
        assert json.loads(text) == originals[row["source_file"], row["doc_index"]]
    assert sum(row["replaced"] for row in rows) > len(rows) / 2
