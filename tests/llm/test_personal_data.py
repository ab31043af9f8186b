"""Anchor expansion against plain pattern search; all personal data here is made up."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.llm.personal_data import (
    Finder,
    luhn,
    mask,
    mask_personal_data,
    personal_data,
    written,
)

FINDER = Finder()
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_force(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                found.append((kind, *m.span()))
    return found


PIECES = st.sampled_from(
    ["a.b", "@", "@@", "mail", ".example", ".com", "10.0.0.1", "300.1.1.1", ".7", "4111 1111 1111 1111",
     "4111-1111-1111-1112", "+1 (555) 010-0199", "+", "+4", " ", "-", "(", "é", "1", "99", "%", "\n"]
)


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, max_size=14).map("".join))
def test_base_kinds_equal_plain_search(text):
    assert [s for s in FINDER.spans(text) if s[0] in PATTERNS] == brute_force(text)


def test_cues_find_accounts_secrets_and_logins():
    text = 'IBAN: GB82 WEST 1234 5698 7654 32, password=hunter2hunter2 at https://bob:pw123@host/x'
    kinds = {kind: text[a:b] for kind, a, b in FINDER.spans(text)}
    assert kinds["iban"] == "GB82 WEST 1234 5698 7654 32"
    assert kinds["secret"] == "hunter2hunter2"
    assert kinds["login"] == "bob:pw123"


def test_accounts_end_where_their_country_says():
    for text, account in (
        ("IBAN: DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "DE89 3704 0044 0532 0130 00"),
        ("IBAN DE89370400440532013000 EUR 500", "DE89370400440532013000"),
        ("IBAN GB82WEST12345698765432 AND more", "GB82WEST12345698765432"),
    ):
        assert [text[a:b] for kind, a, b in FINDER.spans(text) if kind == "iban"] == [account]


def test_logins_of_any_length_are_found():
    login = "b" * 3000 + ":" + "p" * 5000
    assert ("login", 8, 8 + len(login)) in FINDER.spans(f"https://{login}@host/")


def test_an_invalid_account_is_no_span():
    assert not FINDER.spans("IBAN GB83 WEST 1234 5698 7654 3x")


def test_mask_replaces_overlapping_spans_once():
    text = "é mail a@b.co now"
    assert mask(text, FINDER.spans(text)) == "é mail [EMAIL] now"
    assert mask("abcdef", [("ip", 1, 4), ("card", 2, 5)]) == "a[IP]f"


def test_nulls_long_texts_and_other_columns(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "9" * 200_000 + " a@b.co", "y"), (3, "+1 555 010 0199", "z"), (None, "1.2.3.4", "w")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted(((r.doc_id, r.spans) for r in personal_data(documents).collect()), key=str)
    assert found == sorted(
        [(1, ""), (2, ""), (3, written([("email", 200_001, 200_007)])), (3, "phone:0:15"), (None, "ip:0:7")], key=str
    )
    masked = {(r.doc_id, r.spans): r.text for r in mask_personal_data(documents).collect()}
    assert masked[1, "x"] is None and masked[3, "z"] == "[PHONE]" and masked[None, "w"] == "[IP]"
    assert personal_data(documents.limit(0)).count() == 0
