"""Find and mask personal data by expanding around anchors.

One Aho-Corasick pass over a text finds the characters and words that personal data cannot
do without: at-signs, plus signs before a digit, digits, URL schemes, and cues such as
``IBAN`` or ``password``.  At each anchor a small deterministic parser reads outwards to the
boundaries of the address or number and validates it.  Text without anchors is never parsed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faultline.llm.batches import map_columns, map_texts
from faultline.session import load_table

#: Kinds found by fixed patterns, in the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds found after a cue word or a URL scheme.
CUE_KINDS = ("iban", "secret", "login")

CUES = {
    "iban": ("iban",),
    "secret": ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "api key"),
    "login": ("://",),
}

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"[\s:#.]{0,5}([A-Z]{2})[0-9]{2}")
_SECRET = re.compile(r"[\"']?\s?[:=]\s?[\"']?([^\s\"']{8,})")
_LOGIN = re.compile(r"([^\s/:@]++:[^\s/@]++)@")

#: Characters of an international account number by country.
_IBAN_LENGTHS = """
AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29
ES24 FI18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20
LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25
QA29 RO24 RS22 SA24 SC31 SD18 SE24 SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20
"""
#: By country: the whole number, with single spaces anywhere.
_ACCOUNTS = {
    entry[:2]: re.compile(rf"[A-Z](?:\x20?[A-Z0-9]){{{int(entry[2:]) - 1}}}(?![A-Z0-9])")
    for entry in _IBAN_LENGTHS.split()
}

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _iban_holds(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


class Finder:
    """Finds all spans of one text; built once per task."""

    def __init__(self) -> None:
        import ahocorasick

        self.anchors = ahocorasick.Automaton()
        for digit in "0123456789":
            self.anchors.add_word(digit, ("digit", 1))
            self.anchors.add_word("+" + digit, ("plus", 2))
        self.anchors.add_word("@", ("at", 1))
        for kind, cues in CUES.items():
            for cue in cues:
                for form in {cue, cue.upper(), cue.capitalize()}:
                    self.anchors.add_word(form, (kind, len(form)))
        self.anchors.make_automaton()

    def spans(self, text: str | None) -> list[Span]:
        """``kind, start, end`` in code points, by kind as listed, then by start."""
        if not text:
            return []
        found: dict[str, list[Span]] = {kind: [] for kind in BASE_KINDS + CUE_KINDS}
        free = dict.fromkeys((*found, "run"), 0)  # where the next match of a kind may begin

        def add(kind: str, start: int, end: int, valid: bool) -> None:
            free[kind] = end
            if valid:
                found[kind].append((kind, start, end))

        for last, (anchor, size) in self.anchors.iter(text):
            at = last + 1 - size
            if anchor == "digit":
                if at >= free["run"]:
                    free["run"] = _DIGITS.match(text, at).end()
                    if at >= free["ip"] and (m := _IP.match(text, at)):
                        add("ip", at, m.end(), all(map(_small, m[0].split("."))))
                    if at >= free["card"] and (m := _CARD.match(text, at)):
                        digits = m[0].replace(" ", "").replace("-", "")
                        add("card", at, m.end(), 16 <= len(digits) <= 19 and luhn(digits))
            elif anchor == "plus":
                if at >= free["phone"] and (m := _PHONE.match(text, at)):
                    add("phone", at, m.end(), 8 <= sum(c.isdigit() for c in m[0]) <= 15)
            elif anchor == "at":
                before = text[free["email"] : at]
                start = free["email"] + len(before.rstrip(LOCAL_PART))
                m = _DOMAIN.match(text, at + 1) if start < at else None
                if m:
                    add("email", start, m.end(), True)
                else:
                    free["email"] = at + 1
            elif anchor == "iban":
                country = _IBAN.match(text, last + 1) if at >= free["iban"] else None
                account = _ACCOUNTS.get(country[1]) if country else None
                if account and (m := account.match(text, country.start(1))):
                    add("iban", *m.span(), _iban_holds(m[0]))
            elif at >= free[anchor] and (m := (_SECRET if anchor == "secret" else _LOGIN).match(text, last + 1)):
                add(anchor, *m.span(1), True)
        return [span for spans in found.values() for span in spans]


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def mask(text: str | None, spans: list[Span]) -> str | None:
    """Put ``[KIND]`` in the place of each span; of overlapping spans the first names them all."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data per row of ``documents``.

    Columns ``doc_id``; ``n_email, n_ip, n_card, n_phone``; ``base_sha256``, a digest of
    the spans of these four kinds; ``spans``, the list of all; ``n_cued``, how many were
    found by a cue.  Null and empty texts have none; texts of any length are read whole, an
    empty table gives no rows, repeated rows are read each, other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def start() -> Callable[[list, list], dict]:
        finder = Finder()

        def handle(ids: list, texts: list) -> dict:
            found = [finder.spans(text) for text in texts]
            base = [[s for s in spans if s[0] in BASE_KINDS] for spans in found]
            counts = {f"n_{k}": [sum(s[0] == k for s in spans) for spans in base] for k in BASE_KINDS}
            return {
                "doc_id": ids,
                **counts,
                "base_sha256": [hashlib.sha256(written(spans).encode()).hexdigest() for spans in base],
                "spans": [written(spans) for spans in found],
                "n_cued": [len(a) - len(b) for a, b in zip(found, base, strict=True)],
            }

        return handle

    counts = ", ".join(f"n_{k} bigint" for k in BASE_KINDS)
    schema = f"doc_id {kind}, {counts}, base_sha256 string, spans string, n_cued bigint"
    return map_columns(documents.select("doc_id", "text"), schema, start)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with all spans masked in ``text``; other columns stay as they are."""

    def start() -> Callable[[list], tuple[list, None]]:
        finder = Finder()
        return lambda texts: ([mask(text, finder.spans(text)) for text in texts], None)

    return map_texts(documents, "text", start)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return personal_data(load_table(spark, root, "documents"))
