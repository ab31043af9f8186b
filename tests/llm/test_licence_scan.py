"""Licence scanning against plain searches."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.llm.licence_scan import LicenceScanner, SuffixAutomaton, document_licences, licence_spans, words
from faultline.llm.licence_texts import NAMES, TEMPLATES
from faultline.session import load_table

LETTERS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def has(text, run):
    return any(text[i : i + len(run)] == run for i in range(len(text) - len(run) + 1))


@settings(max_examples=150, deadline=None)
@given(st.lists(LETTERS, min_size=1, max_size=4), LETTERS)
def test_automaton_gives_the_longest_run_and_all_its_places(texts, scanned):
    automaton, state, length = SuffixAutomaton(texts), 0, 0
    for end, word in enumerate(scanned, 1):
        state, length = automaton.step(state, length, word)
        expected = max(n for n in range(end + 1) if n == 0 or any(has(t, scanned[end - n : end]) for t in texts))
        assert length == expected
        if length:
            run = scanned[end - length : end]
            places = {(n, i) for n, t in enumerate(texts) for i in range(length, len(t) + 1) if t[i - length : i] == run}
            assert sorted(automaton.ends[state]) == sorted(places)


def test_names_are_found_wherever_their_words_stand(spark, sf001):
    found = {r["doc_id"]: r for r in document_licences(spark, sf001).collect()}
    texts = load_table(spark, sf001, "documents").select("doc_id", "text").collect()
    assert len(found) == len(texts)
    for doc_id, text in texts:
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = {
            (i, label)
            for name, label in NAMES.items()
            for i in range(len(plain))
            if plain[i] == name.split()[0] and plain[i : i + len(name.split())] == name.split()
        }
        row = found[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(plain), len(places))
        assert row["first_word"] == min((i for i, _ in places), default=None)
        assert row["last_word"] == max((i for i, _ in places), default=None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_every_template_is_found_with_words_changed_and_added():
    scanner, pick = LicenceScanner(TEMPLATES, NAMES), random.Random(3)
    for label, texts in TEMPLATES.items():
        for text in texts:
            changed = [w.decode() for w in words(text)]
            for at in range(12, len(changed), 25):
                changed[at] = pick.choice(["acme", "acme and its partners"])
            before = ["unrelated"] * pick.randrange(30)
            _, _, spans = scanner.scan(" ".join([*before, *changed, "end"]))
            assert (label, len(before)) in {(s["label"], s["first_word"]) for s in spans}
            assert all(s["share"] <= 1 for s in spans)


def test_ordinary_prose_and_halves_of_templates_have_no_spans():
    scanner = LicenceScanner(TEMPLATES, NAMES)
    half = " ".join(TEMPLATES["mit-text"][0].split()[:70])
    for text in (half, "The software is provided to all of the users without a fee.", "of the " * 5000):
        assert scanner.scan(text)[1:] == ([], [])


def test_odd_rows_and_long_texts_are_scanned_whole(spark):
    line = "Licensed under CC BY-NC 4.0. "
    rows = [(1, None, "x"), (2, "", "x"), (None, "MIT License", "x"), (3, "word " * 200_000 + line * 2000, "x")]
    rows += [rows[2]]
    found = licence_spans(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert [(r["doc_id"], r["n_words"], len(r["named"]), len(r["spans"])) for r in found] == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (None, 2, 1, 0),
        (3, 214_000, 2000, 2000),
        (None, 2, 1, 0),
    ]
    assert licence_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
