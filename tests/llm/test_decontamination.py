"""Spaced seeds against a comparison of every window; all texts are made up."""

import random
import time
from itertools import combinations

from faultline.llm.decontamination import MASKS, SUBSTITUTIONS, WINDOW, SeedIndex, benchmark_overlaps, words

DOCUMENTS = "doc_id long, text string, item_id int"
ITEMS = "item_id int, text string"


def test_some_mask_sees_only_unchanged_words_whatever_is_replaced():
    for changed in combinations(range(WINDOW), SUBSTITUTIONS):
        assert any(
            not {at + k for k in mask} & set(changed) for mask in MASKS for at in range(WINDOW - mask[-1])
        )


def brute_force(documents, items):
    found = set()
    for doc, text, _ in documents:
        one = words(text)
        for item, other in items:
            two = words(other)
            size, allowed = min(WINDOW, len(two)), SUBSTITUTIONS if len(two) >= WINDOW else 1
            if 0 < len(two) < 5 and two in [one, *map(words, (text or "").splitlines())]:
                found.add((doc, item))
            for i in range(len(one) - size + 1):
                for j in range(len(two) - size + 1):
                    if len(two) >= 5 and sum(a != b for a, b in zip(one[i : i + size], two[j : j + size])) <= allowed:
                        found.add((doc, item))
    return found


def test_all_passages_are_found_and_no_others(spark):
    generator = random.Random(5)

    def text(n):
        return [generator.choice("the of and to in was it".split() + [f"w{i}" for i in range(40)]) for _ in range(n)]

    items = [(i, " ".join(text(n))) for i, n in enumerate([4, 6, 9, 13, 14, 20, 30, 40] * 2)] + [(90, None), (91, "")]
    documents = [(0, None, 1), (1, "", 1)]
    for i in range(2, 120):
        body, passage = text(generator.randrange(60)), generator.choice(items[:16])[1].upper().split()
        for at in generator.sample(range(len(passage)), min(len(passage), generator.randrange(5))):
            passage[at] = "changed"
        cut = generator.randrange(len(passage) // 2 + 1)
        documents.append((i // 2, " ".join([*body, "--", ", ".join(passage[cut:])]), 1))
    frames = spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS)
    expected = brute_force(documents, items)
    for limit in (10, 1_000_000):
        got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(*frames, block_words=limit).collect()}
        assert got == expected and len(got) > 20


def test_where_and_how_long(spark):
    item = " ".join(f"word{i}" for i in range(20))
    documents = spark.createDataFrame([(7, f"Before it: {item.replace('word5', 'other')} after", 1)], DOCUMENTS)
    rows = benchmark_overlaps(documents, spark.createDataFrame([(3, item)], ITEMS)).collect()
    assert [r[:] for r in rows] == [(7, 3, 2, 20, 20)]
    assert benchmark_overlaps(documents, spark.createDataFrame([], ITEMS)).count() == 0
    assert benchmark_overlaps(documents.limit(0), spark.createDataFrame([(3, item)], ITEMS)).count() == 0


def test_short_items_with_one_word_replaced_and_whole_lines(spark):
    items = [(1, "Which river flows through Vienna?"), (2, "Name the capital"), (3, "one two three four five six seven eight nine ten eleven twelve")]
    texts = ["so which river flows through Vienna now", "now name the capital of it", "Before.\nName the capital!\nAfter.", "name\nthe capital", "which river flows"]
    expected = {(0, 1, 1, 5), (2, 2, 1, 3), (3, 2, 0, 3)}
    for item, text in (items[0], items[2]):
        size = len(words(text))
        for at in range(size):
            changed = words(text)
            changed[at] = "other"
            expected.add((len(texts), item, 1, size))
            texts.append("x " + " ".join(changed))
            changed[at - 1] = "other"
            texts.append(" ".join(changed))
        texts.append(" ".join(words(text)[1:]))
    documents = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], DOCUMENTS)
    rows = benchmark_overlaps(documents, spark.createDataFrame(items, ITEMS)).collect()
    assert {r[:4] for r in rows} == expected and len(rows) == len(expected)


def test_repeated_words_take_little_time_and_memory():
    items = [("one", ["go"] * 3000), ("two", ["tick", "tock"] * 1500)]
    index, start = SeedIndex(items), time.perf_counter()
    found = {(t, i): n for t, i, _, n in index.overlaps(["go " * 20_000, "tick tock " * 10_000, "go " * 20])}
    assert found == {(0, 0): 3000, (1, 1): 3000, (2, 0): 20}
    assert time.perf_counter() - start < 30
