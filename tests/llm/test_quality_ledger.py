"""The rule ledger against plain counting; all texts are made up."""

import random
import re
from collections import Counter

from faultline.llm.quality_ledger import POLICIES, ablations, passes, quality_ledger, rule_mask

SCHEMA = "doc_id long, text string, fail_bits string"


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measurements_equal_plain_counts(spark):
    generator = random.Random(3)
    parts = ["a", "b", "c", "é", "🙂x", " ", " ", "\n", "\n\n", "\t", "\r", "\x0b", "#", "<b>", " ", "a b c "]
    texts = [None, "", " \n ", "a b c a b c a b c", "x " * 30_000]
    texts += ["".join(generator.choices(parts, k=generator.randrange(80))) for _ in range(300)]
    rows = [(i // 2, t, "") for i, t in enumerate(texts)]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = Counter((r[0], tuple(r[1:])) for r in quality_ledger(spark.createDataFrame(rows, SCHEMA)).select("doc_id", *columns).collect())
    assert got == Counter((i, counted(t)) for i, t, _ in rows)


def test_policies_and_ablations_read_only_the_bits(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    texts = {1: plain, 2: "short", 3: plain.replace(" ", " | "), 4: plain.upper() + "!" * 30, 5: "# " * 20, 6: "same old words " * 40}
    ledger = quality_ledger(spark.createDataFrame([(i, t, "") for i, t in texts.items()], SCHEMA)).cache()
    kept = {p: {r.doc_id for r in ledger.where(passes(p)).collect()} for p in POLICIES}
    assert kept == {"base": {1, 3, 4}, "v1": {1}}
    for row in ablations(ledger, "v1").collect():
        bit = rule_mask(row.rule)
        bits = [r.fail_bits for r in ledger.collect()]
        assert (row.failed, row.rescued) == (sum(b & bit > 0 for b in bits), bits.count(bit))
    assert quality_ledger(ledger.selectExpr("doc_id", "'' text").limit(0)).count() == 0
