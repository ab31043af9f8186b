"""Likelihoods against plain sums and against all segmentations, written out."""

import math
import random
import zlib
from collections import Counter

import pytest

from faultline.llm import lattice_scores
from faultline.llm.lattice_scores import Lattice, likelihoods, words
from faultline.llm.piece_scan import default_vocabulary


def test_marginal_is_the_sum_over_all_segmentations():
    pieces = {"▁": 0.1, "a": 0.2, "b": 0.1, "ab": 0.15, "▁a": 0.05, "ba": 0.1, "▁ab": 0.02}
    lattice = Lattice({p: math.log(v) for p, v in pieces.items()}, [math.log(0.001)] * 256)

    def total(text):
        return 1.0 if not text else sum(p * total(text[len(k) :]) for k, p in pieces.items() if text.startswith(k))

    for word in ("a", "abba", "babab"):
        assert lattice.log10(word) == pytest.approx(math.log10(total("▁" + word)))
    assert lattice.log10("é") == pytest.approx(math.log10(0.1 * 0.001**2))
    assert math.isfinite(lattice.log10("ab" * 5000))


@pytest.mark.parametrize("share", [1, 50, 1_000_000])
def test_base_scores_equal_plain_sums(spark, monkeypatch, share):
    monkeypatch.setattr(lattice_scores, "FREQUENT_SHARE", share)
    generator = random.Random(8)
    texts = [None, "", " \n", "The THE the"] + [" ".join(generator.choices(["The", "of", "é", "Zx"] + [f"w{i}" for i in range(90)], k=generator.randrange(50))) for _ in range(150)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "again")]
    counts = Counter()
    for i, text, _ in rows:
        if zlib.crc32(str(i).encode()) % 10:
            counts.update([*words(text), None])
    n, v = sum(counts.values()), len(counts)
    got = sorted(likelihoods(spark.createDataFrame(rows, "doc_id long, text string, word string"), default_vocabulary()).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in got] == sorted(i for i, *_ in rows)
    for row in got:
        tokens = [*words(texts[row.doc_id]), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens))
        assert row.score < 0 and row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0)


def test_an_empty_table_has_no_scores(spark):
    assert likelihoods(spark.createDataFrame([], "doc_id long, text string"), default_vocabulary()).count() == 0
