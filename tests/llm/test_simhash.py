"""SimHash groups against a comparison of all fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from faultline.llm import simhash
from faultline.llm.simhash import anchors, fingerprint, fingerprint_links, near_duplicate_groups
from faultline.operators.components import components


def groups(values, distance):
    """Smallest member of each value's group, by breadth-first search over all pairs."""
    found, left = {}, set(values)
    while left:
        first = min(left)
        todo, left = [first], left - {first}
        while todo:
            value = todo.pop()
            found[value] = first
            near = {v for v in left if ((v ^ value) & (2**64 - 1)).bit_count() <= distance}
            left -= near
            todo += near
    return found


def flipped(value, generator, most):
    for bit in generator.sample(range(64), generator.randrange(most + 1)):
        value ^= 1 << bit
    return value - 2**64 if value >= 2**63 else value


def test_values_within_the_threshold_share_an_anchor():
    generator = random.Random(1)
    one = [generator.getrandbits(63) for _ in range(3000)]
    two = [flipped(v, generator, 4) for v in one]
    filed = [set(), set()]
    for side, values in zip(filed, (one, two), strict=True):
        rows, found = anchors(np.array(values, np.int64))
        side.update(zip(rows.tolist(), found.tolist(), strict=True))
    assert {row for row, _ in filed[0] & filed[1]} == set(range(3000))


@pytest.mark.parametrize("rows", [8192, 5])
def test_links_span_exactly_the_groups(spark, monkeypatch, rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", rows)
    generator = random.Random(2)
    values = {0}
    for _ in range(30):
        chain = generator.getrandbits(63)
        for _ in range(generator.choice([1, 2, 20])):
            values.add(chain)
            chain = flipped(chain & (2**64 - 1), generator, 6)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r.node: r.root for r in components(fingerprint_links(frame, 4)).collect()}
    expected = {v: first for v, first in groups(values, 4).items() if v != first}
    assert got == expected


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE four\nfive one two three four"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 4) & (2**64 - 1) == bits
    assert fingerprint("A b", 4) & (2**64 - 1) == xxhash.xxh64_intdigest("a b", 42)


def test_copies_blanks_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long, "x"), (3, long + " end", "y"), (9, long, "z"), (9, long, "z"), (4, None, ""), (2, " \n", ""), (None, long, ""), (None, "alone here", "")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id int, text string, fingerprint string"))
    got = sorted(((r.doc_id, r.component_id) for r in found.collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (9, 3), (9, 3), (4, 2), (2, 2), (None, 3), (None, None)], key=str)
    assert {r.fingerprint for r in found.where("doc_id in (2, 4)").collect()} == {"0" * 16}
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id int, text string")).count() == 0
    with pytest.raises(ValueError, match="distance"):
        fingerprint_links(found, 5)
