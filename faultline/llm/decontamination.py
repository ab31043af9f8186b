"""Find benchmark passages in training documents, tolerating substituted words.

A passage leaks if some ``WINDOW`` consecutive words of a benchmark item stand in a
document in the same order with at most ``SUBSTITUTIONS`` of them replaced.  Candidates
come from spaced seeds: each mask keeps some word positions of a window and ignores the
others, and the hashes of the kept words are joined between benchmark and documents.
Whichever positions are replaced, one of the masks sees only unchanged words.  Every hit
is then verified word by word along its alignment, so hash collisions do no harm.

Items shorter than a window must occur whole, with at most one word replaced.  The shortest
are ordinary phrases, which show a leak only where they are a whole line or text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.batches import map_columns
from faultline.session import cut_lineage, load_table

WINDOW = 13
SUBSTITUTIONS = 2
#: Word positions that each mask keeps.
MASKS = ((0, 1, 2, 4, 5, 6, 7), (0, 1, 2, 3, 5, 8, 9), (0, 3, 6, 7, 9, 10, 11))
#: Items shorter than ``WINDOW`` must occur whole, with this many words replaced at most.
SHORT_SUBSTITUTIONS = 1
#: Items shorter than this must be a whole line or text, unchanged.
SHORTEST = 5
#: Masks for short items, and the words of the item that they may start at.  Together they
#: leave out each of the first ``SHORTEST`` words once.
SHORT_MASKS = {(0, 1, 2, 3): (0, 1), (0, 2, 3, 4): (0,), (0, 1, 3, 4): (0,), (0, 1, 2, 4): (0,)}
#: Benchmark words held in memory at once; a larger benchmark is searched in blocks.
BLOCK_WORDS = 1_000_000
#: Pairs of equal seeds that are looked at together.
SLICE = 500_000

_WORD = re.compile(r"\w+")
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k, 2**64) for k in range(1, WINDOW + 1)], np.uint64)


def words(text: str | None) -> list[str]:
    """Lower-cased words; punctuation and spacing do not matter to an overlap."""
    return _WORD.findall(text.lower()) if text else []


def _seeds(ids: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the windows whose kept words are all known."""
    last = len(ids) - mask[-1]
    if last <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.flatnonzero(ids[:last])
    for offset in mask[1:]:
        at = at[ids[at + offset] > 0]
    hashes = np.zeros(len(at), np.uint64)
    for offset, factor in zip(mask, _FACTORS, strict=False):
        hashes += ids[at + offset].astype(np.uint64) * factor
    return at, hashes


class _Groups:
    """Windows of equal hash in one text or item: how many there are, the first and the last."""

    def __init__(self, at: np.ndarray, hashes: np.ndarray, begins: np.ndarray):
        owner = np.searchsorted(begins, at, "right") - 1
        order = np.lexsort((at, owner, hashes))
        self.at, hashes, owner = at[order], hashes[order], owner[order]
        new = np.r_[len(at) > 0, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]
        self.start = np.flatnonzero(new)
        self.count = np.diff(np.r_[self.start, len(at)])
        self.hashes, self.owner = hashes[self.start], owner[self.start]
        self.at -= begins[owner]
        self.first, self.last = self.at[self.start], self.at[self.start + self.count - 1]


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts`` rows each: the number of the original row, and the place among its copies."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _slices(rows: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """``rows`` in parts whose ``sizes`` add up to about ``SLICE``."""
    return np.split(rows, np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE)) + 1)


def _distinct(hits: np.ndarray) -> np.ndarray:
    """Distinct rows, in order; sorting plain numbers is much faster than sorting rows."""
    if not len(hits):
        return hits
    least = hits.min(0)
    _, item, shift = (hits.max(0) - least + 1).tolist()
    code = np.unique(((hits[:, 0] - least[0]) * item + hits[:, 1] - least[1]) * shift + hits[:, 2] - least[2])
    return np.stack([code // shift // item, code // shift % item, code % shift], 1) + least


class SeedIndex:
    """Seeds of some benchmark items; texts are streams of word numbers, 0 for unknown."""

    def __init__(self, items: list[tuple[object, list[str]]]):
        self.items = [item for item, _ in items]
        self.vocabulary: dict[str, int] = {}
        numbers, self.starts = [0] * WINDOW, []
        #: Items that must be a whole line or text, by their words.
        self.phrases: dict[tuple[str, ...], list[int]] = defaultdict(list)
        for item, (_, text) in enumerate(items):
            if len(text) < SHORTEST:
                self.phrases[tuple(text)].append(item)
            self.starts.append(len(numbers))
            numbers += [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in text]
            numbers += [0] * WINDOW
        self.lengths = np.array([len(text) for _, text in items])
        self.starts = np.array(self.starts)
        self.stream = np.array(numbers, np.int32)
        self.tables = []
        long = self.lengths >= WINDOW
        short = ~long & (self.lengths >= SHORTEST)
        for mask in (*MASKS, *SHORT_MASKS):
            at, hashes = _seeds(self.stream, mask)
            item = np.searchsorted(self.starts, at, "right") - 1
            if mask in SHORT_MASKS:
                wanted = short[item] & np.isin(at - self.starts[item], SHORT_MASKS[mask])
            else:
                wanted = long[item]
            if wanted.any():
                self.tables.append((mask, _Groups(at[wanted], hashes[wanted], self.starts)))

    def _whole_phrases(self, text: str) -> Iterator[tuple[int, int, int]]:
        """``item number, first word, words`` of the shortest items that are a line or all of a text."""
        first = 0
        for line in text.lower().splitlines():
            found = _WORD.findall(line)
            for item in self.phrases.get(tuple(found), ()) if len(found) < SHORTEST else ():
                yield item, first, len(found)
            first += len(found)
        if first < SHORTEST:
            for item in self.phrases.get(tuple(words(text)), ()):
                yield item, 0, first

    def _short_matches(self, hits: np.ndarray, stream: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The hits without those of short items that too many words differ from."""
        text, item, shift = hits.T
        a, b, same = begins[text] + shift, self.starts[item], np.zeros(len(hits), np.int64)
        for k in range(WINDOW - 1):
            same += (stream[a + k] == self.stream[b + k]) & (self.stream[b + k] > 0)
        return hits[same >= self.lengths[item] - SHORT_SUBSTITUTIONS]

    def _alignments(self, own: _Groups, other: _Groups) -> Iterator[np.ndarray]:
        """``text, item, shift`` of seeds that hash alike, in slices of bounded size.

        ``shift`` is where the item's first word would stand, counted from the text's first word.
        Repeated words can make more pairs of equal seeds than there are shifts; then all
        shifts between the outermost are given, and the comparison of words decides.
        """
        low, high = (np.searchsorted(own.hashes, other.hashes, side) for side in ("left", "right"))
        hit = np.flatnonzero(high > low)
        for part in _slices(hit, (high - low)[hit]):
            row, inner = _spread((high - low)[part])
            a, b = part[row], low[part][row] + inner
            pairs = other.count[a] * own.count[b]
            lowest = other.first[a] - own.last[b]
            shifts = other.last[a] - own.first[b] - lowest + 1
            every = pairs > shifts
            number = np.where(every, shifts, pairs)
            for some in _slices(np.arange(len(a)), number):
                row, inner = _spread(number[some])
                row = some[row]
                x, y = a[row], b[row]
                i, j = np.divmod(np.where(every[row], 0, inner), own.count[y])
                shift = other.at[other.start[x] + i] - own.at[own.start[y] + j]
                yield np.stack([other.owner[x], own.owner[y], np.where(every[row], lowest[row] + inner, shift)], 1)

    def overlaps(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int]]:
        """``text number, item number, first word, words`` of the longest overlap of each pair."""
        known, numbers, starts, lengths = self.vocabulary.get, [0] * WINDOW, [], []
        for text in texts:
            found = words(text)
            starts.append(len(numbers))
            lengths.append(len(found))
            numbers += [known(word, 0) for word in found]
            numbers += [0] * WINDOW
        stream, begins = np.array(numbers, np.int32), np.array(starts)
        hits = [np.empty((0, 3), np.int64)]
        for mask, groups in self.tables:
            for found in self._alignments(groups, _Groups(*_seeds(stream, mask), begins)):
                found = _distinct(found)
                hits.append(self._short_matches(found, stream, begins) if mask in SHORT_MASKS else found)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, shift in _distinct(np.concatenate(hits)).tolist():
            first = max(0, shift)
            size = min(lengths[text], shift + int(self.lengths[item])) - first
            if size <= best.get((text, item), (0, min(WINDOW, int(self.lengths[item])) - 1))[1]:
                continue
            a, b = starts[text] + first, int(self.starts[item]) + first - shift
            same = (stream[a : a + size] == self.stream[b : b + size]) & (self.stream[b : b + size] > 0)
            window = min(WINDOW, int(self.lengths[item]))
            allowed = SUBSTITUTIONS if window == WINDOW else SHORT_SUBSTITUTIONS
            total = np.concatenate([[0], np.cumsum(same)])
            good = np.flatnonzero(total[window:] - total[:-window] >= window - allowed)
            if len(good):
                covered = np.zeros(size + 1, np.int64)
                np.add.at(covered, good, 1)
                np.add.at(covered, good + window, -1)
                number = int((np.cumsum(covered) > 0).sum())
                if number > best.get((text, item), (0, 0))[1]:
                    best[text, item] = (first + int(good[0]), number)
        for number, text in enumerate(texts if self.phrases else ()):
            for item, first, size in self._whole_phrases(text or ""):
                best.setdefault((number, item), (first, size))
        for (text, item), (first, number) in best.items():
            yield text, item, first, number


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[object, list[str]]]]:
    """Items in blocks of about ``limit`` words, fetched one after the other."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        found = words(text)
        if not found:
            continue
        if block and size + len(found) > limit:
            yield block
            block, size = [], 0
        block.append((item, found))
        size += len(found)
    if block:
        yield block


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """One row per document and benchmark item whose words it repeats.

    ``documents`` has ``doc_id, text``; ``benchmark`` has ``item_id, text``.  Columns:
    ``doc_id``, ``item_id``, ``first_word`` (0-based position of the overlap in the
    document), ``overlap_words`` and ``item_words``.  Null and empty texts overlap with
    nothing; repeated documents or items give repeated rows; an empty benchmark gives no
    rows; other columns are ignored.  Of equally long overlaps of a pair one is returned; texts
    of any length are searched whole.  The benchmark is broadcast in blocks of bounded size, and each block is held
    against all documents in one pass without a shuffle.
    """
    source = documents.select("doc_id", "text")
    doc_kind, item_kind = (
        frame.schema[name].dataType.simpleString()
        for frame, name in ((documents, "doc_id"), (benchmark, "item_id"))
    )
    schema = (
        f"doc_id {doc_kind}, item_id {item_kind}, first_word int, overlap_words int, item_words int"
    )
    session, found = documents.sparkSession, None
    for block in _blocks(benchmark, block_words):
        shared = session.sparkContext.broadcast(block)

        def start(shared=shared) -> Callable[[list, list], dict]:
            index = SeedIndex(shared.value)

            def handle(ids: list, texts: list) -> dict:
                rows = list(index.overlaps(texts))
                return {
                    "doc_id": [ids[text] for text, *_ in rows],
                    "item_id": [index.items[item] for _, item, *_ in rows],
                    "first_word": [first for *_, first, _ in rows],
                    "overlap_words": [number for *_, number in rows],
                    "item_words": [int(index.lengths[item]) for _, item, *_ in rows],
                }

            return handle

        part = cut_lineage(map_columns(source, schema, start))
        shared.unpersist()
        found = part if found is None else found.unionByName(part)
    return session.createDataFrame([], schema) if found is None else found


def document_benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """All passages of ``benchmark`` that occur in ``documents``."""
    return benchmark_overlaps(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))
