"""Find licence texts and notices in documents, also where words were changed.

One suffix automaton holds every run of words of all templates.  A document streams through
it once, and at each word the automaton's state tells the longest run of words ending there
that some template has, and where.  Long runs that follow each other in the document and in
one template are chained, across changed or added words, into spans; a template is present if
a span covers most of it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.batches import map_columns
from faultline.llm.licence_texts import NAMES, TEMPLATES
from faultline.session import load_table

#: Words that a run must have to take part in a span.
LEAST_RUN = 4
#: Words that may be skipped between two runs of a span, in the document and the template.
MOST_GAP = 12
#: Share of a template that a span must cover.
LEAST_SHARE = 0.7
#: Score of a document that only names a licence.
NAMED_SCORE = 0.5

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words(text: str | None) -> list[bytes]:
    """Letters and digits in a row; only A to Z are lower-cased."""
    return _WORD.findall((text or "").encode().lower())


class SuffixAutomaton:
    """All runs of words of some texts; a state stands for runs that end at the same places."""

    def __init__(self, texts: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Where the runs of a state end, as (text number, position after the last word).
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, text in enumerate(texts):
            state = 0
            for position, word in enumerate(text, 1):
                state = self._extend(state, word)
                self.ends[state].append((number, position))
        # Every run that ends somewhere has its own endings there too.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] += self.ends[state]

    def _new(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for runs no longer than ``state``'s followed by ``word``."""
        old, length = self.next[state][word], self.length[state] + 1
        if self.length[old] == length:
            return old
        copy = self._new(length, self.link[old], dict(self.next[old]))
        self.link[old] = copy
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._new(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def step(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """The longest run ending at ``word``, after the one of ``length`` in ``state``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], length + 1
        return 0, 0


class LicenceScanner:
    """Scans texts for names of licences and for templates."""

    def __init__(self, templates: Mapping[str, list[str]], names: Mapping[str, str]):
        self.labels = [label for label, texts in templates.items() for _ in texts]
        texts = [words(text) for versions in templates.values() for text in versions]
        self.sizes = [len(text) for text in texts]
        named = [(words(name), label) for name, label in names.items()]
        texts += [name for name, _ in named]
        self.automaton = SuffixAutomaton(texts)
        self.named: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for name, label in named:
            state = length = 0
            for word in name:
                state, length = self.automaton.step(state, length, word)
            self.named[state].append((length, label))
        # A longer run also ends with the names that its shorter endings are.
        for state in sorted(range(1, len(self.automaton.next)), key=self.automaton.length.__getitem__):
            shorter = self.named.get(self.automaton.link[state])
            if shorter:
                self.named[state] += shorter
        vocabulary = sorted({word for text in texts for word in text})
        self.numbers = {word: number for number, word in enumerate(vocabulary, 1)}
        self.pairs = np.zeros((len(vocabulary) + 1,) * 2, bool)
        for text in texts:
            numbers = [self.numbers[word] for word in text]
            self.pairs[numbers[:-1], numbers[1:]] = True

    def _stretches(self, found: list[bytes]) -> list[tuple[int, int]]:
        """First word and end of stretches in which every two neighbours stand in some template.

        Between them no run is longer than a word, so only they need to pass the automaton.
        """
        numbers = np.fromiter(map(self.numbers.get, found, [0] * len(found)), np.int32, len(found))
        known = np.zeros(len(found) + 1, np.int8)
        known[1:-1] = self.pairs[numbers[:-1], numbers[1:]]
        edges = np.diff(known)
        return list(zip(np.flatnonzero(edges > 0).tolist(), (np.flatnonzero(edges < 0) + 1).tolist(), strict=True))

    def scan(self, text: str | None) -> tuple[int, list[dict], list[dict]]:
        """Number of words, names found and template spans of a text."""
        found = words(text)
        named, runs = [], []
        for first, end in self._stretches(found) if len(found) > 1 else ():
            state = length = 0
            for at in range(first, end):
                before = state, length
                state, length = self.automaton.step(state, length, found[at])
                if length <= before[1] >= LEAST_RUN:
                    runs.append((at, *before))
                for size, label in self.named.get(state, ()):
                    if length >= size:
                        named.append({"label": label, "first_word": at + 1 - size})
            if length >= LEAST_RUN:
                runs.append((end, state, length))
        return len(found), named, self._spans(runs)

    def _spans(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Chain runs, given by end, state and length, into the best span of each place and template."""
        #: By template: the chains that may go on, as (end in text, end in template, start, words covered).
        open_chains: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for end, state, length in runs:
            for template, place in self.automaton.ends[state]:
                if template >= len(self.sizes):
                    continue
                chains = open_chains[template]
                chains[:] = [c for c in chains if end - length - c[0] <= MOST_GAP]
                start, covered = end - length, length
                for text_end, template_end, chain_start, chain_covered in chains:
                    new = min(length, end - text_end, place - template_end)
                    if new > 0 and place - length - template_end <= MOST_GAP and chain_covered + new > covered:
                        start, covered = chain_start, chain_covered + new
                chains.append((end, place, start, covered))
                if covered >= best.get((template, start), (0, 0))[0]:
                    best[template, start] = covered, end
        spans = []
        for (template, start), (covered, end) in sorted(best.items()):
            share = covered / self.sizes[template]
            if share >= LEAST_SHARE:
                label = self.labels[template]
                spans.append({"label": label, "first_word": start, "words": end - start, "share": share})
        return spans


def licence_spans(
    documents: DataFrame,
    templates: Mapping[str, list[str]] = TEMPLATES,
    names: Mapping[str, str] = NAMES,
) -> DataFrame:
    """``doc_id, n_words, named, spans``, one row for each row of ``documents``.

    ``named`` lists every place where a licence's name stands; ``spans`` lists the places of
    templates with the number of words and the share of the template that they cover.  Words
    count from 0.  Null and empty texts have no words and empty lists; texts of any length are
    scanned in one pass; repeated rows are scanned each; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_words long, named array<struct<label: string, first_word: bigint>>, "
        "spans array<struct<label: string, first_word: bigint, words: bigint, share: double>>"
    )

    def start() -> Callable[[list, list], dict]:
        scanner = LicenceScanner(templates, names)

        def handle(ids: list, texts: list) -> dict:
            n_words, named, spans = zip(*map(scanner.scan, texts), strict=True)
            return {"doc_id": ids, "n_words": n_words, "named": named, "spans": spans}

        return handle

    return map_columns(documents.select("doc_id", "text"), schema, start)


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences of all ``documents``: names and templates found, and how sure the finding is.

    ``score`` is the largest share of a template that the text has; a licence that is only
    named scores ``NAMED_SCORE``.
    """
    places, named = F.col("named.first_word"), F.col("named.label")
    return licence_spans(load_table(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        _listed(named).alias("base_labels"),
        _listed(F.concat(named, F.col("spans.label"))).alias("labels"),
        F.greatest(
            F.coalesce(F.array_max("spans.share"), F.lit(0.0)), F.when(F.size("named") > 0, NAMED_SCORE).otherwise(0.0)
        ).alias("score"),
    )
