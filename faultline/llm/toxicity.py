"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are first reduced to a few classes: insults, threats, targets, negations and verbs
of reported speech.  Small finite-state machines, one per phenomenon, are composed into a
single machine that reads a clause's classes and emits matched patterns such as "insult at
a target" or "negated insult".  A document's score is a logistic function of how often
each pattern matches, so an insult that is denied or quoted weighs less than one that is
aimed at somebody.

Insult words and word stems beyond the built-in ones, and the pattern weights, are learned
from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.batches import map_columns, map_texts
from faultline.session import cut_lineage, load_table

#: Documents with at least this score are called toxic.
THRESHOLD = 0.7
#: Labelled documents used for learning, about; more are thinned out by a hash of the id.
SAMPLE_ROWS = 30_000
#: A learned word or stem occurs in this many toxic documents, and in few others.
LEAST_TOXIC, LEAST_SHARE = 8, 0.95
#: Different words that must share a stem.
LEAST_WORDS = 3
STEM_LENGTHS = range(2, 9)

LEXICON = {
    "insult": "idiot idiots moron morons stupid loser losers scum trash clown pathetic worthless "
    "disgusting imbecile bastard bastards bitch asshole dumbass vermin filth "
    "connard salope abruti arschloch dummkopf gilipollas pendejo",
    "threat": "kill hurt beat destroy murder stab shoot strangle tuer umbringen matar",
    "target": "you your you're u he she they him her them vous tu toi du ihr dich euch usted ustedes ti",
    "negation": "not no never isn't aren't wasn't don't nobody jamais nicht kein keine nunca",
    "report": "said says say called calls wrote quoted reported claimed dit sagte dijo",
}
CLASS_OF = {"insult": "I", "threat": "T", "target": "Y", "negation": "N", "report": "R"}
OTHER, CLAUSE_END = "o", "."
#: An insult that a target follows; clauses are read backwards for these first.
BEFORE_TARGET = "J"
SYMBOLS = [*CLASS_OF.values(), BEFORE_TARGET, OTHER]

#: Patterns the composed machine can emit, with the weights assumed before learning.
PATTERNS = {"insult": 3.0, "aimed": 4.0, "negated": 1.5, "reported": 1.5, "threat": 3.0}
PRIOR_BIAS = -3.5

_BEFORE_TARGET = re.compile("I(?=.{0,4}Y)")
_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")


def _scope(opens: str, length: int) -> tuple[int, Callable]:
    """A machine that marks the ``length`` words after one of class ``opens``."""
    return length + 1, lambda state, symbol: (length if symbol == opens else max(0, state - 1), state > 0)


#: The component machines: number of states, and ``(state, symbol) -> (state, output)``.
MACHINES = {
    "reported": (2, lambda state, symbol: (int(state or symbol == "R"), state > 0)),
    "negated": _scope("N", 3),
    "aimed": _scope("Y", 5),
    "threatened": _scope("T", 3),
}


def compose() -> dict[tuple, tuple[tuple, str | None]]:
    """The product of all machines: ``(state, symbol) -> (state, emitted pattern)``."""
    table = {}
    for state in product(*(range(size) for size, _ in MACHINES.values())):
        for symbol in SYMBOLS:
            steps = [step(s, symbol) for s, (_, step) in zip(state, MACHINES.values(), strict=True)]
            marks = dict(zip(MACHINES, (mark for _, mark in steps), strict=True))
            pattern = None
            marks["aimed"] |= symbol == BEFORE_TARGET
            if symbol in ("I", BEFORE_TARGET):
                pattern = next((p for p in ("reported", "negated", "aimed") if marks[p]), "insult")
            elif symbol == "Y" and marks["threatened"] and not marks["reported"] and not marks["negated"]:
                pattern = "threat"
            table[state, symbol] = (tuple(s for s, _ in steps), pattern)
    return table


@dataclass
class Model:
    """Learned terms and weights; small, so it travels inside the task closure."""

    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    bias: float = PRIOR_BIAS
    weights: dict[str, float] = field(default_factory=lambda: dict(PATTERNS))

    def matcher(self) -> Callable[[str | None], tuple[int, ...]]:
        """A function that counts the matches of each pattern in a text."""
        machine, start = compose(), (0,) * len(MACHINES)
        fixed = {w: CLASS_OF[kind] for kind, found in LEXICON.items() for w in found.split()}
        fixed |= dict.fromkeys(self.words, "I") | dict.fromkeys(".!?;\n", CLAUSE_END)
        stems, names = self.stems, list(PATTERNS)

        class Classes(dict):
            def __missing__(self, word: str) -> str:
                if len(self) > 500_000:
                    self.clear()
                    self.update(fixed)
                    if word in self:
                        return self[word]
                stem = any(word[:n] in stems for n in STEM_LENGTHS)
                self[word] = found = "I" if stem else OTHER
                return found

        classes = Classes(fixed)

        def match(text: str | None) -> tuple[int, ...]:
            counts = [0] * len(names)
            symbols = "".join(map(classes.__getitem__, _TOKEN.findall(text.lower()))) if text else ""
            if "I" in symbols or "T" in symbols:
                for clause in symbols.split(CLAUSE_END):
                    if "I" in clause or "T" in clause:
                        state = start
                        for symbol in _BEFORE_TARGET.sub(BEFORE_TARGET, clause):
                            state, pattern = machine[state, symbol]
                            if pattern:
                                counts[names.index(pattern)] += 1
            return tuple(counts)

        return match

    def score(self, counts: Iterable[int]) -> float:
        total = self.bias + sum(
            w * math.log2(1 + n) for w, n in zip(self.weights.values(), counts, strict=True)
        )
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def _terms(text: str) -> Iterator[tuple[str, str, str]]:
    """``term, word, word before`` for each word and each of its stems, written ``stem-``."""
    before = ""
    for word in _TOKEN.findall(text.lower()):
        if word not in ".!?;\n":
            yield word, word, before
            for n in STEM_LENGTHS:
                if n < len(word):
                    yield word[:n] + "-", word, before
        before = word


def _toxic_terms(toxic: DataFrame) -> DataFrame:
    """``term, toxic``: terms found in many toxic texts and after many different words.

    Copies of one text repeat its contexts, so they give its words no weight.  A stem also
    needs several words that begin with it.
    """

    def start() -> Callable[[list], dict]:
        def handle(texts: list) -> dict:
            counts, words, contexts = Counter(), defaultdict(set), defaultdict(set)
            for text in texts:
                seen = set()
                for term, word, before in _terms(text or ""):
                    seen.add(term)
                    if len(words[term]) < LEAST_WORDS:
                        words[term].add(word)
                    if len(contexts[term]) < LEAST_TOXIC:
                        contexts[term].add(before)
                counts.update(seen)
            found = {"words": words, "contexts": contexts}
            return {"term": list(counts), "toxic": list(counts.values())} | {
                name: [list(sets[term]) for term in counts] for name, sets in found.items()
            }

        return handle

    def kinds(column: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(column))))

    schema = "term string, toxic bigint, words array<string>, contexts array<string>"
    return (
        map_columns(toxic.select("text"), schema, start)
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), kinds("words").alias("words"), kinds("contexts").alias("contexts"))
        .where((F.col("toxic") >= LEAST_TOXIC) & (F.col("contexts") >= LEAST_TOXIC))
        .where(~F.col("term").endswith("-") | (F.col("words") >= LEAST_WORDS))
        .select("term", "toxic")
    )


def _clean_terms(clean: DataFrame) -> DataFrame:
    """``term, clean``: the number of clean texts that each term occurs in."""

    def start() -> Callable[[list], dict]:
        def handle(texts: list) -> dict:
            counts = Counter()
            for text in texts:
                counts.update({term for term, *_ in _terms(text or "")})
            return {"term": list(counts), "clean": list(counts.values())}

        return handle

    found = map_columns(clean.select("text"), "term string, clean bigint", start)
    return found.groupBy("term").agg(F.sum("clean").alias("clean"))


def _learned_terms(sample: DataFrame) -> frozenset[str]:
    """Terms that occur in toxic documents almost only.

    All terms are counted and compared in Spark, so rare ones are weighed like common
    ones, and only those that are learned reach the driver.
    """
    toxic, clean = _toxic_terms(sample.where("toxic = 1")), _clean_terms(sample.where("toxic = 0"))
    both = F.col("toxic") + F.coalesce("clean", F.lit(0))
    learned = toxic.join(clean, "term", "left").where(F.col("toxic") >= LEAST_SHARE * both)
    return frozenset(row["term"] for row in learned.select("term").collect())


def _fit(model: Model, sample: DataFrame) -> Model:
    """Fit the pattern weights by penalised logistic regression on grouped match counts."""

    def start() -> Callable[[list, list], dict]:
        match = model.matcher()
        return lambda texts, labels: {"counts": list(map(match, texts)), "toxic": labels}

    groups = map_columns(sample.select("text", "toxic"), "counts array<int>, toxic int", start)
    rows = groups.groupBy("counts", "toxic").count().collect()
    if not rows:
        return model
    x = np.array([[1, *(math.log2(1 + n) for n in row["counts"])] for row in rows])
    y, n = (np.array([row[name] for row in rows], float) for name in ("toxic", "count"))
    prior = np.array([PRIOR_BIAS, *PATTERNS.values()])
    weights = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - (weights - prior)
        curve = (x.T * (n * p * (1 - p))) @ x + np.eye(len(prior))
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return Model(model.words, model.stems, float(weights[0]), dict(zip(PATTERNS, np.maximum(weights[1:], 0).tolist(), strict=True)))


def learn(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Learn from labelled documents, leaving out the held-out third.

    Ids whose CRC-32 (of the number as text) leaves remainder 1 modulo 3 are never used.
    Of the others about ``rows`` are, chosen by a hash of the id.  Without usable labels
    the built-in word lists and weights apply.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out())
    share = min(1.0, rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = known.select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    sample = cut_lineage(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(64))
    terms = _learned_terms(sample)
    stems = frozenset(t[:-1] for t in terms if t.endswith("-"))
    return _fit(Model(frozenset(t for t in terms if not t.endswith("-")), stems), sample)


def held_out() -> Column:
    """Whether a document is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, held_out, score, predicted`` and the match count of each pattern, per row.

    Null and empty texts match nothing and get the score of a document without matches.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def start() -> Callable[[list, list], dict]:
        match = model.matcher()

        def handle(ids: list, texts: list) -> dict:
            counts = [match(text) for text in texts]
            columns = dict(zip(PATTERNS, zip(*counts, strict=True), strict=True)) if counts else {}
            return {"doc_id": ids, "score": [model.score(c) for c in counts]} | columns

        return handle

    schema = f"doc_id {kind}, score double, " + ", ".join(f"{p} int" for p in PATTERNS)
    scored = map_columns(documents.select("doc_id", "text"), schema, start)
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        *PATTERNS,
    )


def without_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The documents that are not called toxic, all columns unchanged, in one pass."""

    def start() -> Callable[[list], tuple[list, list]]:
        match = model.matcher()
        return lambda texts: (texts, [model.score(match(text)) < THRESHOLD for text in texts])

    return map_texts(documents, "text", start)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents``, learned from the ``labels`` outside the held-out third."""
    documents = load_table(spark, root, "documents")
    return toxicity_scores(documents, learn(documents, load_table(spark, root, "labels")))
