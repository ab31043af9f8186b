"""Document likelihood under a subword lattice, next to a plain word model.

The pieces of an existing subword vocabulary get probabilities from the words of the training
documents.  A word's probability is the sum over all ways to cut it into pieces, computed by
a forward recursion in log space; a word seen in training is also a piece of its own.  A
document's probability is the product over its words and its end.

Word statistics are gathered over the whole corpus in one table with a row per distinct
word.  The most frequent words, a bounded number, are broadcast; only the rest is joined.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from faultline.llm.batches import BATCH_ROWS, map_columns
from faultline.session import cut_lineage, load_table

#: A word with more than one in so many of all tokens is held in every task, so this is also
#: the most that there can be; any other word is looked up by a join.
FREQUENT_SHARE = 1_000_000
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 300_000
#: Added to the count of each word in the plain model, and of each piece in the lattice.
ADDED = 0.1
#: Taken from the count of each seen word, and given to words spelled by pieces.
DISCOUNT = 0.5

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SPACE = "▁"


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, A-Z in lower case."""
    return text.encode().translate(_LOWER).split() if text else []


def held_out() -> Column:
    """A tenth of the documents, by a checksum of the id, is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, count``: occurrences in training documents, 0 for words of held-out ones only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counts() -> pa.RecordBatch:
            columns = [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "count"])

        for batch in batches:
            for text, kept in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kept:
                    found.update(dict.fromkeys(words(text), 0))
                else:
                    found.update(words(text))
                if len(found) > COUNTED_WORDS:
                    yield counts()
        yield counts()

    counted = documents.select("text", held_out().alias("held_out")).mapInArrow(run, "word string, count bigint")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


class Lattice:
    """Piece probabilities of a vocabulary, and the marginal likelihood of words."""

    def __init__(self, pieces: dict[str, float], unknown: list[float], tokens: int = 0, distinct: int = 0):
        self.pieces, self.bytes, self.tokens = pieces, unknown, tokens
        self.longest = max(map(len, pieces), default=1)
        #: Log probability that a word is spelled by pieces.
        self.spelled = math.log(DISCOUNT * distinct / tokens) if tokens else 0.0

    def log10(self, word: str, count: int = 0) -> float:
        """Log probability of ``word``, seen ``count`` times, summed over all segmentations.

        A character that is no piece is spelled by the pieces of its bytes.
        """
        text, known = _SPACE + word, self.pieces.get
        incoming: list[list[float]] = [[] for _ in range(len(text) + 1)]
        incoming[0].append(self.spelled)
        if count:
            incoming[-1].append(math.log((count - DISCOUNT) / self.tokens))
        for at in range(len(text)):
            terms = incoming[at]
            if not terms:
                continue
            here = terms[0]
            if len(terms) > 1:
                top = max(terms)
                here = top + math.log(sum(math.exp(t - top) for t in terms))
            incoming[at] = []
            for end in range(at + 1, min(at + self.longest, len(text)) + 1):
                score = known(text[at:end])
                if score is not None:
                    incoming[end].append(here + score)
                elif end == at + 1:
                    incoming[end].append(here + sum(self.bytes[b] for b in text[at].encode()))
        terms = incoming[-1]
        top = max(terms)
        return (top + math.log(sum(math.exp(t - top) for t in terms))) / math.log(10)


def fit_lattice(counts: DataFrame, model_file: str, tokens: int, distinct: int) -> Lattice:
    """Piece probabilities from the vocabulary's own segmentation of every distinct word.

    Each word counts once, because pieces have to spell words that are new or rare.  At
    most one row per piece reaches the driver.
    """
    from sentencepiece import SentencePieceProcessor

    def start() -> Callable[[list, list], dict]:
        processor = SentencePieceProcessor(model_file=model_file)

        def handle(found: list) -> dict:
            pieces = Counter(chain.from_iterable(processor.encode(found, num_threads=1)))
            return {"piece": list(pieces), "count": list(pieces.values())}

        return handle

    used = map_columns(counts.where("count > 0").select("word"), "piece int, count bigint", start)
    totals = {r["piece"]: r["count"] for r in used.groupBy("piece").agg(F.sum("count").alias("count")).collect()}
    processor = SentencePieceProcessor(model_file=model_file)
    size = processor.get_piece_size()
    total = math.log(sum(totals.values()) + ADDED * size)
    pieces, spelled = {}, [0.0] * 256
    for piece in range(size):
        score = math.log(totals.get(piece, 0) + ADDED) - total
        if processor.is_byte(piece):
            spelled[int(processor.id_to_piece(piece)[1:-1], 16)] = score
        elif not processor.is_control(piece) and not processor.is_unknown(piece):
            pieces[processor.id_to_piece(piece)] = score
    return Lattice(pieces, spelled, tokens, distinct)


def likelihoods(documents: DataFrame, model_file: str) -> DataFrame:
    """Scores of every row of ``documents`` under both models, learned from the same rows.

    Columns: ``doc_id``, ``held_out``; ``n_tokens`` (words and one end), ``n_known`` (those
    that occur in training documents), ``train_tokens`` (all of them there); ``base_score``
    of the plain word model and ``score`` of the lattice, both log10 probabilities of the
    whole text.  Null texts count as empty: only their end is scored.
    """
    counts = cut_lineage(word_counts(documents))
    ends = documents.where(~held_out()).count()
    n, v = counts.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    n, v = n + ends, v + (ends > 0)
    lattice = fit_lattice(counts, model_file, n, v)
    end_score = math.log10((ends + ADDED) / (n + ADDED))

    def start() -> Callable[[list, list], dict]:
        return lambda found, numbers: {"word": found, "count": numbers, "lattice": list(map(lattice.log10, found, numbers))}

    scored = cut_lineage(map_columns(counts, "word string, count bigint, lattice double", start))
    frequent = scored.where(F.col("count") > n / FREQUENT_SHARE).collect()
    shared = documents.sparkSession.sparkContext.broadcast(
        {r["word"].encode(): (r["count"] > 0, math.log10(r["count"] + ADDED), r["lattice"]) for r in frequent}
    )
    schema = "row bigint, doc_id {}, held_out boolean, word string, n bigint, known bigint, base double, lattice double"
    schema = schema.format(documents.schema["doc_id"].dataType.simpleString())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums per document, and one per word that is still to be joined."""
        table = shared.value.get
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                out: list[tuple] = []
                for row, doc, kept, text in zip(*(c.to_pylist() for c in batch.slice(at, BATCH_ROWS).columns), strict=True):
                    size, known, base, total = 1, int(ends > 0), math.log10(ends + ADDED), end_score
                    for word, number in Counter(words(text)).items():
                        size += number
                        if found := table(word):
                            known += number * found[0]
                            base += number * found[1]
                            total += number * found[2]
                        else:
                            out.append((row, None, None, word, number, None, None, None))
                    # No word holds a space, so this row is joined to nothing, and spreads well.
                    out.append((row, doc, kept, f" {row}", size, known, base, total))
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
                )

    arrow = to_arrow_schema(_parse_datatype_string(schema))
    parts = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", held_out().alias("held_out"), "text"
    ).mapInArrow(look_up, schema)
    rare = scored.select(F.col("word").alias("w"), "count", F.col("lattice").alias("word_lattice"))
    joined = parts.join(rare, parts["word"] == rare["w"], "left")
    own = F.col("held_out").isNotNull()
    size = F.sum(F.when(own, F.col("n")))
    base = F.sum(F.coalesce("base", F.col("n") * F.log10(F.col("count") + F.lit(ADDED))))
    return (
        joined.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("held_out").alias("held_out"),
            size.alias("n_tokens"),
            F.sum(F.coalesce("known", F.when(F.col("count") > 0, F.col("n")).otherwise(0))).alias("n_known"),
            F.lit(n).cast("long").alias("train_tokens"),
            (base - size * math.log10(n + ADDED * (v + 1))).alias("base_score"),
            F.sum(F.coalesce("lattice", F.col("n") * F.col("word_lattice"))).alias("score"),
        )
        .drop("row")
    )


def document_likelihoods(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Likelihoods of all ``documents``; the vocabulary defaults to the 32k pieces in the
    folder ``TOKENIZER_DIR`` names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return likelihoods(load_table(spark, root, "documents"), model_file)
