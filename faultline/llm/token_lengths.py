"""Exact histogram of encoded document lengths, and what it says about context limits.

Documents are counted per encoded length, which leaves one small row per distinct
length.  Suffix sums over those rows then answer, for every context limit, how many
documents fit, how many are cut, and how many tokens remain.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.batches import map_columns
from faultline.session import cut_lineage, load_table

#: Split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The encoder's regex engine overflows on white space runs of several 100,000 characters.
LONG_TEXT = 100_000
#: Lengths per block of the two-level suffix sums.
BLOCK = 4096


def token_counter(rank_file: str) -> Callable[[str], int]:
    """A function that counts a text's tokens under a byte-level BPE rank file."""
    import regex
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    pieces = regex.compile(SPLIT_PATTERN)
    long_blank = re.compile(r"\s{%d}" % LONG_TEXT)

    def count(text: str) -> int:
        if len(text) > LONG_TEXT and long_blank.search(text):
            found = (piece[0].encode() for piece in pieces.finditer(text))
            return sum(len(encoding._encode_single_piece(piece)) for piece in found)
        return len(encoding.encode_ordinary(text))

    return count


def encoded_lengths(texts: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """One row ``length`` per row of ``texts``: its token count, 0 for null or empty texts.

    Lone surrogates cannot occur in Spark strings, so every text can be encoded.
    """

    def start() -> Callable[[list], dict]:
        count = token_counter(rank_file)
        return lambda texts: {"length": [count(t) if t else 0 for t in texts]}

    return map_columns(texts.select(F.col(text)), "length bigint", start)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Documents per distinct length; counted on the map side before the shuffle."""
    return lengths.groupBy("length").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Answers for the context limit equal to each length that occurs.

    Columns: ``context_limit``; ``documents`` and ``tokens`` of exactly that length;
    ``documents_within`` and ``tokens_within`` (length up to the limit);
    ``documents_cut`` (longer); ``tokens_kept`` when longer documents are truncated to
    the limit; ``tokens_lost`` by that truncation; ``quantile``, the share of documents
    within the limit.  An empty histogram gives no rows.

    The sums run in two levels, over blocks of lengths and inside each block, so no
    task holds all lengths.
    """
    counts = histogram.select(
        F.col("length").alias("context_limit"),
        "documents",
        (F.col("length") * F.col("documents")).alias("tokens"),
        F.floor(F.col("length") / BLOCK).alias("block"),
    )
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = (
        counts.groupBy("block")
        .agg(F.sum("documents").alias("n"), F.sum("tokens").alias("t"))
        .select(
            "block",
            F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("n_beyond"),
            F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("t_beyond"),
            F.sum("n").over(every).alias("n_all"),
            F.sum("t").over(every).alias("t_all"),
        )
    )
    inside = (
        Window.partitionBy("block")
        .orderBy(F.desc("context_limit"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def beyond(column: str, outside: str) -> Column:
        return F.coalesce(F.sum(column).over(inside), F.lit(0)) + F.col(outside)

    cut, cut_tokens = F.col("documents_cut"), F.col("tokens_cut")
    kept = F.col("t_all") - cut_tokens + cut * F.col("context_limit")
    return (
        counts.join(blocks, "block")
        .withColumn("documents_cut", beyond("documents", "n_beyond"))
        .withColumn("tokens_cut", beyond("tokens", "t_beyond"))
        .select(
            "context_limit",
            "documents",
            "tokens",
            (F.col("n_all") - cut).alias("documents_within"),
            (F.col("t_all") - cut_tokens).alias("tokens_within"),
            "documents_cut",
            kept.alias("tokens_kept"),
            (F.col("t_all") - kept).alias("tokens_lost"),
            ((F.col("n_all") - cut) / F.col("n_all")).alias("quantile"),
        )
    )


def at_limit(limits: DataFrame, limit: int) -> DataFrame:
    """One row of totals for any ``limit``, also one that no document has as its length."""
    below = F.col("context_limit") <= limit
    within, total = F.sum(F.when(below, F.col("documents"))), F.sum("documents")
    tokens = F.sum(F.least("context_limit", F.lit(limit)) * F.col("documents"))
    return limits.agg(
        F.coalesce(within, F.lit(0)).alias("documents_within"),
        F.coalesce(total - F.coalesce(within, F.lit(0)), F.lit(0)).alias("documents_cut"),
        F.coalesce(tokens, F.lit(0)).alias("tokens_kept"),
    )


def length_at_quantile(limits: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of all documents do not exceed."""
    return limits.where(F.col("quantile") >= share).agg(F.min("context_limit").alias("length"))


def document_context_limits(
    spark: SparkSession, root: str, rank_file: str | None = None
) -> DataFrame:
    """Context-limit answers over all ``documents``; the rank file defaults to the
    50k byte-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    lengths = encoded_lengths(load_table(spark, root, "documents"), rank_file)
    return context_limits(cut_lineage(length_histogram(lengths)))
