"""Quality rules written once per document into a bitmask ledger.

Every rule is evaluated in one pass over the text.  The ledger keeps the measurements and
one failure bit per rule, so a policy is only a mask: policies can be changed, compared
and ablated later without reading the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.session import load_table

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _per_word(column: str, percent: int) -> Column:
    return 100 * F.col(column) > percent * F.col("n_words")


#: Rule k fails with bit k.  Only append: stored ledgers keep the numbers.
RULES = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: _per_word("n_repeat_words", 50),
    "symbols": lambda: _per_word("n_symbols", 10),
    "duplicate_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
    "capitals": lambda: 100 * F.col("n_capitals") > 40 * F.col("word_chars"),
    "exclamations": lambda: _per_word("n_exclamations", 30),
    "word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words"))
    | (F.col("word_chars") > 15 * F.col("n_words")),
}
#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def rule_mask(*names: str) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(name) for name in names)


def _without(text: Column, characters: str) -> Column:
    """How many code points of ``text`` are in ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_window_words(frame: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 3-word windows that occur twice or more.

    Windows are compared by 64-bit hashes within one text.  Sorting them brings equal
    ones together; their positions then tell how many words they cover.
    """
    size = F.size("words")
    windows = F.slice(
        F.arrays_zip(
            F.col("words").alias("a"),
            F.slice("words", F.lit(2), size).alias("b"),
            F.slice("words", F.lit(3), size).alias("c"),
        ),
        F.lit(1),
        F.greatest(size - 2, F.lit(0)),
    )
    hashed = F.transform(
        windows,
        lambda w, i: F.struct(F.xxhash64(w["a"], w["b"], w["c"]).alias("hash"), i.alias("at")),
    )
    frame = frame.withColumn("windows", F.sort_array(hashed))
    neighbours = F.arrays_zip(
        F.col("windows").alias("one"), F.slice("windows", F.lit(2), F.size("windows")).alias("next")
    )
    equal = F.filter(neighbours, lambda w: w["one"]["hash"] == w["next"]["hash"])
    places = F.flatten(F.transform(equal, lambda w: F.array(w["one"]["at"], w["next"]["at"])))
    frame = frame.withColumn("places", F.sort_array(F.array_distinct(places)))
    covered = F.zip_with(
        "places",
        F.slice("places", F.lit(2), F.size("places")),
        lambda at, following: F.least(F.lit(3), F.coalesce(following - at, F.lit(3))),
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    return frame.withColumn("n_repeat_words", total).drop("windows", "places")


def quality_ledger(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, the measurements and ``fail_bits``.

    Words are runs of characters other than ASCII white space; lines count if they hold
    a word.  Null texts count as empty and fail ``few_words``.
    """
    text = F.coalesce("text", F.lit(""))
    pieces = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    measured = _repeated_window_words(
        documents.select(
            "doc_id",
            pieces.alias("words"),
            lines.alias("lines"),
            F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
            _without(text, SYMBOLS).cast("long").alias("n_symbols"),
            _without(text, "!").cast("long").alias("n_exclamations"),
            F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        )
    ).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").cast("long").alias("n_lines"),
        "n_capitals",
        "n_exclamations",
    )
    bits = F.lit(0).cast("long")
    for name, fails in RULES.items():
        bits = bits.bitwiseOR(F.when(fails(), F.lit(rule_mask(name))).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("fail_bits", bits)


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("fail_bits").bitwiseAND(F.lit(rule_mask(*POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents it fails, and documents that only it rejects.

    Columns ``rule, failed, rescued``: leaving the rule out of the policy would keep
    ``rescued`` more documents.  The ledger is first reduced to one row per bit pattern.
    """
    names = POLICIES[policy]
    patterns = ledger.groupBy(
        F.col("fail_bits").bitwiseAND(F.lit(rule_mask(*names))).alias("bits")
    ).agg(F.count("*").alias("documents"))
    rules = F.explode(
        F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(rule_mask(n)).alias("bit")) for n in names))
    ).alias("r")

    def documents(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0))

    return (
        patterns.select("bits", "documents", rules)
        .groupBy("r.rule")
        .agg(
            documents(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("failed"),
            documents(F.col("bits") == F.col("r.bit")).alias("rescued"),
        )
    )


def document_quality(spark: SparkSession, root: str, policy: str = "v1") -> DataFrame:
    """The ledger of all ``documents`` with the verdicts of the base rules and of a policy."""
    ledger = quality_ledger(load_table(spark, root, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes(policy)).alias("kept"),
        "n_lines",
        "n_capitals",
        "n_exclamations",
        "fail_bits",
    )
