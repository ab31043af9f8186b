"""Collapse cumulative conversation logs to their longest versions, then render them.

Chat services often log the whole conversation again after every turn.  A rolling hash
over each conversation's turns identifies every prefix, so a conversation that is the
beginning of a longer one, or a copy of another, is found by equality of one hash and
left out before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.session import cut_lineage, load_table

#: Turn numbers per block that is hashed at once, and turns per rendered part.
BLOCK_TURNS = 1024
#: Text before and after a turn's content; ``{role}`` stands for the speaker.
TURN_START, TURN_END = "<|im_start|>{role}\n", "<|im_end|>\n"


#: Bits of ``monotonically_increasing_id()`` below the partition's number.
_PLACE_BITS = 33


def _turn_block() -> Column:
    """The block of a turn's number; turns without one come before all others."""
    return F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(2**63)))


def _hashes(*columns: str) -> list[Column]:
    """Two independent 64-bit hashes of some columns, ``one`` and ``two``."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\0null")) for c in columns]
    return [F.xxhash64(F.lit(salt), *values).alias(name) for salt, name in ((1, "one"), (2, "two"))]


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """One row per turn with the hash of the conversation up to and including it.

    Columns ``conv_id, turn, one, two``: two independent 64-bit hashes.  A turn's own hash
    covers its number, role and text; the rolling hash is their exclusive-or, which is
    associative, so long conversations are hashed in blocks that are then combined.  Turns
    with the same number count as one step; a row logged twice counts once.
    """
    own = conversations.select("conv_id", "turn", *_hashes("turn", "role", "text")).distinct()
    steps = own.groupBy("conv_id", "turn").agg(
        F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two")
    )
    steps = steps.withColumn("block", _turn_block())
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        steps.groupBy("conv_id", "block")
        .agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
        .select(
            F.col("conv_id").alias("c"),
            F.col("block").alias("b"),
            *(F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"{h}_before") for h in ("one", "two")),
        )
    )
    inside = (
        Window.partitionBy("conv_id", "block")
        .orderBy(F.asc_nulls_first("turn"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = steps.join(blocks, steps["conv_id"].eqNullSafe(blocks["c"]) & (F.col("block") == F.col("b")))
    return joined.select(
        "conv_id",
        "turn",
        *(F.bit_xor(h).over(inside).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in ("one", "two")),
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns, copies`` of the conversations that no longer one begins with.

    Of equal conversations the smallest ``conv_id`` stays, with their number in
    ``copies``.  Rows without a ``conv_id`` form one conversation of their own.
    """
    prefixes = turn_prefixes(conversations)
    ends = prefixes.groupBy("conv_id").agg(
        F.max(F.struct("turn", "one", "two")).alias("last"),
        F.count("*").alias("turns"),
    )
    whole = ends.groupBy(F.col("last.one").alias("one"), F.col("last.two").alias("two")).agg(
        F.min("conv_id").alias("conv_id"), F.min("turns").alias("turns"), F.count("*").alias("copies")
    )
    # A prefix is proper if its conversation goes on after it.
    final = ends.select(F.col("conv_id").alias("c"), F.col("last.turn").alias("last_turn"))
    proper = (
        prefixes.join(final, prefixes["conv_id"].eqNullSafe(final["c"]))
        .where(~F.col("turn").eqNullSafe(F.col("last_turn")))
        .select("one", "two")
        .distinct()
    )
    return whole.join(proper, ["one", "two"], "left_anti").select("conv_id", "turns", "copies")


def _parts(rows: DataFrame) -> DataFrame:
    """``one, two, part`` for distinct rows ``conv_id, turn, one, two``.

    A part holds ``BLOCK_TURNS`` rows that follow each other in their conversation, the last
    one the rest.  All rows are sorted in ranges; a row's position is the number of its
    conversation's rows in earlier ranges plus its place among those in its own.  So no task
    gathers a conversation, whatever its turn numbers are.
    """
    order = ["conv_id", "turn", "one", "two"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range bounds come from a sample, so counts and places are taken from one written copy.
    ranged = cut_lineage(ranged.select("conv_id", "one", "two", F.monotonically_increasing_id().alias("place")))
    ranged = ranged.withColumn("range", F.shiftright("place", _PLACE_BITS))
    earlier = Window.partitionBy("c").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(F.col("conv_id").alias("c"), F.col("range").alias("r"))
        .agg(F.min("place").alias("first"), F.count("*").alias("rows"))
        .select("c", "r", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    )
    position = F.col("before") + F.col("place") - F.col("first")
    return ranged.join(starts, (F.col("range") == F.col("r")) & F.col("conv_id").eqNullSafe(F.col("c"))).select(
        "one", "two", F.floor(position / BLOCK_TURNS).cast("int").alias("part")
    )


def render(conversations: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """``conv_id, part, turns, text``: turns written out with role markers, in order.

    Conversations of up to ``BLOCK_TURNS`` turns have one part; the texts of longer ones
    are continued in further parts.  Turns with the same number, or none, are turns of their
    own if they differ; which of them come in an earlier part is up to their hashes.  Markers
    that occur inside a turn's own text or role are broken up with a space, and line breaks in
    a role are spaces, so that neither can pose as a turn.  An empty table gives no rows, other
    columns are ignored.  A null text is an empty turn, a null role is ``user``.  With ``kept``, only
    conversations whose id is in its column ``kept_id`` are rendered.
    """
    before, after = TURN_START.split("{role}")
    content = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    role = F.replace(F.translate(F.coalesce("role", F.lit("user")), "\r\n", "  "), F.lit("<|"), F.lit("< |"))
    turn = F.concat(F.lit(before), role, F.lit(after), content, F.lit(TURN_END))
    said = conversations.select("conv_id", "turn", turn.alias("said"))
    said = said.select("*", *_hashes("conv_id", "turn", "said"))
    rows = said.select("conv_id", "turn", "one", "two").distinct()
    if kept is not None:
        rows = rows.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return (
        said.dropDuplicates(["one", "two"])
        .join(_parts(rows), ["one", "two"])
        .groupBy("conv_id", "part")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "said"))).alias("said"))
        .select("conv_id", "part", F.size("said").alias("turns"), F.array_join("said.said", "").alias("text"))
    )


def collapse_and_render(conversations: DataFrame) -> DataFrame:
    """Render only the maximal conversations of a log."""
    return render(conversations, maximal_conversations(conversations).select(F.col("conv_id").alias("kept_id")))


def conversation_texts(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of all ``conversations``, prefixes and copies left out."""
    return collapse_and_render(load_table(spark, root, "conversations"))
