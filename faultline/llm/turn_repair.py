"""Repair conversations whose turns do not alternate as a chat model expects.

A sound conversation opens with at most one system turn and continues in pairs of a user's
turn and the assistant's answer.  A repair walks the turns in order and keeps, reroles or
deletes each, inserting empty turns where a speaker is missing.  The cheapest repair is the
shortest path through a graph with a node for each turn and speaker.

A path's weight is one whole number.  Its high digits are the cost; the low ones spell the
path's audit, one digit for each edit from the left, in the order of the alphabet, with zeros
after the last.  So the smallest number is the cheapest path, and among equal ones that with
the first audit.  Edits are inserted only before a turn or at the very end, therefore no audit
of the same turns is the beginning of another.  That lets a long conversation be walked in
blocks: after each, the order of the paths so far stands for all their letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from faultline.llm.batches import BATCH_ROWS

#: Costs of the edits, and of leaving a truncated turn in place.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Edits in the order of their letters; a letter's digit is its place, from 1.
EDITS = "DIKR"
#: What can be wrong with a turn, by the first that applies.
FAULTS = ("", "blank", "duplicate", "truncated")
SENTENCE_ENDS = (".", "!", "?")
SPACES = " \t\n\x0b\f\r"
#: Turns per block.
BLOCK = 64

_BITS = 3
#: A block has at most two letters for each turn, and one more where the conversation ends.
_SLOTS = 2 * BLOCK + 1
#: The digit above a block's letters orders the paths that lead to it.
_RANK = _BITS * _SLOTS
_COST = _RANK + _BITS

#: What was said last: nothing, or a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_PAIRS = {"su", "ua", "au"}

REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def _speaker(state: int) -> int:
    """Who must speak after ``state`` if the turn is made up."""
    return ASSISTANT if state == USER else USER


def _moves(initial: str, fault: int) -> list[tuple[int, int, int, int, int]]:
    """Edges of one turn: ``from, to, cost, letters as digits, number of letters``."""
    found = []
    for origin in range(4):
        for start, price, digits, size in ((origin, 0, 0, 0), (_speaker(origin), INSERT, 2, 1)):
            ways = [(start, DELETE, "D")]
            if FAULTS[fault] not in ("blank", "duplicate"):
                extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
                ways.append((_speaker(start), REROLE + extra, "R"))
                if start in _NEXT.get(initial, {}):
                    ways.append((_NEXT[initial][start], extra, "K"))
            for end, cost, letter in ways:
                both = digits << _BITS | EDITS.index(letter) + 1
                found.append((origin, end, (price + cost) << _COST, both, size + 1))
    return found


MOVES = {(initial, fault): _moves(initial, fault) for initial in ("s", "u", "a", "") for fault in range(4)}


class Repair:
    """The cheapest repair of one conversation, given turn by turn.

    Turns are held back only until all paths still open agree on them.
    """

    def __init__(self):
        #: By state: weight, letters in this block, state at the block's start.
        self.paths = {START: (0, 0, START)}
        self.turns: list[tuple[str, str] | None] = []
        self.blocks: list[tuple[list, dict[int, tuple[int, str]]]] = []
        self.look_back = 1
        self.state, self.audit, self.lines, self.sha = START, [], 0, hashlib.sha256()

    def add(self, role: str, text: str, fault: int) -> None:
        paths, best = self.paths, {}
        initial = role[:1]
        for origin, end, cost, digits, size in MOVES[initial if initial in _NEXT else "", fault]:
            if origin in paths:
                weight, letters, first = paths[origin]
                letters += size
                weight += cost + (digits << _BITS * (_SLOTS - letters))
                if end not in best or weight < best[end][0]:
                    best[end] = weight, letters, first
        self.paths = best
        self.turns.append(None if FAULTS[fault] in ("blank", "duplicate") else (role, text))
        if len(self.turns) == BLOCK:
            self._close_block()

    def _close_block(self) -> None:
        ends, low = {}, {}
        for state, (weight, letters, first) in self.paths.items():
            low[state] = weight & (1 << _COST) - 1
            places = range(_SLOTS - 1, _SLOTS - 1 - letters, -1)
            ends[state] = first, "".join(EDITS[(weight >> _BITS * at & 7) - 1] for at in places)
        order = sorted(low, key=low.get)
        self.paths = {
            state: ((weight >> _COST) << _COST | order.index(state) << _RANK, 0, state)
            for state, (weight, _, _) in self.paths.items()
        }
        self.blocks.append((self.turns, ends))
        self.turns = []
        if len(self.blocks) >= self.look_back:
            self._write_settled(set(self.paths))
            self.look_back = 2 * len(self.blocks) + 1

    def _write_settled(self, states: set[int]) -> None:
        """Write the blocks up to the last boundary that all ``states`` come through in one."""
        settled = len(self.blocks)
        while settled and len(states) > 1:
            settled -= 1
            states = {self.blocks[settled][1][state][0] for state in states}
        state, chosen = min(states), []
        for turns, ends in reversed(self.blocks[:settled]):
            chosen.append((turns, ends[state][1]))
            state = ends[state][0]
        for turns, letters in reversed(chosen):
            self._write(turns, letters)
        del self.blocks[:settled]

    def _write(self, turns: list[tuple[str, str] | None], letters: str) -> None:
        self.audit.append(letters)
        rest = iter(turns)
        for letter in letters:
            role, text = ("", "") if letter == "I" else next(rest) or ("", "")
            if letter == "D":
                continue
            if letter == "K":
                self.state = _NEXT[role[:1]][self.state]
            else:
                self.state = _speaker(self.state)
                role = _NAMES[self.state]
            self.sha.update((("\n" if self.lines else "") + f"{role}:{text}").encode())
            self.lines += 1

    def finish(self) -> tuple[int, str, str]:
        """Cost, audit and the hash of the repaired turns."""
        if USER in self.paths:
            weight, letters, first = self.paths[USER]
            weight += (INSERT << _COST) + (2 << _BITS * (_SLOTS - letters - 1))
            if ASSISTANT not in self.paths or weight < self.paths[ASSISTANT][0]:
                self.paths[ASSISTANT] = weight, letters + 1, first
        last = min((s for s in (START, ASSISTANT) if s in self.paths), key=lambda s: self.paths[s][0])
        self.paths = {last: self.paths[last]}
        cost = self.paths[last][0] >> _COST
        self.look_back = 0
        self._close_block()
        return cost, "".join(self.audit), self.sha.hexdigest()


class _Report:
    """What one conversation's turns add up to, given in order."""

    def __init__(self):
        self.repair, self.counts, self.illegal = Repair(), [0] * len(FAULTS), 0
        self.before = self.first = self.last = None
        self.numbers = 0

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self.counts[fault] += 1
        if self.before is not None and self.before + role[:1] not in _PAIRS:
            self.illegal += 1
        self.before = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        self.repair.add(role, text, fault)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (gaps, *self.counts[1:], self.illegal, *self.repair.finish())


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``: each turn's first fault, as its place in ``FAULTS``.

    A turn is blank without any character but spaces, a duplicate if an earlier turn of its
    conversation has its role and text, and truncated if it does not end a sentence.
    """
    filled = turns.select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    same = [F.xxhash64(F.lit(salt), "role", "text") for salt in (1, 2)]
    earlier = Window.partitionBy("conv_id", *same).orderBy(F.asc_nulls_first("turn"))
    said = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(said == "", 1)
        .when(F.row_number().over(earlier) > 1, 2)
        .when(~F.substring(said, -1, 1).isin(*SENTENCE_ENDS), 3)
        .otherwise(0)
    )
    return filled.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns are taken
    by number, those without one first, equal numbers by role and text.  A null role or text
    counts as one space, rows without a ``conv_id`` are one conversation.  Columns:

    * ``gaps``: turn numbers missing between the first and the last,
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault,
    * ``illegal``: neighbours that may not follow each other,
    * ``cost`` and ``audit`` of the repair: a letter each for turns (k)ept, (r)eroled,
      (d)eleted and (i)nserted, in capitals,
    * ``repaired_sha256`` of the repaired turns as ``role:text`` lines.

    ``expected`` names in ``conv_id`` conversations to report even if they have no turn left:
    all counts are zero, the audit is empty.  An empty table gives no rows.

    All turns of a conversation pass through one task, because a hash reads its text in
    order; they are streamed from sorted partitions, whatever their number.
    """
    kind = StructType([StructField("conv_id", turns.schema["conv_id"].dataType), *_parse_datatype_string(REPORT)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, done = to_arrow_schema(kind), []
        current, report = None, None

        def batch() -> pa.RecordBatch:
            columns = zip(*done, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(values, f.type) for values, f in zip(columns, arrow, strict=True)], schema=arrow
            )

        for rows in batches:
            for at in range(0, rows.num_rows, BATCH_ROWS):
                for conv_id, *turn in zip(
                    *(c.to_pylist() for c in rows.slice(at, BATCH_ROWS).columns), strict=True
                ):
                    if report is None or conv_id != current:
                        if report is not None:
                            done.append((current, *report.row()))
                        current, report = conv_id, _Report()
                    report.add(*turn)
                if len(done) >= BATCH_ROWS:
                    yield batch()
                    done.clear()
        if report is not None:
            done.append((current, *report.row()))
            yield batch()

    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "text", "fault")]
    found = with_faults(turns).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, kind)
    if expected is None:
        return found
    names = expected.select(F.col("conv_id").alias("expected_id")).distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return names.join(found, F.col("expected_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("expected_id").alias("conv_id"),
        *(F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in found.columns[1:]),
    )
