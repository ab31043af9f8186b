"""The cheapest repair of a conversation, against a search through all repairs."""

import hashlib
import heapq
import random

import pytest

from faultline.llm import turn_repair
from faultline.llm.turn_repair import Repair, repair_conversations

ROLES = {"u": "user", "a": "assistant", "s": "system", "x": "tool"}
SCHEMA = "conv_id long, turn long, role string, text string"
EMPTY = hashlib.sha256().hexdigest()


def allowed(initials: str) -> bool:
    rest = initials.removeprefix("s")
    return not initials or (rest != "" and rest == "ua" * (len(rest) // 2))


def cheapest(turns: list[tuple[str, str, int]]) -> tuple[int, str, str]:
    """Try repairs by cost, then audit, until one gives an allowed order; insertions anywhere."""
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, initials, lines = heapq.heappop(heap)
        if at == len(turns) and allowed(initials):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        ways = [(3, "I", 0, "u", "user:"), (3, "I", 0, "a", "assistant:")]
        if at < len(turns):
            role, text, fault = turns[at]
            ways.append((4, "D", 1, "", None))
            if fault not in (1, 2):
                extra = 3 if fault == 3 else 0
                ways.append((extra, "K", 1, role[:1], f"{role}:{text}"))
                ways += [(3 + extra, "R", 1, r[0], f"{r}:{text}") for r in ("user", "assistant")]
        for price, letter, step, initial, line in ways:
            so_far = initials + initial
            # Any order that can still become allowed begins one of these.
            if ("s" + "ua" * 9).startswith(so_far) or ("ua" * 9).startswith(so_far):
                item = (cost + price, audit + letter, at + step, so_far, lines if line is None else (*lines, line))
                heapq.heappush(heap, item)


def repaired(turns):
    repair = Repair()
    for turn in turns:
        repair.add(*turn)
    return repair.finish()


@pytest.mark.parametrize("block", [2, 64])
def test_cheapest_repairs_match_an_exhaustive_search(monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    pick = random.Random(block)
    for _ in range(250):
        turns = [
            (ROLES[pick.choice("uuaasx")], f"made-up text {n}", pick.choice([0, 0, 0, 1, 2, 3]))
            for n in range(pick.randrange(7))
        ]
        assert repaired(turns) == cheapest(turns), turns


def test_blocks_of_any_size_give_the_same_long_repair(monkeypatch):
    pick = random.Random(5)
    turns = [(ROLES[pick.choice("uasx")], str(n), pick.choice([0, 1, 2, 3])) for n in range(3000)]
    # A long run of deletions between two turns keeps several paths open.
    turns[500:500] = [("tool", "x", 0)] + [("user", "", 1)] * 1500
    results = set()
    for block in (1, 7, 64):
        monkeypatch.setattr(turn_repair, "BLOCK", block)
        results.add(repaired(turns))
    assert len(results) == 1


def test_reports_count_faults_and_survive_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi!"),
        (1, 1, "user", "Hi!"),
        (1, 4, "assistant", "Hello"),
        (1, 5, "user", " \n"),
        (2, None, None, None),
        (None, 3, "user", "Who?"),
        (None, 4, "assistant", "Me.  \t"),
    ]
    turns = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA + ", fault int")
    expected = spark.createDataFrame([(1,), (2,), (3,), (None,), (3,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(turns, expected).collect()}
    text = "system:Be kind.\nuser:Hi!\nassistant:Hello"
    assert found == {
        1: (2, 1, 1, 1, 1, 11, "KKDKD", hashlib.sha256(text.encode()).hexdigest()),
        2: (0, 1, 0, 0, 0, 4, "D", EMPTY),
        3: (0, 0, 0, 0, 0, 0, "", EMPTY),
        None: (0, 0, 0, 0, 0, 0, "KK", hashlib.sha256("user:Who?\nassistant:Me.  \t".encode()).hexdigest()),
    }


def test_conversations_keep_their_turns_across_arrow_batches(spark):
    turns = spark.range(3000).selectExpr(
        "id % 2 as conv_id", "id as turn", "if(id % 4 < 2, 'user', 'assistant') as role", "concat(id, '.') as text"
    )
    for row in repair_conversations(turns).collect():
        assert (row["audit"], row["gaps"], row["illegal"]) == ("K" * 1500, 1499, 0)


def test_empty_tables_give_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
