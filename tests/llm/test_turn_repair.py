"""Conversation repair against a plain search over all edits, and on odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from loadscope.llm.turn_repair import cheapest_edits, edited_turns, repair_report, with_faults

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def least_repair(turns: list[tuple[str, str | None]]) -> tuple[int, str, list[tuple[str, int | None]]]:
    """Cost, letters and result (role, turn it comes from) by trying every edit from the end of the conversation back."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", []), "a": (0, "", [])}
    for at in range(len(turns), -1, -1):
        if at < len(turns):
            role, fault = turns[at]
            now = {}
            for last in follows:
                ways = []
                if last in best:
                    ways.append((3 + best[last][0], "D" + best[last][1], best[last][2]))
                for new in follows[last] if fault not in ("blank", "duplicate") else "":
                    if new in best:
                        price = (fault == "truncated") + 2 * (role[:1] != new)
                        if role[:1] == new or new != "s":
                            ways.append((price + best[new][0], "RK"[role[:1] == new] + best[new][1], [(new, at), *best[new][2]]))
                if ways:
                    now[last] = min(ways)
            best = now
        for _ in range(4):
            for last in follows:
                for new in follows[last].replace("s", ""):
                    if new in best:
                        way = (2 + best[new][0], "I" + best[new][1], [(new, None), *best[new][2]])
                        best[last] = min(best.get(last, way), way)
    return best[""]


def test_cheapest_edits_are_the_least_of_all():
    dice = random.Random(5)
    code = {None: str, "truncated": str.upper, "blank": lambda _: "x", "duplicate": lambda _: "x"}
    for _ in range(3000):
        turns = [(dice.choice("ssuuuuaaaao"), dice.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(dice.randrange(1, 12))]
        moves = cheapest_edits("".join(code[fault](role) for role, fault in turns).encode())
        cost, letters, _ = least_repair(turns)
        assert (sum(m.cost for m in moves), "".join(m.letter for m in moves)) == (cost, letters), turns


def test_long_conversation_is_repaired_whole():
    moves = cheapest_edits(b"ua" * 50_000 + b"a")
    assert "".join(m.letter for m in moves) == "KK" * 50_000 + "IK"


# Made-up turns: a greeting said twice, an empty turn, one that breaks off, a role nobody knows, and nulls.
ODD = [
    (1, 0, "system", "Be kind.", "x"),
    (1, 1, "user", "Hello.", "x"),
    (1, 1, "user", "Hello.", "y"),
    (1, 4, "assistant", "Hello", None),
    (2, None, None, None, None),
    (2, 7, "narrator", "It rains. \n", None),
    (None, 0, "user", "Who?", None),
    (None, 1, "assistant", "You!", None),
]


@pytest.fixture(scope="module")
def odd_turns(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def test_faults(odd_turns):
    rows = {(r.conv_id, r.position): (r.fault, r.misplaced) for r in with_faults(odd_turns).collect()}
    assert rows == {
        (1, 0): (None, False), (1, 1): (None, False), (1, 2): ("duplicate", True), (1, 3): ("truncated", False),
        (2, 0): ("blank", False), (2, 1): (None, True), (None, 0): (None, False), (None, 1): (None, False),
    }


def test_report_covers_every_conversation(spark, odd_turns):
    everyone = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], "conv_id long, role string")
    rows = {r.conv_id: tuple(r)[1:] for r in repair_report(odd_turns, everyone).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows == {
        1: (2, 0, 1, 1, 1, 4, "KKDK", digest("system:Be kind.\nuser:Hello.\nassistant:Hello")),
        2: (0, 1, 0, 0, 1, 6, "DD", digest("")),
        3: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?\nassistant:You!")),
    }


def test_repair_matches_plain_search_on_whole_conversations(spark):
    dice = random.Random(8)
    rows = [(conv, turn, dice.choice(["system", "user", "user", "assistant", "assistant"]), dice.choice(["Yes.", "No!", "Well", " ", "Why?", "So. "]), "") for conv in range(60) for turn in range(dice.randrange(1, 9))]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in sorted(edited_turns(with_faults(turns)).collect(), key=lambda r: (r.conv_id, r.step)):
        got.setdefault(r.conv_id, []).append((r.edit, r.cost, r.role, r.text))
    for conv in range(60):
        own, seen, marked = [(role, text) for c, _, role, text, _ in rows if c == conv], set(), []
        for role, text in own:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else None if text.strip()[-1] in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((role, fault))
        cost, letters, result = least_repair(marked)
        names = {"s": "system", "u": "user", "a": "assistant"}
        assert (sum(x[1] for x in got[conv]), "".join(x[0] for x in got[conv])) == (cost, letters)
        assert [x[2:] for x in got[conv] if x[0] != "D"] == [(names[role], "" if at is None else own[at][1]) for role, at in result]


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_report(nothing, nothing).collect() == []
