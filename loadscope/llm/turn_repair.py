"""Repair conversations whose turns are repeated, blank, cut off, missing or out of order.

A repaired conversation is empty, or has an optional system turn and then pairs of
user and assistant turns. Turns can be kept (K, free), given the role of user or
assistant (R, 2), deleted (D, 3), and empty user or assistant turns can be put in
anywhere (I, 2). Blank and repeated turns must be deleted; a cut-off turn that stays
adds 1. The cheapest edits are a shortest path through a lattice whose nodes are
(turns read, last role written). Two searches, from the start and from the end, meet
halfway; among all paths of equal cost the one whose letters come first in ASCII wins.

Turns are ordered by number, role and text, nulls first. Null roles and texts are
empty; a role is known by its first letter, and one that is none of s, u and a cannot
be kept. A null conversation id is a conversation of its own. Repeated rows are
repeated turns. Other columns are ignored, and an empty table gives an empty result.
Texts never wait in memory: a task holds one byte for each turn of a conversation,
its lattice, and the letters of its edits.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.storage import saved

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Last role written: nothing yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = [None, None, "user", "assistant"]
_ROWS = 8192


class Move(NamedTuple):
    letter: str
    cost: int
    before: int
    after: int


def _moves(code: str) -> list[Move]:
    """What can be done with a turn: ``x`` must go; s, u, a or o is its role, in capitals if it is cut off."""
    moves = [Move("D", DELETE, state, state) for state in range(4)]
    if code == "x":
        return moves
    extra, role = CUT_OFF * code.isupper(), code.lower()
    written = [(START, SYSTEM, "s")] + [(state, USER, "u") for state in (START, SYSTEM, ASSISTANT)] + [(USER, ASSISTANT, "a")]
    moves += [Move("K", extra, before, after) for before, after, name in written if name == role]
    return moves + [Move("R", REROLE + extra, before, after) for before, after, name in written if name != "s"]


_INSERTS = [Move("I", INSERT, before, after) for before, after in ((START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT))]
_TURN_MOVES = {ord(code): _moves(code) for code in "xsuaoSUAO"}
_OUT = {code: [[m for m in moves if m.before == state] for state in range(4)] for code, moves in _TURN_MOVES.items()}
_IN = {code: [[m for m in moves if m.after == state] for state in range(4)] for code, moves in _TURN_MOVES.items()}
_INSERTS_OUT = [[m for m in _INSERTS if m.before == state] for state in range(4)]
_INSERTS_IN = [[m for m in _INSERTS if m.after == state] for state in range(4)]


def _onward(codes: bytes, node: int) -> Iterator[tuple[Move, int]]:
    at, state = divmod(node, 4)
    for move in _INSERTS_OUT[state]:
        yield move, at * 4 + move.after
    if at < len(codes):
        for move in _OUT[codes[at]][state]:
            yield move, at * 4 + 4 + move.after


def _backward(codes: bytes, node: int) -> Iterator[tuple[Move, int]]:
    at, state = divmod(node, 4)
    for move in _INSERTS_IN[state]:
        yield move, at * 4 + move.before
    if at:
        for move in _IN[codes[at - 1]][state]:
            yield move, at * 4 - 4 + move.before


def cheapest_edits(codes: bytes) -> list[Move]:
    """The cheapest moves for a conversation, the first in ASCII among equals; one code for each turn."""
    size, ends = 4 * len(codes) + 4, (4 * len(codes), 4 * len(codes) + ASSISTANT)
    far = (DELETE + 1) * size
    costs, heaps, steps = (array("q", [far]) * size, array("q", [far]) * size), ([(0, START)], [(0, end) for end in ends]), (_onward, _backward)
    settled = bytearray(size), bytearray(size)
    costs[0][START] = 0
    for end in ends:
        costs[1][end] = 0
    best = costs[1][START]
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        spent, node = heappop(heaps[side])
        if settled[side][node]:
            continue
        settled[side][node] = 1
        for move, other in steps[side](codes, node):
            cost = spent + move.cost
            if cost < costs[side][other]:
                costs[side][other] = cost
                heappush(heaps[side], (cost, other))
                best = min(best, cost + costs[1 - side][other])

    # What is left to pay is known where the searches cross; follow the cheapest paths back from there to the start.
    left = costs[1]
    crossings = [node for node in range(size) if costs[0][node] + left[node] == best]
    while crossings:
        node = crossings.pop()
        for move, earlier in _backward(codes, node):
            rest = move.cost + left[node]
            if rest < left[earlier] and costs[0][earlier] + rest == best:
                left[earlier] = rest
                crossings.append(earlier)

    node, path = START, []
    while node not in ends or left[node]:
        move, node = min((move, other) for move, other in _onward(codes, node) if left[other] + move.cost == left[node])
        path.append(move)
    return path


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 0), ``turn``, ``role``, ``text``, ``fault`` and ``misplaced`` for every turn.

    ``fault`` is the first that holds of blank, duplicate (role and text seen earlier) and truncated (the last
    character isn't a full stop, exclamation or question mark), else null. ``misplaced``: this role may not
    follow the one before.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    pair = F.concat(F.substring(F.lag("role").over(in_order), 1, 1), F.substring("role", 1, 1))
    numbered = clean.withColumn("position", F.row_number().over(in_order) - 1).withColumn("misplaced", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(seen, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return numbered.withColumn("fault", fault).select("conv_id", "position", "turn", "role", "text", "fault", "misplaced")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bool, tuple]]:
    """Rows of sorted batches as (conversation, whether it begins here, other columns)."""
    now, begun = None, False
    for batch in batches:
        for conv, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            yield conv, not begun or conv != now, tuple(row)
            now, begun = conv, True


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def edits(marked: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation: ``conv_id``, ``step``, ``edit``, ``cost``, ``position`` and ``new_role``.

    ``position`` is null for turns that are put in, ``new_role`` for turns that keep theirs.
    """
    initial = F.substring("role", 1, 1)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    ordered = marked.select("conv_id", "position", code.alias("code")).repartition("conv_id").sortWithinPartitions("conv_id", "position")

    def planned(conv: object, codes: bytearray) -> Iterator[tuple]:
        position = 0
        for step, move in enumerate(cheapest_edits(bytes(codes))):
            own = None if move.letter == "I" else position
            yield conv, step, move.letter, move.cost, own, ROLES[move.after] if move.letter in "IR" else None
            position += own is not None

    def all_planned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, codes = None, bytearray()
        for conv, begins, (code,) in _runs(batches):
            if begins and codes:
                yield from planned(now, codes)
                codes = bytearray()
            now = conv
            codes += code.encode()
        if codes:
            yield from planned(now, codes)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field(0).type, pa.int32(), pa.string(), pa.int64(), pa.int32(), pa.string()]
        schema = pa.schema(list(zip(("conv_id", "step", "edit", "cost", "position", "new_role"), types, strict=True)))
        yield from _in_batches(all_planned(batch for part in ([first], batches) for batch in part), schema)

    kind = dict(marked.dtypes)["conv_id"]
    return ordered.drop("position").mapInArrow(work, f"conv_id {kind}, step int, edit string, cost long, position int, new_role string")


def edited_turns(marked: DataFrame) -> DataFrame:
    """Every edit with the role and text it leaves: ``conv_id``, ``step``, ``edit``, ``cost``, ``role``, ``text``.

    Without the rows whose edit is D these are the repaired conversations.
    """
    own = marked.select(F.col("conv_id").alias("_conv"), F.col("position").alias("_position"), "role", "text")
    plan = edits(marked)
    joined = plan.join(own, plan["conv_id"].eqNullSafe(own["_conv"]) & (plan["position"] == own["_position"]), "left")
    return joined.select("conv_id", "step", "edit", "cost", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_digests(edited: DataFrame) -> DataFrame:
    """``cost``, ``audit`` (letters of the edits) and ``repaired_sha256`` (lines ``role:text``) of each conversation."""

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, letters, total, digest, lines = None, [], 0, hashlib.sha256(), 0
        for conv, begins, (edit, cost, role, text) in _runs(batches):
            if begins:
                if letters:
                    yield now, total, "".join(letters), digest.hexdigest()
                now, letters, total, digest, lines = conv, [], 0, hashlib.sha256(), 0
            letters.append(edit)
            total += cost
            if edit != "D":
                digest.update(("\n" * (lines > 0) + f"{role}:{text}").encode())
                lines += 1
        if letters:
            yield now, total, "".join(letters), digest.hexdigest()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field(0).type), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        yield from _in_batches(folded(batch for part in ([first], batches) for batch in part), schema)

    kind = dict(edited.dtypes)["conv_id"]
    ordered = edited.select("conv_id", "edit", "cost", "role", "text", "step").repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.drop("step").mapInArrow(work, f"conv_id {kind}, cost long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every id in ``conversations``, those without any turn left included.

    ``gaps`` counts the turn numbers missing between the smallest and the largest.
    """
    marked = saved(with_faults(turns), "marked-turns")

    def count_of(condition: str) -> Column:
        return F.count(F.when(F.expr(condition), 1))

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    numbers = marked.groupBy("conv_id").agg(span.cast("long").alias("gaps"))
    faults = marked.groupBy("conv_id").agg(*[count_of(f"fault = '{name}'").alias(name) for name in ("blank", "duplicate", "truncated")], count_of("misplaced").alias("illegal"))
    report = conversations.select("conv_id").distinct()
    for part in (numbers, faults, repair_digests(edited_turns(marked))):
        part = part.withColumnRenamed("conv_id", "_conv")
        report = report.join(part, report["conv_id"].eqNullSafe(part["_conv"]), "left").drop("_conv")
    return report.fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
