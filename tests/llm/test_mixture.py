"""The source mixture: targets shared as by hand, rates that solve the balancing problem, and words near the targets."""

from __future__ import annotations

import math
import random

import pytest

from loadscope.llm.mixture import mix

SCHEMA = "doc_id long, source string, text string, size string"


def shared_by_hand(sizes: dict[str, int], amount: float) -> dict[str, float]:
    """Share ``amount`` by the weights 3, 1, 2 in turn; whoever would get over twice its size gets just that, and the rest is shared again."""
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name or "")))}
    full: dict[str, float] = {}
    while True:
        rest = amount - sum(full.values())
        open_ones = [name for name in sizes if name not in full]
        shares = {name: rest * weights[name] / sum(weights[x] for x in open_ones) for name in open_ones}
        above = {name: 2.0 * sizes[name] for name in open_ones if shares[name] > 2 * sizes[name]}
        if not above:
            return full | shares
        full |= above


@pytest.fixture(scope="module")
def mixed(spark):
    dice = random.Random(4)
    names = ["a", "B", "é", "", None, "z", "zz"]
    rows = [(i, names[min(dice.randrange(20), 6)], "word \n" * int(dice.lognormvariate(3, 1)), "clash") for i in range(3000)]
    rows += [(5000, "long", "w " * 300_000, None), (5001, "long", None, None), (5002, "none", None, None), (5003, "none", " \t", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return {row[0]: (row[1], len((row[2] or "").split())) for row in rows}, docs, {r.doc_id: r for r in mix(docs).collect()}


def by_source(mixed) -> dict:
    given, _, got = mixed
    groups: dict = {}
    for doc, (source, _) in given.items():
        groups.setdefault(source, []).append(got[doc])
    return groups


def test_sizes_and_targets(mixed):
    given, _, got = mixed
    assert {doc: r.size for doc, r in got.items()} == {doc: size for doc, (_, size) in given.items()}
    groups = by_source(mixed)
    totals = {source: sum(r.size for r in rows) for source, rows in groups.items()}
    targets = shared_by_hand(totals, 1.5 * sum(totals.values()))
    for source, rows in groups.items():
        assert {r.source_size for r in rows} == {totals[source]}
        assert all(r.target == pytest.approx(targets[source], rel=1e-9) for r in rows)


def test_rates_solve_the_balancing_problem(mixed):
    for rows in by_source(mixed).values():
        assert sum(r.rate * r.size for r in rows) == pytest.approx(rows[0].target, rel=1e-5)
        tilts = [math.log(r.rate / (2 - r.rate)) / r.size for r in rows if r.size and 1e-6 < r.rate < 2 - 1e-6]
        assert not tilts or max(tilts) - min(tilts) < 1e-6


def test_taken_words_come_near_the_targets(mixed):
    for source, rows in by_source(mixed).items():
        assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in rows)
        if source != "long":
            assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(0.01 * rows[0].target, 1)


def test_reruns_agree(mixed):
    _, docs, got = mixed
    assert {r.doc_id: r.copies for r in mix(docs.repartition(3)).collect()} == {doc: r.copies for doc, r in got.items()}


def test_repeated_rows_and_empty_table(spark):
    same = spark.createDataFrame([(None, None, "one two", None)] * 3 + [(1, None, "", None)], SCHEMA)
    rows = mix(same).collect()
    assert len(rows) == 4 and all(r.target == 9 for r in rows)
    assert len({r.copies for r in rows if r.size}) == 1
    assert mix(spark.createDataFrame([], SCHEMA)).collect() == []
