"""Connected components against a plain search, on graphs that are hard to contract."""

from __future__ import annotations

import random

from loadscope.llm.components import components


def plain_components(links: list[tuple[int, int]]) -> dict[int, int]:
    least = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components(spark):
    dice = random.Random(1)
    names = dice.sample(range(-(10**12), 10**12), 700)
    links = list(zip(names[:200], names[1:200]))  # a chain in no order
    links += [(names[200], x) for x in names[201:400]]  # a hub
    links += [(dice.choice(names[400:]), dice.choice(names[400:])) for _ in range(200)]  # a random graph with repeats and loops
    links += links[:50]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: low for x, low in plain_components([(a, b) for a, b in links if a != b]).items()}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
