"""The dataset manifest against a plain hash tree built in memory."""

from __future__ import annotations

import hashlib
import random

from loadscope.llm.merkle_manifest import build_manifest, verified

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string"


def hash_of(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return hash_of(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]])


def grown(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last hash over these nodes, and for each node the hashes left and right of its way up."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, under = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for slot in range(len(run)):
                for leaf in below[start + slot]:
                    ways[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            parents.append(hash_of(*run))
            under.append([leaf for own in below[start : start + 16] for leaf in own])
        nodes, below = parents, under
    return nodes[0], ways


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    sources = sorted({row[1] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for source in sources:
        own = sorted((row for row in rows if row[1] == source), key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row)))
        trees.append((own, *grown([leaf_of(row) for row in own])))
    root, tops = grown([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, ways), top in zip(trees, tops, strict=True):
        for row, way in zip(own, ways, strict=True):
            out.append((row[0], leaf_of(row), subroot, root, hash_of(*[a + b for a, b in way + top])))
    return out


def ordered(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def test_manifest_equals_plain_tree(spark):
    dice = random.Random(3)
    # Made-up documents: sources of 1 to 700 rows, far apart and negative ids, nulls everywhere, repeated ids and rows.
    rows = [(i * dice.choice([1, 1, 5_000_000_000]), "a", "en", i, f"Text {i} é", "x") for i in range(-20, 680)]
    rows += [(i, f"s{i}", None, None, None, None) for i in range(20)] + [(None, None, None, None, "lost", None), (4, None, "de", 1, "", None)]
    rows += [(7, "b", "en", 1, text, None) for text in ("one", "two", "two", "three")] + [(9, "b", "en", 1, "last", None), (None, "b", "en", 1, "first", None), (None, "b", "en", 1, "second", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = verified(build_manifest(docs), docs).collect()
    assert ordered([tuple(r)[:5] for r in got]) == ordered(plain_manifest(rows))
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_and_unknown_documents_fail(spark):
    rows = [(i, "s" if i % 3 else "t", "en", 1, f"Text {i}", None) for i in range(100)]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    # Made-up tampering: one text, one source, one row that never was; one document unchanged.
    now = [(5, "s", "en", 1, "Text 6", None), (7, "t", "en", 1, "Text 7", None), (500, "s", "en", 1, "Text", None), (8, "s", "en", 1, "Text 8", None)]
    got = {r.doc_id: (r.verified, r.leaf) for r in verified(manifest, spark.createDataFrame(now, SCHEMA)).collect()}
    assert got == {5: (False, leaf_of(rows[5])), 7: (False, None), 500: (False, None), 8: (True, leaf_of(rows[8]))}


def test_very_long_text_and_lone_document(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "long " * 1_000_000, None)], SCHEMA)
    row = verified(build_manifest(docs), docs).first()
    assert row.verified and row.leaf == row.subroot == row.root and row.proof_sha256 == hash_of()


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert verified(build_manifest(nothing), nothing).collect() == []
