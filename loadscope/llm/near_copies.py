"""Near-duplicate texts by MinHash banding and sequential Bayesian verification.

A text is the set of its distinct runs of five words; two texts are linked when
their sets' Jaccard similarity is at least 0.75. Words are runs without ASCII
white space, A-Z lower-cased. A text of fewer words is one run; a text without
words (or null) is linked with nothing.

1. Texts with equal sets become one node, so exact copies cost nothing further.
2. A node's signature has 160 minima. Nodes that agree on a band of five
   become candidates. A pair at exactly 0.75 shares none of the 32 bands with a
   probability of 2e-4, a pair at 0.8 with 3e-6.
3. Twice over, each bucket draws one of its nodes as hub, and nodes are
   compared with hubs of other components only. That joins large groups of
   copies at a cost in proportion to their size. After that, nodes of a bucket
   that still belong to different components are all compared with each other,
   so no link between components is lost.
4. Signatures are compared in batches of 32 minima. A pair is dropped as soon as
   the posterior probability of a similarity of 0.75 falls below one in a million.
5. Surviving pairs are confirmed on their full sets.

Nodes are 64-bit set digests: among 10^10 different texts about three pairs would
be taken for copies by chance. Repeated rows are copies of each other; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.components import components
from loadscope.llm.storage import discard, key_filter, mark_possible, saved, without
from loadscope.llm.words import WHITE_SPACE, in_pieces, mix, words_of

SHINGLE = 5
BANDS, ROWS = 32, 5
#: Links need 100 * common shingles >= PERCENT * all shingles of both.
PERCENT = 75
BATCH, MISS = 32, 1e-6
#: How often hubs are drawn before the nodes left apart are compared with each other.
TURNS = 2
#: Up to this many nodes, a bucket's pairs are compared one by one; beyond, in blocks of at most so many nodes and shingles.
SMALL, BLOCK, BLOCK_SHINGLES = 32, 1024, 1 << 20

_SIZE = BANDS * ROWS
_DRAWS = np.random.Generator(np.random.PCG64(7))
_FACTORS = _DRAWS.integers(0, 1 << 31, (_SIZE, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _DRAWS.integers(0, 1 << 32, (_SIZE, 1), dtype=np.uint32)
_PLACES = _DRAWS.integers(0, 1 << 63, max(SHINGLE, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = words_of(texts, WHITE_SPACE)
    padded = np.concatenate([words.hashes, np.zeros(size - 1, np.uint64)])
    total, sets = np.zeros(len(words.hashes), np.uint64), []
    for k in range(size):
        total += padded[k : k + len(total)] * _PLACES[k]
    runs = mix(total)
    for begin, end in zip(words.first[:-1], words.first[1:], strict=True):
        if end - begin >= size:
            sets.append(np.unique(runs[begin : end - size + 1]))
        else:
            whole = (words.hashes[begin:end] * _PLACES[: end - begin]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(whole, int(end - begin)) if end > begin else runs[:0])
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the set."""
    least, values = np.full(_SIZE, np.iinfo(np.uint32).max, np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 256):
        table = _FACTORS * values[at : at + 256]
        table += _OFFSETS
        np.minimum(least, table.min(axis=1), out=least)
    return least


def digest(shingles: np.ndarray) -> int:
    """One 64-bit number for the whole set."""
    both = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(shingles)], np.uint64)
    return int(mix(mix(both[:1], len(shingles)) + both[1:]).view(np.int64)[0])


def signed(texts: DataFrame) -> DataFrame:
    """Per row of (id, key, text): id, key, ``node`` (set digest, null if empty), ``n_shingles`` and ``signature``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            sets = shingle_sets(batch.column(2))
            nodes = pa.array([digest(x) if len(x) else None for x in sets], pa.int64())
            signatures = pa.array([signature(x).tobytes() if len(x) else None for x in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), nodes, pa.array([len(x) for x in sets], pa.int64()), signatures], ["id", "key", "node", "n_shingles", "signature"])

    return texts.mapInArrow(sign, f"id {dict(texts.dtypes)['id']}, key long, node long, n_shingles long, signature binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, _SIZE)


def band_rows(nodes: DataFrame) -> DataFrame:
    """``bucket``, ``node`` and ``size`` for each band of each node."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = _matrix(batch.column(2)).reshape(-1, BANDS, ROWS)
            total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
            for k in range(ROWS):
                total += bands[:, :, k] * _PLACES[k]
            own = [np.repeat(batch.column(i).to_numpy(), BANDS) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(mix(total).ravel().view(np.int64)), *map(pa.array, own)], ["bucket", "node", "size"])

    return nodes.select("node", F.col("n_shingles").alias("size"), "signature").mapInArrow(cut, "bucket long, node long, size long")


def least_matches(compared: int) -> int:
    """How many of the compared minima must agree for the posterior of the similarity to stay above ``MISS`` (uniform prior)."""
    share, sum_, n = PERCENT / 100, 0.0, compared + 1
    for matches in range(n + 1):
        sum_ += math.comb(n, matches) * share**matches * (1 - share) ** (n - matches)
        if sum_ >= MISS:
            return matches
    return n


def needed(table: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of (nearly) only the given nodes, found without a shuffle, so a join moves no others."""
    return mark_possible(table, "node", key_filter(nodes, F.col("node")), "_needed").where("_needed").drop("_needed")


def confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The links (a, b) among candidate pairs: pruned on signatures, then confirmed on full sets."""
    needs = [(end, least_matches(end)) for end in range(BATCH, _SIZE + 1, BATCH)]

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _matrix(batch.column(2)), _matrix(batch.column(3))
            left, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
            for end, need in needs:
                matches = matches + (a[left, end - BATCH : end] == b[left, end - BATCH : end]).sum(axis=1)
                left, matches = left[matches >= need], matches[matches >= need]
            yield batch.select(["a", "b"]).take(pa.array(left))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= PERCENT * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def with_both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
        table = needed(table, pairs.select(F.explode(F.array("a", "b")).alias("node")))
        first = pairs.join(table.select(F.col("node").alias("b"), F.col(value).alias("of_b")), "b")
        return first.join(table.select(F.col("node").alias("a"), F.col(value).alias("of_a")), "a").select("a", "b", "of_a", "of_b")

    met = saved(pairs, "near-pairs")
    close = saved(with_both(met, nodes, "signature").mapInArrow(prune, "a long, b long"), "near-survivors")
    links = saved(with_both(close, sets, "shingles").mapInArrow(verify, "a long, b long").distinct(), "near-links")
    discard(met, close)
    return links


def candidate_sets(texts: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
    """``node`` and ``shingles``, the full set, for every node that shares a bucket with another.

    A set tells its node, so sets are written where their texts are read. Only those that come from several rows are
    shuffled, to keep one of each.
    """

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            sets = [x for x in shingle_sets(batch.column(1)) if len(x)]
            yield pa.RecordBatch.from_arrays([pa.array([digest(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "shingles"])

    wanted = saved(nodes.select("node", "key").join(members.select("node").distinct(), "node"), "near-wanted")
    chosen = mark_possible(texts.select("key", "text"), "key", key_filter(wanted, F.col("key")), "_wanted").where("_wanted").drop("_wanted")
    sets = saved(chosen.mapInArrow(full_sets, "node long, shingles binary"), "near-sets")
    discard(wanted)
    repeated = saved(key_filter(sets.groupBy("node").count().where("count > 1"), F.col("node")), "near-repeated")
    marked = mark_possible(sets, "node", repeated, "_repeated")
    once = marked.where("_repeated").drop("_repeated").dropDuplicates(["node"])
    return marked.where("NOT _repeated").drop("_repeated").unionByName(once)


def similar_size(a: str, b: str) -> F.Column:
    """Sets whose sizes differ too much can't be similar enough."""
    return 100 * F.least(F.col(a), F.col(b)) >= PERCENT * F.greatest(F.col(a), F.col(b))


def with_components(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``bucket``, ``node``, ``size`` and ``component``, which is the node itself until it has links."""
    if groups is None:
        return members.withColumn("component", F.col("node"))
    return members.join(groups, "node", "left").select("bucket", "node", "size", F.coalesce("component", "node").alias("component"))


def hub_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Pairs of a node and a random hub of its buckets, at most four for each node, if their components differ."""
    hubs = members.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("order"), "node", "size", "component")).alias("hub"))
    met = members.join(hubs, "bucket").withColumn("hub_size", F.col("hub.size")).where((F.col("component") != F.col("hub.component")) & similar_size("size", "hub_size"))
    chosen = met.groupBy("node", F.col("bucket").bitwiseAND(F.lit(3))).agg(F.min("hub").alias("hub"))
    return chosen.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()


def linked_in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join what belongs together in large buckets, from the exact similarity of all their nodes.

    A bucket is dealt into blocks of bounded size, and each task compares two
    blocks by matrix products. Of each group that it finds linked, it returns one
    row per node, so the result grows with the nodes and not with their pairs.
    """
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("total") / BLOCK_SHINGLES)).cast("int")
    dealt = members.select("bucket", "node", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("bucket", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        found = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        sizes = np.array([len(x) for x in found])
        _, columns, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        rows, shared = np.repeat(np.arange(len(found)), sizes), counts[columns] > 1
        rows, columns = rows[shared], columns[shared]
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], np.unique(columns[order], return_inverse=True)[1]
        common = np.zeros((len(found), len(found)), np.float32)
        for at in range(0, int(columns.max(initial=-1)) + 1, 2048):
            low, high = np.searchsorted(columns, [at, at + 2048])
            part = np.zeros((len(found), 2048), np.float32)
            part[rows[low:high], columns[low:high] - at] = 1
            common += part @ part.T
        linked = 100 * common >= PERCENT * (sizes[:, None] + sizes - common)
        np.fill_diagonal(linked, True)
        least, before = np.arange(len(found)), None
        while before is None or (least != before).any():
            before, least = least, np.where(linked, least, len(found)).min(axis=1)
        moved = least != np.arange(len(found))
        return pa.table({"a": nodes[least[moved]], "b": nodes[moved]})

    return saved(dealt.join(needed(sets, members), "node").groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long").distinct(), "near-blocks")


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, ``key`` (row hash), ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that can be reached over links; the row
    with that id is kept.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("key"), F.col(text).alias("text"))
    rows = saved(signed(texts), "near-signatures")
    nodes = saved(rows.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"), F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "near-nodes")

    bands = band_rows(nodes)
    shared = bands.groupBy("bucket").count().where("count > 1")
    possible = mark_possible(bands, "bucket", key_filter(shared, F.col("bucket")), "_shared").where("_shared")
    members = saved(possible.select("bucket", "node", "size"), "near-members")
    sets = candidate_sets(texts, nodes, members)

    links = confirmed(hub_pairs(with_components(members, None), 0), nodes, sets)
    for turn in range(1, TURNS):
        links = links.unionByName(confirmed(hub_pairs(with_components(members, components(links)), turn), nodes, sets))
    apart = with_components(members, components(links))
    of_bucket = apart.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.sum("size").alias("total"))
    apart = saved(apart.join(of_bucket.where("low < high").drop("low", "high"), "bucket"), "near-apart")
    small = apart.where(F.col("n") <= SMALL).drop("n", "total")
    other = small.toDF("bucket", "b", "size_b", "component_b")
    across = small.withColumnRenamed("node", "a").join(other, "bucket").where((F.col("component") < F.col("component_b")) & similar_size("size", "size_b")).select("a", "b").distinct()
    groups = components(links.unionByName(confirmed(across, nodes, sets)).unionByName(linked_in_blocks(apart.where(F.col("n") > SMALL), sets)))
    discard(members, apart)

    reached = nodes.select("node", "id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = reached.groupBy("component").agg(F.min("id").alias("component_id"))
    found = rows.select("id", "key", "node", "n_shingles").join(reached.join(least, "component").select("node", "component_id"), "node", "left")
    found = found.withColumn("component_id", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")))
    return found.select(F.col("id").alias(id_col), "key", "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The input rows and columns with one text of each group of near copies."""
    names = docs.columns
    keyed = docs.toDF(*[f"c{i}" for i in range(len(names))]).withColumn("key", F.xxhash64(f"c{names.index(id_col)}", f"c{names.index(text)}"))
    found = saved(link_near_copies(docs, id_col, text), "near-found")
    single = without(keyed, "key", found.where("NOT kept").select("key").distinct())
    repeated = found.where("kept AND n_shingles > 0").groupBy("key").count().where("count > 1")
    marked = mark_possible(single, "key", key_filter(repeated, F.col("key")), "_repeated")
    once = marked.where("_repeated").dropDuplicates(["key"])
    return marked.where("NOT _repeated").unionByName(once).drop("key", "_repeated").toDF(*names)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles, its group of near copies and whether it stays."""
    return link_near_copies(spark.read.parquet(f"{folder}/documents.parquet")).drop("key")
