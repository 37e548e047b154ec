"""Score texts with a class-based bigram model (Brown et al.), learned from a part of the corpus.

A word's probability is that of its class after the last word's class, times that
of the word within its class. Classes come from exchange clustering, in which
every word of the texts to learn from takes part: in each sweep, blocks of texts
count the classes that stand before and behind each of their words, the counts of
a word are brought together, and the word moves to the class where it raises the
corpus likelihood most. All words move at once, against the table of class pairs
of the last sweep, which is all that the driver holds. As moves at once can also
lower the likelihood, the best sweep's classes are kept.

Words are runs without ASCII white space, A-Z lower-cased; each text ends with an
end token, which has a class of its own. A word that only stands in other texts
may be of any class, so its probability is the sum over all. Null and empty texts
consist of the end token. Without any text to learn from, all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.languages import held_out
from loadscope.llm.storage import discard, saved
from loadscope.llm.words import WHITE_SPACE, in_pieces, words_of

#: Classes of words; the end token's class is behind them.
CLASSES, SWEEPS = 32, 6
#: Places of a word's counts: the classes behind it, then the classes before it.
SIDE = CLASSES + 1
PLACES = 2 * SIDE
SEEN = np.dtype([("place", "u1"), ("n", "<i4")])
BLOCK_BYTES = 12 << 20


def blocks_of(texts: DataFrame) -> DataFrame:
    """Rows of (id, learn, text) as blocks: ids, sizes, distinct words with a class to start from, and each token as a number into the distinct words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(in_pieces(batches, "text", BLOCK_BYTES)):
            words = words_of(batch.column(2), WHITE_SPACE)
            distinct, tokens = np.unique(words.hashes, return_inverse=True)
            columns = {
                "block": [task + number], "ids": [batch.column(0)], "learn": [batch.column(1)], "sizes": [np.diff(words.first).astype(np.int32)], "tokens": [tokens.astype(np.uint32).tobytes()],
                "words": [distinct.view(np.int64)], "kinds": [(distinct % np.uint64(CLASSES)).astype(np.int8)],
            }
            types = [pa.int64(), pa.list_(batch.column(0).type), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int8())]
            yield pa.RecordBatch.from_arrays([pa.array([x[0].to_pylist() if isinstance(x[0], pa.Array) else x[0]], t) for x, t in zip(columns.values(), types, strict=True)], list(columns))

    kind = dict(texts.dtypes)["id"]
    return texts.mapInArrow(cut, f"block long, ids array<{kind}>, learn array<boolean>, sizes array<int>, tokens binary, words array<long>, kinds array<tinyint>")


def sequences(tokens: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts with an end token before the first and behind each text, and the text of each token."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    out = np.full(len(tokens) + len(sizes) + 1, end)
    out[np.arange(len(tokens)) + owner + 1] = tokens
    return out, np.repeat(np.arange(len(sizes)), sizes + 1)


COUNTS = "block long, word long, kind tinyint, seen binary"


def count_neighbours(block: dict[str, pa.Array], kinds: np.ndarray) -> pa.RecordBatch:
    """A row for each distinct word of a block, and one for the end token (``word`` null): its class and how often which classes stand beside it."""
    words, sizes, learn = (block[c].values.to_numpy(zero_copy_only=False) for c in ("words", "sizes", "learn"))
    line, owner = sequences(np.frombuffer(block["tokens"].as_buffer(), np.uint32), sizes, len(words))
    kinds = np.append(kinds, CLASSES).astype(np.int8)
    before, after = line[:-1][learn[owner]], line[1:][learn[owner]]
    found, n = np.unique(np.concatenate([before * PLACES + kinds[after], after * PLACES + SIDE + kinds[before]]), return_counts=True)
    seen = np.zeros(len(found), SEEN)
    seen["place"], seen["n"] = found % PLACES, n
    offsets = np.searchsorted(found, np.arange(len(words) + 2) * PLACES) * SEEN.itemsize
    packed = pa.Array.from_buffers(pa.binary(), len(words) + 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(seen.tobytes())])
    names = pa.concat_arrays([pa.array(words, pa.int64()), pa.nulls(1, pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(kinds), block["block"].as_py())), names, pa.array(kinds), packed], ["block", "word", "kind", "seen"])


def first_counts(blocks: DataFrame) -> DataFrame:
    """Neighbours of all words in the classes that they start from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                block = {c: batch.column(c)[k] for c in batch.schema.names}
                yield count_neighbours(block, block["kinds"].values.to_numpy())

    return blocks.select("block", "learn", "sizes", "tokens", "words", "kinds").mapInArrow(count, COUNTS)


def next_counts(blocks: DataFrame, moved: DataFrame) -> DataFrame:
    """Neighbours of all words in their new classes."""

    def count(block: pa.Table, kinds: pa.Table) -> pa.Table:
        order = np.argsort(kinds.column("word").to_numpy().view(np.uint64))
        return pa.Table.from_batches([count_neighbours({c: block.column(c)[0] for c in block.schema.names}, kinds.column("kind").to_numpy()[order])])

    asked = blocks.select("block", "learn", "sizes", "tokens", "words").groupBy("block")
    return asked.cogroup(moved.select("block", "word", "kind").groupBy("block")).applyInArrow(count, COUNTS)


def unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The counts of all rows, and the row of each."""
    seen = batch.column("seen")
    _, offsets, data = seen.buffers()
    ends = np.frombuffer(offsets, np.int32)[seen.offset : seen.offset + len(seen) + 1]
    values = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(SEEN) if data is not None else np.zeros(0, SEEN)
    return values, np.repeat(np.arange(len(seen)), np.diff(ends) // SEEN.itemsize)


def class_pairs(counts: DataFrame) -> np.ndarray:
    """How often a class follows another in the texts to learn from."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(SIDE * PLACES)
        for batch in batches:
            if len(batch):
                seen, row = unpacked(batch)
                sums += np.bincount(batch.column("kind").to_numpy()[row].astype(np.int64) * PLACES + seen["place"], seen["n"], SIDE * PLACES)
        behind = sums.reshape(SIDE, PLACES)[:, :SIDE].ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIDE * SIDE), pa.int32()), pa.array(behind.astype(np.int64))], ["pair", "n"])

    out = np.zeros(SIDE * SIDE, np.int64)
    for row in counts.select("kind", "seen").mapInArrow(add, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        out[row["pair"]] = row["n"]
    return out.reshape(SIDE, SIDE)


def plogp(x: np.ndarray) -> np.ndarray:
    """x log x, and 0 for 0."""
    return x * np.log(np.maximum(x, 1))


def likelihood(table: np.ndarray) -> float:
    """The part of the corpus log-likelihood that depends on the classes."""
    return float(plogp(table).sum() - plogp(table.sum(axis=1)).sum() - plogp(table.sum(axis=0)).sum())


def best_classes(table: np.ndarray, own: np.ndarray, word: np.ndarray, place: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The class where each word fits best; ``own`` has the words' classes, and word ``word`` has ``n`` neighbours at ``place``, in order of words."""
    beside = np.concatenate([table.T, table])[:, :CLASSES].astype(float)  # by place and class of the word
    kinds, which = np.unique(n * PLACES + place, return_inverse=True)
    size = (kinds // PLACES)[:, None]
    gains = plogp(beside[kinds % PLACES] + size) - plogp(beside[kinds % PLACES])
    total = np.bincount(word, n * (place < SIDE), len(own))
    sizes = table.sum(axis=1)[:CLASSES].astype(float)
    gain = -2 * (plogp(sizes + total[:, None]) - plogp(sizes))
    for low in range(0, len(word), 1 << 16):
        part = slice(low, low + (1 << 16))
        starts = np.flatnonzero(np.diff(word[part], prepend=-1))
        gain[word[part][starts]] += np.add.reduceat(gains[which[part]], starts)
    rows, free = np.arange(len(own)), np.minimum(own, CLASSES - 1)
    now = beside[place, free[word]]
    stay = np.bincount(word, plogp(now) - plogp(np.maximum(now - n, 0)), len(own)) - 2 * (plogp(sizes[free]) - plogp(np.maximum(sizes[free] - total, 0)))
    gain[rows, free] = stay
    new = gain.argmax(axis=1)
    return np.where((own < CLASSES) & (gain[rows, new] > stay + 1e-9), new, own)


def moved_words(counts: DataFrame, table: np.ndarray | None = None) -> DataFrame:
    """For each distinct word of each block: ``kind``, its best class (without a table, its class), ``total``, its count over all texts to learn from, and ``once``, true in one of its blocks."""

    def move(rows: pa.RecordBatch) -> pa.RecordBatch:
        names, own = rows.column("word").to_numpy(), rows.column("kind").to_numpy()
        new = np.diff(names, prepend=names[0]) != 0
        new[0] = True
        group = np.cumsum(new) - 1
        seen, row = unpacked(rows)
        found, at = np.unique(group[row] * PLACES + seen["place"], return_inverse=True)
        n = np.bincount(at, seen["n"], len(found)).astype(np.int64)
        word, place, own = found // PLACES, found % PLACES, own[new].astype(np.int64)
        total = np.bincount(word, n * (place < SIDE), len(own)).astype(np.int64)
        kinds = own if table is None else best_classes(table, own, word, place, n)
        return pa.RecordBatch.from_arrays([rows.column("block"), rows.column("word"), pa.array(kinds[group].astype(np.int8)), pa.array(total[group]), pa.array(new)], ["block", "word", "kind", "total", "once"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []  # rows of a word that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            names = batch.column("word").to_numpy()
            last = int(np.searchsorted(names, names[-1]))
            if rest and (last or rest[-1].column("word")[0].as_py() != names[-1]):
                yield move(pa.concat_batches([*rest, batch.slice(0, last)]))
                rest = []
            elif last:
                yield move(batch.slice(0, last))
            rest.append(batch.slice(last))
        if rest:
            yield move(pa.concat_batches(rest))

    ordered = counts.where("word IS NOT NULL").repartition("word").sortWithinPartitions("word")
    return ordered.mapInArrow(stream, "block long, word long, kind tinyint, total long, once boolean")


def cluster_words(blocks: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """All words of all blocks with their classes and counts, as ``moved_words`` gives them, and the table of class pairs."""
    held = blocks.repartition("block").persist(StorageLevel.DISK_ONLY)  # dealt out once for all sweeps
    counts = saved(first_counts(blocks), "lm-neighbours")
    table = class_pairs(counts)
    best = counts, table
    for _ in range(SWEEPS):
        before, best_before = counts, best[0]
        counts = saved(next_counts(held, moved_words(counts, table)), "lm-neighbours")
        table = class_pairs(counts)
        if likelihood(table) > likelihood(best[1]):
            best = counts, table
        discard(*{x for x in (before, best_before) if x is not best[0]})
    found = saved(moved_words(best[0]), "lm-classes")
    held.unpersist()
    discard(*{counts, best[0]})
    return found, best[1]


def score_texts(docs: DataFrame, learn: F.Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (smoothed single words) and ``score``.

    Scores are log10 probabilities of whole texts; ``learn`` tells which rows to learn from.
    """
    kind = dict(docs.dtypes)[id_col]
    blocks = saved(blocks_of(docs.select(F.col(id_col).alias("id"), learn.alias("learn"), F.coalesce(text, F.lit("")).alias("text"))), "lm-blocks")
    words, table = cluster_words(blocks)

    distinct = np.zeros(SIDE, np.int64)
    for row in words.where("once AND total > 0").groupBy("kind").count().collect():
        distinct[row["kind"]] = row["count"]
    ends = int(table[:, -1].sum())
    all_tokens, all_words = int(table.sum()), int(distinct.sum()) + (ends > 0)
    follow = (table + 0.1) / (table.sum(axis=1, keepdims=True) + 0.1 * SIDE)
    follow = np.vstack([follow, (distinct + 1) @ follow / (distinct + 1).sum()])  # behind a word of unknown class, the last
    single = follow / (table.sum(axis=0) + distinct + 1)
    steps = np.log10(np.column_stack([single[:, :CLASSES], follow[:, CLASSES], single[:, :CLASSES].sum(axis=1)]))
    floor = np.log10(all_tokens + all_words + 1)

    def score(block: pa.Table, own: pa.Table) -> pa.Table:
        sizes = block.column("sizes")[0].values.to_numpy()
        order = np.argsort(own.column("word").to_numpy().view(np.uint64))
        found = np.append(own.column("total").to_numpy()[order], ends)
        kinds = np.append(np.where(found[:-1] > 0, own.column("kind").to_numpy()[order], SIDE), CLASSES)
        line, owner = sequences(np.frombuffer(block.column("tokens")[0].as_buffer(), np.uint32), sizes, len(order))
        inner, count, kinds = line[1:] != len(order), found[line[1:]], kinds[line]
        chance = steps[kinds[:-1], kinds[1:]] + np.where(inner, np.log10(count + 1), 0)
        sums = lambda values: np.bincount(owner, values, len(sizes))
        return pa.table({
            "id": block.column("ids")[0].values, "n_tokens": pa.array(sizes.astype(np.int64) + 1), "n_known": pa.array(sums(count > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(sizes), all_tokens)), "base_score": pa.array(sums(np.log10(count + 1) - floor)), "score": pa.array(sums(chance) * (all_tokens > 0)),
        })

    asked = blocks.select("block", "ids", "sizes", "tokens").groupBy("block")
    scored = asked.cogroup(words.select("block", "word", "kind", "total").groupBy("block")).applyInArrow(score, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learned from those that aren't held out."""
    held = held_out(F.col("doc_id"), 7)
    found = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held)
    return found.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
