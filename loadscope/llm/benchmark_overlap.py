"""Find benchmark passages in a corpus with a distributed positional inverted index.

A posting says where in which text a term stands. Postings are looked up from the
rarest terms on: each window of an item (ten consecutive words, or the whole
item if it is shorter) is found by its two rarest terms, counted over the whole
corpus. A posting's position less the term's place in the item gives the place
where the item would begin; texts in which two lists agree on that place are
compared word by word.

A proximity match may lack any of an item's words, and inserted words shift the
place. So many of the item's rarest terms are looked up for it that some must
stand in each match, and these only need to agree within ``SLOP`` words. The most
frequent terms of an item never need a posting list.

Words are runs of characters that are not ASCII separators or punctuation, with
A-Z lower-cased. A null or empty text has no words and is never hit. Repeated
rows get the same result each. An empty corpus or benchmark gives no matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.llm.storage import filter_array, key_filter, possible, saved, without
from loadscope.llm.words import NOT_ALPHANUMERIC, in_pieces, words_of

WINDOW = 10
#: Terms of each window that are looked up in the index.
ANCHORS = 2
#: Words that may be inserted or missing inside a proximity match, and the share of an item's words it needs.
SLOP, NEAR_SHARE = 5, 0.5
#: Looked-up terms that a text must hold to be compared for a proximity match.
NEAR_ANCHORS = 3


def item_words(items: DataFrame) -> DataFrame:
    """One row per word of each item: ``item`` (row key), ``item_id``, ``place``, ``term`` and ``n_words``."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            found = words_of(batch.column(2), NOT_ALPHANUMERIC)
            rows, counts = found.text, np.diff(found.first)
            place = np.arange(len(rows)) - found.first[rows]
            own = [batch.column(i).take(pa.array(rows)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*own, pa.array(place, pa.int32()), pa.array(found.hashes.view(np.int64)), pa.array(counts[rows], pa.int32())], ["item", "item_id", "place", "term", "n_words"])

    keyed = items.select(F.xxhash64("item_id", "text").alias("item"), F.col("item_id").cast("string"), "text").dropDuplicates(["item", "item_id"])
    return keyed.mapInArrow(words, "item long, item_id string, place int, term long, n_words int")


def term_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of the given terms stands in the whole corpus."""
    wanted = texts.sparkSession.sparkContext.broadcast(filter_array(key_filter(terms, F.col("term"))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            hashes = words_of(batch.column(1), NOT_ALPHANUMERIC).hashes
            found, counts = np.unique(hashes[possible(wanted.value, hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["term", "n"])

    return texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def postings(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """The index: a row per text with its number of words (``term`` null), and one for each place of a wanted term."""
    wanted = texts.sparkSession.sparkContext.broadcast(filter_array(key_filter(terms, F.col("term"))))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            found = words_of(batch.column(1), NOT_ALPHANUMERIC)
            at = np.flatnonzero(possible(wanted.value, found.hashes))
            rows = np.searchsorted(found.first, at, "right") - 1
            keys = batch.column(0)
            nothing = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays([keys, nothing, pa.array(np.diff(found.first), pa.int32())], ["key", "term", "place"])
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(rows)), pa.array(found.hashes[at].view(np.int64)), pa.array(at - found.first[rows], pa.int32())], ["key", "term", "place"])

    return texts.mapInArrow(index, "key long, term long, place int")


def anchors(places: DataFrame, counts: DataFrame, window: int = WINDOW, proximity: bool = True) -> DataFrame:
    """The item places whose terms are looked up, of those that stand in the corpus: the rarest in each window (``exact``), and, for ``proximity``, the rarest of which each such match holds some."""
    known = places.join(counts, "term")
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - window + 1), F.greatest(F.lit(0), F.least(F.col("place"), F.col("n_words") - window)))
    windows = known.withColumn("start", F.explode(starts))
    own = Window.partitionBy("item", "start")
    ranked = windows.withColumn("rank", F.row_number().over(own.orderBy("n", "place")))
    exact = ranked.where(F.col("rank") <= ANCHORS).select("item", "place", "term", "n_words", F.lit(True).alias("exact"))
    if not proximity:
        return exact.distinct()
    whole = Window.partitionBy("item")
    ranked = known.withColumn("rank", F.row_number().over(whole.orderBy("n", "place"))).withColumn("known", F.count("*").over(whole))
    least = near_words(F.col("n_words"))
    close = ranked.where(F.col("rank") <= F.col("known") - least + F.least(least, F.lit(NEAR_ANCHORS))).select("item", "place", "term", "n_words", F.lit(False).alias("exact"))
    return exact.unionByName(close).groupBy("item", "place", "term", "n_words").agg(F.max("exact").alias("exact"))


def near_words(n_words: Column) -> Column:
    """How many of an item's words a proximity match needs: its share, but two at least if there are two."""
    return F.greatest(F.ceil(n_words * NEAR_SHARE), F.least(n_words, F.lit(2))).cast("int")


def compare(texts: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Lay items over the words of texts, all of them at once; rows are (key, words of the text, items with the word where each begins).

    A word is hit inside a run of at least ``window`` equal words, or the whole item. Items without such a run are near
    if enough of their words stand within ``SLOP`` words of their place.
    """
    docs, laid = texts.column(1), texts.column(2)
    text = pc.list_parent_indices(laid).to_numpy()
    names, begins, items = laid.flatten().flatten()
    sizes, lengths = (pc.list_value_length(x).to_numpy().astype(np.int64) for x in (docs, items))
    doc, word = docs.flatten().to_numpy(), items.flatten().to_numpy()
    first = np.cumsum(sizes) - sizes

    def places(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The item of each word of the chosen items, and where the word would stand in its text."""
        item = np.repeat(np.flatnonzero(chosen), lengths[chosen])
        ends = np.cumsum(lengths[chosen])
        return item, np.arange(len(item)) - np.repeat(ends - lengths[chosen], lengths[chosen]) + begins.to_numpy()[item]

    def equal(words: np.ndarray, item: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (at >= 0) & (at < sizes[text[item]]) & (doc.take(first[text[item]] + at, mode="clip") == words)

    item, at = places(np.ones(len(lengths), bool))
    same, other = equal(word, item, at), np.diff(item, prepend=-1, append=-1) != 0
    opens = np.flatnonzero(same & (other[:-1] | ~np.roll(same, 1)))
    closes = np.flatnonzero(same & (other[1:] | ~np.roll(same, -1)))
    full = closes - opens + 1 >= np.minimum(window, lengths[item[opens]])
    opens, closes = opens[full], closes[full]
    edges = np.bincount(first[text[item[opens]]] + at[opens], minlength=len(doc) + 1) - np.bincount(first[text[item[closes]]] + at[closes] + 1, minlength=len(doc) + 1)
    hits = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    exact = np.zeros(len(lengths), bool)
    exact[item[opens]] = True

    words, (item, at) = word[~exact[item]], places(~exact)
    close = np.zeros(len(item), bool)
    for shift in range(-SLOP, SLOP + 1):
        close |= equal(words, item, at + shift)
    near = exact | (~exact & (np.bincount(item[close], minlength=len(lengths)) >= np.maximum(NEAR_SHARE * lengths, np.minimum(lengths, 2))))

    def lists(chosen: np.ndarray) -> pa.Array:
        found: list[set[str]] = [set() for _ in range(len(texts))]
        for row, name in zip(text[chosen].tolist(), names.filter(pa.array(chosen)).to_pylist(), strict=True):
            found[row].add(name)
        return pa.array([sorted(x - {None}) for x in found], pa.list_(pa.string()))

    return pa.RecordBatch.from_arrays([texts.column(0), pa.array(hits[first + sizes] - hits[first]), lists(exact), lists(near)], ["key", "n_hit", "items", "near_items"])


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text", window: int = WINDOW, proximity: bool = True) -> DataFrame:
    """One row per input row: id, ``key``, ``n_words``, ``n_hit``, ``items`` and ``near_items`` (sorted lists of item ids).

    ``items`` have a window in the text; ``near_items`` also count proximity
    matches: at least half of the item's words (two at least, if it has two) in
    order, with at most ``SLOP`` words inserted or left out in between. Without
    ``proximity`` they are not looked for, which needs a far smaller index.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("key"), F.col(text).alias("text"))
    texts = rows.select("key", "text")
    places = saved(item_words(items), "benchmark-words")
    looked_up = saved(anchors(places, term_counts(texts, places.select("term")), window, proximity), "benchmark-anchors")
    index = saved(postings(texts, looked_up.select("term")), "benchmark-postings")

    # One exchange by text serves the two steps behind it.
    begin, exact = (F.col("at") - F.col("item_place")).alias("begin"), F.when(F.col("exact"), F.col("item_place")).alias("exact")
    found = index.where("term IS NOT NULL").select("key", "term", F.col("place").alias("at")).join(looked_up.withColumnRenamed("place", "item_place"), "term")
    lists = found.select("key", "item", "n_words", begin, exact).repartition("key")
    # One sort of the postings finds those that agree on a place and those that nearly do.
    ordered = Window.partitionBy("key", "item").orderBy("begin")
    around, here = ordered.rangeBetween(-SLOP, SLOP), ordered.rangeBetween(0, 0)
    enough = (F.count("*").over(around) >= F.least(near_words(F.col("n_words")), F.lit(NEAR_ANCHORS))) & F.lit(proximity)
    low, high = F.min("exact").over(here), F.max("exact").over(here)
    agree = (low < high) | ((F.col("n_words") == 1) & low.isNotNull())
    begins = lists.withColumn("chosen", enough | agree).where("chosen").select("key", "item", "begin").distinct()
    wordings = places.groupBy("item", "item_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "term"))), lambda x: x["term"]).alias("words"))
    overlays = saved(begins.join(wordings, "item").groupBy("key").agg(F.collect_list(F.struct("item_id", "begin", "words")).alias("overlays")), "benchmark-overlays")
    candidates = texts.sparkSession.sparkContext.broadcast(filter_array(key_filter(overlays, F.col("key"))))

    def full_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            own = batch.filter(pa.array(possible(candidates.value, np.asarray(batch.column(0)).view(np.uint64))))
            found = words_of(own.column(1), NOT_ALPHANUMERIC)
            lists = pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array(found.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([own.column(0), lists], ["key", "doc"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield compare(batch, window)

    suspects = texts.mapInArrow(full_words, "key long, doc array<long>").join(overlays, "key")
    hits = suspects.mapInArrow(check, "key long, n_hit long, items array<string>, near_items array<string>").dropDuplicates(["key"])
    sizes = index.where("term IS NULL").groupBy("key").agg(F.max("place").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return (
        rows.select(F.col("id").alias(id_col), "key").join(sizes.join(hits, "key", "left"), "key")
        .select(id_col, "key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The input rows and columns without texts that hold a benchmark window."""
    names = docs.columns
    keyed = docs.toDF(*[f"c{i}" for i in range(len(names))]).withColumn("key", F.xxhash64(f"c{names.index(id_col)}", f"c{names.index(text)}"))
    found = saved(find_items(docs, items, id_col, text, proximity=False).where("n_hit > 0").select("key").distinct(), "benchmark-contaminated")
    return without(keyed, "key", found).drop("key").toDF(*names)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that stand in benchmark windows, and the items they come from."""
    found = find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )
